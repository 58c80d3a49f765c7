"""Clean message text against a tag allow-list so stored HTML cannot run scripts.

Policy: simple text, list and quote tags are kept without attributes, except
``href`` on links (http, https, ftp and mailto only, with rel="nofollow") and
``cite`` on quotes (http and https).  Other tags are removed but their text is
kept; script and style elements are removed with their contents.  All text is
escaped, and every kept element is closed.

The parser is Python's standard ``html.parser``; it runs on executors inside
an Arrow-batched pandas UDF, and plain texts skip it entirely.
"""

from __future__ import annotations

from html import escape
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Tags kept by the cleaner (a basic text-formatting allow-list).
ALLOWED_TAGS = frozenset([
    "a", "b", "blockquote", "br", "cite", "code", "dd", "dl", "dt", "em", "i", "li", "ol",
    "p", "pre", "q", "small", "span", "strike", "strong", "sub", "sup", "u", "ul",
])
# Attributes kept per tag, and the URL schemes each may use.
ALLOWED_ATTRIBUTES = {"a": {"href": ("http", "https", "ftp", "mailto")},
                      "blockquote": {"cite": ("http", "https")},
                      "q": {"cite": ("http", "https")}}
VOID_TAGS = frozenset(["br"])
DROP_WITH_CONTENT = frozenset(["script", "style"])


class _Cleaner(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.out: list[str] = []
        self.open: list[str] = []
        self.skipping: str | None = None

    def handle_starttag(self, tag, attrs):
        if self.skipping:
            return
        if tag in DROP_WITH_CONTENT:
            self.skipping = tag
            return
        if tag not in ALLOWED_TAGS:
            return
        kept = []
        for name, value in attrs:
            schemes = ALLOWED_ATTRIBUTES.get(tag, {}).get(name)
            if schemes is None or value is None:
                continue
            scheme = value.strip().split(":", 1)[0].lower() if ":" in value else ""
            if scheme in schemes:
                kept.append(f' {name}="{escape(value, quote=True)}"')
        if tag == "a":
            kept.append(' rel="nofollow"')
        self.out.append(f"<{tag}{''.join(kept)}>")
        if tag not in VOID_TAGS:
            self.open.append(tag)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in self.open and tag not in VOID_TAGS and self.open[-1] == tag:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.skipping:
            if tag == self.skipping:
                self.skipping = None
            return
        if tag in self.open:
            while self.open:
                top = self.open.pop()
                self.out.append(f"</{top}>")
                if top == tag:
                    break

    def handle_data(self, data):
        if not self.skipping:
            self.out.append(escape(data, quote=False))

    def result(self) -> str:
        self.close()
        while self.open:
            self.out.append(f"</{self.open.pop()}>")
        return "".join(self.out)


def clean_html(text: str | None) -> str | None:
    """Clean one text (the per-row helper behind :func:`sanitize_html`)."""
    if text is None:
        return None
    if "<" not in text and "&" not in text:
        return text.replace(">", "&gt;")
    cleaner = _Cleaner()
    cleaner.feed(text)
    return cleaner.result()


def _sanitize_batch(texts: pd.Series) -> pd.Series:
    return texts.map(clean_html, na_action="ignore")


_UDF = []


def sanitize_html(text: Column | str) -> Column:
    """Column of cleaned HTML; null stays null."""
    if not _UDF:
        _UDF.append(F.pandas_udf(_sanitize_batch, "string"))
    return _UDF[0](F.col(text) if isinstance(text, str) else text)
