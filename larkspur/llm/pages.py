"""Extract the main text of web pages along paths that a host's pages agree on.

Pages of one host share a template.  Every page's containers are scored by the
text that they hold outside links, and vote for their path of tags and classes;
the path with most votes is then used for all pages of the host, also those on
which another container happens to hold more text.

The container with most text needn't hold all of the article: headline, lead or
a shorter section may stand beside it.  So the path is widened to the article or
main element around it.  Without one, the blocks beside it are added that most
of the host's pages have, unless they are links or the same on every page.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.batches import annotate
from larkspur.llm.storage import stored

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>", re.S | re.I)
_NAMED = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_VOID = {"br", "img", "hr", "input", "meta", "link", "wbr", "source", "area", "base", "col", "embed", "track"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd",
           "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
           "u", "var", "wbr", "img", "br"}
_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "tr", "pre", "blockquote",
           "figcaption", "caption", "option"}
#: Elements that a new one of the given kind ends.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
         "tr": {"tr", "td", "th"}, "option": {"option"}}
#: Tags, and words of class names, ids and roles, of what isn't the article.
_ASIDE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head", "object"}
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo|nav|navigation|navbar|menu|breadcrumbs?"
    r"|sidebar|footer|masthead|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|related"
    r"|recommended|comments?|replies|respond|disqus|pagination|pager|toolbar|search|login|complementary"
    r"|contentinfo|alert)(?:$|[\s_-])", re.I)
#: Class words that tell how a page is laid out or what state it is in, such as has-sidebar or nav-open.
_STATES = re.compile(r"(?<!\S)(?:(?:has|no|with|without|is)-\S+|\S+-(?:open|opened|closed|active|enabled|disabled))(?!\S)", re.I)
#: Containers nested deeper than this count as part of the one around them.
DEEPEST = 100


class _Page:
    """The text blocks of a page, each with the containers around it.

    An element named like a sidebar or an advert is left out with all inside it,
    unless an article or main element shows that it is a frame around the text.
    """

    def __init__(self, html: str):
        self.blocks: list[tuple[str, int, int]] = []   # text, letters in links, innermost container
        self.containers: list[tuple[int, str]] = [(-1, "")]  # parent, path
        self._stack: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, container, left out
        self._depths = [0]
        self._named: set[int] = set()  # containers left out for their names
        self._text: list[str] = []
        self._linked, self._links = 0, 0
        at = 0
        for tag in _TAG.finditer(html):
            self._add(html[at:tag.start()])
            at = tag.end()
            if tag["name"]:
                self._tag(tag["name"].lower(), bool(tag["end"]), tag["attributes"])
            else:
                self._text.append("" if tag[0].startswith("<!--") else " ")
        self._add(html[at:])
        self._close_block()
        if self._named:
            gone = [False] * len(self.containers)
            for i, (parent, _) in enumerate(self.containers):
                gone[i] = i in self._named or parent >= 0 and gone[parent]
            self.blocks = [block for block in self.blocks if not gone[block[2]]]

    def _add(self, text: str) -> None:
        if text and not self._stack[-1][2]:
            self._text.append(text)
            if self._links:
                self._linked += len(text)

    def _close_block(self) -> None:
        text = " ".join(unescape("".join(self._text)).split())
        if text:
            self.blocks.append((text, self._linked, self._stack[-1][1]))
        self._text, self._linked = [], 0

    def _pop_to(self, names: set[str]) -> None:
        """End the innermost open element of one of these names, if any, with all inside it."""
        for i in range(len(self._stack) - 1, 0, -1):
            if self._stack[i][0] in names:
                del self._stack[i:]
                return
            if self._stack[i][0] not in _BLOCKS:
                return

    def _tag(self, name: str, end: bool, attributes: str) -> None:
        if name in _INLINE:
            if name == "a":
                self._links = 0 if end else 1
            elif name == "br":
                self._text.append(" ")
            return
        self._close_block()
        self._links = 0
        if end:
            for i in range(len(self._stack) - 1, 0, -1):
                if self._stack[i][0] == name:
                    del self._stack[i:]
                    break
            return
        if name in _VOID:
            return
        self._pop_to(_ENDS.get(name, {"p"}))
        _, container, out = self._stack[-1]
        named = {k.lower(): a or b or c for k, a, b, c in _NAMED.findall(attributes)} if attributes.strip() else {}
        label = _STATES.sub("", " ".join(v for k, v in named.items() if k in ("class", "id", "role")))
        path = self.containers[container][1]
        out = (out or name in _ASIDE_TAGS or name == "header" and not re.search(r"/(article|main)\b", path)
               or named.get("aria-hidden") == "true" or re.search(r"\shidden(\s|$)", attributes) is not None)
        aside = name not in ("body", "html", "main") and bool(_ASIDE_NAMES.search(label))
        if name in ("article", "main") and not out and not aside and self._named:
            around = container
            while around > 0:
                self._named.discard(around)
                around = self.containers[around][0]
        aside = aside and name != "article"
        if (name not in _BLOCKS and self._depths[container] < DEEPEST or aside) and not out:
            kind = ".".join([name, *sorted(re.sub(r"\d+", "#", named.get("class", "")).lower().split())])
            self.containers.append((container, f"{path}/{kind}"))
            self._depths.append(self._depths[container] + 1)
            container = len(self.containers) - 1
            if aside:
                self._named.add(container)
        self._stack.append((name, container, out))

    def scores(self) -> dict[str, float]:
        """Letters outside links by container path; those in inner containers count for less."""
        found: dict[str, float] = {}
        for text, linked, container in self.blocks:
            weight = float(max(len(text) - 2 * linked, 0))
            while container > 0 and weight >= 1:
                parent, path = self.containers[container]
                found[path] = found.get(path, 0.0) + weight
                container, weight = parent, weight / 2
        return found

    def direct(self) -> dict[str, tuple[int, int, int]]:
        """Letters, letters in links and a checksum of the blocks right inside the containers of each path."""
        found: dict[str, tuple[int, int, int]] = {}
        for text, linked, container in self.blocks:
            path = self.containers[container][1]
            letters, links, check = found.get(path, (0, 0, 0))
            found[path] = letters + len(text), links + linked, crc32(text.encode("utf-8", "replace"), check)
        return found

    def text(self, chosen: str | None, beside: Collection[str] = ()) -> str:
        """Blocks inside the containers of a path, or of the page's own best one if it has none.

        Blocks right inside the containers of the paths ``beside`` are added.
        """
        own = self.scores()
        if chosen not in {path for _, path in self.containers}:
            chosen = widened(max(own, key=own.get, default=""))
        inside = [False] * len(self.containers)
        for i, (parent, path) in enumerate(self.containers):
            inside[i] = path == chosen or parent >= 0 and inside[parent]
        return "\n".join(text for text, _, container in self.blocks
                         if inside[container] or self.containers[container][1] in beside)


def widened(path: str) -> str:
    """The path of the nearest article or main element around a container, or else its own."""
    around = re.match(r".*/(?:article|main)(?![^./])[^/]*", path)
    return around[0] if around else path


def host(url: str):
    """Host of an address in lower case without a leading www."""
    return F.regexp_replace(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)),
                            r"^www\.", "")


def vote(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(host, path, beside): where each host's pages have their main text.

    ``path`` is the container path that holds most of the text, widened to the
    article or main element around it.  If there is none, ``beside`` has the paths
    of other containers whose own blocks belong to the text.
    """
    def start():
        def best(value: str | None) -> list[tuple[str, dict]]:
            page = _Page(value or "")
            scores, direct = page.scores(), page.direct()
            total = sum(scores.values())
            found = []
            for path in {**scores, **direct}:
                letters, links, check = direct.get(path, (0, 0, None))
                found.append((path, {"share": scores.get(path, 0.0) / total if total else 0.0,
                                     "prose": int(letters > 2 * links), "check": check}))
            return found

        kind = pa.map_(pa.string(), pa.struct([("share", pa.float64()), ("prose", pa.int32()), ("check", pa.int64())]))
        return lambda texts: [pa.array([best(value) for value in texts.to_pylist()], kind)]

    votes = annotate(pages.select(F.coalesce(host(url), F.lit("")).alias("host"), html), html,
                     "votes map<string,struct<share:double,prose:int,check:bigint>>", start, keep_text=False)
    paths = stored(votes.select("host", F.explode("votes").alias("path", "vote"))
                   .groupBy("host", "path")
                   .agg(F.sum("vote.share").alias("votes"), F.sum("vote.prose").alias("prose"),
                        F.count("*").alias("n"), F.min("vote.check").alias("least"), F.max("vote.check").alias("most")),
                   "page-votes")
    best = (paths.where("votes > 0").groupBy("host")
            .agg(F.max_by(F.struct("path", "n"), F.struct("votes", "path")).alias("best"))
            .select("host", F.col("best.path").alias("path"), F.col("best.n").alias("pages")))
    own = F.regexp_extract("path", r"^.*/(?:article|main)(?![^./])[^/]*", 0)
    best = best.withColumn("article", own)
    # At most twice as many paths as a page has containers are on half of a host's pages.
    beside = (paths.select("host", F.col("path").alias("other"), "prose", "least", "most")
              .join(best.where("article = ''"), "host")
              .where((2 * F.col("prose") >= F.col("pages")) & ((F.col("least") != F.col("most")) | (F.col("pages") == 1)))
              .groupBy("host").agg(F.collect_list("other").alias("beside")))
    return (best.join(beside, "host", "left")
            .select("host", F.when(F.col("article") != "", F.col("article")).otherwise(F.col("path")).alias("path"),
                    F.coalesce("beside", F.array().cast("array<string>")).alias("beside")))


def extract(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Replace the html by ``text``: the main text, its blocks joined by line breaks.

    A null or empty page has an empty text.  Pages without a host are one more
    host.  All other columns and all rows are kept.
    """
    winners = stored(vote(pages, url, html), "page-paths")
    # No path has white space in it.
    chosen = (pages.withColumn("__host", F.coalesce(host(url), F.lit("")))
              .join(winners.select(F.col("host").alias("__host"), F.concat_ws(" ", "path", "beside").alias("__path")),
                    "__host", "left").drop("__host"))

    # The paths travel in front of the page, so that one column holds all that the extraction needs.
    chosen = chosen.withColumn(html, F.concat(F.coalesce("__path", F.lit("")), F.lit("\n"),
                                              F.coalesce(html, F.lit("")))).drop("__path")

    def start():
        def main_text(value: str) -> str:
            paths, _, page = value.partition("\n")
            path, *beside = paths.split(" ")
            return _Page(page).text(path, beside)

        return lambda texts: [pa.array([main_text(value) for value in texts.to_pylist()], pa.string())]

    return annotate(chosen, html, "text string", start, keep_text=False)
