from larkspur.functions.sanitize import clean_html, sanitize_html
from larkspur.functions.text import html_escape, words, year_month


def test_words_split_on_everything_but_ascii_letters(spark):
    df = spark.createDataFrame(
        [("Acme's co-op: café 42x!",), ("42!",), ("",), (None,), ("ABC def",)], "t string")
    got = [r[0] for r in df.select(words("t")).collect()]
    assert got == [["acme", "s", "co", "op", "caf", "x"], [], [], None, ["abc", "def"]]


def test_year_month_takes_seven_characters_as_text(spark):
    df = spark.createDataFrame([("2018-07-04T10:00",), ("2018",), ("23/07/2018",), (None,)], "d string")
    got = [r[0] for r in df.select(year_month("d")).collect()]
    assert got == ["2018-07", None, "23/07/2", None]


def test_html_escape_replaces_the_five_characters(spark):
    df = spark.createDataFrame([("<a href=\"x\">'&'</a>",)], "t string")
    assert df.select(html_escape("t")).first()[0] == \
        "&lt;a href=&quot;x&quot;&gt;&#39;&amp;&#39;&lt;/a&gt;"


# Made-up hostile markup for the sanitizer tests.
HOSTILE = [
    ('<script>alert(1)</script>hi', 'hi'),
    ('<style>p{color:red}</style>text', 'text'),
    ('<p onclick="steal()">call me</p>', '<p>call me</p>'),
    ('<a href="javascript:void(0)">x</a>', '<a rel="nofollow">x</a>'),
    ('<a href="https://example.invalid/x">link</a>',
     '<a href="https://example.invalid/x" rel="nofollow">link</a>'),
    ('<b>bold <i>both</b> tail', '<b>bold <i>both</i></b> tail'),
    ('<img src=x onerror=alert(1)>', ''),
    ('plain > text', 'plain &gt; text'),
    ('a &amp; b', 'a &amp; b'),
    ('<ul><li>one</li></ul>', '<ul><li>one</li></ul>'),
    ('<div>kept text</div>', 'kept text'),
]


def test_clean_html_removes_scripts_and_unsafe_attributes():
    for raw, want in HOSTILE:
        assert clean_html(raw) == want, raw
    assert clean_html(None) is None


def test_clean_output_never_contains_a_live_script(spark):
    df = spark.createDataFrame([(raw,) for raw, _ in HOSTILE] + [(None,)], "t string")
    out = [r[0] for r in df.select(sanitize_html("t")).collect()]
    assert out[-1] is None
    for text in out[:-1]:
        assert "<script" not in text and "onclick" not in text and "javascript:" not in text
    assert out == [want for _, want in HOSTILE] + [None]


def test_sanitize_is_idempotent():
    for raw, _ in HOSTILE:
        once = clean_html(raw)
        assert clean_html(once) == once
