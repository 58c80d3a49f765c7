import datetime as dt
import json
from decimal import Decimal

from larkspur.sources.render import rows_to_html, rows_to_json


def test_json_rows_keep_nulls_and_render_decimals_and_times(spark):
    df = spark.createDataFrame(
        [(1, Decimal("45167.05"), dt.datetime(2025, 1, 1, 0, 12, 11), 'say "hi"\n\tü', None),
         (2, Decimal("100.00"), dt.datetime(2025, 1, 1, 0, 0, 0, 500000), None, True)],
        "id long, salary decimal(8,2), ts timestamp, text string, flag boolean")
    rows = [json.loads(r.json) for r in rows_to_json(df).collect()]
    assert rows[0] == {"id": 1, "salary": "45167.05", "ts": "2025-01-01 00:12:11",
                       "text": 'say "hi"\n\tü', "flag": None}
    assert rows[1] == {"id": 2, "salary": "100.00", "ts": "2025-01-01 00:00:00.5",
                       "text": None, "flag": True}


def test_html_rows_escape_cells_and_keep_a_header(spark):
    # Made-up post text with markup that must not stay live.
    df = spark.createDataFrame([(1, "<b>x</b> & 'y'", None)], "post_id long, text string, uid string")
    rows = rows_to_html(df).collect()
    assert rows[0].is_header and rows[0].html == "<tr><th>post_id</th><th>text</th><th>uid</th></tr>"
    assert rows[1].html == ("<tr><td>1</td><td>&lt;b&gt;x&lt;/b&gt; &amp; &#39;y&#39;</td>"
                            "<td>null</td></tr>")


def test_times_render_in_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 0, 12, 11),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = spark.createDataFrame([(1,)], "x int").selectExpr(
            "timestamp'2025-01-01 00:12:11 UTC' AS ts")
        assert json.loads(rows_to_json(shifted).first().json) == {"ts": "2025-01-01 00:12:11"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert json.loads(rows_to_json(df).first().json) == {"ts": "2025-01-01 00:12:11"}
