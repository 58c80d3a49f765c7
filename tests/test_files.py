import json
import os

import pytest

from larkspur.plans import news
from larkspur.sources.files import read_articles


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _write_articles(folder):
    os.makedirs(folder)
    docs = {
        "1.json": {"source_name": "S", "date_published": "2018-01-02", "article_body": "Dog cat\n dog",
                   "extra": 1},
        "2.json": {"source_name": None, "article_body": "  héllo  "},
    }
    for name, doc in docs.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            json.dump(doc, f, indent=2, ensure_ascii=False)
    # Made-up broken files: a cut-off object and an array.
    with open(os.path.join(folder, "3.json"), "w") as f:
        f.write('{"source_name": "cut", "article_bo')
    with open(os.path.join(folder, "4.json"), "w") as f:
        json.dump([{"source_name": "x"}], f)


def test_article_folder_with_quarantine(spark, scratch):
    folder = _local(scratch) + "/articles"
    _write_articles(folder)
    quarantine = _local(scratch) + "/quarantine"
    rows = {r.article_id: r for r in read_articles(spark, folder, quarantine).collect()}
    assert set(rows) == {1, 2}
    assert rows[1].article_body == "Dog cat\n dog" and rows[1].date_published == "2018-01-02"
    assert rows[2].source_name is None and rows[2].date_published is None
    assert rows[2].article_body == "  héllo  "
    bad = {os.path.basename(r.path): r.reason for r in spark.read.parquet(quarantine).collect()}
    assert bad == {"3.json": "malformed_json", "4.json": "not_an_object"}


def test_word_count_job_writes_lines_and_refuses_existing_output(spark, scratch):
    folder = _local(scratch) + "/articles"
    _write_articles(folder)
    out = _local(scratch) + "/counts"
    news.run_word_count_by_source(spark, folder, out)
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == ["S\tcat\t1", "S\tdog\t2", "\\N\th\t1", "\\N\tllo\t1"]
    with pytest.raises(FileExistsError):
        news.run_word_count_by_source(spark, folder, out)
