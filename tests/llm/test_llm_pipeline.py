"""The stages of the corpus pipeline on small tables.  All documents, keys and benchmark items are made up."""

import os
import random

import pytest

import corpus_pipeline as pipeline


@pytest.fixture(scope="module")
def corpus(spark):
    """Clean texts of invented words, and odd rows with extra columns named like the operators' own."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(7)
    parts = [a + b for a in "bdfglmnprst" for b in ("a", "en", "ing", "or", "ul")]
    words = [rng.choice(parts) + rng.choice(parts) for _ in range(900)]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(30)]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(0, texts[0]), (50, texts[1] + " again"), (51, "too short"), (52, None), (53, ""),
             (54, texts[2].replace(" ", " Paris ", 1)[::1] + " " + " ".join(rng.choices(words, k=150))),
             (55, " ".join(rng.choices(words, k=200)) + " password: hunter2hunter2")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or ""), "b", i, "r") for i, t in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, "
                                 "base string, n_words bigint, secrets string")
    return docs, texts


@pytest.fixture()
def folder(spark, corpus, scratch):
    """A folder with the benchmark: a name, and a passage of one text."""
    items = [("name", "Paris"), ("passage", " ".join(corpus[1][3].split()[40:60])), ("none", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def _ids(docs):
    return sorted(r.doc_id for r in docs.select("doc_id").collect())


def test_quality_rules_keep_clean_texts_and_all_columns(spark, corpus, folder):
    kept = pipeline.quality_rules(spark, corpus[0], folder)
    assert _ids(kept) == sorted([*range(30), 0, 50, 54, 55]) and kept.columns == corpus[0].columns
    assert {(r.base, r.n_words == r.doc_id, r.secrets) for r in kept.collect()} == {("b", True, "r")}


def test_near_duplicates_and_repeated_rows_stay_once(spark, corpus, folder):
    kept = pipeline.near_duplicates(spark, corpus[0], folder)
    assert _ids(kept) == [*range(30), 51, 52, 53, 54, 55] and kept.columns == corpus[0].columns


def test_decontamination_leaves_texts_that_hold_a_name(spark, corpus, folder):
    kept = pipeline.decontamination(spark, corpus[0], folder)
    assert 3 not in _ids(kept) and kept.count() == corpus[0].count() - 1


def test_secrets_are_masked(spark, corpus, folder):
    masked = pipeline.secret_masking(spark, corpus[0], folder)
    row = masked.where("doc_id = 55").first()
    assert row.text.endswith(" <secret>") and row.n_chars == len(row.text) and row.secrets == "r"
    assert masked.columns == corpus[0].columns and masked.count() == corpus[0].count()


def test_all_stages(spark, corpus, folder):
    corpus[0].write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: r for r in pipeline.run(spark, folder).collect()}
    assert sorted(found) == [i for i in range(30) if i != 3] + [54, 55]
    assert all(r.n_tokens == len(r.ids) > 100 for r in found.values())
