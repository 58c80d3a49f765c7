"""Near-duplicates, components and benchmark passages against brute force."""

import random
import re

import pytest

from larkspur.llm import neardup, postings
from larkspur.llm.groups import components


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (5, 6)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


def test_components_without_links(spark):
    assert components(spark.createDataFrame([], "a bigint, b bigint")).collect() == []


def _edited(words, n, rng):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def _expected(texts, size):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\t-\r]+", (text or "").lower())
        runs = [tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
        sets.append(set(runs))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), group[i], group[i] == i) for i, s in enumerate(sets)]


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_equal_all_pairs(frame, size):
    """One large group of copies with few and with many edits, copies, short and odd texts."""
    rng = random.Random(3)
    base = [f"w{rng.randrange(400)}" for _ in range(150)]
    texts = [_edited(base, rng.choice([1, 2, 4, 6, 8]), rng) for _ in range(120)]
    texts += ["one two", "One  two", "two one", "", None, " \n", " ".join(base), " ".join(base).upper(), "x" * 9000]
    found = sorted(tuple(r) for r in neardup.near_duplicates(frame(texts), shingle=size).collect())
    assert found == _expected(texts, size)


def test_scattered_edits_count_by_runs_of_five_words(frame):
    """With 23 of 900 words changed, 81% of the runs of four words are the same, but 77% of those of five."""
    words = [f"w{i}" for i in range(900)]
    edited = [f"edit{i}" if i % 39 == 20 else w for i, w in enumerate(words)]
    texts = [" ".join(words), " ".join(edited)]
    assert [r.kept for r in neardup.near_duplicates(frame(texts)).collect()] == [True, True]
    assert sorted(r.kept for r in neardup.near_duplicates(frame(texts), shingle=4).collect()) == [False, True]


def test_near_duplicates_of_an_empty_table_and_null_keys(frame, spark):
    assert neardup.near_duplicates(frame(["x"]).where("false")).collect() == []
    rows = spark.createDataFrame([(None, "a b c d e"), (2, "a b c d e"), (2, "a b c d e")], "doc_id bigint, text string")
    found = sorted(map(tuple, neardup.near_duplicates(rows, shingle=4).collect()), key=str)
    assert found == [(2, 2, 2, True), (2, 2, 2, True), (None, 2, None, True)]


def test_phrases_and_proximity(frame, spark):
    documents = frame(["xx the quick Brown fox jumps over it the quick brown fox", "fox brown a quick thing", None, "",
                       "the quick", "brown fox"])
    items = spark.createDataFrame([("a", "The quick brown fox"), ("b", ""), ("c", None), (None, "quick"), ("d", "it")],
                                  "item_id string, text string")
    index = postings.build_index(documents)
    found = postings.search(index, items, window=3)
    assert sorted((r.number & 0xFFFFFFFF, r.item, r.start, r.length) for r in found.collect())[-1][1:] in [
        ("d", 7, 1), ("a", 1, 4), ("a", 8, 4)]
    result = {r.key: (r.n_words, r.n_hit, r["items"]) for r in postings.contamination(index, found).collect()}
    assert result == {0: (12, 9, ["a", "d"]), 1: (5, 0, []), 2: (0, 0, []), 3: (0, 0, []), 4: (2, 0, []), 5: (2, 0, [])}
    near = postings.search(index, items.where("item_id = 'a'").selectExpr("item_id", "'quick fox' AS text"), reach=3)
    keys = postings.contamination(index, near).where("n_hit > 0").select("key").collect()
    assert sorted(r.key for r in keys) == [0, 1]


def test_search_in_an_empty_index_and_for_no_items(frame, spark):
    items = spark.createDataFrame([], "item_id bigint, text string")
    index = postings.build_index(frame(["a b"]))
    assert postings.search(index, items).collect() == []
    assert postings.build_index(frame(["a b"]).where("false")).collect() == []
