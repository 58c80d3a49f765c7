"""Periodic runs against a search for every period."""

import random

import pytest

from larkspur.llm import periods


def _expected(words, least=6, repeats=4):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, repeats * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    runs = sorted((a, b - a, p) for (a, b), p in found.items())
    kept = [w for i, w in enumerate(words) if not any(a + p <= i < a + n for a, n, p in runs)]
    return runs, " ".join(kept)


def test_runs_equal_a_search_for_every_period(frame):
    rng = random.Random(2)
    texts = ["", None, " \n", "a", "a a a a a", "a a a a a a", "é é é é é é b", "a\tb\n" * 50, "x" * 9000]
    for _ in range(400):
        size = rng.randrange(rng.choice([12, 40, 150]))
        words = [rng.choice(["a", "b", "cc", "d", "éé"][:rng.choice([1, 2, 3, 5])]) for _ in range(size)]
        if size:  # a stretch that repeats itself
            period, start = rng.randint(1, max(1, size // 4)), rng.randrange(size)
            for i in range(start + period, rng.randint(start, size)):
                words[i] = words[i - period]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    for row in periods.collapse(frame(texts)).collect():
        runs, collapsed = _expected((texts[row.doc_id] or "").split())
        assert [tuple(r) for r in row.runs] == runs and row.collapsed == collapsed, texts[row.doc_id]


def test_empty_table_and_too_few_repeats(frame):
    assert periods.collapse(frame(["x"]).where("false")).collect() == []
    with pytest.raises(ValueError):
        periods.find_runs(None, 10, repeats=3)
