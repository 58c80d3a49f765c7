"""The trie of conversations against dictionaries of all beginnings.  All turns are made up for the tests."""

import random
from hashlib import sha256

import numpy as np
import pytest

from larkspur.llm import prefixtrie


def _expected(conversations):
    """Figures of every beginning, by definition."""
    nodes = {}
    for key, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(key)
    below = {p: [q for q in nodes if q[:len(p)] == p] for p in nodes}
    out = []
    for path, members in nodes.items():
        children = {q for q in below[path] if len(q) == len(path) + 1}
        leaves = sum(all(len(r) == len(q) for r in below[q]) for q in below[path])
        saved = sum((len(nodes[q]) - 1) * len(q[-1][1].split()) for q in below[path] if q)
        ends = ",".join(str(k) for k in sorted(members) if len(conversations[k]) == len(path))
        out.append((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), len(children),
                    leaves, saved, sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("rows_a_batch", [1, 3, 10000])
def test_trie_equals_all_beginnings(spark, rows_a_batch):
    """Many conversations begin alike, many are the same, and shards cut through both."""
    rng = random.Random(rows_a_batch)
    said = [("user", "a b"), ("user", ""), ("assistant", "one two three"), ("", "x")]
    conversations = {k: [said[rng.randrange(3) if rng.random() < .3 else 0] for _ in range(rng.randrange(5))]
                     for k in range(90)}
    conversations |= {k: said * 2 for k in range(200, 260)} | {999: said[:1] * 40}
    rows = [(k, None if i == 0 else i, r or None, t or None, "x") for k, c in conversations.items() for i, (r, t) in enumerate(c)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")],
                                  "conv_id bigint, turn int, role string, text string, node string")
    keys = spark.createDataFrame([(k,) for k in conversations], "conv_id bigint")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows_a_batch)
    try:
        found = prefixtrie.prefix_trie(turns, conversations=keys).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(map(tuple, found), key=str) == _expected(conversations)


def test_turns_of_equal_number_have_one_order(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (2, 0, "user", "a"), (2, 0, "user", "b")]
    found = prefixtrie.prefix_trie(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    assert sorted((r.depth, r.n_convs) for r in found.collect()) == [(0, 2), (1, 2), (2, 2)]


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert prefixtrie.prefix_trie(turns).collect() == []


def test_closing_parentheses():
    rng = random.Random(1)
    for size in [1, 2, 40, 3000]:
        signs, depth = [], 0
        while len(signs) + depth < 2 * size:
            up = depth == 0 or rng.random() < rng.choice([.5, .9])
            signs.append(1 if up else -1)
            depth += signs[-1]
        signs = [1, *signs, *[-1] * depth, -1]
        stack, close = [], {}
        for i, s in enumerate(signs):
            if s > 0:
                stack.append(i)
            else:
                close[stack.pop()] = i
        opens = np.array(sorted(close))
        assert prefixtrie.find_close(np.cumsum(signs), opens).tolist() == [close[i] for i in opens.tolist()]
