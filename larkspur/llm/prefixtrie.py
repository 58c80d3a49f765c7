"""Find the beginnings that conversations share, as a trie of their turns.

Conversations are sorted by the checksums of their turns, so those that begin
alike lie together, and cut into shards.  Each shard's trie is written as
balanced parentheses: a node's subtree is what stands between its parentheses,
leaves are pairs without anything inside, and savings are differences of sums
over the nodes in order.  Only the first and the last conversation of a shard
can share nodes with other shards.  The figures of these spines are added up
over all shards, less what neighbours have both counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.llm.batches import text_bytes
from larkspur.llm.storage import stored

#: Parentheses whose lowest depth is kept as one number.
BLOCK = 64
_SIZE = 16  # bytes of a turn's checksum

_FIGURES = "conv_id bigint, depth bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
_PART = (f"node binary, above binary, parent_conv_id bigint, {_FIGURES}, ends string, first_end bigint, "
         "border struct<first:binary,last:binary,words:array<int>>")


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """The closing parenthesis of each opening one; ``excess`` is the depth after every parenthesis.

    It is the next place of lower depth.  Blocks that don't go down so far are
    skipped by their minima, and ever larger groups of blocks by theirs.
    """
    padded = np.zeros(-(-len(excess) // BLOCK) * BLOCK, np.int64)
    padded[:len(excess)] = excess
    minima = [padded.reshape(-1, BLOCK).min(axis=1)]
    while len(minima[-1]) > 1:
        level = np.append(minima[-1], minima[-1][-1:])[:len(minima[-1]) // 2 * 2 + len(minima[-1]) % 2 * 2]
        minima.append(level.reshape(-1, 2).min(axis=1))

    goal, at = excess[opens] - 1, opens + 1

    def scan(open_: np.ndarray) -> np.ndarray:
        """Go on to the goal or the end of the block; returns those that reached the end."""
        past = []
        while len(open_):
            open_ = open_[padded[at[open_]] > goal[open_]]
            at[open_] += 1
            edge = at[open_] % BLOCK == 0
            past.append(open_[edge])
            open_ = open_[~edge]
        return np.concatenate(past) if past else open_

    edge = at % BLOCK == 0
    going = np.concatenate([np.flatnonzero(edge), scan(np.flatnonzero(~edge))])
    group, height = at // BLOCK, np.zeros(len(at), np.int64)
    for level, least in enumerate(minima):  # up, until a group goes down far enough
        for _ in range(2):
            going = going[least[np.minimum(group[going], len(least) - 1)] > goal[going]]
            stay = group[going] % 2 == 0
            up, going = going[~stay], going[stay]
            group[going] += 1
            if _ == 0:
                risen = up
        going = np.concatenate([risen, up])
        group[going] = (group[going] + 1) // 2
        height[going] = level + 1
    for level in range(len(minima) - 2, -1, -1):  # and down again to its first such block
        down = np.flatnonzero(height > level)
        group[down] *= 2
        group[down] += minima[level][group[down]] > goal[down]
    skipped = np.flatnonzero(group != at // BLOCK)
    at[skipped] = group[skipped] * BLOCK
    scan(np.arange(len(at)))
    return at


def _spine(path: bytes, depth: int) -> list[bytes]:
    """Checksums of a path's first 0, 1, ..., ``depth`` turns."""
    whole = blake2b(digest_size=_SIZE)
    found = [whole.digest()]
    for at in range(0, depth * _SIZE, _SIZE):
        whole.update(path[at:at + _SIZE])
        found.append(whole.digest())
    return found


def _shard(keys: np.ndarray, paths: pa.Array, words: pa.Array) -> pa.RecordBatch:
    """Nodes of the trie of sorted conversations, and the shard's first and last one."""
    data, offsets = text_bytes(paths)
    turns = np.ascontiguousarray(data).view(np.uint64).reshape(-1, 2)
    first, length = offsets[:-1] // _SIZE, np.diff(offsets) // _SIZE
    owner = np.repeat(np.arange(len(keys)), length)
    place = np.arange(len(turns)) - first[owner]

    # Turns shared with the conversation before.
    before = np.maximum(owner - 1, 0)
    partner = np.minimum(first[before] + place, max(len(turns) - 1, 0))
    equal = (owner > 0) & (place < length[before]) & (turns == turns[partner]).all(axis=1)
    shared = length.copy()
    fresh = np.flatnonzero(~equal)
    changed, at = np.unique(owner[fresh], return_index=True)
    shared[changed] = place[fresh[at]]

    # Parentheses: before each conversation the nodes that it leaves are closed, then its own opened.
    opened, closed = length - shared, np.append(0, length[:-1] - shared[1:])
    counts = np.concatenate([[0, 1], np.stack([closed, opened], axis=1).ravel(), [length[-1] + 1, 0]])
    signs = np.repeat(np.tile([-1, 1], len(counts) // 2), counts)
    which = np.repeat(np.arange(len(counts)) // 2 - 1, counts)  # conversation at each parenthesis
    excess = np.cumsum(signs)
    opens = np.flatnonzero(signs > 0)
    closes = find_close(excess, opens)
    begin, end, depth = np.maximum(which[opens], 0), which[closes], excess[opens] - 1

    leaf = np.concatenate([[0], np.cumsum((signs[:-1] > 0) & (signs[1:] < 0))])
    leaves = leaf[closes] - leaf[opens]
    bounds = np.stack([begin, end], axis=1).ravel()
    least = np.minimum.reduceat(np.append(keys, np.iinfo(np.int64).max), bounds)[::2]
    members = end - begin
    tokens = np.zeros(len(opens), np.int64)
    tokens[1:] = words.flatten().to_numpy()[first[begin[1:]] + depth[1:] - 1]
    saved = np.concatenate([[0], np.cumsum((members - 1) * tokens)])
    saved = saved[np.arange(len(opens)) + (closes - opens + 1) // 2] - saved[:-1]

    by_depth = np.sort(depth * (len(opens) + 1) + np.arange(len(opens)))
    parent = by_depth[np.searchsorted(by_depth, (depth - 1) * (len(opens) + 1) + np.arange(len(opens))) - 1]
    parent = parent % (len(opens) + 1)
    parent[0] = 0
    children = np.bincount(parent[1:], minlength=len(opens))

    # Nodes on the first and last path may go on in other shards.
    known: list[bytes | None] = [None] * len(opens)
    node = int(np.cumsum(opened)[-1])
    last = paths[-1].as_py()
    for name in reversed(_spine(last, len(last) // _SIZE)):
        known[node], node = name, int(parent[node])
    for node, name in enumerate(_spine(paths[0].as_py(), int(length[0]))):
        known[node] = name

    ends, first_end = [None] * len(opens), [None] * len(opens)
    final, at = np.unique(np.cumsum(opened), return_index=True)
    names = list(map(str, keys.tolist()))
    for node, a, b in zip(final.tolist(), at.tolist(), [*at[1:].tolist(), len(keys)]):
        text = ",".join(names[a:b])
        ends[node], first_end[node] = text if known[node] else sha256(text.encode()).hexdigest(), int(keys[a])
    above = [known[p] for p in parent.tolist()]
    above[0] = None
    parent_key = [int(key) if name is None else None for key, name in zip(least[parent].tolist(), above)]
    parent_key[0] = None

    rows = [pa.array(known, pa.binary()), pa.array(above, pa.binary()), pa.array(parent_key, pa.int64()),
            *(pa.array(x.astype(np.int64)) for x in (least, depth, members, children, leaves, saved)),
            pa.array(ends, pa.string()), pa.array(first_end, pa.int64())]
    kind = pa.struct([("first", pa.binary()), ("last", pa.binary()), ("words", pa.list_(pa.int32()))])
    border = {"first": paths[0].as_py(), "last": last, "words": words[-1].as_py()}
    columns = [pa.concat_arrays([x, pa.nulls(1, x.type)]) for x in rows]
    return pa.RecordBatch.from_arrays([*columns, pa.array([None] * len(opens) + [border], kind)],
                                      [f.split()[0] for f in _PART.split(", ")[:11]] + ["border"])


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield _shard(batch.column(0).to_numpy(), batch.column(1), batch.column(2))


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What two neighbouring shards have both counted on the path that they share."""
    for batch in batches:
        for last, words, following in zip(*(c.to_pylist() for c in batch.columns)):
            size = min(len(last), len(following)) // _SIZE
            common = next((i for i in range(size) if last[i * _SIZE:(i + 1) * _SIZE]
                           != following[i * _SIZE:(i + 1) * _SIZE]), size)
            tokens = np.append(0, np.array(words[:common], np.int64))
            saved = np.cumsum(tokens[::-1])[::-1]
            leaf = int(common * _SIZE == len(last))  # it has children, or is a leaf again, in the next shard
            yield pa.RecordBatch.from_arrays(
                [pa.array(_spine(last, common), pa.binary()), pa.array([-1] * common + [0], pa.int64()),
                 pa.array([-leaf] * (common + 1), pa.int64()), pa.array(saved)],
                ["node", "n_children", "n_leaves", "saved_tokens"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts, which follow each other, joined by commas."""
    node, whole, done = None, sha256(), []
    for batch in batches:
        for name, text in zip(*(c.to_pylist() for c in batch.columns)):
            if name != node:
                if node is not None:
                    done.append((node, whole.hexdigest()))
                node, whole = name, sha256(text.encode())
            else:
                whole.update(b"," + text.encode())
    if node is not None:
        done.append((node, whole.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], kind) for i, kind in (
            (0, pa.binary()), (1, pa.string()))], ["node", "ends_sha256"])


def paths(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
          conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, words): each conversation's turn checksums in a row, and the words of its turns."""
    said = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    rows = turns.select(F.col(key).cast("bigint").alias("conv_id"), F.struct(
        F.col(turn).alias("turn"), F.md5(F.concat(F.length(said[0]).cast("string"), F.lit(":"), *said)).alias("name"),
        F.regexp_count(said[1], F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(key).cast("bigint").alias("conv_id")), True)
    grouped = (rows.where("conv_id IS NOT NULL").groupBy("conv_id")
               .agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    return grouped.select("conv_id", F.unhex(F.array_join("turns.name", "")).alias("path"),
                          F.col("turns.words").alias("words"))


def prefix_trie(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                conversations: DataFrame | None = None) -> DataFrame:
    """A row for every different beginning of conversations, from the empty one on.

    ``conv_id`` is the smallest conversation that begins like this, ``depth`` the
    number of turns, ``parent_conv_id`` the smallest one of the beginning without
    the last turn, ``n_convs`` how many begin like this, ``n_children`` how many
    ways they go on, ``n_leaves`` the different ends below, ``saved_tokens`` the
    words that needn't be read again below if every beginning is read once, and
    ``ends_sha256`` a checksum of the conversations that end here, comma-joined in ascending order.

    Turns are equal if role and text are; null is as good as empty.  They are
    ordered by ``turn``, null first, and those of equal number by checksum.  Rows
    without an integer key are left out.  ``conversations`` may name
    conversations that have no turns.  Without any conversation there is no row.
    """
    order = ["path", "conv_id"]
    sorted_ = (stored(paths(turns, key, turn, role, text, conversations), "conversations")
               .repartitionByRange(*order).sortWithinPartitions(*order))
    parts = stored(sorted_.mapInArrow(_nodes, _PART), "trie-parts")

    spines = parts.where("node IS NOT NULL")
    borders = (parts.where("border IS NOT NULL").select("border.*")  # one row for thousands of conversations
               .withColumn("following", F.lead("first").over(Window.orderBy("first", "last")))
               .where("following IS NOT NULL").select("last", "words", "following"))
    twice = borders.mapInArrow(_counted_twice, "node binary, n_children bigint, n_leaves bigint, saved_tokens bigint")
    digests = (spines.where("ends IS NOT NULL").select("node", "ends", "first_end")
               .repartition("node").sortWithinPartitions("node", "first_end").select("node", "ends")
               .mapInArrow(_digests, "node binary, ends_sha256 string"))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = stored(spines.unionByName(twice, True).groupBy("node")
                    .agg(F.max("above").alias("above"), F.min("conv_id").alias("conv_id"),
                         F.max("depth").alias("depth"), *sums)
                    .join(digests, "node", "left"), "trie-spines")

    own = parts.where("node IS NULL AND border IS NULL").withColumnRenamed("ends", "ends_sha256")
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    beside = (own.where("above IS NOT NULL").drop("parent_conv_id", "node", "first_end", "border")
              .unionByName(merged.drop("node"))
              .join(merged.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id")), "above", "left"))
    return (own.where("above IS NULL").select(names).unionByName(beside.select(names))
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))))
