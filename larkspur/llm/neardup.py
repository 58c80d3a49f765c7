"""Group near-duplicate documents with SuperMinHash signatures.

Every document is the set of its distinct shingles, runs of five words unless
another size is asked for.  Each shingle visits the places of the signature in
a random order of its own, and its n-th visit bears a value between n and
n + 1; a place keeps the smallest value it is given.  Once all places hold
values below n, later visits can't change anything, so long texts stop after
one or two visits per shingle.

Documents that agree on a whole band of the signature are candidates, and
links are confirmed on the full shingle sets.  To avoid comparing all pairs of
a large group, exact copies are taken as one document, each document is first
compared with the smallest one that it shares most bands with, and only
documents that this leaves in different groups are compared further: pair by
pair where few share a band, and block by block, with one matrix product of
shingle sets for each two blocks, where many do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.batches import annotate, pieces, text_bytes
from larkspur.llm.groups import components, follow
from larkspur.llm.storage import stored
from larkspur.llm.words import SPACED_FOLDED, find_words, mix, run_hash, shingles

#: Words in a shingle.  Sets of shorter ones are more alike, so more documents count as duplicates.
SHINGLE = 5
#: A signature has this many places, compared in bands of four: documents with a similarity of
#: 0.8 share 13 of the 32 bands on average, and fewer than three once in 80,000 times.
PLACES, BANDS, LEAST_BANDS = 128, 32, 3
#: Documents that share a band are paired up to this number and compared in blocks beyond it.
LARGE, BLOCK = 12, 512

_HIGH = np.uint64(32)
#: A random number for each visit.
_SALTS = mix(np.arange(1, PLACES + 2, dtype=np.uint64) << _HIGH)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of each text's distinct shingles in a row, and where each text's begin.

    A text of fewer than ``size`` words has its whole sequence of words as one shingle.
    """
    words = find_words(*text_bytes(texts), SPACED_FOLDED)
    hashes, at = shingles(words, size)
    owner = words.owner[at]
    for n in range(1, size):
        short = np.flatnonzero(words.counts == n)
        hashes = np.concatenate([hashes, run_hash(words.hashes, words.first[short], n) + np.uint64(n)])
        owner = np.concatenate([owner, short])
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order].astype(np.uint16 if len(texts) < 1 << 16 else np.int64), kind="stable")]
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(hashes) != 0) | (np.diff(owner) != 0)
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SuperMinHash signature of each set, 16 bits a place; an empty set's places are all equal."""
    sets = len(first) - 1
    least = np.full((sets, PLACES), np.iinfo(np.uint64).max)
    flat, owner = least.reshape(-1), np.repeat(np.arange(sets), np.diff(first))
    begin = mix(hashes + _SALTS[PLACES])
    stride = (begin >> np.uint64(20)) | np.uint64(1)  # odd, so the visits reach every place once
    for visit in range(PLACES):
        step = np.uint64(visit)
        place = ((begin + step * stride) & np.uint64(PLACES - 1)).astype(np.int64)
        value = (step << _HIGH) | (mix(hashes + _SALTS[visit]) >> _HIGH)
        np.minimum.at(flat, owner * PLACES + place, value)
        open_sets = least.max(axis=1) >> _HIGH > step
        if not open_sets.any():
            break
        going = open_sets[owner]
        if not going.all():
            hashes, owner, begin, stride = hashes[going], owner[going], begin[going], stride[going]
        if not len(hashes):
            break
    return (mix(least) >> np.uint64(48)).astype(np.uint16)


def sketch(documents: DataFrame, text: str = "text", size: int = SHINGLE) -> DataFrame:
    """Replace the text by n_shingles, a 128-bit digest of the shingle set, and its bands."""
    def start():
        def work(texts: pa.Array) -> list[pa.Array]:
            hashes, first = shingle_sets(texts, size)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(salt)))])[first]
                    for salt in (1, 2)]
            bands = signatures(hashes, first).view(np.int64).reshape(-1)
            ends = np.arange(len(texts) + 1, dtype=np.int32) * BANDS
            return [pa.array(np.diff(first), pa.int64()),
                    *(pa.array(np.diff(s).view(np.int64)) for s in sums),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(bands))]

        return work

    return annotate(documents, text, "n_shingles bigint, digest1 bigint, digest2 bigint, bands array<bigint>",
                    start, keep_text=False)


def confirm(pairs: DataFrame, texts: DataFrame, size: int = SHINGLE) -> DataFrame:
    """Those pairs (a, b) whose shingle sets have an intersection of 80% or more of their union."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, 2):
                (left, i), (right, j) = (shingle_sets(part.column(c), size) for c in (2, 3))
                linked = []
                for k in range(part.num_rows):
                    a, b = left[i[k]:i[k + 1]], right[j[k]:j[k + 1]]
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    linked.append(both > 0 and 100 * both >= 80 * (len(a) + len(b) - both))
                yield part.select([0, 1]).filter(pa.array(linked))

    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("id").alias(end), F.col("text").alias(f"text_{end}")), end)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(run, pairs.select("a", "b").schema)


def _nearest(bands: DataFrame) -> DataFrame:
    """Each document with the smallest member of its bands that it shares most of them with."""
    smallest = (bands.groupBy("band", "value").agg(F.min("id").alias("b"), F.max("id").alias("most"))
                .where("b != most").drop("most"))
    shared = (bands.join(smallest, ["band", "value"]).where("id != b")
              .groupBy(F.col("id").alias("a"), "b").count().where(F.col("count") > LEAST_BANDS))
    return shared.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))


def _mixed(bands: DataFrame) -> DataFrame:
    """Bands (id, component, band, value) that hold several groups, with the largest, the size and smallest id."""
    mixed = (bands.groupBy("band", "value", "component").agg(F.count("*").alias("n"), F.min("id").alias("least"))
             .groupBy("band", "value")
             .agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("size"),
                  F.min("least").alias("family"), F.count("*").alias("groups")).where("groups > 1"))
    return bands.join(mixed.drop("groups"), ["band", "value"])


def _pairs(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs from different groups in small bands that share three bands or more."""
    others = members.where("component != largest").select(
        "band", "value", F.col("id").alias("other"), F.col("component").alias("other_component"))
    pairs = (members.join(others, ["band", "value"])
             .where((F.col("component") != F.col("other_component"))
                    & ((F.col("component") == F.col("largest")) | (F.col("id") < F.col("other"))))
             .select(F.least("id", "other").alias("b"), F.greatest("id", "other").alias("a")).distinct())
    for end in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("id").alias(end), F.col("bands").alias(f"bands_{end}")), end)
    equal = F.size(F.filter(F.zip_with("bands_a", "bands_b", lambda x, y: x == y), lambda same: same))
    return pairs.where(equal >= LEAST_BANDS).select("a", "b")


def _block_links(table: pa.Table, size: int) -> pa.Table:
    """Links between two blocks of documents that join groups not yet joined in these blocks."""
    asking = table.column("asking").combine_chunks()
    sides = [table.filter(asking), table.filter(pa.compute.invert(asking))]
    (left, i), (right, j) = (shingle_sets(side.column("text").combine_chunks(), size) for side in sides)
    common, both = np.intersect1d(left, right), np.zeros((len(i) - 1, len(j) - 1), np.float32)
    for at in range(0, len(common), 4096):
        part = common[at:at + 4096]
        matrices = []
        for hashes, first in ((left, i), (right, j)):
            column = np.minimum(np.searchsorted(part, hashes), len(part) - 1)
            known = part[column] == hashes
            matrix = np.zeros((len(first) - 1, len(part)), np.float32)
            matrix[np.repeat(np.arange(len(first) - 1), np.diff(first))[known], column[known]] = 1
            matrices.append(matrix)
        both += matrices[0] @ matrices[1].T
    union = np.diff(i)[:, None] + np.diff(j) - both
    ids, groups = ([side.column(c).to_pylist() for side in sides] for c in ("id", "component"))
    root, links = {}, []

    def find(group):
        while group in root:
            group = root[group]
        return group

    for x, y in np.argwhere((both > 0) & (100 * both >= 80 * union)).tolist():
        a, b = find(groups[0][x]), find(groups[1][y])
        if a != b:
            root[max(a, b)] = min(a, b)
            links.append((ids[0][x], ids[1][y]))
    kind = table.schema.field("id").type
    return pa.table({"a": pa.array([a for a, _ in links], kind), "b": pa.array([b for _, b in links], kind)})


def _blocks(members: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """Confirmed links between the groups of large bands, enough to join all that are linked.

    Documents that share a band also share its smallest member, so they are
    gathered by that one, whatever number of bands they share.  The documents
    outside the largest group ask, and all of them answer; both are cut into
    blocks by their own numbers, so few that ask make few copies of the others.
    """
    family = members.groupBy("family", "id", "component").agg(F.max("size").alias("size"))
    most = (family.groupBy("family", "component").count().groupBy("family")
            .agg(F.max_by("component", F.struct("count", "component")).alias("largest"),
                 F.ceil((F.sum("count") - F.max("count")) / BLOCK).cast("int").alias("asking_blocks"),
                 F.ceil(F.sum("count") / BLOCK).cast("int").alias("blocks")).where("asking_blocks > 0"))
    family = family.join(most, "family")

    def dealt(side: DataFrame, asks: bool, own: str, other: str) -> DataFrame:
        """Each document in its own block, once for every block of the other side."""
        names = ("i", "j") if asks else ("j", "i")
        return side.select("family", F.lit(asks).alias("asking"), "id", "component",
                           F.pmod(F.xxhash64("id"), own).alias(names[0]),
                           F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(names[1]))

    rows = (dealt(family.where("component != largest"), True, "asking_blocks", "blocks")
            .unionByName(dealt(family, False, "blocks", "asking_blocks")))
    kind = members.schema["id"].dataType.simpleString()
    return rows.join(texts, "id").groupBy("family", "i", "j").applyInArrow(
        lambda table: _block_links(table, size), f"a {kind}, b {kind}")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle: int = SHINGLE) -> DataFrame:
    """Per document: n_shingles, component_id (the group's smallest key) and kept (it is that one).

    Documents are linked when 80% of their runs of ``shingle`` words are the same.
    Empty and null texts are linked with nothing.  A document whose key is null
    is left alone too: its component is null and it is kept.  Rows with the same
    key are one document in the groups.
    """
    own = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    sketches = stored(sketch(own, size=shingle), "sketches")
    digest = ["n_shingles", "digest1", "digest2"]
    distinct = stored(sketches.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*digest)
                      .agg(F.min("id").alias("id"), F.any_value("bands").alias("bands")), "distinct")
    bands = distinct.select("id", F.posexplode("bands").alias("band", "value"))

    met = (bands.groupBy("band", "value").agg(F.min("id").alias("least"), F.max("id").alias("most"))
           .where("least != most").drop("least", "most"))
    bands = stored(bands.join(met, ["band", "value"]), "bands")
    texts = stored(own.join(bands.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "texts")

    near = follow(confirm(_nearest(bands), texts, shingle).toDF("node", "parent")).toDF("node", "component")
    grouped = (bands.join(near.withColumnRenamed("node", "id"), "id", "left")
               .withColumn("component", F.coalesce("component", "id")))
    mixed = stored(_mixed(grouped), "mixed-bands")
    rest = (confirm(_pairs(mixed.where(F.col("size") <= LARGE), distinct), texts, shingle)
            .unionByName(_blocks(mixed.where(F.col("size") > LARGE), texts, shingle)))
    for end in ("a", "b"):
        rest = (rest.join(near.withColumnRenamed("node", end), end, "left")
                .withColumn(end, F.coalesce("component", end)).drop("component"))
    joined = components(rest)

    groups = (distinct.drop("bands").join(near.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("node", F.coalesce("component", "id")).drop("component")
              .join(joined, "node", "left")
              .select(*digest, F.coalesce("component", "node").alias("component_id")))
    return (sketches.drop("bands").join(groups, digest, "left")
            .select(F.col("id").alias(key), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))
