"""Prepare a corpus of documents for training, in stages that each write their result.

Quality rules, near-duplicate removal, benchmark decontamination, secret masking
and tokenisation follow each other; each stage works on all that the one before
kept.  ``run`` applies them to the documents table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larkspur.llm import bpe, fertility, neardup, postings, secrets
from larkspur.llm.storage import stored
from larkspur.sources.files import read_table


#: Columns that the stages read; all others pass through them unread.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Words that a benchmark item needs to be looked for: a shorter one, such as a name, is in many ordinary texts.
LEAST_ITEM_WORDS = 8


def _aside(docs: DataFrame) -> DataFrame:
    """Give columns that the stages don't know names that no operator uses."""
    return docs.toDF(*(c if c in COLUMNS else f"__extra_{i}" for i, c in enumerate(docs.columns)))


def _restored(docs: DataFrame, schema: StructType) -> DataFrame:
    """The columns of ``schema`` again, from their names aside."""
    return docs.select([F.col(c if c in COLUMNS else f"__extra_{i}").alias(c) for i, c in enumerate(schema.names)])


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short or repetitive, or that a tokeniser fits badly for their language."""
    measured = stored(fertility.measure(_aside(docs), bpe.vocabulary_file("piece_bpe_32k.model")), "measures")
    return _restored(fertility.judge(measured).where("kept"), docs.schema)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest doc_id, and no repeated row."""
    dropped = neardup.near_duplicates(docs).where("NOT kept").select("doc_id")
    left = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    # Only rows whose id comes again are compared as a whole.
    again = stored(docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id"), "repeated")
    if again.isEmpty():
        return left
    return (left.join(again, "doc_id", "left_anti")
            .unionByName(left.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole item of eight or nine."""
    index = stored(postings.build_index(docs), "postings")
    words = F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"))
    found = postings.search(index, read_table(spark, sf_dir, "benchmark").where(words >= LEAST_ITEM_WORDS))
    leaked = postings.contamination(index, found).where("n_hit > 0").select(F.col("key").alias("doc_id"))
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def secret_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark and correct n_chars; no document is dropped."""
    scanned = stored(secrets.scan(_aside(docs)), "secrets")
    model = secrets.train(secrets.samples(docs))
    masked = secrets.mask(secrets.judge(scanned, model))
    return _restored(masked.withColumn("n_chars", F.length("text").cast("bigint")), docs.schema)


def tokenisation(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text by byte-level BPE, with its doc_id, language and source."""
    encoded = bpe.encode(docs.drop("n_chars"), bpe.vocabulary_file("byte_bpe_multi_50k.tiktoken"),
                         keep_text=False)
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("secret masking", secret_masking),
    ("tokenisation", tokenisation),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
