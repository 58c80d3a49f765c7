"""The text-preparation operators applied to a folder of tables, each as (spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm import (bpe, fertility, langid, licences, neardup, pages, piecebpe, postings, secrets,
                          tokencounts, toxicity)
from larkspur.llm.storage import stored
from larkspur.sources.files import read_table


def _held_out():
    """One fifth of the documents, from which nothing is learnt."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labels of four fifths of them."""
    documents = read_table(spark, data_dir, "documents")
    model = langid.learn(documents.where(~_held_out()))
    return langid.identify(documents.select("doc_id", _held_out().alias("held_out"), "text"), model)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels of four fifths of them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", _held_out().alias("held_out"), "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where("toxic IS NOT NULL")
    model = toxicity.fit(documents.where("NOT held_out"), labels)
    rated = stored(toxicity.rate(documents, model), "toxicity")  # once, for the curve and for the scores
    model = toxicity.calibrate(model, rated.where("NOT held_out").join(labels, "doc_id"))
    return (rated.select("doc_id", "held_out", toxicity.probability(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, token measures and the verdict of the quality rules for every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    measured = fertility.measure(documents, bpe.vocabulary_file("piece_bpe_32k.model"), keep_text=False)
    return fertility.judge(stored(measured, "measures")).drop("lang")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, and whether it stays."""
    return neardup.near_duplicates(read_table(spark, data_dir, "documents"), shingle=4)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets in every document: those of the fixed patterns, and random strings."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = stored(secrets.scan(documents).drop("text"), "secrets")
    found = secrets.judge(scanned, secrets.train(secrets.samples(documents)))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [F.size("secrets") - F.size(F.array_remove(kinds, F.lit(k)))
              for k in range(len(secrets.PATTERNS))]
    counts = [c.cast("bigint").alias(f"n_{kind}") for c, kind in zip(counts, secrets.PATTERNS)]
    base = F.filter("secrets", lambda s: s["kind"] < len(secrets.PATTERNS))
    return found.select("doc_id", *counts, F.sha2(secrets.listed(base), 256).alias("base_sha256"),
                        secrets.listed(F.col("secrets")).alias("spans"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document by byte-level BPE, decode the ids again, and give digests of both."""
    vocabulary = bpe.vocabulary_file("byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary,
                         keep_text=False)
    digests = encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), "ids")
    return bpe.decode(digests, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document by the BPE of a sentencepiece vocabulary, decode it again, and give digests of both."""
    vocabulary = bpe.vocabulary_file("piece_bpe_32k.model")
    encoded = piecebpe.encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary,
                              keep_text=False)
    digests = encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), "ids")
    return piecebpe.decode(digests, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in passages of benchmark items, and of which items."""
    index = stored(postings.build_index(read_table(spark, data_dir, "documents")), "postings")
    found = postings.search(index, read_table(spark, data_dir, "benchmark"))
    return postings.contamination(index, found).select(
        F.col("key").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document, with their places."""
    return licences.scan(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = pages.extract(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of unigram tokens of every document."""
    return tokencounts.count_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                                    bpe.vocabulary_file("piece_bpe_32k.model"))
