"""Corpus jobs over the tables ``documents``, ``labels``, ``embeddings``, ``pages`` and ``conversations`` under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import alignment, bpe, divergence, exact_dedup, near_dedup, near_vectors, packing, passages, pii, quality, toxicity, warc
from quayside.llm.hashing import held_out
from quayside.session import new_run_dir
from quayside.sources.tables import read_table


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the copy that stays of all documents with the same normalised text."""
    groups = exact_dedup.exact_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def byte_tokens(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text that they decode to."""
    encoded = bpe.encode_texts(read_table(spark, root, "documents"), ranks, decoded=True)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its group of near copies, of which the one with the smallest id stays."""
    return near_dedup.near_groups(read_table(spark, root, "documents"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links between embeddings with a cosine of 0.95 or more, and the groups that they form."""
    return near_vectors.vector_links(read_table(spark, root, "embeddings"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A score for every document; ids marked ``held_out`` took no part in the fit."""
    docs = read_table(spark, root, "documents")
    scored = toxicity.add_scores(docs.select("doc_id", "text"), toxicity.train(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = pii.find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"] != "other")
    return found.select(
        "doc_id", *map(count, pii.KINDS[:4]),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def quality_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document: 0 for poor text, 1 for good text that is toxic, 2 for the rest."""
    docs = read_table(spark, root, "documents")
    grade = F.col("quality") * (2 - F.col("toxic"))
    graded = quality.add_grades(docs.select("doc_id", "text"), quality.train(docs, read_table(spark, root, "labels"), grade))
    return graded.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "expected_grade", "top_probability",
                         (F.col("top_probability") >= 0.5).alias("selected"))


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Where each passage of twenty words or more stands that several documents share."""
    return passages.shared_passages(read_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """What web archives written from all pages hold on each of them, read back from the archives."""
    folder = new_run_dir(spark, "warc")
    warc.write_archives(read_table(spark, root, "pages"), folder)
    return warc.read_records(spark, folder).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        "record_type", F.col("refers_to").cast("long").alias("refers_to"), "intact")


def aligned_tokens(spark: SparkSession, root: str, files: tuple[str, str] | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common the token pairs are that this links.

    Each text is encoded once; its pairs are written to the shared folder until all of them are counted.
    """
    folder = new_run_dir(spark, "alignment")
    alignment.align_texts(read_table(spark, root, "documents"), files).select(
        "doc_id", "n_a", "n_b", F.size("pairs").cast("long").alias("n_groups"),
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"), "pairs",
    ).write.option("compression", "zstd").option("parquet.dictionary.page.size", 8 << 20).parquet(folder)
    aligned = spark.read.parquet(folder)
    return alignment.add_link_counts(aligned, alignment.pair_counts(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each source apart."""
    return divergence.source_divergence(read_table(spark, root, "documents"))
