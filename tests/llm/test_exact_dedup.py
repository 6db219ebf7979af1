import hashlib
import re

from pyspark.sql import functions as F

from quayside.llm.exact_dedup import drop_exact_duplicates, exact_groups, frequent_digests

SCHEMA = "doc_id long, text string, keep_id string, digest string"


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        seen = False
        for i in ids:
            out.append((i, keep, len(ids), i == keep and not seen, hashlib.sha256(text.encode()).hexdigest()))
            seen = seen or i == keep
    return sorted(out, key=str)


def test_groups_match_a_direct_count(spark):
    rows = [(9, "a b"), (3, "a \t\n b"), (4, "a b"), (5, None), (6, ""), (7, " "), (None, "a b"), (None, "x"),
            (8, "long " * 50_000), (2, "long " * 50_000), (1, "é"), (1, "é")] + [(100 + i, "hot") for i in range(300)]
    got = exact_groups(spark.createDataFrame([(*r, "k", "d") for r in rows], SCHEMA), support=0.1)
    found = got.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")))
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)


def test_dropping_keeps_columns_and_one_row_per_text(spark):
    docs = spark.createDataFrame(
        [(1, "a", "x", "p"), (1, "a", "x", "p"), (2, "a ", "y", "q"), (3, "a ", "z", None), (None, None, None, None),
         (None, "", "w", "w")], SCHEMA)
    got = drop_exact_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in got.collect()) == [(0, ""), (1, "a"), (2, "a ")]


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_groups(empty).count() == 0
    assert drop_exact_duplicates(empty).count() == 0


def test_frequent_digests_are_found(spark):
    digest = F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string"))
    rows = spark.range(0, 3000, 1, 4).select(F.unhex(F.sha2(digest, 256)).alias("digest"))
    found = {bytes(r["digest"]) for r in frequent_digests(rows, 0.1).collect()}
    assert hashlib.sha256(b"hot").digest() in found
    assert len(found) <= 10
