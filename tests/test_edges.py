"""Hand-derived answers for odd inputs: deep and broken hierarchies, text behind JSON, repeated events, held nulls."""

from pyspark.sql import functions as F

from quayside.functions.json import json_number, parse_json_or_null
from quayside.operators.catalog import image_patches, resource_paths
from quayside.operators.keyed import apply_value_changes, counter_history, counters, hash_fields


def test_deep_chains_get_paths_and_broken_ones_do_not(spark):
    rows = [(f"n{i}", "org", f"o{i}", f"n{i - 1}" if i else None) for i in range(200)]
    rows += [("lost", "org", "x", "nowhere"), ("below", "org", "x", "lost"), ("a", "org", "x", "b"), ("b", "org", "x", "a"), ("c", "org", "x", "b")]
    got = {r["id"]: r for r in resource_paths(spark.createDataFrame(rows, "id string, resource_type string, name string, parent_id string")).collect()}
    assert len(got) == 205
    assert got["n199"]["depth"] == 199 and got["n199"]["path"] == ".".join(f"o{i}" for i in range(200))
    assert got["n199"]["ancestors"] == [f"n{i}" for i in range(199)] and got["n0"]["ancestors"] == []
    assert all(got[k]["path"] is None and got[k]["depth"] is None for k in ("lost", "below", "a", "b", "c"))


def test_text_behind_a_document_is_not_json(spark):
    texts = ['{"index":3}', ' {"index":3} ', '{"index":3} xyz', '{"index":3}{"index":4}', '{"index":3},{"index":4}', '{"index":3}]', '{"index":', "", None, '{"index":"]"}']
    found = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("v", parse_json_or_null(F.col("t"))).select(
        F.col("v").isNotNull().alias("ok"), json_number(F.col("v"), "$.index").alias("n")).collect()
    assert [r.ok for r in found] == [True, True, False, False, False, False, False, False, False, True]
    assert [r.n for r in found[:2]] == [3.0, 3.0]


def test_an_event_with_two_bodies_patches_once(spark):
    body = '{{"id":"{}","properties":{{"image":"new"}}}}'
    rows = [(1, "container.update", 5, body.format("a")), (1, "container.update", 4, body.format("b")), (2, "container.update", 1, body.format("c"))]
    got = image_patches(spark.createDataFrame(rows, "event_id long, action string, received_at long, resource string")).collect()
    assert sorted((r.event_id, r.container_id) for r in got) == [(1, "b"), (2, "c")]


def test_a_key_that_holds_null_is_not_empty(spark):
    changes = spark.createDataFrame([(1, "k", "set", None), (9, "k", "setnx", "x"), (9, "free", "setnx", "y")], "seq long, key string, op string, value string")
    got = {r["key"]: (r["has_value"], r["value"]) for r in apply_value_changes(changes).collect()}
    assert got == {"k": (True, None), "free": (True, "y")}


CHANGES = "seq long, key string, op string, field string, value string, amount double"


def test_amounts_before_a_reset_leave_no_trace(spark):
    rows = [(1, "k", "incrby", None, None, 1e18), (2, "k", "del", None, None, None), (3, "k", "incrby", None, None, 1.0),
            (4, "k", "incrby", None, None, 1.0), (5, "k", "set", None, "12d", None), (6, "k", "set", None, "7", None),
            (7, "k", "decrby", None, None, 2.0), (8, "k", "incrby", None, None, None), (9, "n", "incrby", None, None, None)]
    changes = spark.createDataFrame(rows, CHANGES)
    got = sorted(tuple(r) for r in counter_history(changes).select("seq", "value_before", "value_after").collect())
    assert got == [(1, None, 1e18), (2, 1e18, None), (3, None, 1.0), (4, 1.0, 2.0), (5, 2.0, 2.0), (6, 2.0, 7.0), (7, 7.0, 5.0)]
    assert [tuple(r) for r in counters(changes).collect()] == [("k", 5.0)]


def test_hash_fields_hold_null_and_do_not_overflow(spark):
    top = str(2 ** 63 - 1)
    rows = [(1, "h", "hset", "none", None, None), (2, "h", "hset", "top", top, None), (3, "h", "hincrby", "top", None, 5.0),
            (4, "h", "hincrby", "new", None, 3.0), (5, "h", "hincrby", "none", None, 1.0), (6, "h", "hset", "gone", "x", None), (7, "h", "hdel", "gone", None, None)]
    got = {r["field"]: (r["value"], r["n_fields"]) for r in hash_fields(spark.createDataFrame(rows, CHANGES)).collect()}
    assert got == {"none": (None, 3), "top": (top, 3), "new": ("3", 3)}
