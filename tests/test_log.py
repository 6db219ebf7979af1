import base64
import json

import pytest
from pyspark.sql import functions as F

from quayside.operators import log as L
from quayside.plans import log as plans
from tests.compare import assert_same_rows

LOG_SCHEMA = "topic string, partition int, offset bigint, key string, value binary, timestamp timestamp"


def _log(spark, rows):
    import datetime as dt
    ts = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(t, p, o, k, v, ts) for t, p, o, k, v in rows], LOG_SCHEMA)


@pytest.mark.parametrize("name", [
    "consume_from_offset", "consume_tail", "consume_offset_map", "log_end_offsets", "topic_hourly_traffic",
    "hot_keys_by_topic", "serve_consume_requests", "audit_publish_batches",
])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, name, tables):
    root = request.getfixturevalue(tables)
    df = getattr(plans, name)(spark, root)
    assert_same_rows(df, root, getattr(plans, name.upper() + "_SQL"))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_fizzbuzz_matches_sql(spark, request, tables):
    root = request.getfixturevalue(tables)
    df = plans.fizzbuzz_labels(spark, root).drop("reason")
    assert_same_rows(df, root, plans.FIZZBUZZ_LABELS_SQL)


def test_fizzbuzz_by_hand(spark):
    # Made-up message values for the test, several deliberately broken (truncated, not UTF-8, too large).
    values = [b'{ "index" : 0 }', b'{"index": 3}', b'{"index": 5}', b'{"index": 7}', b'{"index": 15}',
              b'{"index": -3}', b'{"index": "4"}', b'{"index": 2.0}', b'{"other": 1}', b"[1]", b"{trunc",
              None, b"\xff\xfe", b'{"index": 99999999999999999999}', b'{"index": 9, "x": "\xc3\xa9"}']
    log = _log(spark, [("t", 0, i, "k", v) for i, v in enumerate(values)])
    got = {r.offset: (r.status, r.label) for r in L.label_records(log).collect()}
    assert [got[i] for i in range(6)] == [("ok", "0"), ("ok", "fizz"), ("ok", "buzz"), ("ok", "7"),
                                          ("ok", "fizzbuzz"), ("ok", "fizz")]
    assert all(got[i] == ("rejected", None) for i in range(6, 14))
    assert got[14] == ("ok", "fizz")


def test_base64_of_envelope_value(spark):
    log = _log(spark, [("t", 0, 0, None, b'{ "index" : 15 }' * 10)])
    row = L.to_json_objects(log).first()
    doc = json.loads(row.json)
    assert set(doc) == {"topic", "partition", "offset", "key", "value"} and doc["key"] is None
    assert base64.b64decode(doc["value"]) == b'{ "index" : 15 }' * 10


def test_export_round_trips(spark, odd):
    exported = plans.export_log_json(spark, odd)
    decoded = exported.select(
        "topic", "partition", "offset",
        F.unbase64(F.get_json_object("json", "$.value")).alias("decoded"))
    original = L.distinct_records(spark.read.parquet(f"{odd}/log_records.parquet")).select(
        "topic", "partition", "offset", "value")
    both = decoded.join(original, ["topic", "partition", "offset"], "full")
    assert both.count() == original.count()
    assert both.where(~F.col("decoded").eqNullSafe(F.col("value"))).count() == 0


def test_tail_with_short_partition(spark):
    log = _log(spark, [("t", 0, o, "k", b"x") for o in range(250)] + [("t", 1, o, "k", b"x") for o in range(40)])
    got = L.read_tail(log, "t", [0, 1, 2], 100).groupBy("partition").agg(F.min("offset"), F.max("offset"))
    assert sorted(tuple(r) for r in got.collect()) == [(0, 150, 249), (1, 0, 39)]


def test_publish_continues_offsets(spark, tmp_path, sf0001):
    folder = str(tmp_path / "log")
    spark.read.parquet(f"{sf0001}/log_records.parquet").write.parquet(folder)
    before = spark.read.parquet(folder).where("topic = 'fizzbuzz.in' and partition = 0").agg(F.max("offset")).first()[0]
    first = plans.append_index_messages(spark, folder, n=5)
    second = plans.append_index_messages(spark, folder, n=5)
    assert [r.offset for r in first.orderBy("offset").collect()] == list(range(before + 1, before + 6))
    assert [r.offset for r in second.orderBy("offset").collect()] == list(range(before + 6, before + 11))
    texts = [r.value.decode() for r in first.orderBy("offset").collect()]
    assert texts[2] == '{ "index" : 2 }'


def test_publish_view(spark, sf0001):
    rows = plans.publish_index_messages(spark, sf0001, n=3).collect()
    assert [r.value_text for r in rows] == ['{ "index" : 0 }', '{ "index" : 1 }', '{ "index" : 2 }']


def test_approx_distinct_within_bound(spark, sf001):
    est = {r.topic: r.estimate for r in plans.approx_distinct_keys(spark, sf001).collect()}
    log = spark.read.parquet(f"{sf001}/log_records.parquet").where("key is not null")
    exact = {r.topic: r.n for r in log.groupBy("topic").agg(F.count_distinct("key").alias("n")).collect()}
    exact[None] = log.select("key").distinct().count()
    assert set(est) == set(exact)
    for topic, n in exact.items():
        assert abs(est[topic] - n) <= 0.05 * n


def test_consume_request_parsing():
    assert plans.parse_consume_request({"topic": ["a"], "n": ["5"]}) == {"topic": "a", "partition": 0, "start": 0, "n": 5}
    with pytest.raises(ValueError):
        plans.parse_consume_request({"n": ["ten"]})


def test_consume_as_json_array(spark, sf0001):
    doc = json.loads(plans.consume_request_as_json(spark, sf0001, {"n": ["3"]}).first().records)
    assert len(doc) == 3 and [d["offset"] for d in doc] == sorted(d["offset"] for d in doc)


def test_ordinals_across_chunks(spark):
    offsets = [o for o in range(0, 50, 3)] + [51, 52, 99]
    rows = spark.createDataFrame([("t", 0, o, 1) for o in offsets] + [("t", 0, 10, 0), ("t", 0, 1000, 0)],
                                 "topic string, partition int, offset bigint, _real int")
    got = {(r.offset, r._real): (r._before, r._total) for r in L.offset_ordinals(rows, chunk=8).collect()}
    for i, o in enumerate(offsets):
        assert got[(o, 1)] == (i, len(offsets))
    assert got[(10, 0)][0] == len([o for o in offsets if o < 10])
    assert got[(1000, 0)][0] == len(offsets)


def test_many_reads_at_once(spark):
    offsets = {("t", 0): [*range(3, 70), *range(90, 200, 7), 5000], ("t", 1): [*range(130)], ("u", 0): [7]}
    log = spark.createDataFrame([(t, p, o) for (t, p), os in offsets.items() for o in [*os, os[0], os[-1]]],  # first and last twice
                                "topic string, partition int, offset bigint")
    reads = [(t, p, start, n) for t, p in [*offsets, ("none", 0)] for start in (0, 3, 63, 64, 75, 128, 201, 5000, 9000) for n in (0, 1, 64, 100, 10 ** 12)]
    seeds = spark.createDataFrame([(None if i == 0 else f"r{i}", *r, i) for i, r in enumerate([*reads, reads[1]])],
                                  "seed_id string, topic string, partition int, start bigint, n bigint, i int")
    answers = L.answer_offset_requests(log, seeds)
    got = {}
    for r in answers.orderBy("i", "rank").collect():
        got.setdefault(r.i, []).append((r["rank"], r.offset))
    expected = {i: [*enumerate([o for o in offsets.get((t, p), []) if o >= start][:n])] for i, (t, p, start, n) in enumerate([*reads, reads[1]])}
    assert got == {i: rows for i, rows in expected.items() if rows}


def test_answers_are_listed_after_the_last_shuffle(spark):
    log = spark.range(1000).selectExpr("'t' AS topic", "0 AS partition", "id AS offset")
    seeds = spark.createDataFrame([("a", "t", 0, 5, 100)], "seed_id string, topic string, partition int, start bigint, n bigint")
    plan = L.answer_offset_requests(log, seeds)._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("Generate explode") < plan.index("Exchange")


def test_neighbouring_offsets_share_a_row(spark):
    log = spark.range(-100, 10_000).selectExpr("'t' AS topic", "0 AS partition", "id AS offset")
    words = L.offset_words(log.unionByName(log))
    assert words.count() == 159
    assert words.agg(F.sum(F.bit_count("bits"))).first()[0] == 10_100


def test_end_offsets_by_hand(spark):
    rows = [("t", 0, o) for o in (-65, -64, -1, 0, 63, 64, 64, 2 ** 62, None)] + [("t", None, 5), (None, 0, 5), (None, 0, 5), ("T", 1, None)]
    log = spark.createDataFrame(rows, "topic string, partition int, offset bigint")
    assert {tuple(r) for r in L.end_offsets(log).collect()} == {
        ("t", 0, -65, 2 ** 62 + 1, 7), ("t", None, 5, 6, 1), (None, 0, 5, 6, 1), ("T", 1, None, None, 0)}


def test_end_offsets_do_not_hold_every_offset(spark):
    log = spark.range(100_000).selectExpr("'t' AS topic", "0 AS partition", "id AS offset")
    plan = L.end_offsets(log)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and not [x for x in plan.splitlines() if "HashAggregate(keys=" in x and "offset#" in x.split("functions")[0]]


def test_merge_of_large_groups_matches_window(spark):
    answers = spark.createDataFrame(
        [("e", p, o, 3, 10) for p in range(3) for o in range(p, 30, 3)] + [("f", 0, 5, 2, 10), ("f", 1, 4, 2, 10)],
        "execution_id string, partition int, offset bigint, n bigint, _bound bigint")
    small = {tuple(r) for r in L.first_n_by_offset(answers, "execution_id", "n", "_bound", False).select(
        "execution_id", "partition", "offset", "pos").collect()}
    large = {tuple(r) for r in L.first_n_by_offset(answers.withColumn("_bound", F.lit(10 ** 9)), "execution_id", "n",
                                                   "_bound", True).select(
        "execution_id", "partition", "offset", "pos").collect()}
    assert small == large == {("e", 0, 0, 0), ("e", 1, 1, 1), ("e", 2, 2, 2), ("f", 1, 4, 0), ("f", 0, 5, 1)}


def test_decode_messages_with_schema(spark):
    # Made-up message values for the test, some deliberately broken.
    values = [b'{"index": 3, "name": "a"}', b'{"name": "b"}', b"[1, 2]", b"{trunc", None]
    log = _log(spark, [("t", 0, i, "k", v) for i, v in enumerate(values)])
    got = {r["offset"]: (r["index"], r["name"], r["status"])
           for r in L.decode_messages(log, "index bigint, name string").collect()}
    assert got == {0: (3, "a", "ok"), 1: (None, "b", "ok"), 2: (None, None, "rejected"), 3: (None, None, "rejected"),
                   4: (None, None, "rejected")}


def test_append_rows_continues_offsets(spark, tmp_path, sf0001):
    folder = str(tmp_path / "log")
    spark.read.parquet(f"{sf0001}/log_records.parquet").write.parquet(folder)
    rows = spark.createDataFrame([(i, f"user-{i % 3}") for i in range(7)], "n int, who string")
    before = spark.read.parquet(folder).where("topic = 'orders.created' and partition = 1").agg(F.max("offset")).first()[0]
    out = plans.append_rows(spark, folder, rows, "orders.created", F.col("who"), ["n"], partition=1)
    got = sorted((r.offset, r.key, json.loads(r.value.decode())["n"]) for r in out.collect())
    assert [o for o, _, _ in got] == list(range(before + 1, before + 8))
    assert [n for _, _, n in got] == list(range(7)) and got[4][1] == "user-1"
    assert spark.read.parquet(folder).count() == spark.read.parquet(f"{sf0001}/log_records.parquet").count() + 7


def test_publish_batches_by_hand(spark):
    # Made up for the test: messages as (partition, offset, index), some of them unreadable.
    rows = [(0, 5, 7), (0, 6, 8), (0, 9, 0), (0, 10, 1), (0, 11, 3), (0, 12, None), (0, 13, 4), (0, 14, 0), (1, 0, 0), (1, 4, 1), (1, 5, 2), (2, 0, None), (2, 1, 1)]
    log = spark.createDataFrame([("t", p, o, b"x" if i is None else b'{"index": %d}' % i) for p, o, i in [*rows, rows[3]]],
                                "topic string, partition int, offset long, value binary").repartition(3)
    got = sorted(tuple(r)[1:] for r in L.publish_batches(log).collect())
    assert got == [(0, 5, 6, 2, 0, 2, False), (0, 9, 13, 5, 1, 1, False), (0, 14, 14, 1, 0, 0, True), (1, 0, 5, 3, 0, 0, True), (2, 0, 1, 2, 1, 0, False)]
