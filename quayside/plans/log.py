"""Message-log jobs: bounded consumer reads, offsets, exports, decoding, publishing and traffic."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.params import NON_NEGATIVE_INTEGER
from quayside.operators import log as L
from quayside.operators.invocations import consume_parameters, distinct_invocations
from quayside.sources.snapshots import write_json_lines, write_snapshot
from quayside.session import shared_dir
from quayside.sources.tables import read_table

# Offset map used by the sample multi-partition read: partition number to start offset.
SAMPLE_OFFSET_MAP = {0: 100, 1: 0, 2: 5000, 3: 0}


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_records")


def consume_from_offset(spark: SparkSession, root: str, topic: str = "fizzbuzz.in", partition: int = 0,
                        start: int = 0, n: int = 100) -> DataFrame:
    """The first ``n`` records of one topic partition at or after ``start``, in offset order."""
    return L.consumer_view(L.read_from(_log(spark, root), topic, start, n, partition))


def parse_consume_request(params: dict[str, list[str]]) -> dict:
    """Topic, partition, start and size of one consumer request; a non-numeric size is refused."""
    def first(name: str, default: str | None) -> str | None:
        values = params.get(name) or []
        return values[0] if values and values[0] != "" else default

    parsed = {}
    for name, default in (("partition", "0"), ("start", "0"), ("n", "100")):
        text = first(name, default)
        if not re.fullmatch(r"[0-9]+", text or ""):
            raise ValueError(f"{name} must be a non-negative integer, got {text!r}")
        parsed[name] = int(text)
    parsed["topic"] = first("topic", "fizzbuzz.in")
    return parsed


def consume_request_as_json(spark: SparkSession, root: str, params: dict[str, list[str]]) -> DataFrame:
    """Answer one consumer request as a single JSON array of records, as the consumer returns it."""
    req = parse_consume_request(params)
    records = consume_from_offset(spark, root, req["topic"], req["partition"], req["start"], req["n"])
    ordered = F.array_sort(F.collect_list(F.struct("offset", "topic", "partition", "key",
                                                   F.col("value_base64").alias("value"))))
    return records.agg(F.to_json(ordered, {"ignoreNullFields": "false"}).alias("records"))


def consume_tail(spark: SparkSession, root: str, topic: str = "fizzbuzz.in",
                 partitions: tuple[int, ...] = (0,), n: int = 100) -> DataFrame:
    """The last ``n`` offsets' records of each requested partition."""
    return L.consumer_view(L.read_tail(_log(spark, root), topic, list(partitions), n))


def consume_offset_map(spark: SparkSession, root: str, topic: str = "fizzbuzz.in",
                       offsets: dict[int, int] | None = None, n: int = 100) -> DataFrame:
    """Each named partition from its own start; the first ``n`` overall by offset then partition."""
    picked = L.read_offset_map(spark, _log(spark, root), topic, offsets or SAMPLE_OFFSET_MAP, n)
    return L.consumer_view(picked).join(picked.select("partition", "offset", "pos"), ["partition", "offset"]) \
        .select(*L.CONSUMER_COLUMNS, "pos")


def log_end_offsets(spark: SparkSession, root: str) -> DataFrame:
    """First offset, next offset and distinct record count of every topic partition."""
    return L.end_offsets(_log(spark, root)).select("topic", "partition", "first_offset", "end_offset", "records")


def export_log_json(spark: SparkSession, root: str) -> DataFrame:
    """Every record as a JSON object with topic, partition, offset, key and base64 value."""
    return L.to_json_objects(_log(spark, root))


def write_log_json(spark: SparkSession, root: str, out_dir: str) -> str:
    """Write the exported records as JSON-lines files under ``out_dir``."""
    return write_json_lines(export_log_json(spark, root).select("json"), out_dir)


def fizzbuzz_labels(spark: SparkSession, root: str, topic: str = "fizzbuzz.in") -> DataFrame:
    """Decode every record of ``topic`` and label its index, or reject it with a reason."""
    return L.label_records(_log(spark, root).where(F.col("topic") == topic))


def write_fizzbuzz_labels(spark: SparkSession, root: str, out_dir: str, topic: str = "fizzbuzz.in") -> dict:
    """Write labelled records, and the rejected ones aside with their reason and raw value."""
    records = _log(spark, root).where(F.col("topic") == topic)
    decoded = L.label_records(records)
    rejected = decoded.where(F.col("status") == "rejected").join(
        records.select(*L.RECORD_KEY, "value"), L.RECORD_KEY)
    return {
        "labels": write_snapshot(decoded.where(F.col("status") == "ok").drop("reason"),
                                 os.path.join(out_dir, "labels")),
        "rejected": write_snapshot(rejected, os.path.join(out_dir, "rejected")),
    }


def publish_index_messages(spark: SparkSession, root: str, topic: str = "fizzbuzz.in", key: str = "test-key",
                           n: int = 100, partition: int = 0) -> DataFrame:
    """The ``n`` records a publish of indices 0..n-1 appends to a topic partition."""
    appended = L.index_messages(spark, _log(spark, root), topic, key, n, partition)
    return appended.select("topic", "partition", "offset", "key",
                           F.col("value").cast("string").alias("value_text"), "timestamp")


def append_index_messages(spark: SparkSession, log_dir: str, topic: str = "fizzbuzz.in",
                          key: str = "test-key", n: int = 100, partition: int = 0) -> DataFrame:
    """Append ``n`` index messages to the Parquet log folder ``log_dir``; existing files stay untouched.

    Offsets continue after the partition's current end, so one writer per topic partition must
    run at a time. Returns the appended records.
    """
    shared_dir(spark)
    log = spark.read.parquet(log_dir)
    appended = L.index_messages(spark, log, topic, key, n, partition).checkpoint(eager=True)
    appended.write.mode("append").parquet(log_dir)
    return appended


def append_rows(spark: SparkSession, log_dir: str, rows: DataFrame, topic: str, key: Column,
                order_by: list[str], partition: int = 0) -> DataFrame:
    """Publish every row of ``rows`` as a keyed JSON message to the Parquet log folder ``log_dir``.

    Offsets continue after the partition's current end in ``order_by`` order; existing files stay
    untouched, so one writer per topic partition must run at a time. Returns the appended records.
    """
    shared_dir(spark)
    log = spark.read.parquet(log_dir)
    appended = L.keyed_messages(spark, log, rows, topic, key, order_by, partition).checkpoint(eager=True)
    appended.write.mode("append").parquet(log_dir)
    return appended


def topic_hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Records, null keys, distinct keys and value bytes per topic and hour."""
    return L.hourly_traffic(_log(spark, root))


def hot_keys_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent keys of every topic with their share of its records."""
    return L.hot_keys(_log(spark, root), 10)


def approx_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct keys per topic and, merged from the topic sketches, for the whole log."""
    return L.distinct_key_estimates(_log(spark, root))


def consume_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded consumer request with its resolved parameters."""
    calls = distinct_invocations(read_table(spark, root, "invocations"), "log.consume")
    return consume_parameters(calls)


def serve_consume_requests(spark: SparkSession, root: str) -> DataFrame:
    """Answer every recorded consumer request with the records it asks for.

    Offset-map requests read each named partition from its own start and keep the first ``n``
    by offset then partition; start requests read partition 0 from ``start``; the others read
    the tail of partition 0. All requests are answered together by one ordered scan of the log.
    """
    return _served(spark, root)[0]


def rejected_consume_requests(spark: SparkSession, root: str) -> DataFrame:
    """Consumer requests that cannot be served, with the reason."""
    return _served(spark, root)[1]


def _served(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    log = _log(spark, root)
    shared_dir(spark)
    # Every kind of request is taken from the same table of resolved requests, so it is computed once.
    requests = consume_requests(spark, root).checkpoint(eager=True)
    offset_map = F.from_json(F.col("offsets"), "map<string,string>")
    exploded = (
        requests.where((F.col("status") == "ok") & (F.col("mode") == "offsets"))
        .select("execution_id", "topic", "n", F.explode_outer(offset_map).alias("_p", "_s"))
        .select("execution_id", "topic", "n",
                F.when(F.col("_p").rlike(NON_NEGATIVE_INTEGER), F.col("_p").try_cast("int")).alias("partition"),
                F.when(F.col("_s").rlike(NON_NEGATIVE_INTEGER), F.col("_s").try_cast("bigint")).alias("start"),
                F.col("_p").isNull().alias("_empty"))
    )
    bad_maps = (exploded.where(~F.col("_empty") & (F.col("partition").isNull() | F.col("start").isNull()))
                .select("execution_id").distinct())
    unreadable = requests.where((F.col("status") == "ok") & (F.col("mode") == "offsets")
                                & offset_map.isNull()).select("execution_id")
    map_seeds = exploded.where(~F.col("_empty")).join(bad_maps, "execution_id", "left_anti")
    start_seeds = requests.where((F.col("status") == "ok") & (F.col("mode") == "start")).select(
        "execution_id", "topic", "n", F.lit(0).alias("partition"), "start")
    ends = L.end_offsets(log).where(F.col("partition") == 0)
    tail_seeds = (requests.where((F.col("status") == "ok") & (F.col("mode") == "tail"))
                  .join(ends, "topic")
                  .select("execution_id", "topic", "n", "partition",
                          F.greatest(F.col("end_offset") - F.col("n"), F.lit(0)).alias("start")))
    seeds = (map_seeds.select("execution_id", "topic", "n", "partition", "start", F.lit(True).alias("_map"))
             .unionByName(start_seeds.withColumn("_map", F.lit(False)))
             .unionByName(tail_seeds.withColumn("_map", F.lit(False))))
    seeds = seeds.checkpoint(eager=True)
    bounds = seeds.where(F.col("_map")).groupBy("execution_id").agg(
        (F.max("n") * F.count(F.lit(1))).alias("_bound"))
    any_large = not bounds.where(F.col("_bound") > L.WINDOW_GROUP_ROWS).isEmpty()
    answers = L.answer_offset_requests(
        log, seeds.join(bounds, "execution_id", "left").withColumnRenamed("execution_id", "seed_id")
    ).withColumnRenamed("seed_id", "execution_id")
    single = answers.where(~F.col("_map")).select("execution_id", F.col("rank").alias("pos"),
                                                  "topic", "partition", "offset")
    multi = L.first_n_by_offset(answers.where(F.col("_map")), "execution_id", "n", "_bound", any_large).select(
        "execution_id", "pos", "topic", "partition", "offset")
    served = single.unionByName(multi).select(
        "execution_id", F.col("pos").cast("int").alias("pos"), "topic", "partition", "offset")
    rejected = (requests.where(F.col("status") == "rejected").select("execution_id", "reason")
                .unionByName(bad_maps.withColumn("reason", F.lit("offsets must map partitions to offsets")))
                .unionByName(unreadable.withColumn("reason", F.lit("offsets is not a JSON object"))))
    return served, rejected


# DuckDB statement of consume_from_offset with its default parameters.
CONSUME_FROM_OFFSET_SQL = """
SELECT topic, partition, "offset", key, to_base64(value) AS value_base64, timestamp
FROM (SELECT DISTINCT * FROM log_records
      WHERE topic = 'fizzbuzz.in' AND partition = 0 AND "offset" >= 0)
ORDER BY "offset" LIMIT 100
"""

# DuckDB statement of consume_tail with its default parameters.
CONSUME_TAIL_SQL = """
WITH c AS (SELECT DISTINCT * FROM log_records WHERE topic = 'fizzbuzz.in' AND partition IN (0)),
e AS (SELECT partition, max("offset") + 1 AS end_offset FROM c GROUP BY partition)
SELECT topic, c.partition, "offset", key, to_base64(value) AS value_base64, timestamp
FROM c JOIN e ON c.partition = e.partition
WHERE "offset" >= greatest(end_offset - 100, 0)
"""

# DuckDB statement of consume_offset_map with the sample offset map.
CONSUME_OFFSET_MAP_SQL = """
WITH m(partition, start) AS (VALUES (0, 100), (1, 0), (2, 5000), (3, 0)),
c AS (SELECT DISTINCT l.* FROM log_records l JOIN m ON l.partition = m.partition
      WHERE l.topic = 'fizzbuzz.in' AND l."offset" >= m.start),
o AS (SELECT *, CAST(row_number() OVER (ORDER BY "offset", partition) - 1 AS INTEGER) AS pos FROM c)
SELECT topic, partition, "offset", key, to_base64(value) AS value_base64, timestamp, pos
FROM o WHERE pos < 100
"""

# DuckDB statement of log_end_offsets.
LOG_END_OFFSETS_SQL = """
SELECT topic, partition, min("offset") AS first_offset, max("offset") + 1 AS end_offset,
       count(DISTINCT "offset") AS records
FROM log_records GROUP BY topic, partition
"""

# DuckDB statement of fizzbuzz_labels with its default topic; the reason text is not compared.
FIZZBUZZ_LABELS_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", value FROM log_records WHERE topic = 'fizzbuzz.in'),
t AS (SELECT *, try(decode(value)) AS txt FROM r),
j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                          AND json_type(txt, '$.index') IN ('BIGINT', 'UBIGINT')
                     THEN TRY_CAST(json_extract(txt, '$.index')::VARCHAR AS BIGINT) END AS idx
      FROM t)
SELECT topic, partition, "offset", CASE WHEN idx IS NULL THEN 'rejected' ELSE 'ok' END AS status, idx,
       CASE WHEN idx IS NULL THEN NULL WHEN idx = 0 THEN '0' WHEN idx % 15 = 0 THEN 'fizzbuzz'
            WHEN idx % 3 = 0 THEN 'fizz' WHEN idx % 5 = 0 THEN 'buzz' ELSE CAST(idx AS VARCHAR) END AS label
FROM j
"""

# DuckDB statement of topic_hourly_traffic.
TOPIC_HOURLY_TRAFFIC_SQL = """
SELECT topic, date_trunc('hour', timestamp) AS hour, count(*) AS records,
       count(*) FILTER (WHERE key IS NULL) AS null_keys, count(DISTINCT key) AS distinct_keys,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS value_bytes
FROM (SELECT DISTINCT topic, partition, "offset", key, value, timestamp FROM log_records)
GROUP BY topic, date_trunc('hour', timestamp)
"""

# DuckDB statement of hot_keys_by_topic.
HOT_KEYS_BY_TOPIC_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", key FROM log_records),
k AS (SELECT topic, key, count(*) AS records FROM r GROUP BY topic, key),
t AS (SELECT topic, sum(records) AS total FROM k GROUP BY topic),
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key) AS rank
           FROM k WHERE key IS NOT NULL)
SELECT ranked.topic, CAST(rank AS INTEGER) AS rank, key, records, records / total AS share
FROM ranked JOIN t ON ranked.topic = t.topic WHERE rank <= 10
"""

# DuckDB statement of serve_consume_requests.
SERVE_CONSUME_REQUESTS_SQL = """
WITH inv AS (SELECT context.executionId AS execution_id, context.params AS p,
                    row_number() OVER (PARTITION BY context.executionId ORDER BY received_at) AS rn
             FROM invocations WHERE context.eventName = 'log.consume'),
r AS (SELECT execution_id, coalesce(nullif(p['topic'][1], ''), 'fizzbuzz.in') AS topic,
             nullif(p['offsets'][1], '') AS offsets_t, nullif(p['start'][1], '') AS start_t,
             nullif(p['n'][1], '') AS n_t
      FROM inv WHERE rn = 1),
ok AS (SELECT *, CASE WHEN n_t IS NULL THEN 100
                      WHEN regexp_full_match(n_t, '[0-9]+') THEN TRY_CAST(n_t AS BIGINT) END AS n
       FROM r WHERE start_t IS NULL OR regexp_full_match(start_t, '[0-9]+')),
logd AS (SELECT DISTINCT topic, partition, "offset" FROM log_records),
ends AS (SELECT topic, partition, max("offset") + 1 AS end_offset FROM logd GROUP BY ALL),
seeds AS (
  SELECT execution_id, topic, n, CAST(e.key AS INTEGER) AS partition, CAST(e.value AS BIGINT) AS start, true AS is_map
  FROM (SELECT *, unnest(map_entries(CAST(offsets_t::JSON AS MAP(VARCHAR, BIGINT)))) AS e
        FROM ok WHERE n IS NOT NULL AND offsets_t IS NOT NULL)
  UNION ALL
  SELECT execution_id, topic, n, 0, CAST(start_t AS BIGINT), false FROM ok
  WHERE n IS NOT NULL AND offsets_t IS NULL AND start_t IS NOT NULL
  UNION ALL
  SELECT ok.execution_id, ok.topic, n, 0, greatest(end_offset - n, 0), false FROM ok
  JOIN ends ON ends.topic = ok.topic AND ends.partition = 0
  WHERE n IS NOT NULL AND offsets_t IS NULL AND start_t IS NULL),
cand AS (SELECT s.execution_id, s.n, s.is_map, l.topic, l.partition, l."offset",
                row_number() OVER (PARTITION BY s.execution_id, s.partition ORDER BY l."offset") - 1 AS prank
         FROM seeds s JOIN logd l ON l.topic = s.topic AND l.partition = s.partition AND l."offset" >= s.start),
per AS (SELECT * FROM cand WHERE prank < n),
placed AS (SELECT *, row_number() OVER (PARTITION BY execution_id ORDER BY "offset", partition) - 1 AS pos FROM per)
SELECT execution_id, CAST(pos AS INTEGER) AS pos, topic, partition, "offset" FROM placed WHERE pos < n
"""


def audit_publish_batches(spark: SparkSession, root: str) -> DataFrame:
    """Published batches of the whole log, with their unreadable and misplaced messages."""
    return L.publish_batches(_log(spark, root))


# DuckDB statement of audit_publish_batches.
AUDIT_PUBLISH_BATCHES_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", value FROM log_records),
t AS (SELECT topic, partition, "offset", CASE WHEN value IS NOT NULL THEN TRY(decode(value)) END AS txt FROM r),
j AS (SELECT topic, partition, "offset", CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
             AND json_type(txt, '$.index') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(txt, '$.index')::VARCHAR AS BIGINT) END AS idx FROM t),
b AS (SELECT *, count(*) FILTER (idx = 0) OVER (PARTITION BY topic, partition ORDER BY "offset") AS batch FROM j),
n AS (SELECT *, row_number() OVER (PARTITION BY topic, partition, batch ORDER BY "offset") - 1 AS pos FROM b)
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
       count(*) FILTER (idx IS NULL) AS unreadable, count(*) FILTER (idx <> pos) AS misplaced,
       count(*) FILTER (idx IS NULL OR idx <> pos) = 0 AS intact
FROM n GROUP BY topic, partition, batch"""
