"""Operators on an offset-addressed message log.

A log table has the columns of a Kafka consumer record: ``topic``, ``partition``, ``offset``,
``key``, ``value`` (bytes) and ``timestamp``. ``(topic, partition, offset)`` names a record;
rows that agree on it are copies of one record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.encoding import base64_text, utf8_text
from quayside.functions.json import is_object, json_type, parse_json_or_null
from quayside.operators.scan import position_within, running_sums
from quayside.session import shared_dir

RECORD_KEY = ["topic", "partition", "offset"]
CONSUMER_COLUMNS = ["topic", "partition", "offset", "key", "value_base64", "timestamp"]
# Largest parameter-sized table (offsets picked by a read) that is broadcast to the scan.
BROADCAST_ROWS = 1_000_000


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per record ``(topic, partition, offset)``; copies of a record are identical rows.

    Used on bounded selections (reads, micro-batches). A whole log table holds each record
    once, so whole-log scans skip this shuffle.
    """
    return log.distinct()


def consumer_view(records: DataFrame) -> DataFrame:
    """Records as a consumer returns them, with the value as one-line base64 text."""
    return records.select("topic", "partition", "offset", "key",
                          base64_text(F.col("value")).alias("value_base64"), "timestamp")


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def read_from(log: DataFrame, topic: str, start: int, n: int, partition: int = 0) -> DataFrame:
    """The ``n`` lowest-offset records of one topic partition at or after ``start``.

    The offsets are picked on a narrow ``offset``-only projection, then only those records
    are fetched and deduplicated, so the shuffle never carries message values.
    """
    candidates = log.where((F.col("topic") == topic) & (F.col("partition") == partition)
                           & (F.col("offset") >= start))
    if n <= 0:
        return candidates.limit(0)
    chosen = candidates.select("offset").distinct().orderBy("offset").limit(n)
    picked = candidates.join(_maybe_broadcast(chosen, n), "offset", "left_semi")
    return distinct_records(picked)


def end_offsets(log: DataFrame) -> DataFrame:
    """Per topic partition: first offset, next offset (largest plus one) and distinct records.

    Distinct offsets are counted in words (:func:`offset_words`), so no task holds them one by one.
    """
    return offset_words(log).groupBy("topic", "partition").agg(
        F.min("first_offset").alias("first_offset"),
        (F.max("last_offset") + 1).alias("end_offset"),
        F.coalesce(F.sum(F.bit_count("bits")), F.lit(0)).alias("records"),
    )


def read_tail(log: DataFrame, topic: str, partitions: list[int], n: int) -> DataFrame:
    """Per requested partition, the records at or after ``max(end - n, 0)``."""
    candidates = log.where((F.col("topic") == topic) & F.col("partition").isin(list(partitions)))
    starts = candidates.groupBy("partition").agg(
        F.greatest(F.max("offset") + 1 - F.lit(n), F.lit(0)).alias("_start")
    )
    picked = candidates.join(F.broadcast(starts), "partition").where(F.col("offset") >= F.col("_start"))
    return distinct_records(picked.drop("_start"))


def read_offset_map(spark: SparkSession, log: DataFrame, topic: str, starts: dict[int, int],
                    n: int) -> DataFrame:
    """Each named partition from its own start; the first ``n`` overall by (offset, partition), with ``pos``."""
    seeds = spark.createDataFrame([(int(p), int(s)) for p, s in starts.items()], "partition int, _start bigint")
    candidates = (
        log.where((F.col("topic") == topic) & F.col("partition").isin([int(p) for p in starts]))
        .join(F.broadcast(seeds), "partition")
        .where(F.col("offset") >= F.col("_start"))
        .drop("_start")
    )
    if n <= 0:
        return candidates.withColumn("pos", F.lit(0)).limit(0)
    chosen = (candidates.select("partition", "offset").distinct()
              .orderBy("offset", "partition").limit(n)
              .withColumn("pos", (F.row_number().over(Window.orderBy("offset", "partition")) - 1).cast("int")))
    picked = candidates.join(_maybe_broadcast(chosen, n), ["partition", "offset"])
    return distinct_records(picked)


def to_json_objects(records: DataFrame) -> DataFrame:
    """One JSON object per record: topic, partition, offset, key and base64 value; nulls kept."""
    body = F.struct("topic", "partition", "offset", "key", base64_text(F.col("value")).alias("value"))
    return records.select("topic", "partition", "offset",
                          F.to_json(body, {"ignoreNullFields": "false"}).alias("json"))


INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def decode_index(records: DataFrame) -> DataFrame:
    """Decode ``value`` as a UTF-8 JSON object with an integer ``index``.

    Adds ``status`` ('ok' or 'rejected'), ``idx`` (bigint, null when rejected) and ``reason``.
    The text, the parsed document and the type of ``index`` are computed once per record as
    columns, so the branches that explain a rejection do not parse the value again.
    """
    parsed = (
        records.withColumn("_text", utf8_text(F.col("value")))
        .withColumn("_doc", parse_json_or_null(F.col("_text")))
        .withColumn("_kind", json_type(F.col("_doc"), "$.index"))
        .withColumn("_object", is_object(F.col("_doc")))
    )
    kind = F.col("_kind")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null value"))
        .when(F.col("_text").isNull(), F.lit("value is not valid UTF-8"))
        .when(F.col("_doc").isNull(), F.lit("value is not valid JSON"))
        .when(~F.col("_object"), F.lit("value is not a JSON object"))
        .when(kind.isNull(), F.lit("index is missing"))
        .when(kind == "STRING", F.lit("index is a string"))
        .when(~kind.isin(*INTEGER_TYPES), F.concat(F.lit("index is not a 64-bit integer: "), F.lower(kind)))
    )
    return (
        parsed.withColumn("reason", reason)
        .withColumn("status", F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("rejected")))
        .withColumn("idx", F.when(F.col("reason").isNull(), F.try_variant_get(F.col("_doc"), "$.index", "bigint")))
        .drop("_text", "_doc", "_kind", "_object")
    )


def fizzbuzz(idx: Column) -> Column:
    """Label of an index by the first rule that holds: 0, multiple of 15, of 3, of 5, else the number."""
    rules = [(idx == 0, "0"), (idx % 15 == 0, "fizzbuzz"), (idx % 3 == 0, "fizz"), (idx % 5 == 0, "buzz")]
    return label_by_rules(rules, idx.cast("string"))


def label_records(records: DataFrame) -> DataFrame:
    """Decoded records with their fizzbuzz label (null when rejected)."""
    decoded = decode_index(records)
    return decoded.select("topic", "partition", "offset", "status", "idx",
                          F.when(F.col("status") == "ok", fizzbuzz(F.col("idx"))).alias("label"), "reason")


def index_messages(spark: SparkSession, log: DataFrame, topic: str, key: str, n: int,
                   partition: int = 0) -> DataFrame:
    """``n`` new records ``{ "index" : i }`` for one partition, continuing after its last offset."""
    end = (log.where((F.col("topic") == topic) & (F.col("partition") == partition))
           .select(F.coalesce(F.max("offset") + 1, F.lit(0).cast("bigint")))
           .scalar())
    text = F.concat(F.lit('{ "index" : '), F.col("id").cast("string"), F.lit(" }"))
    return spark.range(max(n, 0)).select(
        F.lit(topic).alias("topic"),
        F.lit(partition).cast("int").alias("partition"),
        (end + F.col("id")).alias("offset"),
        F.lit(key).alias("key"),
        F.encode(text, "UTF-8").alias("value"),
        F.current_timestamp().alias("timestamp"),
    )


def hourly_traffic(log: DataFrame) -> DataFrame:
    """Records, null keys, distinct keys and value bytes per topic and hour of record time."""
    narrow = log.select("topic", "partition", "offset", "key", "timestamp",
                        F.coalesce(F.octet_length("value"), F.lit(0)).alias("_bytes"))
    return (
        narrow
        .groupBy("topic", F.date_trunc("hour", "timestamp").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("key").isNull()).alias("null_keys"),
            F.count_distinct("key").alias("distinct_keys"),
            F.sum("_bytes").cast("bigint").alias("value_bytes"),
        )
    )


def hot_keys(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent keys per topic, with their share of all the topic's records.

    Counting is a partial aggregation, so a key holding most of a topic costs one row per map
    task in the shuffle; the top-k window is planned as a per-task group limit before the final
    ranking.
    """
    per_key = log.select("topic", "partition", "offset", "key").groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("records"))
    totals = per_key.groupBy("topic").agg(F.sum("records").alias("_total"))
    ranked = per_key.where(F.col("key").isNotNull()).withColumn(
        "rank", F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("records"), F.asc("key"))))
    return (
        ranked.where(F.col("rank") <= k)
        .join(totals, "topic")
        .select("topic", F.col("rank").cast("int").alias("rank"), "key", "records",
                (F.col("records") / F.col("_total")).alias("share"))
    )


# Precision of the distinct-key sketches: 2^14 registers, about 0.8% standard error.
SKETCH_LG_K = 14


def distinct_key_estimates(log: DataFrame) -> DataFrame:
    """Approximate distinct non-null keys per topic, and for the whole log from the merged topic sketches."""
    sketches = log.where(F.col("key").isNotNull()).groupBy("topic").agg(
        F.hll_sketch_agg("key", SKETCH_LG_K).alias("sketch"))
    per_topic = sketches.select("topic", F.hll_sketch_estimate("sketch").alias("estimate"))
    whole = sketches.agg(F.hll_union_agg("sketch").alias("sketch")).select(
        F.lit(None).cast("string").alias("topic"), F.hll_sketch_estimate("sketch").alias("estimate"))
    return per_topic.unionByName(whole)


# Offsets per chunk when numbering a partition's offsets; bounds the rows any one window sorts.
OFFSET_CHUNK = 1 << 16


def offset_ordinals(rows: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Add ``_before``: how many real rows (``_real`` = 1) of the topic partition sort before each row.

    Rows are ordered by ``offset`` then ``_real``, so a marker row (``_real`` = 0) at an offset
    counts the real offsets strictly below it, and a real row gets its zero-based ordinal.
    Offsets are cut into fixed ranges of ``chunk`` values: counts per range, prefix-summed over the
    (few) ranges of a partition, give each range's starting count, and a running count inside
    the range gives the rest. Ranges are decided by value, so recomputation is deterministic,
    and no window holds more than one range of a partition however hot the partition is.
    Also adds ``_total``, the partition's real rows.
    """
    with_chunk = rows.withColumn("_chunk", F.floor(F.col("offset") / chunk))
    counts = with_chunk.groupBy("topic", "partition", "_chunk").agg(F.sum("_real").alias("_n"))
    earlier = Window.partitionBy("topic", "partition").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select(
        "topic", "partition", "_chunk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"),
        F.sum("_n").over(Window.partitionBy("topic", "partition")).alias("_total"))
    inside = Window.partitionBy("topic", "partition", "_chunk").orderBy("offset", "_real").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = with_chunk.withColumn("_seen", F.sum("_real").over(inside) - F.col("_real"))
    return local.join(firsts, ["topic", "partition", "_chunk"]).withColumn(
        "_before", F.col("_first") + F.col("_seen")).drop("_chunk", "_first", "_seen")


# Neighbouring offsets that share a row: one for each bit of a bigint.
WORD_BITS = 64


def _word(number: Column) -> Column:
    """``number`` divided by :data:`WORD_BITS`, rounded down."""
    return F.shiftright(number, WORD_BITS.bit_length() - 1)


def _place(number: Column) -> Column:
    """The bit of ``number`` within its word."""
    return number.bitwiseAND(F.lit(WORD_BITS - 1)).cast("int")


def _shifted(value: int, places: Column) -> Column:
    return F.call_function("shiftleft", F.lit(value).cast("bigint"), places)


def _count_below(bits: Column, place: Column) -> Column:
    """How many of the bits before ``place`` are at 1."""
    return F.bit_count(bits.bitwiseAND(F.bitwise_not(_shifted(-1, place))))


def offset_words(log: DataFrame) -> DataFrame:
    """The offsets of every topic partition, 64 neighbours to a row: bit ``i`` of ``bits`` is offset ``64 * word + i``.

    Copies of a record set the same bit. Tasks combine the rows before the shuffle, and neighbouring
    offsets are mostly written together, so far fewer rows are held and sent than the log has records.
    Each row also has its ``first_offset`` and ``last_offset``.
    """
    return log.groupBy("topic", "partition", _word(F.col("offset")).alias("word")).agg(
        F.bit_or(_shifted(1, _place(F.col("offset")))).alias("bits"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))


def answer_offset_requests(log: DataFrame, seeds: DataFrame) -> DataFrame:
    """Answer many bounded reads at once.

    ``seeds`` has ``seed_id, topic, partition, start, n``: read the ``n`` lowest distinct offsets of
    that topic partition at or after ``start``. Returns the columns of ``seeds`` without ``start``, and
    ``offset`` and ``rank``, the zero-based position within the seed's answer.

    Only the partitions that seeds name are read, from their lowest requested start. Their offsets are
    packed into words (:func:`offset_words`) and numbered (:func:`offset_ordinals`); both steps go to the
    shared checkpoint folder. A seed's answer is the records numbered ``_r0 .. _r0 + _take - 1``. Seeds
    meet words by blocks of such numbers, and only then are the words unpacked, so neither records nor
    answers are shuffled one by one.
    """
    where = ["topic", "partition"]
    kept = [c for c in seeds.columns if c != "start"]
    # One row per requested topic partition: bounded by the log's partition count, so broadcast.
    floors = seeds.groupBy(*where).agg(F.min("start").alias("_floor"))
    requested = log.select(*where, "offset").join(F.broadcast(floors), where).where(F.col("offset") >= F.col("_floor"))
    # Every seed finds the word of its start, even where the log has no offsets.
    starts = seeds.select(*where, _word(F.col("start")).alias("word"), F.lit(0).cast("bigint").alias("bits"))
    words = offset_words(requested).select(*where, "word", "bits").unionByName(starts).groupBy(*where, "word").agg(F.bit_or("bits").alias("bits"))
    shared_dir(log.sparkSession)
    # Numbering reads the words twice, so they are kept: the log is read once.
    packed = words.select(*where, F.col("word").alias("offset"), F.bit_count("bits").alias("_real"), "bits").checkpoint(eager=True)
    numbered = offset_ordinals(packed, OFFSET_CHUNK // WORD_BITS).withColumnRenamed("offset", "word").checkpoint(eager=True)

    spans = (
        seeds.withColumn("word", _word(F.col("start")))
        .join(numbered, [*where, "word"])
        .withColumn("_r0", F.col("_before") + _count_below(F.col("bits"), _place(F.col("start"))))
        .withColumn("_take", F.least(F.col("n"), F.col("_total") - F.col("_r0")))
        .where(F.col("_take") > 0)
        .select(*kept, "_r0", "_take",
                F.explode(F.sequence(_word(F.col("_r0")), _word(F.col("_r0") + F.col("_take") - 1))).alias("_block"))
    )
    blocks = numbered.where(F.col("_real") > 0).select(
        *where, "word", "bits", "_before",
        F.explode(F.sequence(_word(F.col("_before")), _word(F.col("_before") + F.col("_real") - 1))).alias("_block"))
    # Many reads of one place, and long reads, are dealt out to all tasks before their records are listed.
    tasks = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = F.col("_before") + _count_below(F.col("bits"), F.col("_place"))
    return (
        spans.join(blocks, [*where, "_block"])
        .repartition(tasks, "seed_id", "_block")
        .withColumn("_place", F.explode(F.sequence(F.lit(0), F.lit(WORD_BITS - 1))))
        .where(F.getbit("bits", F.col("_place")) == 1)
        .withColumn("rank", number - F.col("_r0"))
        .where((_word(number) == F.col("_block")) & F.col("rank").between(0, F.col("_take") - 1))
        .select(*kept, (F.col("word") * WORD_BITS + F.col("_place")).alias("offset"), "rank")
    )


# Largest answer group (requested size times partitions) merged with a plain window; larger
# groups are merged with the balanced ordered scan.
WINDOW_GROUP_ROWS = 100_000


def first_n_by_offset(answers: DataFrame, group_col: str, n_col: str, bound_col: str,
                      any_large: bool) -> DataFrame:
    """Keep each group's first ``n`` answers by (offset, partition), with ``pos``.

    ``bound_col`` is an upper bound on the group's rows known from the request. Groups within
    :data:`WINDOW_GROUP_ROWS` are ordered by a plain window; larger ones (present when
    ``any_large``) by the balanced ordered scan, so no task sorts an unbounded group.
    """
    small = answers.where(F.col(bound_col) <= WINDOW_GROUP_ROWS)
    order = Window.partitionBy(group_col).orderBy("offset", "partition")
    placed = small.withColumn("pos", F.row_number().over(order) - 1)
    if any_large:
        large = answers.where(F.col(bound_col) > WINDOW_GROUP_ROWS)
        placed = placed.unionByName(position_within(large, [group_col], ["offset", "partition"], "pos"))
    return placed.where(F.col("pos") < F.col(n_col))




def decode_messages(records: DataFrame, schema: str) -> DataFrame:
    """Decode ``value`` as a UTF-8 JSON object into the typed fields of ``schema`` (a DDL struct body).

    Adds the fields as columns plus ``status`` ('ok' or 'rejected') and ``reason``; a value that
    is null, not UTF-8, not JSON or not an object is rejected with all fields null.
    """
    typed = F.from_json(F.col("_text"), schema)
    parsed = (records.withColumn("_text", utf8_text(F.col("value")))
              .withColumn("_doc", parse_json_or_null(F.col("_text")))
              .withColumn("_object", is_object(F.col("_doc"))))
    reason = (F.when(F.col("value").isNull(), F.lit("null value"))
              .when(F.col("_text").isNull(), F.lit("value is not valid UTF-8"))
              .when(F.col("_doc").isNull(), F.lit("value is not valid JSON"))
              .when(~F.col("_object"), F.lit("value is not a JSON object")))
    decoded = parsed.withColumn("reason", reason).withColumn(
        "_fields", F.when(F.col("reason").isNull(), typed))
    fields = [f.name for f in decoded.schema["_fields"].dataType.fields]
    return decoded.select(
        *[c for c in records.columns], *[F.col("_fields").getField(f).alias(f) for f in fields],
        F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"), "reason")


def label_by_rules(rules: list[tuple[Column, str]], default: Column) -> Column:
    """The label of the first rule whose condition holds, else ``default`` (rules are tried in order)."""
    label = default
    for condition, name in reversed(rules):
        label = F.when(condition, F.lit(name)).otherwise(label)
    return label


def keyed_messages(spark: SparkSession, log: DataFrame, rows: DataFrame, topic: str, key: Column,
                   order_by: list[str], partition: int = 0) -> DataFrame:
    """Records that publish every row of ``rows`` as a JSON message under ``key`` to one topic partition.

    Offsets continue after the partition's last one in the order of ``order_by`` (which should
    be total); the value is the row as a JSON object in UTF-8.
    """
    end = (log.where((F.col("topic") == topic) & (F.col("partition") == partition))
           .select(F.coalesce(F.max("offset") + 1, F.lit(0).cast("bigint"))).scalar())
    body = rows.select(key.alias("_key"), F.to_json(F.struct(*[F.col(c) for c in rows.columns])).alias("_json"),
                       *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)], F.lit(1).alias("_g"))
    placed = position_within(body, ["_g"], [f"_o{i}" for i in range(len(order_by))], "_pos")
    return placed.select(
        F.lit(topic).alias("topic"), F.lit(partition).cast("int").alias("partition"),
        (end + F.col("_pos")).alias("offset"), F.col("_key").cast("string").alias("key"),
        F.encode(F.col("_json"), "UTF-8").alias("value"), F.current_timestamp().alias("timestamp"))


def publish_batches(log: DataFrame) -> DataFrame:
    """Batches of every topic partition, whose messages count their ``index`` from 0, and what is wrong in them.

    A batch starts at a partition's first record and at each index 0. One balanced ordered scan numbers
    records and batches, so a partition that holds most of the log is shared by many tasks. In a sound
    batch, index and number differ by the same amount throughout; records are counted by that difference
    first, which leaves about one row for each batch.
    """
    where = ["topic", "partition"]
    records = decode_index(log.select(*where, "offset", "value")).select(*where, "offset", "idx").distinct()
    scanned = running_sums(records, where, ["offset"], {"_batch": F.coalesce((F.col("idx") == 0).cast("bigint"), F.lit(0)), "_n": F.lit(1).cast("bigint")})
    same = scanned.groupBy(*where, "_batch", (F.col("_n") - F.col("idx")).alias("_shift")).agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.min("_n").alias("_first"), F.count("*").alias("records"))
    start = F.min("_first").over(Window.partitionBy(*where, "_batch"))
    counted = same.withColumn("_start", start).groupBy(*where, "_batch").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("records").alias("records"),
        F.sum(F.when(F.col("_shift").isNull(), F.col("records")).otherwise(0)).alias("unreadable"),
        F.sum(F.when(F.col("_shift") != F.col("_start"), F.col("records")).otherwise(0)).alias("misplaced"))
    return counted.drop("_batch").withColumn("intact", (F.col("unreadable") == 0) & (F.col("misplaced") == 0))
