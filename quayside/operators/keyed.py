"""Bulk operators over a keyed store's command log.

The change log has ``seq, ts, key, op, field, member, value, amount, ttl_ms``. ``seq`` orders
all changes; rows sharing a ``seq`` are copies of one change. ``op`` is matched without regard
to case; keys, fields, members and values are compared exactly.

Every operator derives the state the commands leave behind without replaying them one by one:
a state is fixed by its last *anchor* (an unconditional write, removal or reset) plus what
follows it, so each is found with aggregations (``max_by`` on ``seq``) and equi-joins. Those
plan as partial-then-final aggregation, so a hot key costs one row per map task in a shuffle.
Per-group order (ranks, positions, running values) uses the range-partitioned scans of
:mod:`quayside.operators.scan`, which split a hot group across tasks instead of sending it to one.
Joins of row-level data with per-key tables are left to adaptive execution: it broadcasts the
per-key side when its measured size is small and otherwise splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.glob import glob_prefix, glob_regex, glob_suffix, matches_glob
from quayside.operators.scan import position_within, running_sum, running_sums
from quayside.session import shared_dir

COUNTER_OPS = ("incrby", "decrby", "incrbyfloat")
CHANNEL_OPS = ("subscribe", "unsubscribe", "psubscribe", "publish")
# Columns each family of commands reads.
COUNTER_COLUMNS = ("seq", "key", "op", "value", "amount")
VALUE_COLUMNS = ("seq", "key", "op", "value", "amount")
INTEGER_TEXT = r"^-?[0-9]+\z"
NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def commands(changes: DataFrame, ops: tuple[str, ...] | list[str], copies_matter: bool = True,
             columns: tuple[str, ...] | None = None) -> DataFrame:
    """Changes whose lower-cased ``op`` is one of ``ops``, one row per ``seq``, keeping ``columns``.

    Copies of a change are identical rows, so a hash ``distinct`` over the kept columns removes
    them; it partitions on whole rows, where no value is hot. Operators whose result is decided
    by the last change alone (``max_by`` on ``seq``) are not affected by copies and pass
    ``copies_matter=False`` to save that shuffle.
    """
    ch = changes.withColumn("op", F.lower("op")).where(F.col("op").isin(*ops))
    if columns is not None:
        ch = ch.select(*columns)
    return ch.distinct() if copies_matter else ch


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder, for results used by two branches of a plan."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _last_seq(df: DataFrame, group_cols: list[str], name: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(F.max("seq").alias(name))


# ---------------------------------------------------------------- sets


def set_members(changes: DataFrame, with_size: bool = True) -> DataFrame:
    """Current members of every set after ``sadd``, ``srem`` and ``del``; with the set's ``size``.

    A member is present when its last add or remove is an add that comes after the key's last
    ``del``. Changes without a member do nothing. Callers that do not need the size pass
    ``with_size=False`` and get a lazy plan without the size join.
    """
    ch = commands(changes, ("sadd", "srem", "del"), copies_matter=False)
    dels = _last_seq(ch.where(F.col("op") == "del"), ["key"], "_del")
    last = (
        ch.where(F.col("op").isin("sadd", "srem") & F.col("member").isNotNull())
        .groupBy("key", "member")
        .agg(F.max_by("op", "seq").alias("_op"), F.max("seq").alias("_seq"))
    )
    present = (
        last.join(dels, "key", "left")
        .where((F.col("_op") == "sadd") & (F.col("_del").isNull() | (F.col("_seq") > F.col("_del"))))
        .select("key", "member")
    )
    if not with_size:
        return present
    present = materialize(present)
    sizes = present.groupBy("key").agg(F.count(F.lit(1)).alias("size"))
    return present.join(sizes, "key")


def set_union(members: DataFrame, keys: Column) -> DataFrame:
    """Distinct members of the sets whose key satisfies ``keys``."""
    return members.where(keys).select("member").distinct()


def set_intersect(members: DataFrame, keys: list[str]) -> DataFrame:
    """Members present in every listed set; a missing key is an empty set, so nothing qualifies."""
    wanted = list(dict.fromkeys(keys))
    return (
        members.where(F.col("key").isin(*wanted))
        .groupBy("member")
        .agg(F.count_distinct("key").alias("_n"))
        .where(F.col("_n") == len(wanted))
        .select("member")
    )


def set_difference(members: DataFrame, first: str, others: list[str]) -> DataFrame:
    """Members of set ``first`` that belong to none of ``others``."""
    base = members.where(F.col("key") == first).select("member")
    if not others:
        return base
    rest = members.where(F.col("key").isin(*others)).select("member")
    return base.join(rest, "member", "left_anti")


def sort_by_weights(members: DataFrame, weights: DataFrame) -> DataFrame:
    """Members of every set ordered by an external weight (``member, weight``; missing counts 0).

    Order within a key: weight descending, then member ascending; ``pos`` is zero-based.
    """
    weighted = members.join(weights, "member", "left").select(
        "key", "member", F.coalesce(F.col("weight"), F.lit(0.0)).alias("weight"))
    return position_within(weighted, ["key"], [F.desc("weight"), F.asc("member")], "pos")


def sample_members(members: DataFrame, n: int, seed: int) -> DataFrame:
    """Up to ``n`` pseudo-random members per key, repeatable for a ``seed``.

    The draw orders each key's members by a hash of (seed, key, member), so it does not depend
    on partitioning; the per-key limit is applied on each map task before the shuffle.
    """
    draw = F.xxhash64(F.lit(seed), F.col("key"), F.col("member"))
    ranked = members.withColumn(
        "_r", F.row_number().over(Window.partitionBy("key").orderBy(draw, F.col("member"))))
    return ranked.where(F.col("_r") <= n).select("key", "member")


# ---------------------------------------------------------------- strings


def _value_anchor(ch: DataFrame) -> DataFrame:
    """Per key, the last unconditional change (``set`` or ``del``)."""
    return (
        ch.where(F.col("op").isin("set", "del"))
        .groupBy("key")
        .agg(F.max_by(F.struct("op", "value"), "seq").alias("_u"), F.max("seq").alias("_useq"))
    )


def apply_value_changes(ch: DataFrame) -> DataFrame:
    """Value per key after ``set``, ``setnx``, ``setxx`` and ``del`` (``ch`` already normalized).

    Returns ``key, has_value, value`` for every key seen in ``ch``.

    After the last unconditional change the key either holds a value (then every later
    ``setxx`` applies and the last one wins) or not (then the first later ``setnx`` stores its
    value and the ``setxx`` after that apply).
    """
    ch = ch.where(F.col("op").isin("set", "setnx", "setxx", "del"))
    start = _value_anchor(ch).select("key", "_useq", (F.col("_u.op") == "set").alias("_held"), F.col("_u.value").alias("_base"))
    conditional = (
        ch.where(F.col("op").isin("setnx", "setxx"))
        .join(start.select("key", "_useq", "_held"), "key", "left")
        .where(F.col("_useq").isNull() | (F.col("seq") > F.col("_useq")))
    )
    first_nx = (
        conditional.where((F.col("op") == "setnx") & ~F.coalesce(F.col("_held"), F.lit(False)))
        .groupBy("key")
        .agg(F.min_by(F.struct(F.col("value").alias("v")), "seq").alias("_nx"), F.min("seq").alias("_nxseq"))
    )
    with_nx = conditional.join(first_nx.select("key", "_nxseq"), "key", "left")
    last_xx = (
        with_nx.where(
            (F.col("op") == "setxx")
            & (F.coalesce(F.col("_held"), F.lit(False)) | (F.col("seq") > F.col("_nxseq"))))
        .groupBy("key")
        .agg(F.max_by(F.struct(F.col("value").alias("v")), "seq").alias("_xx"))
    )
    held = F.coalesce(F.col("_held"), F.lit(False))
    return (
        start.join(first_nx, "key", "full")
        .join(last_xx, "key", "full")
        .select(
            "key",
            (held | F.col("_nxseq").isNotNull()).alias("has_value"),
            F.when(F.col("_xx").isNotNull(), F.col("_xx.v"))
            .when(held, F.col("_base"))
            .otherwise(F.col("_nx.v")).alias("value"),
        )
    )


def latest_values(changes: DataFrame) -> DataFrame:
    """Current value of every key that holds one after sets, conditional sets and deletes."""
    ch = commands(changes, ("set", "setnx", "setxx", "del"), copies_matter=False)
    return apply_value_changes(ch).where(F.col("has_value")).select("key", "value")


def _counter_rows(ch: DataFrame) -> DataFrame:
    """Counter-relevant rows with ``_reset`` (readable set or del), ``_base`` and signed ``_delta``.

    An increment without an amount is left out: it does nothing and creates no key.
    """
    number = F.when(F.col("value").rlike(NUMBER_TEXT), F.col("value").try_cast("double"))
    return ch.where(~F.col("op").isin(*COUNTER_OPS) | F.col("amount").isNotNull()).select(
        "seq", "key", "op",
        (((F.col("op") == "set") & number.isNotNull()) | (F.col("op") == "del")).alias("_reset"),
        F.when(F.col("op") == "set", number).when(F.col("op") == "del", F.lit(0.0)).alias("_base"),
        F.when(F.col("op") == "decrby", -F.col("amount"))
        .when(F.col("op").isin("incrby", "incrbyfloat"), F.col("amount")).alias("_delta"),
    )


def apply_counter_changes(ch: DataFrame) -> DataFrame:
    """Counter per key after increments, decrements, resets by ``set`` and ``del``.

    Returns ``key, counter, live`` for every key seen; ``live`` means a counter command came
    after the key's last ``del``. A ``set`` whose value is not a number, and an increment without an amount, do nothing.
    """
    rows = _counter_rows(ch.where(F.col("op").isin("set", "del", *COUNTER_OPS)))
    anchors = rows.where(F.col("_reset")).groupBy("key").agg(
        F.max_by("_base", "seq").alias("_abase"), F.max("seq").alias("_aseq"))
    dels = _last_seq(rows.where(F.col("op") == "del"), ["key"], "_dseq")
    counted = (
        rows.where(F.col("op").isin(*COUNTER_OPS))
        .join(anchors, "key", "left")
        .join(dels, "key", "left")
        .groupBy("key")
        .agg(
            F.sum(F.when(F.col("_aseq").isNull() | (F.col("seq") > F.col("_aseq")), F.col("_delta")))
            .alias("_sum"),
            F.count_if(F.col("_dseq").isNull() | (F.col("seq") > F.col("_dseq"))).alias("_live_ops"),
        )
    )
    state = anchors.join(dels, "key", "full").join(counted, "key", "full")
    base = F.coalesce(F.col("_abase"), F.lit(0.0))
    live = F.coalesce(F.col("_live_ops"), F.lit(0)) > 0
    return state.select(
        "key",
        (base + F.coalesce(F.col("_sum"), F.lit(0.0))).alias("counter"),
        live.alias("live"),
    )


def counters(changes: DataFrame) -> DataFrame:
    """Counter value of every key with a counter command after its last ``del``."""
    ch = commands(changes, ("set", "del", *COUNTER_OPS), columns=COUNTER_COLUMNS)
    return apply_counter_changes(ch).where(F.col("live")).select("key", F.col("counter").alias("value"))


def changes_that_last(changes: DataFrame) -> DataFrame:
    """The value and counter changes that can still matter, whichever other changes are added later.

    Dropped are changes that a later one of the same key has made irrelevant for good: conditional sets
    before an unconditional change, increments before a reset, and writes before another write. What is
    left gives the same values and counters as ``changes``, also together with what is left of other parts
    of the log, in any order and with any copies.
    """
    ch = commands(changes, ("set", "setnx", "setxx", "del", *COUNTER_OPS), columns=VALUE_COLUMNS)
    resets = F.when(F.col("op") == "del", F.lit(True)).when(F.col("op") == "set", F.col("value").rlike(NUMBER_TEXT))
    counted = F.col("op").isin(*COUNTER_OPS) & F.col("amount").isNotNull()

    def last(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("seq")))

    marks = ch.groupBy("key").agg(
        last(F.col("op").isin("set", "del")).alias("_write"), last(resets).alias("_reset"), last(F.col("op") == "del").alias("_del"),
        last(F.col("op") == "setxx").alias("_xx"), last(counted).alias("_count"))

    def after(mark: str) -> Column:
        return F.col(mark).isNull() | (F.col("seq") > F.col(mark))

    # The last increment shows that the counter lives, even if a reset came after it.
    return ch.join(marks, "key").where(
        F.when(F.col("op").isin("set", "del"), F.array_contains(F.array("_write", F.coalesce("_reset", "_write"), F.coalesce("_del", "_write")), F.col("seq")))
        .when(F.col("op") == "setnx", after("_write"))
        .when(F.col("op") == "setxx", after("_write") & (F.col("seq") == F.col("_xx")))
        .otherwise(counted & (after("_reset") | (F.col("seq") == F.col("_count"))))
    ).select(*VALUE_COLUMNS)


def counter_history(changes: DataFrame) -> DataFrame:
    """Value of the counter just before and just after each change of a counter key.

    Rows: every counter command, and every ``set`` or ``del`` of a key that has counter
    commands. One balanced ordered scan sums the increments since the last reset, so amounts before a
    reset never touch those after. The same scan removes copies of a change.
    """
    ch = commands(changes, ("set", "del", *COUNTER_OPS), copies_matter=False, columns=COUNTER_COLUMNS)
    rows = _counter_rows(ch)
    counter_keys = rows.where(F.col("op").isin(*COUNTER_OPS)).select("key").distinct()
    is_set = F.col("_reset") & (F.col("op") == "set")
    scanned = running_sums(rows.join(counter_keys, "key", "left_semi"), ["key"], ["seq"], {
        "_start": F.when(F.col("_reset"), F.col("_base")).otherwise(F.lit(0.0)),
        "_sum": F.when(F.col("_reset"), F.lit(0.0)).otherwise(F.coalesce("_delta", F.lit(0.0))),
        "_shown": (is_set | (~F.col("_reset") & F.col("_delta").isNotNull())).cast("bigint"),
    }, earlier=True, restart=F.col("_reset"), copies=True)
    return scanned.select(
        "seq", "key",
        F.when(F.col("_shown_earlier") > 0, F.col("_start_earlier") + F.col("_sum_earlier")).alias("value_before"),
        F.when(F.col("_shown") > 0, F.col("_start") + F.col("_sum")).alias("value_after"))


def _plus_ms(ts: Column, ms: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + ms * F.lit(1000))


def keys_alive(changes: DataFrame, as_of: Column) -> DataFrame:
    """String keys alive at ``as_of`` under ``set``, ``del``, ``expire`` and ``persist``.

    Only changes with ``ts <= as_of`` count. After a key's last ``set`` or ``del`` only
    ``expire`` and ``persist`` remain; each replaces the expiry, so the expiry in force before
    any of them comes from the one just before it. The key lapses at the first such change
    whose ``ts`` is at or past the expiry in force, or at an ``expire`` without a positive ttl.
    Only that short tail after the last write is ordered per key.
    """
    ch = commands(changes.where(F.col("ts") <= as_of), ("set", "del", "expire", "persist"),
                  columns=("seq", "ts", "key", "op", "value", "ttl_ms"))
    anchors = (
        ch.where(F.col("op").isin("set", "del"))
        .groupBy("key")
        .agg(F.max_by(F.struct("op", "value", "ts", "ttl_ms"), "seq").alias("_w"), F.max("seq").alias("_wseq"))
        .where(F.col("_w.op") == "set")
    )
    first_expiry = F.when(F.col("_w.ttl_ms") > 0, _plus_ms(F.col("_w.ts"), F.col("_w.ttl_ms")))
    tail = (
        ch.where((F.col("op") == "persist") | ((F.col("op") == "expire") & F.col("ttl_ms").isNotNull()))
        .join(anchors.select("key", "_wseq", first_expiry.alias("_e0")), "key")
        .where(F.col("seq") > F.col("_wseq"))
    )
    expiry_after = F.when(F.col("op") == "persist", F.lit(None).cast("timestamp")).when(
        F.col("ttl_ms") > 0, _plus_ms(F.col("ts"), F.col("ttl_ms")))
    per_key = Window.partitionBy("key").orderBy("seq")
    stepped = tail.withColumn("_after", expiry_after).withColumn(
        "_in_force", F.coalesce(F.lag(F.struct(F.col("_after").alias("e")), 1).over(per_key),
                                F.struct(F.col("_e0").alias("e"))).getField("e"))
    lapse = (
        (F.col("_in_force").isNotNull() & (F.col("_in_force") <= F.col("ts")))
        | ((F.col("op") == "expire") & ~F.coalesce(F.col("ttl_ms") > 0, F.lit(False)))
    )
    tails = stepped.groupBy("key").agg(
        F.count_if(lapse).alias("_lapses"),
        F.max_by(F.struct(F.col("_after").alias("e")), "seq").getField("e").alias("_final"),
        F.count(F.lit(1)).alias("_n"),
    )
    alive = anchors.join(tails, "key", "left").select(
        "key", F.col("_w.value").alias("value"),
        F.when(F.coalesce(F.col("_n"), F.lit(0)) > 0, F.col("_final")).otherwise(first_expiry).alias("expires_at"),
        F.coalesce(F.col("_lapses"), F.lit(0)).alias("_lapses"),
    )
    return alive.where((F.col("_lapses") == 0) & (F.col("expires_at").isNull() | (F.col("expires_at") > as_of))).select(
        "key", "value", "expires_at",
        ((F.unix_micros("expires_at") - F.unix_micros(as_of)) / F.lit(1000)).cast("bigint").alias("remaining_ms"),
    )


def keys_matching(changes: DataFrame, pattern: str) -> DataFrame:
    """Distinct keys matching a wildcard pattern."""
    return changes.select("key").where(matches_glob(F.col("key"), pattern)).distinct()


# ---------------------------------------------------------------- hashes


def hash_fields(changes: DataFrame) -> DataFrame:
    """Current fields of every hash after ``hset``, ``hdel``, ``hincrby`` and ``del``, with field counts.

    A field's anchor is its last ``hset`` or ``hdel`` or the key's last ``del``, whichever is
    latest. After an ``hset`` anchor, increments apply only when the stored text is an integer.
    After a removal, the field reappears with the sum of the increments that follow. A field can
    hold null. Increments whose sum leaves the range of 64 bits do nothing.
    """
    ch = commands(changes, ("hset", "hdel", "hincrby", "del"), columns=("seq", "key", "op", "field", "value", "amount"))
    dels = _last_seq(ch.where(F.col("op") == "del"), ["key"], "_dseq")
    fields = ch.where(F.col("op") != "del").where(F.col("field").isNotNull())
    anchors = (
        fields.where(F.col("op").isin("hset", "hdel"))
        .groupBy("key", "field")
        .agg(F.max_by(F.struct("op", "value"), "seq").alias("_a"), F.max("seq").alias("_aseq"))
    )
    incs = fields.where((F.col("op") == "hincrby") & F.col("amount").isNotNull()).select(
        "key", "field", "seq", "amount")
    groups = anchors.join(incs.select("key", "field").distinct(), ["key", "field"], "full").join(dels, "key", "left")
    anchored = groups.select(
        "key", "field",
        F.when(F.col("_dseq").isNotNull() & (F.col("_aseq").isNull() | (F.col("_dseq") > F.col("_aseq"))),
               F.col("_dseq")).otherwise(F.col("_aseq")).alias("_cut"),
        F.when(F.col("_aseq").isNotNull() & (F.col("_dseq").isNull() | (F.col("_aseq") > F.col("_dseq")))
               & (F.col("_a.op") == "hset"), F.struct(F.col("_a.value").alias("text"))).alias("_held"),
    )
    sums = (
        incs.join(anchored.select("key", "field", "_cut"), ["key", "field"])
        .where(F.col("_cut").isNull() | (F.col("seq") > F.col("_cut")))
        .groupBy("key", "field")
        .agg(F.sum("amount").alias("_sum"))
    )
    merged = anchored.join(sums, ["key", "field"], "left")
    text, added = F.col("_held.text"), F.col("_sum").try_cast("bigint")
    summed = F.try_add(F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint")), added).cast("string")
    value = F.when(F.col("_held").isNotNull(), F.coalesce(summed, text)).otherwise(added.cast("string"))
    present = materialize(merged.where(F.col("_held").isNotNull() | added.isNotNull()).select("key", "field", value.alias("value")))
    sizes = present.groupBy("key").agg(F.count(F.lit(1)).cast("int").alias("n_fields"))
    return present.join(sizes, "key")


# ---------------------------------------------------------------- sketches and bitmaps

# Precision of the distinct-member sketches: 2^14 registers, about 0.8% standard error.
SKETCH_LG_K = 14


def distinct_member_estimates(changes: DataFrame) -> DataFrame:
    """Approximate distinct ``pfadd`` members per key, and for all keys from the merged sketches."""
    adds = changes.where((F.lower("op") == "pfadd") & F.col("member").isNotNull())
    sketches = adds.groupBy("key").agg(F.hll_sketch_agg("member", SKETCH_LG_K).alias("sketch"))
    per_key = sketches.select("key", F.hll_sketch_estimate("sketch").alias("estimate"))
    whole = sketches.agg(F.hll_union_agg("sketch").alias("sketch")).select(
        F.lit(None).cast("string").alias("key"), F.hll_sketch_estimate("sketch").alias("estimate"))
    return per_key.unionByName(whole)


def bits_set(changes: DataFrame) -> DataFrame:
    """``key`` and ``pos`` of every bit at 1; the last ``setbit`` of a position decides."""
    writes = changes.where((F.lower("op") == "setbit") & F.col("member").rlike(r"^[0-9]+\z") & F.col("value").isin("0", "1"))
    return (
        writes.select("key", F.col("member").try_cast("bigint").alias("pos"), "seq", "value")
        .where(F.col("pos").isNotNull())
        .groupBy("key", "pos")
        .agg(F.max_by("value", "seq").alias("bit"))
        .where(F.col("bit") == "1").select("key", "pos")
    )


# Positions in one word of a packed bitmap; half a bigint, so that no arithmetic on words overflows.
WORD_BITS = 32
FULL_WORD = (1 << WORD_BITS) - 1


def _first_bit(word: Column) -> Column:
    """The lowest position at 1 in a word that has one."""
    return F.bit_count(word.bitwiseAND(-word) - 1)


def bitmap_range(changes: DataFrame, first_byte: int, last_byte: int) -> DataFrame:
    """Bits at 1 of every bitmap within a range of bytes, and the first position there at 1 and at 0.

    ``*any*`` and ``*all*`` combine all bitmaps. Positions are packed into words before anything is counted,
    combined or searched. The first position at 0 lies in the first word that isn't full, or that isn't
    stored: then the word before it is, unless it is the range's first.
    """
    lo, hi = 8 * first_byte, 8 * last_byte + 7
    first, last = lo // WORD_BITS, hi // WORD_BITS
    keys = changes.where(F.lower("op") == "setbit").select("key").distinct()
    words = (
        bits_set(changes).where(F.col("pos").between(lo, hi))
        .groupBy("key", F.floor(F.col("pos") / WORD_BITS).alias("word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("pos") % WORD_BITS).cast("int"))).alias("bits"))
    )
    total = keys.select(F.count(F.lit(1))).scalar()
    across = words.groupBy("word").agg(F.bit_or("bits").alias("any"), F.bit_and("bits").alias("all"), F.count(F.lit(1)).alias("n"))
    across = across.withColumn("total", total).select("word", F.inline(F.array(
        F.struct(F.lit("*any*").alias("key"), F.col("any").alias("bits")),
        F.struct(F.lit("*all*").alias("key"), F.when(F.col("n") == F.col("total"), F.col("all")).otherwise(0).alias("bits")))))
    stored = materialize(words.unionByName(across))
    # Positions of the first and last word that lie outside the range count as taken in the search for a 0.
    outside = F.when(F.col("word") == first, F.lit((1 << lo % WORD_BITS) - 1)).otherwise(0).bitwiseOR(
        F.when(F.col("word") == last, F.lit(FULL_WORD & ~((2 << hi % WORD_BITS) - 1))).otherwise(0))
    clear = F.lit(FULL_WORD) - F.col("bits").bitwiseOR(outside)
    start = F.col("word") * WORD_BITS
    found = stored.groupBy("key").agg(
        F.sum(F.bit_count("bits")).alias("bits"),
        F.min(F.when(F.col("bits") != 0, start + _first_bit(F.col("bits")))).alias("first_set"),
        F.min(F.when(clear != 0, start + _first_bit(clear))).alias("not_full"),
        F.min("word").alias("lowest"))
    gaps = (
        stored.where(F.col("word") < last).select("key", (F.col("word") + 1).alias("word")).join(stored, ["key", "word"], "left_anti")
        .groupBy("key").agg((F.min("word") * WORD_BITS).alias("gap"))
    )
    extra = keys.sparkSession.createDataFrame([("*any*",), ("*all*",)], "key string")
    return keys.unionByName(extra).join(found, "key", "left").join(gaps, "key", "left").select(
        "key", F.coalesce("bits", F.lit(0)).cast("bigint").alias("bits"), "first_set",
        F.when(F.coalesce(F.col("lowest") > first, F.lit(True)), F.lit(lo)).otherwise(F.least("not_full", "gap")).cast("bigint").alias("first_clear"))


def bitmap_summary(changes: DataFrame) -> DataFrame:
    """Bits at 1 per bitmap key and their smallest position; plus ``*any*`` and ``*all*`` across keys.

    The last ``setbit`` per (key, position) decides the bit. ``*all*`` counts positions at 1 in
    every key that has a ``setbit``; keys whose bits are all 0 count too. The number of keys is
    a scalar subquery, so positions are never paired with keys.
    """
    on = bits_set(changes)
    keys = changes.where(F.lower("op") == "setbit").select("key").distinct()
    per_key = keys.join(
        on.groupBy("key").agg(F.count(F.lit(1)).alias("bits"), F.min("pos").alias("first_bit")), "key", "left"
    ).select("key", F.coalesce(F.col("bits"), F.lit(0)).alias("bits"), "first_bit")
    by_pos = on.groupBy("pos").agg(F.count(F.lit(1)).alias("_keys"))
    total = keys.select(F.count(F.lit(1))).scalar()
    cohorts = by_pos.withColumn("_total", total).agg(
        F.count(F.lit(1)).alias("_any"), F.min("pos").alias("_any_first"),
        F.count_if(F.col("_keys") == F.col("_total")).alias("_all"),
        F.min(F.when(F.col("_keys") == F.col("_total"), F.col("pos"))).alias("_all_first"),
    )
    extra = cohorts.select(F.inline(F.array(
        F.struct(F.lit("*any*").alias("key"), F.col("_any").alias("bits"), F.col("_any_first").alias("first_bit")),
        F.struct(F.lit("*all*").alias("key"), F.col("_all").alias("bits"), F.col("_all_first").alias("first_bit")),
    )))
    return per_key.unionByName(extra)


# ---------------------------------------------------------------- scored sets


def scores(changes: DataFrame, with_count: bool = True) -> DataFrame:
    """Current score of every member of every scored set, with the set's member count.

    A member's anchor is its last ``zadd`` (with an amount) or ``zrem``, or the key's last
    ``del``, whichever is latest; ``zincrby`` amounts after it are added to the anchor's score
    (0 after a removal, where at least one increment must follow for the member to exist).
    Callers that do not need ``members`` pass ``with_count=False`` and get a lazy plan.
    """
    ch = commands(changes, ("zadd", "zincrby", "zrem", "del"), columns=("seq", "key", "op", "member", "amount"))
    dels = _last_seq(ch.where(F.col("op") == "del"), ["key"], "_dseq")
    members = ch.where((F.col("op") != "del") & F.col("member").isNotNull())
    is_anchor = (F.col("op") == "zrem") | ((F.col("op") == "zadd") & F.col("amount").isNotNull())
    per_member = members.groupBy("key", "member").agg(
        F.max_by(F.when(is_anchor, F.struct("op", "amount")), F.when(is_anchor, F.col("seq"))).alias("_a"),
        F.max(F.when(is_anchor, F.col("seq"))).alias("_aseq"),
    )
    anchored = per_member.join(dels, "key", "left").select(
        "key", "member",
        F.greatest("_aseq", "_dseq").alias("_cut"),
        F.when(F.col("_aseq").isNotNull() & (F.col("_dseq").isNull() | (F.col("_aseq") > F.col("_dseq")))
               & (F.col("_a.op") == "zadd"), F.col("_a.amount")).alias("_base"),
    )
    incs = members.where((F.col("op") == "zincrby") & F.col("amount").isNotNull()).select(
        "key", "member", "seq", "amount")
    sums = (
        incs.join(anchored.select("key", "member", "_cut"), ["key", "member"])
        .where(F.col("_cut").isNull() | (F.col("seq") > F.col("_cut")))
        .groupBy("key", "member")
        .agg(F.sum("amount").alias("_sum"))
    )
    present = (
        anchored.join(sums, ["key", "member"], "left")
        .where(F.col("_base").isNotNull() | F.col("_sum").isNotNull())
        .select("key", "member",
                (F.coalesce(F.col("_base"), F.lit(0.0)) + F.coalesce(F.col("_sum"), F.lit(0.0))).alias("score"))
    )
    if not with_count:
        return present
    present = materialize(present)
    sizes = present.groupBy("key").agg(F.count(F.lit(1)).alias("members"))
    return present.join(sizes, "key")


def rank_members(score_table: DataFrame) -> DataFrame:
    """Zero-based rank within each key by score, then member, ascending; balanced for hot keys."""
    return position_within(score_table.select("key", "member", "score"), ["key"], ["score", "member"], "rank")


def top_members(score_table: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scored members per key (ties by member, descending), ranked from 0.

    The per-key limit is planned as a group limit on each map task before the shuffle, so a hot
    key sends at most ``k`` rows per task.
    """
    order = Window.partitionBy("key").orderBy(F.desc("score"), F.desc("member"))
    ranked = score_table.withColumn("_r", F.row_number().over(order))
    return ranked.where(F.col("_r") <= k).select(
        "key", (F.col("_r") - 1).cast("int").alias("rank"), "member", "score")


def members_in_range(score_table: DataFrame, lo: float, hi: float) -> DataFrame:
    """Members with ``lo <= score <= hi``, their position among them by score then member, and their count."""
    within = score_table.where(F.col("score").between(lo, hi)).select("key", "member", "score")
    return position_within(within, ["key"], ["score", "member"], "pos", size_name="in_range")


def combine_scores(score_table: DataFrame, weights: Column) -> DataFrame:
    """Weighted union: per member, the sum of weight times score over the keys holding it."""
    return score_table.groupBy("member").agg(
        F.sum(weights * F.col("score")).alias("score"), F.count(F.lit(1)).alias("n_keys"))


# ---------------------------------------------------------------- lists


def list_contents(changes: DataFrame) -> DataFrame:
    """Final contents of every list from ``lpush`` and ``rpush`` after the key's last ``del``.

    Head pushes come first, latest first; then tail pushes, earliest first. Positions come
    from one balanced ordered scan, which also yields each list's length.
    """
    ch = commands(changes, ("lpush", "rpush", "del"), columns=("seq", "key", "op", "value"))
    dels = _last_seq(ch.where(F.col("op") == "del"), ["key"], "_dseq")
    pushes = (
        ch.where(F.col("op") != "del")
        .join(dels, "key", "left")
        .where(F.col("_dseq").isNull() | (F.col("seq") > F.col("_dseq")))
        .select("key", "value",
                F.when(F.col("op") == "lpush", F.lit(0)).otherwise(F.lit(1)).alias("_side"),
                F.when(F.col("op") == "lpush", -F.col("seq")).otherwise(F.col("seq")).alias("_ord"))
    )
    placed = position_within(pushes, ["key"], ["_side", "_ord"], "pos", size_name="length")
    return placed.select("key", "pos", "value", "length")


# ---------------------------------------------------------------- channels


def message_receivers(changes: DataFrame) -> DataFrame:
    """Receivers of every ``publish``: channel subscribers plus matching pattern subscriptions.

    Channel subscriptions change state only on a real transition (a repeated ``subscribe`` does
    nothing), found per (channel, client). Pattern subscriptions start at their first
    ``psubscribe``. Patterns are matched against the distinct published channels with
    equi-joins on their literal ends plus ``rlike``. One balanced running count per channel and per
    pattern gives the subscriptions at each publish, which is counted once for its channel and once
    for each pattern that matches it. So the rows grow with the messages and the subscriptions, not
    with the channels times the subscriptions.
    """
    ch = materialize(commands(changes, CHANNEL_OPS, columns=("seq", "key", "op", "member")))
    subs = ch.where(F.col("op").isin("subscribe", "unsubscribe") & F.col("member").isNotNull())
    per_client = Window.partitionBy("key", "member").orderBy("seq")
    transitions = (
        subs.withColumn("_on", F.col("op") == "subscribe")
        .withColumn("_was", F.coalesce(F.lag("_on").over(per_client), F.lit(False)))
        .where(F.col("_on") != F.col("_was"))
        .select(F.lit(False).alias("_by_pattern"), F.col("key").alias("_name"), "seq",
                F.when(F.col("_on"), F.lit(1)).otherwise(F.lit(-1)).cast("bigint").alias("_d"))
    )
    publishes = ch.where(F.col("op") == "publish").select("key", "seq", "member")
    starts = (
        ch.where((F.col("op") == "psubscribe") & F.col("member").isNotNull())
        .groupBy(F.col("key").alias("pattern"), "member")
        .agg(F.min("seq").alias("seq"))
    )
    matches = pattern_matches(publishes.select("key").distinct(), starts.select("pattern").distinct())
    pattern_starts = starts.select(F.lit(True).alias("_by_pattern"), F.col("pattern").alias("_name"), "seq", F.lit(1).cast("bigint").alias("_d"))
    sent = (publishes.select(F.lit(False).alias("_by_pattern"), F.col("key").alias("_name"), "*")
            .unionByName(publishes.join(matches, "key").select(F.lit(True).alias("_by_pattern"), F.col("pattern").alias("_name"), *publishes.columns))
            .withColumn("_d", F.lit(0).cast("bigint")).withColumn("_pub", F.lit(True)))
    events = transitions.unionByName(pattern_starts).withColumn("_pub", F.lit(False)).unionByName(sent, allowMissingColumns=True)
    counted = running_sum(events, ["_by_pattern", "_name"], ["seq", "_pub"], F.col("_d"), "_active")
    return counted.where(F.col("_pub")).groupBy(*publishes.columns).agg(F.sum("_active").alias("receivers")).select("seq", "key", "receivers")


def pattern_matches(channels: DataFrame, patterns: DataFrame) -> DataFrame:
    """Which of the ``patterns`` (column ``pattern``) match which of the ``channels`` (column ``key``).

    A channel is compared only with patterns whose literal beginning and literal end it has, both found
    by equi-joins, so patterns for other channels cost it nothing though they begin alike.
    """
    parts = patterns.select("pattern", glob_regex("pattern").alias("_re"), glob_prefix("pattern").alias("_prefix"), glob_suffix("pattern").alias("_suffix"))
    ends = parts.select("_prefix", F.length("_suffix").alias("_end")).distinct()
    prefixes = channels.select(
        "key", F.explode(F.sequence(F.lit(0), F.length("key"))).alias("_len")
    ).select("key", F.col("key").substr(F.lit(1), F.col("_len")).alias("_prefix"))
    with_ends = prefixes.join(ends, "_prefix").where(F.col("_end") <= F.length("key")).select(
        "key", "_prefix", F.right("key", F.col("_end")).alias("_suffix"))
    return with_ends.join(parts, ["_prefix", "_suffix"]).where(F.regexp_like(F.col("key"), F.col("_re"))).select("key", "pattern")


# Position after every change, where subscriptions that never end are closed.
_AFTER_ALL = (1 << 63) - 1


def _subscription_ends(steps: DataFrame, until: Column, per: list[str]) -> DataFrame:
    """Where subscriptions begin (``sign`` -1) and end (``sign`` 1) among ``steps`` (``seq``, ``on``), one at a time for each of ``per``.

    Beginning one that is active, or ending one that isn't, does nothing. One that stays active ends at ``until``.
    """
    order = Window.partitionBy(*per).orderBy("seq")
    was, last = F.coalesce(F.lag("on").over(order), F.lit(False)), F.lead("on").over(order).isNull()
    marked = steps.select("channel", "member", "seq", "on", until.alias("until"), was.alias("was"), last.alias("last"), *[c for c in per if c not in ("channel", "member")])
    return marked.select("channel", "member", F.inline(F.array(
        F.struct(F.when(F.col("on") != F.col("was"), F.col("seq")).alias("seq"), F.when(F.col("on"), -1).otherwise(1).alias("sign")),
        F.struct(F.when(F.col("on") & F.col("last"), F.col("until")).alias("seq"), F.lit(1).alias("sign"))))).where(F.col("seq").isNotNull())


def _received(ends: DataFrame, publishes: DataFrame, name: str) -> DataFrame:
    """Messages per member: those published before each end of a subscription less those before its beginning."""
    events = ends.withColumn("_one", F.lit(0)).unionByName(publishes.select("channel", "seq", F.lit(1).alias("_one")), allowMissingColumns=True)
    counted = running_sum(events, ["channel"], ["seq"], F.col("_one").cast("bigint"), "_sent")
    return counted.where(F.col("sign").isNotNull()).groupBy("member").agg(F.sum(F.col("sign") * F.col("_sent")).alias(name))


def client_deliveries(changes: DataFrame) -> DataFrame:
    """Messages that each client received through its channels, and through its patterns, while subscribed.

    One row per client that ever subscribed. A ``punsubscribe`` ends one pattern, or all of the client's if
    its key is null. No row is made for a client and a message: subscriptions are
    counted by how many messages their channel or pattern had at both ends.
    """
    ch = commands(changes, (*CHANNEL_OPS, "punsubscribe"), columns=("seq", "key", "op", "member"))
    publishes = ch.where(F.col("op") == "publish").select("key", "seq")
    steps = ch.where((F.col("op") != "publish") & F.col("member").isNotNull()).select(
        F.col("key").alias("channel"), "member", "seq", "op", F.col("op").isin("subscribe", "psubscribe").alias("on"))
    direct = _subscription_ends(steps.where(F.col("op").isin("subscribe", "unsubscribe")), F.lit(_AFTER_ALL), ["channel", "member"])

    # The steps that end all patterns of a client number its spans of time.
    spans = running_sum(steps.where(F.col("op").isin("psubscribe", "punsubscribe")), ["member"], ["seq"], F.col("channel").isNull().cast("bigint"), "span")
    closing = spans.where(F.col("channel").isNull()).select("member", (F.col("span") - 1).alias("span"), F.col("seq").alias("closed"))
    own = spans.where(F.col("channel").isNotNull()).join(closing, ["member", "span"], "left")
    by_pattern = _subscription_ends(own, F.coalesce("closed", F.lit(_AFTER_ALL)), ["channel", "member", "span"])
    patterns = steps.where(F.col("op") == "psubscribe").select(F.col("channel").alias("pattern")).distinct()
    matches = pattern_matches(publishes.select("key").distinct(), patterns)
    matched = publishes.join(matches, "key").select(F.col("pattern").alias("channel"), "seq")

    clients = steps.where("on").select("member").distinct()
    return (
        clients.join(_received(direct, publishes.withColumnRenamed("key", "channel"), "channel_messages"), "member", "left")
        .join(_received(by_pattern, matched, "pattern_messages"), "member", "left")
        .select(F.col("member").alias("client"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("channel_messages", "pattern_messages")])
    )


# ---------------------------------------------------------------- slices, rank windows and combinations


def _bound(pos: int, size: Column) -> Column:
    """A position counted from the start, or from the end when negative (-1 is the last)."""
    return F.lit(pos).cast("bigint") if pos >= 0 else size + F.lit(pos)


def list_slice(lists: DataFrame, start: int = 0, end: int = -1) -> DataFrame:
    """Elements of every list (``key, pos, value, length``) between ``start`` and ``end``, both inclusive.

    Negative positions count from the end of each list, so ``(-3, -1)`` is the last three.
    """
    lo, hi = _bound(start, F.col("length")), _bound(end, F.col("length"))
    return lists.where((F.col("pos") >= F.greatest(lo, F.lit(0))) & (F.col("pos") <= hi))


def rank_slice(score_table: DataFrame, start: int, end: int, desc: bool = False,
               remove: bool = False) -> DataFrame:
    """Members of every scored set whose rank lies in ``[start, end]`` (negative counts from the end).

    Ranks run by score then member, ascending or, with ``desc``, both descending. With
    ``remove`` the members outside the window are returned instead (what a removal keeps).
    """
    order = [F.desc("score"), F.desc("member")] if desc else [F.asc("score"), F.asc("member")]
    ranked = position_within(score_table.select("key", "member", "score"), ["key"], order, "rank",
                             size_name="members")
    lo, hi = _bound(start, F.col("members")), _bound(end, F.col("members"))
    inside = (F.col("rank") >= lo) & (F.col("rank") <= hi)
    return ranked.where(~inside if remove else inside).select("key", "member", "score", "rank")


def combine_selected(score_table: DataFrame, weights: dict[str, float], how: str = "union",
                     aggregate: str = "sum") -> DataFrame:
    """Combine the scored sets named in ``weights``: weighted scores summed, or their min or max.

    ``how='inter'`` keeps only members present in every named set; a missing set makes the
    intersection empty.
    """
    if aggregate not in ("sum", "min", "max"):
        raise ValueError(f"aggregate must be sum, min or max, not {aggregate!r}")
    weight = F.lit(None).cast("double")
    for key, w in weights.items():
        weight = F.when(F.col("key") == key, F.lit(float(w))).otherwise(weight)
    picked = score_table.where(F.col("key").isin(*weights)).withColumn("_ws", weight * F.col("score"))
    combine = {"sum": F.sum, "min": F.min, "max": F.max}[aggregate]
    out = picked.groupBy("member").agg(combine("_ws").alias("score"), F.count(F.lit(1)).alias("n_keys"))
    if how == "inter":
        out = out.where(F.col("n_keys") == len(weights))
    elif how != "union":
        raise ValueError(f"how must be union or inter, not {how!r}")
    return out


def bitmap_parity(changes: DataFrame) -> DataFrame:
    """The XOR of all bitmaps: how many positions are at 1 in an odd number of keys, and the first."""
    odd = bits_set(changes).groupBy("pos").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") % 2 == 1)
    return odd.agg(F.count(F.lit(1)).alias("bits"), F.min("pos").alias("first_bit"))


def membership(members: DataFrame, probes: DataFrame) -> DataFrame:
    """Bulk membership tests: each probe ``(key, member)`` with ``is_member`` against the current sets."""
    found = members.select("key", "member", F.lit(True).alias("_in"))
    return probes.join(found, ["key", "member"], "left").select(
        "key", "member", F.coalesce(F.col("_in"), F.lit(False)).alias("is_member"))


def score_page(score_table: DataFrame, lo: float, hi: float, offset: int, count: int,
               desc: bool = False) -> DataFrame:
    """One page of every scored set's members with ``lo <= score <= hi``.

    Members are ordered by score then member (both descending with ``desc``); the page skips
    ``offset`` of them and keeps the next ``count``. ``pos`` is the position within the range.
    """
    if offset < 0 or count < 0:
        raise ValueError("offset and count must not be negative")
    order = [F.desc("score"), F.desc("member")] if desc else [F.asc("score"), F.asc("member")]
    within = score_table.where(F.col("score").between(lo, hi)).select("key", "member", "score")
    placed = position_within(within, ["key"], order, "pos")
    return placed.where((F.col("pos") >= offset) & (F.col("pos") < offset + count))


def _lex_bound(bound: str, lower: bool) -> Column:
    """Condition on ``member`` for one bound: '-' and '+' are open ends, '[x' includes x, '(x' excludes it."""
    if bound in ("-", "+"):
        if (bound == "-") != lower:
            raise ValueError(f"{bound!r} cannot be the {'lower' if lower else 'upper'} bound")
        return F.lit(True)
    if not bound or bound[0] not in "[(":
        raise ValueError(f"a bound starts with '[' or '(' or is '-' or '+', not {bound!r}")
    value, inclusive = F.lit(bound[1:]), bound[0] == "["
    if lower:
        return F.col("member") >= value if inclusive else F.col("member") > value
    return F.col("member") <= value if inclusive else F.col("member") < value


def lex_range(score_table: DataFrame, lo: str, hi: str, remove: bool = False) -> DataFrame:
    """Members of every scored set between two lexical bounds, with their position in member order.

    With ``remove`` the members outside the bounds are returned instead (what a removal keeps),
    positioned the same way.
    """
    inside = _lex_bound(lo, True) & _lex_bound(hi, False)
    picked = score_table.where(~inside if remove else inside).select("key", "member", "score")
    return position_within(picked, ["key"], ["member"], "pos")


def value_history(changes: DataFrame) -> DataFrame:
    """Value of a string key just before and just after each ``set``, ``setnx``, ``setxx`` or ``del``.

    One balanced ordered scan per key numbers the segments that unconditional changes start
    and counts the conditional sets seen so far. The state after any row then follows from
    equi-join lookups: the segment's anchor (a ``set`` holds a value, a ``del`` or the key's
    start does not), the first ``setnx`` after an empty anchor, and the latest ``setxx`` so far,
    which applies when it follows a held anchor or that first ``setnx``. The state before a row
    is the same lookup with the row itself left out.
    """
    ch = commands(changes, ("set", "setnx", "setxx", "del"), columns=("seq", "key", "op", "value"))
    flags = ch.select(
        "seq", "key", "op", "value",
        F.col("op").isin("set", "del").cast("bigint").alias("_u"),
        (F.col("op") == "setnx").cast("bigint").alias("_nx"),
        (F.col("op") == "setxx").cast("bigint").alias("_xx"),
    )
    scanned = running_sums(flags, ["key"], ["seq"], {"_seg": F.col("_u"), "_nxc": F.col("_nx"), "_xxc": F.col("_xx")})
    anchors = scanned.where(F.col("_u") == 1).select(
        "key", "_seg", F.col("seq").alias("_aseq"), (F.col("op") == "set").alias("_aheld"),
        F.col("value").alias("_aval"), F.col("_nxc").alias("_anxc"))
    nx_rows = scanned.where(F.col("_nx") == 1).select(
        "key", F.col("_nxc").alias("_k"), F.col("seq").alias("_nseq"), F.col("value").alias("_nval"))
    xx_rows = scanned.where(F.col("_xx") == 1).select(
        "key", F.col("_xxc").alias("_k"), F.col("seq").alias("_xseq"), F.col("value").alias("_xval"))

    def state(frame: DataFrame, seg: Column, nx_upto: Column, xx_upto: Column, tag: str) -> DataFrame:
        """Add ``<tag>_held`` and ``<tag>_value``: the state given a segment and counts up to a point."""
        a = anchors.select(F.col("key").alias(f"{tag}_akey"),
                           *[F.col(c).alias(f"{tag}{c}") for c in ("_seg", "_aseq", "_aheld", "_aval", "_anxc")])
        n = nx_rows.select(F.col("key").alias(f"{tag}_nkey"), F.col("_k").alias(f"{tag}_nk"),
                           F.col("_nseq").alias(f"{tag}_nseq"), F.col("_nval").alias(f"{tag}_nval"))
        x = xx_rows.select(F.col("key").alias(f"{tag}_xkey"), F.col("_k").alias(f"{tag}_xk"),
                           F.col("_xseq").alias(f"{tag}_xseq"), F.col("_xval").alias(f"{tag}_xval"))
        at = (frame.withColumn(f"{tag}_sg", seg).withColumn(f"{tag}_nu", nx_upto).withColumn(f"{tag}_xu", xx_upto)
              .join(a, (F.col("key") == F.col(f"{tag}_akey")) & (F.col(f"{tag}_sg") == F.col(f"{tag}_seg")), "left"))
        first_nx = F.coalesce(F.col(f"{tag}_anxc"), F.lit(0)) + 1
        at = at.join(n, (F.col("key") == F.col(f"{tag}_nkey")) & (F.col(f"{tag}_nk") == first_nx)
                     & (F.col(f"{tag}_nk") <= F.col(f"{tag}_nu")), "left")
        at = at.join(x, (F.col("key") == F.col(f"{tag}_xkey")) & (F.col(f"{tag}_xk") == F.col(f"{tag}_xu")), "left")
        held_anchor = F.coalesce(F.col(f"{tag}_aheld"), F.lit(False))
        opened = held_anchor | F.col(f"{tag}_nseq").isNotNull()
        since = F.when(held_anchor, F.col(f"{tag}_aseq")).otherwise(F.col(f"{tag}_nseq"))
        xx_applies = F.col(f"{tag}_xseq").isNotNull() & opened & (F.col(f"{tag}_xseq") > since)
        value = (F.when(xx_applies, F.col(f"{tag}_xval"))
                 .when(held_anchor, F.col(f"{tag}_aval"))
                 .when(opened, F.col(f"{tag}_nval")))
        keep = [c for c in frame.columns]
        return at.select(*keep, opened.alias(f"{tag}_held"), value.alias(f"{tag}_value"))

    after = state(scanned, F.col("_seg"), F.col("_nxc"), F.col("_xxc"), "a")
    before = state(after, F.col("_seg") - F.col("_u"), F.col("_nxc") - F.col("_nx"), F.col("_xxc") - F.col("_xx"), "b")
    return before.select(
        "seq", "key", "op",
        F.when(F.col("b_held"), F.col("b_value")).alias("value_before"),
        F.col("b_held").alias("held_before"),
        F.when(F.col("a_held"), F.col("a_value")).alias("value_after"),
        F.col("a_held").alias("held_after"),
    )


def count_in_range(score_table: DataFrame, lo: float, hi: float) -> DataFrame:
    """How many members of every scored set have ``lo <= score <= hi`` (keys with none are left out)."""
    return score_table.where(F.col("score").between(lo, hi)).groupBy("key").agg(F.count(F.lit(1)).alias("in_range"))


def sort_by_lookup(items: DataFrame, state: DataFrame, by: str, gets: list[str], desc: bool = False,
                   alpha: bool = False, offset: int = 0, count: int | None = None) -> DataFrame:
    """Sort the items of every collection by values held under other keys, and look up more keys.

    ``items`` has ``key`` (the collection) and ``item``; ``state`` has ``key, value`` for string keys.
    In the patterns ``*`` stands for the item: ``by`` names the weight key (missing weights count
    as 0, or as the empty string with ``alpha``), and each of ``gets`` a key whose value is added as
    ``get_<i>`` (``#`` is the item itself). Ties go by item. ``offset`` and ``count`` page each
    collection; ``pos`` is the position in the sorted collection.
    """
    def looked_up(pattern: str, name: str) -> DataFrame:
        return state.select(F.col("key").alias(f"_{name}_key"), F.col("value").alias(name))

    def key_of(pattern: str) -> Column:
        return F.replace(F.lit(pattern), F.lit("*"), F.col("item"))

    frame = items.withColumn("_by_key", key_of(by))
    frame = frame.join(looked_up(by, "_weight"), F.col("_by_key") == F.col("__weight_key"), "left")
    weight = (F.coalesce(F.col("_weight"), F.lit("")) if alpha
              else F.coalesce(F.col("_weight").try_cast("double"), F.lit(0.0)))
    frame = frame.withColumn("weight", weight)
    for i, pattern in enumerate(gets):
        name = f"get_{i}"
        if pattern == "#":
            frame = frame.withColumn(name, F.col("item"))
            continue
        frame = frame.withColumn(f"_{name}_at", key_of(pattern)).join(
            looked_up(pattern, name), F.col(f"_{name}_at") == F.col(f"_{name}_key"), "left")
    order = [F.desc("weight"), F.desc("item")] if desc else [F.asc("weight"), F.asc("item")]
    columns = ["key", "item", "weight", *[f"get_{i}" for i in range(len(gets))]]
    placed = position_within(frame.select(*columns), ["key"], order, "pos")
    kept = placed.where(F.col("pos") >= offset)
    if count is not None:
        kept = kept.where(F.col("pos") < offset + count)
    return kept.select(*columns, "pos")


def matching_elements(changes: DataFrame, member_pattern: str, field_pattern: str) -> DataFrame:
    """Current set members, scored members and hash fields that match a wildcard pattern, across all keys.

    Changes to other elements are left out before any state is derived.
    """
    def naming(column: str, pattern: str) -> DataFrame:
        return changes.where((F.lower("op") == "del") | matches_glob(F.col(column), pattern))

    members, nothing = naming("member", member_pattern), F.lit(None)
    return (
        set_members(members, with_size=False).select(
            F.lit("set").alias("kind"), "key", F.col("member").alias("element"), nothing.cast("string").alias("value"), nothing.cast("double").alias("score"))
        .unionByName(scores(members, with_count=False).select(
            F.lit("scored").alias("kind"), "key", F.col("member").alias("element"), nothing.cast("string").alias("value"), "score"))
        .unionByName(hash_fields(naming("field", field_pattern)).select(
            F.lit("hash").alias("kind"), "key", F.col("field").alias("element"), "value", nothing.cast("double").alias("score")))
    )
