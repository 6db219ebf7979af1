import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from quayside.functions.glob import glob_to_regex, matches_glob
from quayside.operators import keyed as K
from quayside.operators.scan import running_sums
from quayside.plans import keyed as plans
from tests.compare import assert_same_rows

CHANGES = ("seq bigint, ts timestamp, key string, op string, field string, member string, value string, "
           "amount double, ttl_ms bigint")

WITH_SQL = [
    "set_members", "set_union", "set_intersect", "set_difference", "sorted_set_scores", "sort_tags_by_board_score",
    "rank_members", "top_members", "members_in_score_range", "combine_board_scores", "latest_key_state",
    "key_counters", "counter_history", "keys_alive_as_of", "match_key_pattern", "hash_field_maps", "bitmap_cohorts",
    "ordered_lists", "fan_out_messages", "list_tails", "board_rank_window", "board_score_intersection",
    "bitmap_parity", "board_members_tagged", "board_score_page", "board_members_lex_range", "value_history",
    "profiles_by_counter", "bitmap_range_bits", "match_collection_elements",
]


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, name, tables):
    root = request.getfixturevalue(tables)
    df = getattr(plans, name)(spark, root)
    assert_same_rows(df, root, getattr(plans, name.upper() + "_SQL"))


def _changes(spark, rows):
    base = dt.datetime(2024, 1, 1)
    full = []
    for r in rows:
        seq, key, op = r[0], r[1], r[2]
        extra = dict(r[3]) if len(r) > 3 else {}
        full.append((seq, extra.pop("ts", base + dt.timedelta(seconds=seq)), key, op, extra.get("field"),
                     extra.get("member"), extra.get("value"), extra.get("amount"), extra.get("ttl_ms")))
    return spark.createDataFrame(full, CHANGES)


def test_conditional_sets_by_hand(spark):
    ch = _changes(spark, [
        (1, "a", "setxx", {"value": "ignored"}), (2, "a", "setnx", {"value": "first"}),
        (3, "a", "setnx", {"value": "second"}), (4, "a", "SETXX", {"value": "third"}),
        (5, "b", "set", {"value": "x"}), (6, "b", "del"), (7, "b", "setxx", {"value": "no"}),
        (8, "c", "set", {"value": ""}), (9, "c", "setnx", {"value": "no"}),
        (9, "c", "setnx", {"value": "no"}),  # a replayed copy of one change
    ])
    got = {r.key: r.value for r in K.latest_values(ch).collect()}
    assert got == {"a": "third", "c": ""}


def test_counters_by_hand(spark):
    ch = _changes(spark, [
        (1, "n", "incrby", {"amount": 5.0}), (2, "n", "decrby", {"amount": 2.0}),
        (3, "n", "incrby", {"amount": None}), (4, "n", "set", {"value": "abc"}),
        (5, "n", "set", {"value": "10"}), (6, "n", "incrbyfloat", {"amount": 0.5}),
        (7, "m", "incrby", {"amount": 1.0}), (8, "m", "del"),
        (9, "s", "set", {"value": "4"}),
    ])
    assert {r.key: r.value for r in K.counters(ch).collect()} == {"n": 10.5}
    hist = {r.seq: (r.value_before, r.value_after) for r in K.counter_history(ch).collect()}
    assert hist == {1: (None, 5.0), 2: (5.0, 3.0), 4: (3.0, 3.0), 5: (3.0, 10.0),
                    6: (10.0, 10.5), 7: (None, 1.0), 8: (1.0, None)}


def test_expiry_by_hand(spark):
    t0 = dt.datetime(2024, 1, 31, 11, 0)
    ch = _changes(spark, [
        (1, "ttl", "set", {"value": "v", "ttl_ms": 7_200_000, "ts": t0}),
        (2, "lapsed", "set", {"value": "v", "ttl_ms": 1000, "ts": t0}),
        (3, "lapsed", "persist", {"ts": t0 + dt.timedelta(seconds=5)}),
        (4, "kept", "set", {"value": "v", "ttl_ms": 1000, "ts": t0}),
        (5, "kept", "persist", {"ts": t0}),
        (6, "zero", "set", {"value": "v", "ts": t0}), (7, "zero", "expire", {"ttl_ms": 0, "ts": t0}),
        (8, "later", "set", {"value": "v", "ts": t0 + dt.timedelta(hours=3)}),
        (9, "nottl", "set", {"value": "w", "ttl_ms": -1, "ts": t0}),
    ])
    got = {r.key: (r.value, r.remaining_ms) for r in K.keys_alive(ch, F.lit("2024-01-31T12:00:00Z").cast("timestamp")).collect()}
    assert got == {"ttl": ("v", 3_600_000), "kept": ("v", None), "nottl": ("w", None)}


def test_scores_and_lists_by_hand(spark):
    ch = _changes(spark, [
        (1, "z", "zincrby", {"member": "a", "amount": 2.0}), (2, "z", "zadd", {"member": "b", "amount": 1.0}),
        (3, "z", "zrem", {"member": "b"}), (4, "z", "zincrby", {"member": "b", "amount": None}),
        (5, "z", "zadd", {"member": "c", "amount": 7.0}), (6, "z", "zincrby", {"member": "c", "amount": 1.0}),
        (10, "l", "rpush", {"value": "x"}), (11, "l", "lpush", {"value": "y"}), (12, "l", "lpush", {"value": None}),
        (13, "l", "rpush", {"value": "z"}),
    ])
    assert sorted((r.member, r.score) for r in K.scores(ch).collect()) == [("a", 2.0), ("c", 8.0)]
    lst = sorted((r.pos, r.value, r.length) for r in K.list_contents(ch).collect())
    assert lst == [(0, None, 4), (1, "y", 4), (2, "x", 4), (3, "z", 4)]


def test_sample_is_repeatable_and_bounded(spark, sf001):
    members = plans.set_members(spark, sf001)
    first = {tuple(r) for r in plans.sample_set_members(spark, sf001).collect()}
    again = {tuple(r) for r in K.sample_members(members.repartition(3), 5, 7).collect()}
    assert first == again
    sizes = {r.key: r.size for r in members.select("key", "size").distinct().collect()}
    per_key = {}
    for key, _ in first:
        per_key[key] = per_key.get(key, 0) + 1
    assert per_key == {k: min(5, s) for k, s in sizes.items()}
    present = {(r.key, r.member) for r in members.collect()}
    assert first <= present
    other = {tuple(r) for r in plans.sample_set_members(spark, sf001, seed=8).collect()}
    assert other != first


def test_sketch_within_error(spark, sf001):
    est = {r.key: r.estimate for r in plans.distinct_members_sketch(spark, sf001).collect()}
    changes = spark.read.parquet(f"{sf001}/key_changes.parquet").where(
        (F.lower("op") == "pfadd") & F.col("member").isNotNull())
    exact = {r.key: r.n for r in changes.groupBy("key").agg(F.count_distinct("member").alias("n")).collect()}
    exact[None] = changes.select("member").distinct().count()
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n, (key, est[key], n)


@pytest.mark.parametrize("pattern,key,expected", [
    ("session:00*", "session:0012", True), ("session:00*", "session:1", False),
    ("chan:?x", "chan:ax", True), ("chan:?x", "chan:abx", False), ("h[ae]llo", "hallo", True),
    ("h[^e]llo", "hello", False), ("h[a-c]llo", "hbllo", True), ("a\\*b", "a*b", True), ("a\\*b", "axb", False),
    ("x.y", "xzy", False), ("ü*", "über", True), ("[", "[", True),
])
def test_glob(spark, pattern, key, expected):
    df = spark.createDataFrame([(key,)], "key string")
    assert df.select(matches_glob(F.col("key"), pattern)).first()[0] is expected
    assert df.select(F.col("key").rlike(glob_to_regex(pattern))).first()[0] is expected
    assert re.fullmatch(r".*\\z", glob_to_regex(pattern), re.S)


def test_lex_bounds(spark):
    scores = spark.createDataFrame([("z", m, 1.0) for m in ["a", "b", "c", "d"]], "key string, member string, score double")
    got = lambda lo, hi, remove=False: [r.member for r in K.lex_range(scores, lo, hi, remove).orderBy("pos").collect()]
    assert got("[b", "[c") == ["b", "c"]
    assert got("(b", "+") == ["c", "d"]
    assert got("-", "(b") == ["a"]
    assert got("[b", "[c", remove=True) == ["a", "d"]
    with pytest.raises(ValueError):
        got("b", "+")


def test_count_in_range_agrees_with_members(spark, sf001):
    scores = K.scores(spark.read.parquet(f"{sf001}/key_changes.parquet"), with_count=False)
    counted = {r.key: r.in_range for r in K.count_in_range(scores, 100.0, 500.0).collect()}
    listed = {r.key: r.in_range for r in plans.members_in_score_range(spark, sf001).select("key", "in_range").distinct().collect()}
    assert counted == listed and counted


def test_sort_by_lookup_options(spark):
    items = spark.createDataFrame([("l", "a"), ("l", "b"), ("l", "c"), ("m", "a")], "key string, item string")
    state = spark.createDataFrame([("w_a", "3"), ("w_b", "10"), ("n_a", "x"), ("n_c", "z")], "key string, value string")
    rows = K.sort_by_lookup(items, state, "w_*", ["n_*", "#"]).where(F.col("key") == "l").orderBy("pos").collect()
    assert [(r.item, r.weight, r.get_0, r.get_1) for r in rows] == [("c", 0.0, "z", "c"), ("a", 3.0, "x", "a"),
                                                                    ("b", 10.0, None, "b")]
    alpha = K.sort_by_lookup(items, state, "w_*", [], alpha=True, desc=True, offset=1, count=1).where(
        F.col("key") == "l").collect()
    assert [(r.item, r.weight, r.pos) for r in alpha] == [("b", "10", 1)]


def test_bitmap_ranges_by_hand(spark):
    bits = {"a": {0, 1, 2, 3, 4, 5, 6, 7, 8, 40, 63, 64}, "b": set(range(200)), "c": set(), "d": set(range(8, 150)) - {131}}
    rows = [(0, "c", "setbit", {"member": "5", "value": "0"})]
    rows += [(i * 1000 + p, k, "SETBIT", {"member": str(p), "value": "1"}) for i, (k, own) in enumerate(bits.items()) for p in own]
    ch = _changes(spark, rows)
    both = bits | {"*any*": set.union(*bits.values()), "*all*": set.intersection(*bits.values())}
    for first, last in ((0, 0), (1, 7), (3, 17), (0, 24), (16, 17), (30, 40)):
        span = range(8 * first, 8 * last + 8)
        expected = {k: (len(own & set(span)), min(own & set(span), default=None), min(set(span) - own, default=None)) for k, own in both.items()}
        assert {r.key: (r.bits, r.first_set, r.first_clear) for r in K.bitmap_range(ch, first, last).collect()} == expected


def test_client_deliveries_by_hand(spark):
    def on(seq, op, key, client):
        return (seq, key, op, {"member": client})

    ch = _changes(spark, [
        (1, "news", "publish"), on(2, "subscribe", "news", "a"), on(3, "subscribe", "news", "a"), on(4, "psubscribe", "n*", "a"),
        (5, "news", "PUBLISH"), (5, "news", "PUBLISH"), on(6, "psubscribe", "ne?s", "a"), (7, "news", "publish"), on(8, "punsubscribe", None, "a"),
        (9, "news", "publish"), on(10, "psubscribe", "n*", "a"), (11, "nil", "publish"), on(12, "punsubscribe", "x", "a"), on(13, "punsubscribe", "n*", "a"),
        (14, "nil", "publish"), on(15, "unsubscribe", "news", "a"), (16, "news", "publish"),
        on(17, "subscribe", "quiet", "b"), on(18, "unsubscribe", "news", "c"), on(19, "psubscribe", "*", None),
    ])
    assert {tuple(r) for r in K.client_deliveries(ch).collect()} == {("a", 3, 4), ("b", 0, 0)}


def test_every_element_matches_a_star(spark, sf0001):
    changes = spark.read.parquet(f"{sf0001}/key_changes.parquet")
    found = {r.kind: r["count"] for r in K.matching_elements(changes, "*", "*").groupBy("kind").count().collect()}
    assert found == {"set": K.set_members(changes, with_size=False).count(), "scored": K.scores(changes, with_count=False).count(),
                     "hash": K.hash_fields(changes).count()}


def test_receivers_take_no_row_for_each_channel_and_subscriber(spark, monkeypatch):
    n, counted = 200, []
    rows = [(i, "c*", "psubscribe", f"m{i}") for i in range(n)] + [(n + i, f"c{i}", "publish", None) for i in range(n)]
    rows += [(2 * n, "c1*", "psubscribe", "m0"), (2 * n + 1, "c1", "subscribe", "m0"), (2 * n + 2, "c1", "publish", None), (2 * n + 3, "d", "publish", None)]
    scan = K.running_sum
    monkeypatch.setattr(K, "running_sum", lambda events, *args: counted.append(events.count()) or scan(events, *args))
    got = K.message_receivers(spark.createDataFrame(rows, "seq long, key string, op string, member string")).collect()
    assert {r["seq"]: r["receivers"] for r in got} == {n + i: n for i in range(n)} | {2 * n + 2: n + 2, 2 * n + 3: 0}
    assert sum(counted) < 5 * n


def test_channels_are_compared_only_with_patterns_that_end_alike(spark, monkeypatch):
    n, compared = 100, spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counting_match(text, regex):
        compared.add(1)
        return re.search(regex.replace(r"\z", r"\Z"), text) is not None

    monkeypatch.setattr(F, "regexp_like", counting_match)
    channels = spark.createDataFrame([(f"orders:{i}:shop-{i}",) for i in range(n)], "key string")
    patterns = spark.createDataFrame([(f"orders:*:shop-{i}",) for i in range(n)], "pattern string")
    got = K.pattern_matches(channels, patterns).collect()
    assert sorted(map(tuple, got)) == sorted((f"orders:{i}:shop-{i}", f"orders:*:shop-{i}") for i in range(n))
    assert compared.value < 5 * n


@pytest.mark.parametrize("partitions", [1, 5, 40])
def test_sums_start_anew_within_and_across_tasks(spark, partitions):
    groups = {None: 4, "few": 3, "many": 600}
    rows = [(g, i, float(i % 7) if i % 5 else 1e18, None if i % 11 == 0 else i % (50 if i < 300 else 250) == 49) for g, n in groups.items() for i in range(n)]
    expected = {}
    for g in groups:
        total = 0.0
        for _, i, x, restart in (r for r in rows if r[0] == g):
            before, total = total, x if restart else total + x
            expected[g, i] = (before, total)
    df = spark.createDataFrame([*rows, *rows[::3]], "g string, i int, x double, restart boolean")
    got = running_sums(df, ["g"], [F.col("i")], {"total": F.col("x")}, earlier=True, num_partitions=partitions, restart=F.col("restart"), copies=True)
    assert got.columns == ["g", "i", "x", "restart", "total", "total_earlier"]
    found = [((r.g, r.i), (r.total_earlier, r.total)) for r in got.collect()]
    assert len(found) == len(expected)
    assert {k: v == pytest.approx(expected[k]) for k, v in found} == dict.fromkeys(expected, True)


def test_counter_history_orders_changes_once(spark):
    ch = _changes(spark, [(i, f"k{i % 3}", "set" if i % 4 == 0 else "incrby", {"value": "1", "amount": 2.0}) for i in range(40)])
    plan = K.counter_history(ch)._jdf.queryExecution().executedPlan().toString()
    # Two are the same and read twice, the others have a row for each task and key.
    assert plan.count("Exchange hashpartitioning") <= 4
