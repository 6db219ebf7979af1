"""The keyed-store operators against a plain sequential replay of a random command log.

The log is generated here from a fixed seed; it is made up for the test. It mixes command
kinds on shared keys, replays some changes as identical copies, upper-cases some commands and
leaves some amounts out, so the operators' handling of order, copies and gaps is compared with
a direct replay.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quayside.operators import keyed as K

SCHEMA = ("seq bigint, ts timestamp, key string, op string, field string, member string, value string, "
          "amount double, ttl_ms bigint")
T0 = dt.datetime(2024, 1, 30)


def _random_log(seed=11, n=3000):
    rnd = random.Random(seed)
    keys = [f"k{i}" for i in range(12)]
    members = [f"m{i}" for i in range(8)]
    ops = ["set", "setnx", "setxx", "del", "incrby", "decrby", "incrbyfloat", "sadd", "srem", "zadd", "zincrby",
           "zrem", "lpush", "rpush", "hset", "hdel", "hincrby", "expire", "persist"]
    rows = []
    for i in range(n):
        op = rnd.choice(ops)
        key = rnd.choice(keys)
        amount = rnd.choice([None, 1.0, 2.0, 5.0, -3.0, 0.5]) if op in (
            "incrby", "decrby", "incrbyfloat", "zadd", "zincrby") else None
        if op == "hincrby":
            amount = rnd.choice([None, 1.0, 4.0, -2.0])
        value = rnd.choice(["a", "b", "7", "12", " x", "", None]) if op in (
            "set", "setnx", "setxx", "lpush", "rpush") else None
        if op == "hset":
            value = rnd.choice(["a", "7", "-3", "12", " x", ""])
        ttl = rnd.choice([None, 0, -1, 60_000, 7_200_000, 86_400_000]) if op in ("set", "expire") else None
        row = (1000 + i * 10, T0 + dt.timedelta(minutes=i), key, op.upper() if rnd.random() < 0.1 else op,
               rnd.choice(["f1", "f2", "f3"]) if op.startswith("h") else None,
               rnd.choice(members) if op[0] in "sz" and op not in ("set", "setnx", "setxx") else None,
               value, amount, ttl)
        rows.append(row)
        if rnd.random() < 0.05:
            rows.append(row)
    rnd.shuffle(rows)
    return rows


def _replay(rows, as_of):
    seen, changes = set(), []
    for r in sorted(rows, key=lambda r: r[0]):
        if r[0] not in seen:
            seen.add(r[0])
            changes.append(r)
    values, counters, sets, scores, lists, hashes = {}, {}, {}, {}, {}, {}
    counter_live, history = {}, {}
    alive = {}
    for seq, ts, key, op, field, member, value, amount, ttl in changes:
        op = op.lower()
        if op == "set":
            values[key] = value
        elif op == "setnx" and key not in values:
            values[key] = value
        elif op == "setxx" and key in values:
            values[key] = value
        elif op == "del":
            values.pop(key, None)
        # counters
        before = counters.get(key)
        counts = op in ("incrby", "decrby", "incrbyfloat") and amount is not None  # without an amount it does nothing
        if counts:
            counter_live[key] = True
            counters[key] = (counters.get(key) or 0.0) + (-amount if op == "decrby" else amount)
        elif op == "set":
            try:
                counters[key] = float(value)
            except (TypeError, ValueError):
                pass
        elif op == "del":
            counters.pop(key, None)
            counter_live[key] = False
        if counts or op in ("set", "del"):
            history[seq] = (key, before, counters.get(key))
        # sets, scores, lists, hashes
        if op == "sadd" and member is not None:
            sets.setdefault(key, set()).add(member)
        elif op == "srem" and member is not None:
            sets.get(key, set()).discard(member)
        elif op == "zadd" and member is not None and amount is not None:
            scores.setdefault(key, {})[member] = amount
        elif op == "zincrby" and member is not None and amount is not None:
            scores.setdefault(key, {})[member] = scores.get(key, {}).get(member, 0.0) + amount
        elif op == "zrem" and member is not None:
            scores.get(key, {}).pop(member, None)
        elif op == "lpush":
            lists.setdefault(key, []).insert(0, value)
        elif op == "rpush":
            lists.setdefault(key, []).append(value)
        elif op == "hset" and field is not None:
            hashes.setdefault(key, {})[field] = value
        elif op == "hdel" and field is not None:
            hashes.get(key, {}).pop(field, None)
        elif op == "hincrby" and field is not None and amount is not None:
            current = hashes.get(key, {}).get(field)
            if current is None:
                hashes.setdefault(key, {})[field] = str(int(amount))
            elif current.lstrip("-").isdigit() and current not in ("", "-"):
                hashes[key][field] = str(int(current) + int(amount))
        if op == "del":
            sets.pop(key, None)
            scores.pop(key, None)
            lists.pop(key, None)
            hashes.pop(key, None)
        # expiry, only for changes up to as_of
        if ts <= as_of and op in ("set", "del", "expire", "persist"):
            state = alive.get(key)
            if state is not None and state[1] is not None and state[1] <= ts:
                state = None
            if op == "set":
                alive[key] = (value, ts + dt.timedelta(milliseconds=ttl) if ttl and ttl > 0 else None)
            elif op == "del":
                alive.pop(key, None)
            elif state is None:
                alive.pop(key, None)
            elif op == "persist":
                alive[key] = (state[0], None)
            elif ttl is not None:
                alive[key] = (state[0], ts + dt.timedelta(milliseconds=ttl)) if ttl > 0 else None
                if alive[key] is None:
                    alive.pop(key)
    live = {k: v for k, v in alive.items() if v[1] is None or v[1] > as_of}
    counter_keys = {r[2] for r in changes if r[3].lower() in ("incrby", "decrby", "incrbyfloat") and r[7] is not None}
    history = {s: h for s, h in history.items() if h[0] in counter_keys}
    final_counters = {k: counters.get(k, 0.0) for k, on in counter_live.items() if on}
    return dict(values=values, counters=final_counters, history=history, sets=sets, scores=scores, lists=lists,
                hashes=hashes, alive=live)


@pytest.fixture(scope="module")
def model_case(spark):
    rows = _random_log()
    as_of = T0 + dt.timedelta(minutes=2000)
    return spark.createDataFrame(rows, SCHEMA), _replay(rows, as_of), as_of


def _round(x):
    return None if x is None else round(x, 6)


def test_values_and_counters(model_case):
    changes, model, _ = model_case
    assert {r.key: r.value for r in K.latest_values(changes).collect()} == model["values"]
    got = {r.key: _round(r.value) for r in K.counters(changes).collect()}
    assert got == {k: _round(v) for k, v in model["counters"].items()}
    hist = {r.seq: (r.key, _round(r.value_before), _round(r.value_after)) for r in K.counter_history(changes).collect()}
    assert hist == {s: (k, _round(b), _round(a)) for s, (k, b, a) in model["history"].items()}


def test_collections(model_case):
    changes, model, _ = model_case
    sets = {}
    for r in K.set_members(changes).collect():
        sets.setdefault(r.key, set()).add(r.member)
    assert sets == {k: v for k, v in model["sets"].items() if v}
    scores = {(r.key, r.member): _round(r.score) for r in K.scores(changes).collect()}
    assert scores == {(k, m): _round(s) for k, ms in model["scores"].items() for m, s in ms.items()}
    lists = {}
    for r in K.list_contents(changes).orderBy("key", "pos").collect():
        lists.setdefault(r.key, []).append(r.value)
    assert lists == {k: v for k, v in model["lists"].items() if v}
    hashes = {(r.key, r.field): r.value for r in K.hash_fields(changes).collect()}
    assert hashes == {(k, f): v for k, fs in model["hashes"].items() for f, v in fs.items()}


def test_expiry(model_case):
    changes, model, as_of = model_case
    got = {r.key: (r.value, r.expires_at) for r in K.keys_alive(changes, F.lit(as_of)).collect()}
    assert got == model["alive"]


def test_results_do_not_depend_on_partitioning(model_case):
    changes, _, _ = model_case
    a = sorted(tuple(r) for r in K.rank_members(K.scores(changes)).collect())
    b = sorted(tuple(r) for r in K.rank_members(K.scores(changes.repartition(7))).collect())
    assert a == b


def _round_any(value):
    """Floats rounded: sums of doubles in another order differ in the last bits."""
    return round(value, 6) if isinstance(value, float) else value


@pytest.mark.parametrize("job", ["counter_history", "list_contents", "message_receivers"])
def test_ordered_scans_do_not_depend_on_shuffle_partitions(spark, sf0001, job):
    changes = spark.read.parquet(f"{sf0001}/key_changes.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(_round_any(v) for v in r) for r in getattr(K, job)(changes).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(tuple(_round_any(v) for v in r) for r in getattr(K, job)(changes.repartition(5)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b and a


def _value_history(rows):
    seen, history, values = set(), {}, {}
    for seq, ts, key, op, field, member, value, amount, ttl in sorted(rows, key=lambda r: r[0]):
        if seq in seen:
            continue
        seen.add(seq)
        op = op.lower()
        if op not in ("set", "setnx", "setxx", "del"):
            continue
        before = (key in values, values.get(key))
        if op == "set":
            values[key] = value
        elif op == "setnx" and key not in values:
            values[key] = value
        elif op == "setxx" and key in values:
            values[key] = value
        elif op == "del":
            values.pop(key, None)
        history[seq] = (key, before, (key in values, values.get(key)))
    return history


def test_value_history(spark):
    rows = _random_log(seed=5, n=2500)
    changes = spark.createDataFrame(rows, SCHEMA)
    got = {r.seq: (r.key, (r.held_before, r.value_before), (r.held_after, r.value_after))
           for r in K.value_history(changes).collect()}
    assert got == _value_history(rows)
