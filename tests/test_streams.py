import datetime as dt
import os
import random
import shutil

from quayside.operators import keyed as K
from quayside.plans import log, streams
from tests.compare import assert_same_rows, spark_rows


def _split(spark, root, name, order_col, parts, folder):
    """Write a table as ``parts`` files in ``order_col`` order, in two landing folders (first half, rest)."""
    df = spark.read.parquet(f"{root}/{name}.parquet").repartitionByRange(parts, order_col)
    full = os.path.join(folder, "all")
    df.write.parquet(full)
    files = sorted(f for f in os.listdir(full) if f.endswith(".parquet"))
    return full, files


def _stage(full, files, landing, upto):
    """Copy the first ``upto`` files into the landing folder, each newer than the one before."""
    os.makedirs(landing, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        target = os.path.join(landing, f)
        if not os.path.exists(target):
            shutil.copyfile(os.path.join(full, f), target)
            os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def _same(a, b):
    ca, ra = spark_rows(a)
    cb, rb = spark_rows(b)
    assert ca == cb
    assert sorted(ra, key=repr) == sorted(rb, key=repr)


def _uncommit_last(checkpoint):
    """Make the last batch look unfinished, as if the query had stopped right after writing it."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _run_in_any_order(spark, changes, run, output, folder, split_by):
    """Run a stream over files split by hash, in two goes with a replayed batch, then with all rows once more."""
    full, landing, out, ck = (os.path.join(folder, n) for n in ("all", "in", "out", "ck"))
    changes.repartition(4, split_by).write.parquet(full)
    changes.coalesce(1).write.mode("append").parquet(full)
    files = sorted((f for f in os.listdir(full) if f.endswith(".parquet")), reverse=True)
    for upto in (2, len(files)):
        _stage(full, files, landing, upto)
        run(spark, landing, out, ck, files_per_batch=1)
        _uncommit_last(ck)
    run(spark, landing, out, ck, files_per_batch=1)
    return output(spark, out)


def test_changes_that_last_give_the_same_state(spark):
    """Random logs, cut in parts at random: what is left of the parts gives the state of the whole."""
    rng = random.Random(4)
    ops = ["set", "setnx", "setxx", "del", "incrby", "decrby"]
    rows = [(i, rng.choice("abcdefghijklmnopqrst"), rng.choice(ops), rng.choice(["1", "x", None]), rng.choice([1.0, 2.0, None])) for i in range(400)]
    schema = "seq long, key string, op string, value string, amount double"
    whole = spark.createDataFrame(rows, schema)
    parts = [K.changes_that_last(spark.createDataFrame([r for r in rows if rng.random() < 0.6] + [r for r in rows if r[0] % 3 == i], schema)) for i in range(3)]
    left = parts[0].unionByName(parts[1]).unionByName(parts[2])
    assert left.count() < 3 * whole.count() * 0.6
    _same(K.latest_values(left), K.latest_values(whole))
    _same(K.counters(left), K.counters(whole))


def _run_beside_unreadable_output(spark, changes, order_col, run, out, folder):
    """Run a stream in two goes, the second while what the first wrote can't be read."""
    full, landing, ck = (os.path.join(folder, n) for n in ("all", "in", "ck"))
    changes.repartitionByRange(2, order_col).write.parquet(full)
    changes.coalesce(1).write.mode("append").parquet(full)
    files = sorted(f for f in os.listdir(full) if f.endswith(".parquet"))
    _stage(full, files, landing, 1)
    run(landing, ck)
    written = [os.path.join(at, f) for at, _, names in os.walk(out) for f in names if f.endswith(".parquet")]
    assert written
    for f in written:
        os.rename(f, f + ".kept")
        with open(f, "wb") as damaged:
            damaged.write(b"made up for this test: no Parquet file")
    _stage(full, files, landing, len(files))
    run(landing, ck)
    for f in written:
        os.replace(f + ".kept", f)


REGISTER = "event_id long, action string, resource string, received_at timestamp, fqon string"


def _event(i, action, resource, minute):
    return (i, action, resource, dt.datetime(2024, 1, 1, 0, minute), "root")


def test_asset_register_matches_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert_same_rows(streams.stream_asset_register(spark, root), root, streams.STREAM_ASSET_REGISTER_SQL)
