import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside.operators.retention import classify_dated, size_in_bytes
from quayside.plans import retention
from tests.compare import assert_same_rows


def test_dated_names_by_hand(spark):
    names = ["logs-2024-01-17", "logs-2024-01-18", "logs-2024-02-20", "logs-2024-13-45", "undated",
             "logs.2024.01.17", "logs-2024-02-30"]
    df = spark.createDataFrame([(n,) for n in names], "index_name string")
    got = {r.index_name: r for r in classify_dated(df).collect()}
    assert (got["logs-2024-01-17"].age_days, got["logs-2024-01-17"].status) == (14, "expired")
    assert (got["logs-2024-01-18"].age_days, got["logs-2024-01-18"].status) == (13, "kept")
    assert (got["logs-2024-02-20"].age_days, got["logs-2024-02-20"].status) == (19, "expired")
    assert got["logs-2024-02-20"].is_future is True
    for undated in ("logs-2024-13-45", "undated", "logs.2024.01.17", "logs-2024-02-30"):
        assert got[undated].index_date is None and got[undated].status == "kept"
    assert got["logs-2024-01-17"].index_date == dt.date(2024, 1, 17)


def test_size_suffixes(spark):
    df = spark.createDataFrame([("12.5mb",), ("3kb",), ("7b",), ("1gb",), ("12 mb",), (None,)], "s string")
    got = [r[0] for r in df.select(size_in_bytes(F.col("s"))).collect()]
    assert got == [12.5 * 1024 ** 2, 3 * 1024, 7.0, 1024.0 ** 3, None, None]


@pytest.mark.parametrize("name", ["clean_dated_indices", "event_index_retention", "retention_savings_by_prefix"])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, name, tables):
    root = request.getfixturevalue(tables)
    df = getattr(retention, name)(spark, root)
    assert_same_rows(df, root, getattr(retention, name.upper() + "_SQL"))


def test_apply_writes_snapshots(spark, sf0001, tmp_path):
    out = retention.apply_index_retention(spark, sf0001, str(tmp_path / "run"))
    kept = spark.read.parquet(out["kept"])
    deleted = spark.read.parquet(out["delete"])
    total = spark.read.parquet(f"{sf0001}/index_catalog.parquet").count()
    assert kept.count() + deleted.count() == total
    assert kept.join(deleted, "index_name").count() == 0
