import json

import pytest
from pyspark.sql import functions as F

from quayside.operators import migrations as M
from quayside.plans import catalog, migrations
from quayside.sources.snapshots import read_published
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", ["apply_lambda_migrations", "retargeted_endpoints"])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, name, tables):
    root = request.getfixturevalue(tables)
    rows = getattr(migrations, name)(spark, root)
    assert_same_rows(rows.drop("new_lambda_id", "new_target"), root, getattr(migrations, name.upper() + "_SQL"))


def _plain(value):
    """Rows as JSON objects, without fields that are null."""
    if hasattr(value, "asDict"):
        value = {k: value[k] for k in value.asDict()}
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items() if v is not None}
    return [_plain(v) for v in value] if isinstance(value, list) else value


def _object(text):
    try:
        found = json.loads(text)
    except (TypeError, ValueError):
        return None
    return found if isinstance(found, dict) else None


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_specs_equal_those_built_one_by_one(spark, request, tables):
    root = request.getfixturevalue(tables)
    containers = {r.id: r for r in spark.read.parquet(f"{root}/containers.parquet").collect()}
    volumes = {r.id: r for r in spark.read.parquet(f"{root}/resources.parquet").where("resource_type = 'volume'").collect()}
    expected = {}
    for r in catalog.migrate_containers(spark, root).where("status = 'migrated'").collect():
        old = containers[r.container_id]
        p = old.properties.asDict()
        mounted = []
        for v in p["volumes"] or []:
            known = volumes.get(v and v.volume_id)
            own = _object(known and known.properties)
            mounted.append(own is not None and {"mount_path": v.mount_path, "volume_resource": {
                "name": known.name, "description": known.description, "properties": {k: x for k, x in own.items() if k != "provider"}}})
        spec = {"name": old.name, "description": old.description, "properties": {
            **{k: p[k] for k in ("cpus", "memory", "disk", "container_type", "args", "cmd", "user")},
            **{k: p[k] or [] for k in ("health_checks", "port_mappings", "constraints", "accepted_resource_roles")},
            "labels": p["labels"] or {}, "env": p["env"] or {}, "force_pull": p["force_pull"] or False, "volumes": mounted,
            "provider": {"id": r.provider_id}, "num_instances": r.num_instances, "image": r.image, "network": r.network}}
        expected[r.event_id, r.container_id] = _plain(spec) if all(mounted) else None
    got = {(r.event_id, r.container_id): r.spec and _plain(json.loads(r.spec)) for r in migrations.migrated_container_specs(spark, root).collect()}
    assert got == expected and expected


def test_all_moves_are_published_together(spark, sf001, tmp_path):
    out = str(tmp_path / "moves")
    moved = {r.endpoint_id: r for r in migrations.retargeted_endpoints(spark, sf001, out).collect()}
    after = read_published(spark, out)
    assert set(after) == {"containers", "lambdas", "api_endpoints"}
    before = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in after}
    old_ids = {n: {r.id for r in before[n].select("id").collect()} for n in before}
    new_ids = {n: {r.id for r in after[n].select("id").collect()} for n in after}
    for n in before:
        assert after[n].count() == before[n].count() == len(new_ids[n])
    for r in before["api_endpoints"].join(after["api_endpoints"].select("id", F.col("implementation_id").alias("now")), "id").collect():
        assert r.now == (moved[r.id].new_target if r.id in moved else r.implementation_id)
    for r in moved.values():
        own = f"{r.implementation_type}s"
        assert r.old_target not in new_ids[own] and r.new_target in new_ids[own] - old_ids[own]
    kept = after["lambdas"].join(before["lambdas"].select("id"), "id", "left_semi")
    assert kept.exceptAll(before["lambdas"].select(*kept.columns)).count() == 0 and kept.count() < before["lambdas"].count()


def test_lambdas_without_a_provider_to_go_to_stay(spark):
    lambdas = spark.createDataFrame(
        [("a", (("p",), "golang", None)), ("b", (("q",), "nodejs", "x.js;y"))],
        "id string, properties struct<provider: struct<id: string>, runtime: string, handler: string>")
    schema = "id string, resource_type string, properties string, list_pos long"
    home = [("p", "provider", '{"provider_type": "lambda"}', 1), ("q", "provider", '{"provider_type": "lambda"}', 0)]
    assert M.lambda_moves(lambdas, spark.createDataFrame(home, schema)).count() == 0
    away = [("z", "provider", '{"provider_type": "aws-lambda"}', 5), ("y", "provider", '{"provider_type": "aws-lambda"}', 5), ("x", "provider", "{", 0)]
    moves = {r.old_id: (r.provider_id, r.runtime, r.handler) for r in M.lambda_moves(lambdas, spark.createDataFrame(home + away, schema)).collect()}
    assert moves == {"a": ("y", "go1.x", None), "b": ("y", "nodejs8.10", "x.y")}
