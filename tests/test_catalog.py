import os

import pytest
from pyspark.sql import functions as F

from quayside.operators import catalog as C
from quayside.operators import references as R
from quayside.plans import catalog as plans
from tests.compare import assert_same_rows

WITH_SQL = [
    "load_resource_listings", "resource_paths", "org_workload_rollup", "lookup_container_by_name", "effective_access",
    "grant_entitlements", "teardown_platform_workspaces", "org_platform_setup", "orphan_endpoints", "migrate_lambdas",
    "container_asset_records", "unlimit_global_rate_limits", "provider_service_urls", "logging_cleaner_functions",
    "caas_default_limits", "apply_image_patches", "promote_containers", "migrate_containers", "inline_volumes",
    "ci_review_deploys", "org_teardown_plan", "gateway_route_table",
]


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, name, tables):
    root = request.getfixturevalue(tables)
    df = getattr(plans, name)(spark, root)
    assert_same_rows(df, root, getattr(plans, name.upper() + "_SQL"))


def test_paths_with_loop_and_missing_parent(spark):
    rows = [("r", "org", "root", None), ("a", "org", "A", "r"), ("w", "workspace", "W", "a"),
            ("x", "environment", "X", "y"), ("y", "environment", "Y", "x"), ("z", "workspace", "Z", "gone")]
    df = spark.createDataFrame(rows, "id string, resource_type string, name string, parent_id string")
    got = {r.id: (r.path, r.depth, r.ancestors) for r in C.resource_paths(df).collect()}
    assert got["w"] == ("root.A.W", 2, ["r", "a"])
    assert got["r"] == ("root", 0, [])
    assert got["x"] == got["y"] == got["z"] == (None, None, None)


def test_first_occurrence_handler_rewrite(spark):
    df = spark.createDataFrame([("a.b.c",), ("none",), (None,)], "h string")
    got = [r[0] for r in df.select(C.replace_first(F.col("h"), ".", ".js;")).collect()]
    assert got == ["a.js;b.c", "none", None]


def test_grants_are_idempotent(spark, sf0001, tmp_path):
    written = plans.apply_entitlement_grants(spark, sf0001, str(tmp_path / "g"))
    updated = spark.read.parquet(written)
    first = plans.grant_entitlements(spark, sf0001)
    again = C.grant_outcomes(updated, plans.sample_grants(spark.read.parquet(f"{sf0001}/entitlements.parquet")))
    before = {(r.resource_id, r.action, r.identity): r.outcome for r in first.collect()}
    after = {(r.resource_id, r.action, r.identity): r.outcome for r in again.collect()}
    assert "added" in before.values()
    for grant, outcome in before.items():
        assert after[grant] == ("already_present" if outcome == "added" else outcome)
    assert updated.count() == spark.read.parquet(f"{sf0001}/entitlements.parquet").count()


def test_teardown_writes_survivors(spark, sf001, tmp_path):
    out = plans.apply_teardown(spark, sf001, str(tmp_path / "t"))
    plan = plans.teardown_platform_workspaces(spark, sf001)
    for name, path in out.items():
        original = spark.read.parquet(f"{sf001}/{name}.parquet")
        survivors = spark.read.parquet(path)
        assert survivors.join(plan, "id").count() == 0
        assert survivors.count() + original.join(plan, "id", "left_semi").count() == original.count()


def test_platform_setup_creates_only_missing(spark, sf001, tmp_path):
    path = plans.apply_platform_setup(spark, sf001, str(tmp_path / "s"))
    after = C.platform_setup(spark.read.parquet(path))
    assert after.where(~F.col("exists")).count() == 0
    before = spark.read.parquet(f"{sf001}/resources.parquet")
    missing = plans.org_platform_setup(spark, sf001).where(~F.col("exists")).count()
    added = spark.read.parquet(path).count() - before.count()
    assert 0 < added and missing <= added


def test_promotion_patches_only_image_and_env(spark, sf001, tmp_path):
    path = plans.apply_promotions(spark, sf001, str(tmp_path / "p"))
    after = spark.read.parquet(path)
    before = spark.read.parquet(f"{sf001}/containers.parquet")
    same = before.select("id", F.col("properties.cpus").alias("c0"), F.col("properties.network").alias("n0")).join(
        after.select("id", F.col("properties.cpus").alias("c1"), F.col("properties.network").alias("n1")), "id")
    assert same.where(~F.col("c0").eqNullSafe(F.col("c1")) | ~F.col("n0").eqNullSafe(F.col("n1"))).count() == 0
    promoted = plans.promote_containers(spark, sf001).where(F.col("status") == "promoted")
    latest = promoted.groupBy("target_id").agg(F.max_by("image", "event_id").alias("image"))
    check = latest.join(after.select(F.col("id").alias("target_id"), F.col("properties.image").alias("now")),
                        "target_id")
    assert check.where(~F.col("image").eqNullSafe(F.col("now"))).count() == 0


def test_review_deploys_snapshot(spark, sf001, tmp_path):
    out = plans.apply_review_deploys(spark, sf001, str(tmp_path / "r"))
    containers = spark.read.parquet(out["containers"])
    plan = plans.ci_review_deploys(spark, sf001)
    created = plan.where(F.col("action") == "created")
    assert containers.count() == spark.read.parquet(f"{sf001}/containers.parquet").count() + created.count()
    rows = containers.join(plan.select(F.col("container_id").alias("id"), F.col("image").alias("want")), "id")
    assert rows.where(F.col("properties.image") != F.col("want")).count() == 0
    assert rows.where(F.col("properties.labels")["COMMIT_SHA"].isNull()).count() == 0
    names = spark.read.parquet(out["api_endpoints"]).select("name")
    assert plan.select(F.concat(F.lit("docs-review-"), "ref").alias("name")).join(names, "name", "left_anti").count() == 0


def test_resource_tables_and_quarantine(spark, sf001, tmp_path):
    out = plans.write_resource_tables(spark, sf001, str(tmp_path / "typed"))
    listings = plans.load_resource_listings(spark, sf001)
    malformed = listings.where(F.col("status") == "malformed").count()
    assert spark.read.parquet(out["quarantine"]).count() == malformed
    assert sum(spark.read.parquet(out[k]).count() for k in plans.RESOURCE_KINDS) == listings.count() - malformed
    providers = spark.read.parquet(out["provider"]).where("properties is not null")
    assert providers.where(F.col("properties.provider_type").isNull()).count() == 0


def test_listings_of_unknown_kinds_are_kept(spark, tmp_path):
    columns = "id string, resource_type string, name string, description string, parent_id string, org_id string, list_pos long, created_at timestamp, properties string"
    kinds = [("a", "org", None), ("b", "satellite", "{}"), ("c", None, None), ("d", "org", "{} x"), ("e", "org", "{}")]
    rows = [(i, kind, "n", None, None, None, 1, None, text) for i, kind, text in kinds]
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "in" / "resources.parquet"))
    out = plans.write_resource_tables(spark, str(tmp_path / "in"), str(tmp_path / "typed"))
    ids = {k: sorted(r["id"] for r in spark.read.parquet(path).select("id").collect()) for k, path in out.items()}
    assert {k: v for k, v in ids.items() if v} == {"org": ["a", "e"], "quarantine": ["b", "c", "d"]}


def test_default_limits_written_once(spark, sf001, tmp_path):
    path = plans.apply_default_limits(spark, sf001, str(tmp_path / "l"))
    rules = spark.read.parquet(path)
    again = C.default_limit_plan(spark.read.parquet(f"{sf001}/resources.parquet"), rules)
    assert again.where(F.col("missing")).count() == 0
    assert os.path.isdir(path)


def test_image_patches_snapshot(spark, sf001, tmp_path):
    path = plans.write_patched_containers(spark, sf001, str(tmp_path / "i"))
    after = spark.read.parquet(path)
    patches = plans.apply_image_patches(spark, sf001)
    joined = patches.join(after.select(F.col("id").alias("container_id"), F.col("properties.image").alias("now")),
                          "container_id")
    assert joined.count() == patches.count()
    assert joined.where(F.col("image_after") != F.col("now")).count() == 0


def test_rate_limit_removal_snapshot(spark, sf001, tmp_path):
    out = plans.apply_rate_limit_removal(spark, sf001, str(tmp_path / "rl"))
    plan = spark.read.parquet(out["plan"])
    left = spark.read.parquet(out["resources"])
    before = spark.read.parquet(f"{sf001}/resources.parquet")
    assert plan.count() == plans.unlimit_global_rate_limits(spark, sf001).count()
    assert left.count() == before.count() - plan.count()
    assert C.global_rate_limits(left).count() == 0


def test_cleaner_functions_created_once(spark, sf001, tmp_path):
    path = plans.apply_cleaner_functions(spark, sf001, str(tmp_path / "cl"))
    lambdas = spark.read.parquet(path)
    missing = plans.logging_cleaner_functions(spark, sf001)
    assert lambdas.count() == spark.read.parquet(f"{sf001}/lambdas.parquet").count() + missing.count()
    assert C.missing_cleaners(spark.read.parquet(f"{sf001}/resources.parquet"), lambdas).count() == 0


def test_filter_resources_reaches_scan(spark, sf001):
    resources = spark.read.parquet(f"{sf001}/resources.parquet")
    picked = C.filter_resources(resources, resource_type="api")
    assert picked.count() == resources.where(F.col("resource_type") == "api").count() > 0
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        picked.explain()
    assert "EqualTo(resource_type,api)" in buf.getvalue()


def test_replace_patches(spark, sf0001):
    containers = spark.read.parquet(f"{sf0001}/containers.parquet")
    first, second = [r.id for r in containers.orderBy("id").limit(2).collect()]
    # Made-up patches for the test: two on one path, one of another kind, one on an undeclared path.
    patches = spark.createDataFrame([
        (first, 1, "replace", "/properties/image", "a:1"), (first, 2, "replace", "/properties/image", "a:2"),
        (first, 3, "add", "/properties/image", "a:3"), (second, 1, "replace", "/properties/num_instances", "7"),
        (second, 2, "replace", "/properties/cmd", "ignored"),
    ], "container_id string, seq int, op string, path string, value string")
    paths = {"/properties/image": "image", "/properties/num_instances": "num_instances"}
    after = {r.id: r for r in C.replace_patches(containers, patches, paths).collect()}
    before = {r.id: r for r in containers.collect()}
    assert after[first].properties.image == "a:2"
    assert after[second].properties.num_instances == 7 and after[second].properties.image == before[second].properties.image
    assert after[second].properties.cmd == before[second].properties.cmd
    assert len(after) == len(before)


def test_routes_name_the_first_reason_why_they_are_dead(spark):
    resources = spark.createDataFrame([
        ("p", "provider", "P", '{"config": {"env": {"public": {"SERVICE_HOST": "h", "SERVICE_PORT": 80}}}}'), ("q", "provider", "Q", None),
        ("a", "api", "A", '{"provider": {"id": "p"}}'), ("b", "api", "B", '{"provider": {"id": "q"}}')], "id string, resource_type string, name string, properties string")
    ports = "id string, name string, properties struct<port_mappings: array<struct<name: string, container_port: int>>>"
    containers = spark.createDataFrame([("c", "C", ([("web", 1), ("web", 2)],)), ("d", "D", (None,))], ports)
    lambdas = spark.createDataFrame([("c", "L")], "id string, name string")
    endpoints = spark.createDataFrame([
        ("1", "a", "container", "c", "web", "/x"), ("2", "a", "lambda", "c", None, "/x"), ("3", "b", "lambda", "gone", None, "/x"), ("4", "a", "Lambda", "c", None, "/y"),
        ("5", "a", "container", "d", "web", "/z"), ("6", "a", "container", "c", "Web", "/z")],
        "id string, api_id string, implementation_type string, implementation_id string, container_port_name string, resource string")
    got = sorted(tuple(r) for r in R.gateway_routes(endpoints, resources, containers, lambdas).collect())
    url = "http://h:80/A"
    assert got == [("1", url + "/x", "C", 1, "ok", 2), ("2", url + "/x", "L", None, "ok", 2), ("3", None, None, None, "no_url", None),
                   ("4", url + "/y", None, None, "no_target", 1), ("5", url + "/z", "D", None, "no_port", 2), ("6", url + "/z", "C", None, "no_port", 2)]


def test_first_missing_reference(spark):
    resources = spark.createDataFrame([
        ("o", "org", '{"fqon": "root.a"}'), ("e", "environment", None), ("p", "provider", None), ("x", "api", None), ("", "provider", None)],
        "id string, resource_type string, properties string")
    requests = spark.createDataFrame([
        ("m", "1", ("root.a",), ("e",), ("p",), None), ("m", "2", ("o",), ("e",), ("p",), None), ("m", "3", ("root.a",), ("E",), ("x",), None),
        ("m", "4", ("root.a",), ("e",), ("",), None), ("d", "1", None, ("e",), None, ("x",)), ("d", "2", None, ("e",), None, (None,)), ("d", "3", None, (None,), None, ("x",))],
        "kind string, request_id string, org struct<name: string>, environment struct<name: string>, provider struct<name: string>, api struct<name: string>")
    assert {r[0] + r[1]: r.missing for r in R.first_missing(requests, resources).collect()} == {
        "m1": None, "m2": "org", "m3": "environment", "m4": "provider", "d1": None, "d2": "api", "d3": "environment"}
