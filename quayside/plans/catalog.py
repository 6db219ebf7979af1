"""Resource-catalog jobs: typed listings, hierarchy, rollups, access, grants, teardown, setup,
migrations, promotions, deployments, patches and audits.

Every job takes ``(spark, root)`` and returns a DataFrame over the whole tables under ``root``.
Jobs whose result is a change plan have an ``apply_*`` companion that writes the changed
tables as new snapshots under an output folder and leaves the inputs untouched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.json import is_object, parse_json_or_null
from quayside.functions.params import first_param
from quayside.operators import catalog as C
from quayside.operators import references as R
from quayside.operators.invocations import distinct_invocations
from quayside.sources.snapshots import write_snapshot
from quayside.sources.tables import read_table

# Resource kinds of the catalog, each written as its own typed table by ``write_resource_tables``.
RESOURCE_KINDS = ("org", "workspace", "environment", "provider", "volume", "user", "group", "api", "gateway_plugin")
# Typed shape of each kind's properties; fields not listed stay in the raw text column.
KIND_SCHEMAS = {
    "org": "fqon string",
    "workspace": "description string",
    "environment": "environment_type string",
    "provider": "provider_type string, registry_prefix string, "
                "config struct<networks: array<struct<name: string>>, "
                "env: struct<public: struct<SERVICE_HOST: string, SERVICE_PORT: string>>>",
    "volume": "type string, size bigint, access_mode string, provider struct<id: string>, config string",
    "user": "email string, firstName string",
    "group": "users array<string>",
    "api": "provider struct<id: string, locations: array<string>>",
    "gateway_plugin": "name string, enabled boolean, config string, api_id string",
}


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def load_resource_listings(spark: SparkSession, root: str) -> DataFrame:
    """Every listing with the state of its properties ('ok', 'missing', 'malformed') and field count."""
    return C.listing_status(_t(spark, root, "resources"))


def write_resource_tables(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write one typed table per resource kind, and every other listing as it came to ``quarantine``.

    A listing without properties has null ``properties`` in its kind's table. Those with malformed
    properties, and those of a kind not known here, are set aside with their raw text.
    """
    resources = _t(spark, root, "resources")
    raw = F.col("properties")
    readable = F.coalesce(F.col("resource_type").isin(*RESOURCE_KINDS), F.lit(False)) & (
        raw.isNull() | F.coalesce(is_object(parse_json_or_null(raw)), F.lit(False)))
    written = {}
    for kind in RESOURCE_KINDS:
        typed = resources.where((F.col("resource_type") == kind) & readable).select(
            "id", "name", "description", "parent_id", "org_id", "list_pos", "created_at",
            F.from_json("properties", KIND_SCHEMAS[kind]).alias("properties"))
        written[kind] = write_snapshot(typed, os.path.join(out_dir, kind))
    quarantined = resources.where(~readable).withColumnRenamed("properties", "raw_properties")
    written["quarantine"] = write_snapshot(quarantined, os.path.join(out_dir, "quarantine"))
    return written


def resource_paths(spark: SparkSession, root: str) -> DataFrame:
    """Dotted path, depth and ancestors of every org, workspace and environment."""
    return C.resource_paths(_t(spark, root, "resources"))


def org_workload_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Containers, lambdas, CPU and memory under every org, sub-orgs included."""
    return C.workload_rollup(_t(spark, root, "resources"), _t(spark, root, "containers"), _t(spark, root, "lambdas"))


def lookup_container_by_name(spark: SparkSession, root: str) -> DataFrame:
    """The container a by-name lookup returns per environment and name, and how many share the name."""
    return C.first_by_name(_t(spark, root, "containers"), "environment_id").select(
        "environment_id", "name", F.col("id").alias("container_id"), "matches")


def effective_access(spark: SparkSession, root: str) -> DataFrame:
    """Every user's actions on every resource, directly or through a group."""
    return C.effective_access(_t(spark, root, "entitlements"), _t(spark, root, "resources"))


# Identity the sample grant run adds, and the extra action it grants on every chosen resource.
DEPLOYER = "svc-deployer"
TELEPORT_ACTION = "container.teleport"


def sample_grants(entitlements: DataFrame) -> DataFrame:
    """The grant requests of the sample run, derived from the entitlements (ids ending in 0, 4, 8 or c)."""
    chosen = entitlements.where(F.substring("id", -1, 1).isin("0", "4", "8", "c"))
    return (
        chosen.select("resource_id", "action", F.lit(DEPLOYER).alias("identity"))
        .unionByName(chosen.select("resource_id", "action", F.get("identities", 0).alias("identity"))
                     .where(F.col("identity").isNotNull()))
        .unionByName(chosen.select("resource_id", F.lit(TELEPORT_ACTION).alias("action"),
                                   F.lit(DEPLOYER).alias("identity")))
    )


def grant_entitlements(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of each grant: added, already present or no such entitlement."""
    entitlements = _t(spark, root, "entitlements")
    return C.grant_outcomes(entitlements, sample_grants(entitlements))


def apply_entitlement_grants(spark: SparkSession, root: str, out_dir: str) -> str:
    """Write the entitlements with the added identities as a new snapshot."""
    entitlements = _t(spark, root, "entitlements")
    outcomes = C.grant_outcomes(entitlements, sample_grants(entitlements))
    return write_snapshot(C.apply_grants(entitlements, outcomes), os.path.join(out_dir, "entitlements"))


def _platform_workspaces(resources: DataFrame) -> DataFrame:
    return C.of_type(resources, "workspace").where(F.col("name").endswith("-platform")).select("id")


def teardown_platform_workspaces(spark: SparkSession, root: str) -> DataFrame:
    """Deletion plan for every '-platform' workspace and its dependants, dependants first."""
    resources = _t(spark, root, "resources")
    return C.cascade_plan(resources, _t(spark, root, "containers"), _t(spark, root, "lambdas"),
                          _t(spark, root, "api_endpoints"), _platform_workspaces(resources))


def apply_teardown(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write the surviving resources, containers, lambdas and endpoints as new snapshots."""
    plan = teardown_platform_workspaces(spark, root).select("id")
    out = {}
    for name in ("resources", "containers", "lambdas", "api_endpoints"):
        out[name] = write_snapshot(_t(spark, root, name).join(plan, "id", "left_anti"), os.path.join(out_dir, name))
    return out


def org_teardown_plan(spark: SparkSession, root: str) -> DataFrame:
    """Deletion plan for every org below the root org with all it holds, dependants first."""
    resources = _t(spark, root, "resources")
    targets = C.of_type(resources, "org").where(F.col("parent_id").isNotNull()).select("id")
    return C.subtree_plan(resources, _t(spark, root, "containers"), _t(spark, root, "lambdas"),
                          _t(spark, root, "api_endpoints"), targets)


def org_platform_setup(spark: SparkSession, root: str) -> DataFrame:
    """Each non-root org's platform workspace and standard environments, marked if they exist."""
    return C.platform_setup(_t(spark, root, "resources"))


def apply_platform_setup(spark: SparkSession, root: str, out_dir: str,
                         as_of: str = "2024-01-31T12:00:00Z") -> str:
    """Write the catalog with only the missing platform workspaces and environments added."""
    resources = _t(spark, root, "resources")
    created = C.platform_creations(resources, C.platform_setup(resources), F.lit(as_of).cast("timestamp"))
    return write_snapshot(resources.unionByName(created), os.path.join(out_dir, "resources"))


def orphan_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Endpoints whose implementation no longer exists."""
    return C.orphan_endpoints(_t(spark, root, "api_endpoints"), _t(spark, root, "containers"),
                              _t(spark, root, "lambdas"))


def inline_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Every container volume reference with the volume's definition inlined, in mount order."""
    return C.inline_volumes(_t(spark, root, "containers"), _t(spark, root, "resources"))


def migrate_containers(spark: SparkSession, root: str) -> DataFrame:
    """The new container spec of every migrate request, or why it is rejected."""
    return C.migration_specs(_t(spark, root, "policy_events"), _t(spark, root, "containers"),
                             _t(spark, root, "resources")).select(
        "event_id", "container_id", "status", "reason", "provider_id", "image", "network", "num_instances")


def migrate_lambdas(spark: SparkSession, root: str) -> DataFrame:
    """Every lambda translated to the other lambda provider family, or rejected."""
    return C.translate_lambdas(_t(spark, root, "lambdas"), _t(spark, root, "resources"))


def gateway_route_table(spark: SparkSession, root: str) -> DataFrame:
    """Public address and target of every API endpoint, and why a route is dead."""
    return R.gateway_routes(*[_t(spark, root, n) for n in ("api_endpoints", "resources", "containers", "lambdas")])


def promote_containers(spark: SparkSession, root: str) -> DataFrame:
    """Target container and new image and env size for every promote request."""
    return C.promotion_plan(_t(spark, root, "policy_events"), _t(spark, root, "containers")).select(
        "event_id", "source_id", "target_id", "status", "image", "env_size")


def apply_promotions(spark: SparkSession, root: str, out_dir: str) -> str:
    """Patch only image and env of promoted targets (the latest request per target wins); write a snapshot."""
    containers = _t(spark, root, "containers")
    plan = C.promotion_plan(_t(spark, root, "policy_events"), containers).where(F.col("status") == "promoted")
    last = plan.groupBy("target_id").agg(F.max_by(F.struct("image", "env"), "event_id").alias("p")).select(
        F.col("target_id").alias("id"), F.col("p.image").alias("image"), F.col("p.env").alias("env"))
    return write_snapshot(C.patch_properties(containers, last, ["image", "env"]), os.path.join(out_dir, "containers"))


def deploy_hooks(spark: SparkSession, root: str) -> DataFrame:
    """Recorded deploy hooks, one per execution, with environment, ref and sha parameters."""
    calls = distinct_invocations(_t(spark, root, "invocations"), "gitlab.deploy")
    params = F.col("context.params")
    return calls.select("execution_id", "received_at",
                        first_param(params, "environment").alias("environment_id"),
                        first_param(params, "ref").alias("ref"), first_param(params, "sha").alias("sha"))


def ci_review_deploys(spark: SparkSession, root: str) -> DataFrame:
    """One review container per environment and git ref: updated if it exists, else created."""
    return C.review_deploys(deploy_hooks(spark, root), _t(spark, root, "containers")).select(
        "environment_id", "ref", "action", "container_id", "image", "commit_sha")


def apply_review_deploys(spark: SparkSession, root: str, out_dir: str,
                         as_of: str = "2024-01-31T12:00:00Z") -> dict[str, str]:
    """Write containers with review deployments applied, and endpoints with missing review endpoints added."""
    containers = _t(spark, root, "containers")
    plan = C.review_deploys(deploy_hooks(spark, root), containers)
    updated = C.patch_properties(
        containers, plan.where(F.col("action") == "updated").select(F.col("container_id").alias("id"), "image",
                                                                     "labels"), ["image", "labels"])
    template = containers.schema["properties"].dataType
    port = F.struct(F.lit("tcp").alias("protocol"), F.lit("web").alias("name"), F.lit(True).alias("expose_endpoint"),
                    F.lit(80).alias("container_port"), F.lit(None).cast("array<string>").alias("virtual_hosts"))
    spec = F.struct(
        F.lit(None).cast("struct<id:string>").alias("provider"), F.lit(1).alias("num_instances"),
        F.lit(0.1).alias("cpus"), F.lit(128.0).alias("memory"), F.lit(None).cast("double").alias("disk"),
        F.lit("DOCKER").alias("container_type"), F.col("image"), F.lit("BRIDGE").alias("network"),
        F.lit(None).cast("array<string>").alias("health_checks"), F.array(port).alias("port_mappings"),
        F.col("labels"), F.lit(None).cast("map<string,string>").alias("env"),
        F.lit(None).cast(template["volumes"].dataType).alias("volumes"), F.lit(True).alias("force_pull"),
        F.lit(None).cast("array<string>").alias("constraints"),
        F.lit(None).cast("array<string>").alias("accepted_resource_roles"),
        F.lit(None).cast("array<string>").alias("args"), F.lit(None).cast("string").alias("cmd"),
        F.lit(None).cast("string").alias("user"),
    ).cast(template)
    created = plan.where(F.col("action") == "created").select(
        F.col("container_id").alias("id"), "environment_id", "name", F.lit(None).cast("string").alias("description"),
        F.lit(None).cast("bigint").alias("list_pos"), F.lit(as_of).cast("timestamp").alias("created_at"),
        spec.alias("properties"))
    endpoints = _t(spark, root, "api_endpoints")
    have = endpoints.select(F.col("name").alias("name")).distinct()
    new_eps = plan.join(have, "name", "left_anti").select(
        C.stable_id(F.lit("endpoint"), F.col("container_id")).alias("id"), F.lit(None).cast("string").alias("api_id"),
        "name", F.lit("container").alias("implementation_type"), F.col("container_id").alias("implementation_id"),
        F.lit("web").alias("container_port_name"), F.concat(F.lit("/"), F.col("name")).alias("resource"))
    return {
        "containers": write_snapshot(updated.unionByName(created), os.path.join(out_dir, "containers")),
        "api_endpoints": write_snapshot(endpoints.unionByName(new_eps), os.path.join(out_dir, "api_endpoints")),
    }


def container_asset_records(spark: SparkSession, root: str) -> DataFrame:
    """One asset-register record per container."""
    return C.asset_records(_t(spark, root, "containers"))


def unlimit_global_rate_limits(spark: SparkSession, root: str) -> DataFrame:
    """Globally applied rate-limiting plugins, to be removed."""
    return C.global_rate_limits(_t(spark, root, "resources"))


def apply_rate_limit_removal(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write the removal plan of the selected plugins and the catalog without them, as new snapshots."""
    resources = _t(spark, root, "resources")
    plan = C.global_rate_limits(resources)
    return {
        "plan": write_snapshot(plan.select("id", F.lit("delete").alias("action")), os.path.join(out_dir, "plugin_removals")),
        "resources": write_snapshot(resources.join(plan, "id", "left_anti"), os.path.join(out_dir, "resources")),
    }


def provider_service_urls(spark: SparkSession, root: str) -> DataFrame:
    """Service URL of every provider."""
    return C.service_urls(_t(spark, root, "resources"))


def logging_cleaner_functions(spark: SparkSession, root: str) -> DataFrame:
    """Cleaner lambdas to create, one per logging provider that lacks one."""
    return C.missing_cleaners(_t(spark, root, "resources"), _t(spark, root, "lambdas"))


# Settings of a created cleaner function: runs the platform's log cleanup once a day.
CLEANER_RUNTIME = "nodejs"
CLEANER_HANDLER = "index.js;clean"
CLEANER_TIMEOUT_SECONDS = 30


def apply_cleaner_functions(spark: SparkSession, root: str, out_dir: str) -> str:
    """Write the lambdas with only the missing cleaner functions added, in their provider's environment."""
    lambdas = _t(spark, root, "lambdas")
    resources = _t(spark, root, "resources")
    missing = C.missing_cleaners(resources, lambdas)
    envs = C.of_type(resources, "environment").groupBy(F.col("org_id")).agg(F.min("id").alias("environment_id"))
    providers = C.of_type(resources, "provider").select(F.col("id").alias("provider_id"), "org_id")
    template = lambdas.schema["properties"].dataType
    spec = F.struct(
        F.struct(F.col("provider_id").alias("id")).alias("provider"), F.lit(False).alias("public"),
        F.lit(0.1).alias("cpus"), F.lit(128).alias("memory"), F.lit("code").alias("code_type"),
        F.lit(None).cast("string").alias("code"), F.lit(None).cast("string").alias("package_url"),
        F.lit(CLEANER_TIMEOUT_SECONDS).alias("timeout"), F.lit(CLEANER_HANDLER).alias("handler"),
        F.lit(CLEANER_RUNTIME).alias("runtime"),
    ).cast(template)
    created = missing.join(providers, "provider_id").join(envs, "org_id", "left").select(
        C.stable_id(F.col("provider_id"), F.col("lambda_name")).alias("id"), "environment_id",
        F.col("lambda_name").alias("name"), F.lit(None).cast("string").alias("description"), spec.alias("properties"))
    return write_snapshot(lambdas.unionByName(created), os.path.join(out_dir, "lambdas"))


def caas_default_limits(spark: SparkSession, root: str) -> DataFrame:
    """Default container limit rules per environment, marking those still missing."""
    return C.default_limit_plan(_t(spark, root, "resources"), _t(spark, root, "policy_rules"))


def apply_default_limits(spark: SparkSession, root: str, out_dir: str) -> str:
    """Write the policy rules with only the missing default limit rules added."""
    rules = _t(spark, root, "policy_rules")
    missing = caas_default_limits(spark, root).where(F.col("missing"))
    actions = F.array(*[F.lit(a) for a in C.DEFAULT_LIMIT_ACTIONS])
    new_rules = missing.select(
        C.stable_id(F.col("environment_id"), F.col("rule_name")).alias("id"), "environment_id",
        F.lit("limit").alias("rule_type"), F.col("rule_name").alias("name"), actions.alias("match_actions"),
        F.lit(None).cast("array<string>").alias("actions"), F.lit(None).cast("string").alias("lambda_id"),
        "property", F.lit("<=").alias("operator"), "value", F.lit(False).alias("strict"))
    return write_snapshot(rules.unionByName(new_rules), os.path.join(out_dir, "policy_rules"))


def apply_image_patches(spark: SparkSession, root: str) -> DataFrame:
    """Image before and after the last replace patch, per existing patched container."""
    return C.apply_image_patches(_t(spark, root, "containers"), C.image_patches(_t(spark, root, "policy_events")))


def write_patched_containers(spark: SparkSession, root: str, out_dir: str) -> str:
    """Write the containers with image patches applied as a new snapshot."""
    containers = _t(spark, root, "containers")
    patched = C.apply_image_patches(containers, C.image_patches(_t(spark, root, "policy_events"))).select(
        F.col("container_id").alias("id"), F.col("image_after").alias("image"))
    return write_snapshot(C.patch_properties(containers, patched, ["image"]), os.path.join(out_dir, "containers"))


_HIER = """nodes AS (SELECT id, resource_type, name, parent_id FROM resources
                WHERE resource_type IN ('org', 'workspace', 'environment')),
walk(id, path, depth, ancestors) AS (
  SELECT id, name, 0, []::VARCHAR[] FROM nodes WHERE parent_id IS NULL
  UNION ALL
  SELECT n.id, w.path || '.' || n.name, w.depth + 1, list_append(w.ancestors, w.id)
  FROM nodes n JOIN walk w ON n.parent_id = w.id),
paths AS (SELECT n.id, n.resource_type, w.path, CAST(w.depth AS INTEGER) AS depth, w.ancestors
          FROM nodes n LEFT JOIN walk w ON w.id = n.id)"""

# DuckDB statement of load_resource_listings.
LOAD_RESOURCE_LISTINGS_SQL = """
SELECT id, resource_type, name, parent_id,
       CASE WHEN properties IS NULL THEN 'missing'
            WHEN json_valid(properties) AND json_type(properties) = 'OBJECT' THEN 'ok' ELSE 'malformed' END AS status,
       CASE WHEN properties IS NOT NULL AND json_valid(properties) AND json_type(properties) = 'OBJECT'
            THEN CAST(len(json_keys(properties)) AS INTEGER) END AS n_fields
FROM resources"""

# DuckDB statement of resource_paths.
RESOURCE_PATHS_SQL = f"""WITH RECURSIVE {_HIER}
SELECT * FROM paths"""

# DuckDB statement of org_workload_rollup.
ORG_WORKLOAD_ROLLUP_SQL = f"""WITH RECURSIVE {_HIER},
eo AS (SELECT p.id AS env, a.org AS org_id FROM paths p, unnest(p.ancestors) AS a(org)
       WHERE p.resource_type = 'environment'),
eo2 AS (SELECT eo.* FROM eo JOIN resources r ON r.id = eo.org_id AND r.resource_type = 'org'),
c AS (SELECT eo2.org_id, count(*) AS n,
             sum(coalesce(properties.cpus, 0) * CASE WHEN properties.num_instances >= 1 THEN properties.num_instances ELSE 0 END) AS cpu,
             sum(coalesce(properties.memory, 0) * CASE WHEN properties.num_instances >= 1 THEN properties.num_instances ELSE 0 END) AS mem
      FROM containers JOIN eo2 ON eo2.env = containers.environment_id GROUP BY eo2.org_id),
l AS (SELECT eo2.org_id, count(*) AS n FROM lambdas JOIN eo2 ON eo2.env = lambdas.environment_id GROUP BY eo2.org_id)
SELECT o.id AS org_id, coalesce(c.n, 0) AS containers, coalesce(l.n, 0) AS lambdas,
       coalesce(c.cpu, 0.0) AS cpus, coalesce(c.mem, 0.0) AS memory
FROM resources o LEFT JOIN c ON c.org_id = o.id LEFT JOIN l ON l.org_id = o.id WHERE o.resource_type = 'org'"""

# DuckDB statement of lookup_container_by_name.
LOOKUP_CONTAINER_BY_NAME_SQL = """
SELECT environment_id, name, arg_min(id, list_pos) AS container_id, count(*) AS matches
FROM containers GROUP BY environment_id, name"""

# DuckDB statement of effective_access.
EFFECTIVE_ACCESS_SQL = """
WITH g AS (SELECT id FROM resources WHERE resource_type = 'group'),
m AS (SELECT DISTINCT id AS group_id, u AS user_id
      FROM resources, unnest(TRY_CAST(json_extract(CASE WHEN json_valid(properties) THEN properties END, '$.users')
                                      AS VARCHAR[])) AS t(u)
      WHERE resource_type = 'group' AND u IS NOT NULL),
e AS (SELECT DISTINCT resource_id, action, i AS identity FROM entitlements, unnest(identities) AS t(i) WHERE i IS NOT NULL)
SELECT identity AS user_id, resource_id, action FROM e WHERE identity NOT IN (SELECT id FROM g)
UNION
SELECT m.user_id, e.resource_id, e.action FROM e JOIN m ON m.group_id = e.identity"""

# DuckDB statement of grant_entitlements.
GRANT_ENTITLEMENTS_SQL = """
WITH ch AS (SELECT * FROM entitlements WHERE right(id, 1) IN ('0', '4', '8', 'c')),
g AS (SELECT resource_id, action, 'svc-deployer' AS identity FROM ch
      UNION SELECT resource_id, action, identities[1] FROM ch WHERE identities[1] IS NOT NULL
      UNION SELECT resource_id, 'container.teleport', 'svc-deployer' FROM ch),
e AS (SELECT DISTINCT resource_id, action, i AS identity FROM entitlements, unnest(identities) AS t(i))
SELECT g.resource_id, g.action, g.identity,
       CASE WHEN NOT EXISTS (SELECT 1 FROM entitlements x WHERE x.resource_id = g.resource_id AND x.action = g.action)
            THEN 'no_such_entitlement'
            WHEN EXISTS (SELECT 1 FROM e WHERE e.resource_id = g.resource_id AND e.action = g.action
                         AND e.identity = g.identity) THEN 'already_present' ELSE 'added' END AS outcome
FROM g"""

# DuckDB statement of teardown_platform_workspaces.
TEARDOWN_PLATFORM_WORKSPACES_SQL = """
WITH t AS (SELECT id FROM resources WHERE resource_type = 'workspace' AND ends_with(name, '-platform')),
e AS (SELECT id FROM resources WHERE parent_id IN (SELECT id FROM t)),
c AS (SELECT id FROM containers WHERE environment_id IN (SELECT id FROM e)),
l AS (SELECT id FROM lambdas WHERE environment_id IN (SELECT id FROM e)),
p AS (SELECT id FROM api_endpoints WHERE implementation_id IN (SELECT id FROM c UNION ALL SELECT id FROM l))
SELECT id, 'endpoint' AS kind, 1 AS step FROM p
UNION ALL SELECT id, 'container', 2 FROM c
UNION ALL SELECT id, 'lambda', 2 FROM l
UNION ALL SELECT id, 'environment', 3 FROM e
UNION ALL SELECT id, 'workspace', 4 FROM t"""

# DuckDB statement of org_platform_setup.
ORG_PLATFORM_SETUP_SQL = """
WITH o AS (SELECT id AS org_id, name || '-platform' AS workspace_name FROM resources
           WHERE resource_type = 'org' AND parent_id IS NOT NULL),
w AS (SELECT o.*, e AS environment_name FROM o, unnest(['dev', 'prod', 'qa']) AS t(e))
SELECT org_id, workspace_name, environment_name,
       EXISTS (SELECT 1 FROM resources ws JOIN resources en ON en.parent_id = ws.id
               WHERE ws.resource_type = 'workspace' AND ws.parent_id = w.org_id AND ws.name = w.workspace_name
                 AND en.resource_type = 'environment' AND en.name = w.environment_name) AS "exists"
FROM w"""

# DuckDB statement of orphan_endpoints.
ORPHAN_ENDPOINTS_SQL = """
SELECT id, api_id, implementation_type, implementation_id FROM api_endpoints a
WHERE NOT ((implementation_type = 'container' AND implementation_id IN (SELECT id FROM containers))
        OR (implementation_type = 'lambda' AND implementation_id IN (SELECT id FROM lambdas)))
   OR implementation_type IS NULL"""

# DuckDB statement of migrate_lambdas.
MIGRATE_LAMBDAS_SQL = """
WITH p AS (SELECT id, json_extract_string(properties, '$.provider_type') AS pt FROM resources
           WHERE resource_type = 'provider' AND json_valid(properties)),
l AS (SELECT lambdas.id AS lambda_id, p.pt, properties.runtime AS rt, properties.handler AS h
      FROM lambdas LEFT JOIN p ON p.id = lambdas.properties.provider.id),
t AS (SELECT *, CASE
        WHEN pt = 'lambda' AND rt = 'java;scala' THEN 'java8'
        WHEN pt = 'lambda' AND rt = 'golang' THEN 'go1.x'
        WHEN pt = 'lambda' AND rt = 'nodejs' THEN 'nodejs8.10'
        WHEN pt = 'aws-lambda' AND rt IN ('nodejs4.3', 'nodejs6.10', 'nodejs8.10', 'nodejs4.3-edge') THEN 'nodejs'
        WHEN pt = 'aws-lambda' AND rt = 'java8' THEN 'java;scala'
        WHEN pt = 'aws-lambda' AND rt = 'go1.x' THEN 'golang' END AS nrt,
      CASE
        WHEN pt = 'lambda' AND rt = 'java;scala' THEN regexp_replace(h, ';', '::')
        WHEN pt = 'lambda' AND rt = 'nodejs' THEN regexp_replace(h, '\\.js;', '.')
        WHEN pt = 'aws-lambda' AND rt IN ('nodejs4.3', 'nodejs6.10', 'nodejs8.10', 'nodejs4.3-edge')
          THEN regexp_replace(h, '\\.', '.js;')
        WHEN pt = 'aws-lambda' AND rt = 'java8' THEN regexp_replace(h, '::', ';')
        ELSE h END AS nh
      FROM l)
SELECT lambda_id,
       CASE WHEN pt IN ('lambda', 'aws-lambda') AND nrt IS NOT NULL THEN 'migrated' ELSE 'rejected' END AS status,
       CASE WHEN pt IS NULL OR pt NOT IN ('lambda', 'aws-lambda') THEN 'provider'
            WHEN nrt IS NULL THEN 'runtime' END AS reason,
       CASE WHEN pt IN ('lambda', 'aws-lambda') THEN nrt END AS runtime,
       CASE WHEN pt IN ('lambda', 'aws-lambda') AND nrt IS NOT NULL THEN nh END AS handler
FROM t"""

# DuckDB statement of container_asset_records.
CONTAINER_ASSET_RECORDS_SQL = """
SELECT id, name, properties.num_instances AS u_num_instances, properties.cpus AS u_cpus,
       properties.memory AS u_memory, properties.image AS u_image,
       'https://' || list_filter(properties.port_mappings, lambda x: len(coalesce(x.virtual_hosts, [])) > 0)[1].virtual_hosts[1]
         AS u_service_address
FROM containers"""

# DuckDB statement of unlimit_global_rate_limits.
UNLIMIT_GLOBAL_RATE_LIMITS_SQL = """
SELECT id FROM resources
WHERE resource_type = 'gateway_plugin' AND json_valid(properties) AND json_type(properties) = 'OBJECT'
  AND json_type(properties, '$.name') = 'VARCHAR' AND json_extract_string(properties, '$.name') = 'rate-limiting'
  AND NOT list_contains(json_keys(properties), 'api_id')"""

# DuckDB statement of provider_service_urls.
PROVIDER_SERVICE_URLS_SQL = """
SELECT id, CASE WHEN json_valid(properties) THEN
         'http://' || json_extract_string(properties, '$.config.env.public.SERVICE_HOST') || ':'
                   || json_extract_string(properties, '$.config.env.public.SERVICE_PORT') END AS url
FROM resources WHERE resource_type = 'provider'"""

# DuckDB statement of logging_cleaner_functions.
LOGGING_CLEANER_FUNCTIONS_SQL = """
SELECT id AS provider_id, name || '-cleaner' AS lambda_name FROM resources
WHERE resource_type = 'provider' AND json_valid(properties)
  AND json_extract_string(properties, '$.provider_type') = 'logging'
  AND name || '-cleaner' NOT IN (SELECT name FROM lambdas)"""

# DuckDB statement of caas_default_limits.
CAAS_DEFAULT_LIMITS_SQL = """
WITH d(rule_name, property, value) AS (VALUES ('cpu-limit', 'container.properties.cpus', 0.1),
       ('mem-limit', 'container.properties.memory', 256.0), ('inst-limit', 'container.properties.num_instances', 2.0))
SELECT e.id AS environment_id, d.rule_name, d.property, CAST(d.value AS DOUBLE) AS value,
       NOT EXISTS (SELECT 1 FROM policy_rules r WHERE r.environment_id = e.id AND r.rule_type = 'limit'
                   AND r.property = d.property) AS missing
FROM resources e, d WHERE e.resource_type = 'environment'"""

# DuckDB statement of apply_image_patches.
APPLY_IMAGE_PATCHES_SQL = """
WITH ev AS (SELECT DISTINCT event_id, resource FROM policy_events WHERE action = 'container.update'),
p AS (SELECT json_extract_string(resource, '$.id') AS container_id, event_id,
             json_extract_string(resource, '$.properties.image') AS image
      FROM ev WHERE json_valid(resource) AND json_type(resource, '$.properties.image') = 'VARCHAR'
        AND json_type(resource, '$.id') = 'VARCHAR'),
l AS (SELECT container_id, arg_max(image, event_id) AS image_after FROM p GROUP BY container_id)
SELECT c.id AS container_id, c.properties.image AS image_before, l.image_after
FROM containers c JOIN l ON l.container_id = c.id"""

# DuckDB statement of promote_containers.
PROMOTE_CONTAINERS_SQL = """
WITH r0 AS (SELECT event_id, arg_min(target_env_id, (received_at, resource)) AS target_env_id,
                   arg_min(resource, (received_at, resource)) AS resource
            FROM policy_events WHERE action = 'container.promote' GROUP BY event_id),
r AS (SELECT event_id, target_env_id,
             CASE WHEN json_valid(resource) AND json_type(resource, '$.id') = 'VARCHAR'
                  THEN json_extract_string(resource, '$.id') END AS source_id FROM r0),
t AS (SELECT environment_id, name, arg_min(id, list_pos) AS target_id FROM containers GROUP BY ALL)
SELECT r.event_id, r.source_id, t.target_id,
       CASE WHEN s.id IS NOT NULL AND t.target_id IS NOT NULL THEN 'promoted' ELSE 'rejected' END AS status,
       CASE WHEN s.id IS NOT NULL AND t.target_id IS NOT NULL THEN s.properties.image END AS image,
       CASE WHEN s.id IS NOT NULL AND t.target_id IS NOT NULL
            THEN CAST(coalesce(cardinality(s.properties.env), 0) AS INTEGER) END AS env_size
FROM r LEFT JOIN containers s ON s.id = r.source_id
LEFT JOIN t ON t.environment_id = r.target_env_id AND t.name = s.name"""

# DuckDB statement of migrate_containers.
MIGRATE_CONTAINERS_SQL = """
WITH r0 AS (SELECT event_id, arg_min(environment_id, (received_at, resource)) AS environment_id,
                   arg_min(provider_id, (received_at, resource)) AS provider_id,
                   arg_min(resource, (received_at, resource)) AS resource
            FROM policy_events WHERE action = 'container.migrate' GROUP BY event_id),
r AS (SELECT event_id, environment_id, provider_id,
             CASE WHEN json_valid(resource) AND json_type(resource, '$.id') = 'VARCHAR'
                  THEN json_extract_string(resource, '$.id') END AS container_id FROM r0),
p AS (SELECT id, json_extract_string(properties, '$.provider_type') AS pt,
             json_extract_string(properties, '$.registry_prefix') AS prefix,
             json_extract_string(properties, '$.config.networks[*].name') AS nets
      FROM resources WHERE resource_type = 'provider' AND json_valid(properties)
      UNION ALL SELECT id, NULL, NULL, NULL FROM resources WHERE resource_type = 'provider' AND NOT coalesce(json_valid(properties), false)),
j AS (SELECT r.*, e.id AS env, c.id AS con, p.id AS prov, p.pt, p.prefix, p.nets,
             c.properties.image AS image, c.properties.network AS cur, c.properties.num_instances AS n
      FROM r LEFT JOIN resources e ON e.id = r.environment_id AND e.resource_type = 'environment'
      LEFT JOIN containers c ON c.id = r.container_id LEFT JOIN p ON p.id = r.provider_id),
k AS (SELECT *, CASE WHEN list_contains(nets, cur) THEN cur WHEN pt = 'kubernetes' THEN nets[1]
                     WHEN pt = 'ecs' AND list_contains(nets, 'bridge') THEN 'bridge' END AS net FROM j),
x AS (SELECT *, CASE WHEN env IS NULL THEN 'environment' WHEN con IS NULL THEN 'container'
                     WHEN prov IS NULL THEN 'provider' WHEN net IS NULL THEN 'network' END AS reason FROM k)
SELECT event_id, container_id, CASE WHEN reason IS NULL THEN 'migrated' ELSE 'rejected' END AS status, reason,
       CASE WHEN reason IS NULL THEN provider_id END AS provider_id,
       CASE WHEN reason IS NULL THEN
         CASE WHEN pt IN ('kubernetes', 'ecs') AND prefix IS NOT NULL
              THEN prefix || '/' || string_split(image, '/')[-1] ELSE image END END AS image,
       CASE WHEN reason IS NULL THEN net END AS network,
       CASE WHEN reason IS NULL THEN CAST(CASE WHEN n >= 1 THEN n ELSE 1 END AS INTEGER) END AS num_instances
FROM x"""

# DuckDB statement of inline_volumes.
INLINE_VOLUMES_SQL = """
WITH r AS (SELECT c.id AS container_id, CAST(u.pos - 1 AS INTEGER) AS pos, u.v.volume_id AS volume_id,
                  u.v.mount_path AS mount_path
           FROM containers c, unnest(c.properties.volumes) WITH ORDINALITY AS u(v, pos)),
v AS (SELECT id, name, CASE WHEN json_valid(properties) THEN json_extract_string(properties, '$.type') END AS t,
             CASE WHEN json_valid(properties) AND json_type(properties) = 'OBJECT'
                  THEN CAST(json_merge_patch(properties, '{"provider": null}') AS VARCHAR) END AS d
      FROM resources WHERE resource_type = 'volume')
SELECT r.container_id, r.pos, r.volume_id, r.mount_path, v.id IS NOT NULL AS found, v.name AS volume_name,
       v.t AS volume_type, v.d AS definition
FROM r LEFT JOIN v ON v.id = r.volume_id"""

# DuckDB statement of ci_review_deploys; new containers get the same derived id as in Spark.
CI_REVIEW_DEPLOYS_SQL = """
WITH inv AS (SELECT received_at, context.executionId AS eid, context.params AS p,
                    row_number() OVER (PARTITION BY context.executionId ORDER BY received_at) AS rn
             FROM invocations WHERE context.eventName = 'gitlab.deploy'),
h AS (SELECT eid, received_at, nullif(p['environment'][1], '') AS env, nullif(p['ref'][1], '') AS ref,
             nullif(p['sha'][1], '') AS sha FROM inv WHERE rn = 1),
l AS (SELECT env, ref, arg_max(sha, (received_at, eid)) AS sha FROM h
      WHERE ref IS NOT NULL AND sha IS NOT NULL GROUP BY env, ref),
c AS (SELECT environment_id, name, arg_min(id, list_pos) AS id FROM containers GROUP BY ALL),
j AS (SELECT l.*, c.id, sha256(concat_ws(chr(1), l.env, 'docs-review-' || l.ref)) AS d
      FROM l LEFT JOIN c ON c.environment_id IS NOT DISTINCT FROM l.env AND c.name = 'docs-review-' || l.ref)
SELECT env AS environment_id, ref, CASE WHEN id IS NOT NULL THEN 'updated' ELSE 'created' END AS action,
       coalesce(id, d[1:8] || '-' || d[9:12] || '-' || d[13:16] || '-' || d[17:20] || '-' || d[21:32]) AS container_id,
       'site/review:' || left(sha, 8) AS image, sha AS commit_sha
FROM j"""


# DuckDB statement of org_teardown_plan.
ORG_TEARDOWN_PLAN_SQL = f"""WITH RECURSIVE {_HIER},
t AS (SELECT id FROM resources WHERE resource_type = 'org' AND parent_id IS NOT NULL),
n AS (SELECT p.id, p.resource_type, p.depth FROM paths p
      WHERE p.id IN (SELECT id FROM t) OR EXISTS (SELECT 1 FROM t WHERE list_contains(p.ancestors, t.id))),
c AS (SELECT id FROM containers WHERE environment_id IN (SELECT id FROM n WHERE resource_type = 'environment')),
l AS (SELECT id FROM lambdas WHERE environment_id IN (SELECT id FROM n WHERE resource_type = 'environment')),
e AS (SELECT id FROM api_endpoints WHERE implementation_id IN (SELECT id FROM c UNION ALL SELECT id FROM l))
SELECT id, 'endpoint' AS kind, 1 AS step, NULL::INTEGER AS depth FROM e
UNION ALL SELECT id, 'container', 2, NULL FROM c
UNION ALL SELECT id, 'lambda', 2, NULL FROM l
UNION ALL SELECT id, resource_type,
                 CASE resource_type WHEN 'environment' THEN 3 WHEN 'workspace' THEN 4 ELSE 5 END, depth FROM n"""


# DuckDB statement of gateway_route_table.
GATEWAY_ROUTE_TABLE_SQL = f"""
WITH a AS (SELECT id, name, CASE WHEN json_valid(properties) AND json_type(properties, '$.provider.id') = 'VARCHAR'
                            THEN json_extract_string(properties, '$.provider.id') END AS provider FROM resources WHERE resource_type = 'api'),
w AS (SELECT 'container' AS kind, id, name, properties.port_mappings AS ports FROM containers UNION ALL SELECT 'lambda', id, name, NULL FROM lambdas),
r AS (SELECT e.id, p.url || '/' || a.name || e.resource AS url, w.name AS target_name, e.implementation_type AS kind, w.id AS target,
             list_filter(w.ports, lambda m: m.name = e.container_port_name)[1].container_port AS port
      FROM api_endpoints e LEFT JOIN a ON a.id = e.api_id LEFT JOIN ({PROVIDER_SERVICE_URLS_SQL}) p ON p.id = a.provider
      LEFT JOIN w ON w.kind = e.implementation_type AND w.id = e.implementation_id)
SELECT id, url, target_name, port, CASE WHEN url IS NULL THEN 'no_url' WHEN target IS NULL THEN 'no_target'
                                        WHEN kind = 'container' AND port IS NULL THEN 'no_port' ELSE 'ok' END AS status,
       CASE WHEN url IS NOT NULL THEN count(*) OVER (PARTITION BY url) END AS sharing
FROM r"""
