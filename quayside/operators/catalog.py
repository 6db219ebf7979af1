"""Operators on the platform's resource catalog and workloads.

The catalog lists one row per resource (``id, resource_type, name, parent_id, list_pos,
properties`` as raw JSON text); workloads (containers, lambdas) and API endpoints have their
own tables. The platform's one-resource-at-a-time lookups, grants, promotions and migrations
become joins over whole tables here: every operator returns a plan or a new snapshot and
never changes its inputs.

Raw JSON is parsed once into a VARIANT (unreadable text gives null) and read by path.
Small dimension tables (providers, rules, templates) are joined as ordinary equi-joins and left
to adaptive execution, which broadcasts them after measuring their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.json import is_object, json_number, json_string, json_type, parse_json_or_null
from quayside.session import shared_dir

HIERARCHY_TYPES = ("org", "workspace", "environment")


def of_type(resources: DataFrame, kind: str) -> DataFrame:
    return resources.where(F.col("resource_type") == kind)


def filter_resources(resources: DataFrame, **equals: str) -> DataFrame:
    """Resources whose columns equal the given values, e.g. ``resource_type="api", org_id=...``.

    Plain column equalities, so they reach the Parquet scan as pushed filters.
    """
    out = resources
    for column, value in equals.items():
        out = out.where(F.col(column) == value)
    return out


def property_string(doc: Column, path: str) -> Column:
    """The value at ``path`` of a VARIANT document as text (numbers are written out), else null."""
    return F.try_variant_get(doc, path, "string")


def listing_status(resources: DataFrame) -> DataFrame:
    """Classify each listing's properties: 'ok' (a JSON object), 'missing' (null) or 'malformed'."""
    doc = parse_json_or_null(F.col("properties"))
    status = (F.when(F.col("properties").isNull(), F.lit("missing"))
              .when(is_object(doc), F.lit("ok")).otherwise(F.lit("malformed")))
    return resources.select(
        "id", "resource_type", "name", "parent_id", status.alias("status"),
        F.when(status == "ok", F.size(F.json_object_keys(F.col("properties")))).cast("int").alias("n_fields"),
    )


# ---------------------------------------------------------------- hierarchy


def resource_paths(resources: DataFrame) -> DataFrame:
    """Dotted path, depth and ancestors (root first) of every org, workspace and environment.

    Every round joins each node's known stretch of ancestors with that of the topmost one, so
    stretches double and the rounds grow with the logarithm of the depth. Nodes whose chain reaches
    a missing parent or loops never arrive at a root and get nulls.
    """
    shared_dir(resources.sparkSession)
    nodes = resources.where(F.col("resource_type").isin(*HIERARCHY_TYPES)).select(
        "id", "resource_type", "name", "parent_id")
    known = nodes.select(
        "id", F.col("name").alias("path"), F.col("parent_id").alias("up"),
        F.when(F.col("parent_id").isNull(), F.array().cast("array<string>")).otherwise(F.array("parent_id")).alias("ancestors"),
    ).checkpoint()
    arrived = known.where("up IS NULL").count()
    while True:
        above = known.select(F.col("id").alias("up"), F.col("path").alias("_path"), F.col("up").alias("_up"), F.col("ancestors").alias("_ancestors"))
        known = known.where("up IS NULL").unionByName(
            known.where("up IS NOT NULL").join(above, "up").select(
                "id", F.concat("_path", F.lit("."), "path").alias("path"), F.col("_up").alias("up"),
                F.concat("_ancestors", "ancestors").alias("ancestors"))).checkpoint()
        before, arrived = arrived, known.where("up IS NULL").count()
        if arrived == before:  # a deeper chain would have had nodes that arrived in this round
            break
    walked = known.where("up IS NULL").select("id", "path", F.size("ancestors").alias("depth"), "ancestors")
    return nodes.join(walked, "id", "left").select("id", "resource_type", "path", "depth", "ancestors")


def environment_orgs(resources: DataFrame, paths: DataFrame) -> DataFrame:
    """``(org_id, environment_id)`` for every environment and each org among its ancestors."""
    orgs = of_type(resources, "org").select(F.col("id").alias("org_id"))
    envs = paths.where(F.col("resource_type") == "environment").select(
        F.col("id").alias("environment_id"), F.explode("ancestors").alias("org_id"))
    return envs.join(orgs, "org_id")


def workload_rollup(resources: DataFrame, containers: DataFrame, lambdas: DataFrame) -> DataFrame:
    """Containers, lambdas, CPU and memory under every org, its sub-orgs included.

    Workloads are aggregated per environment first, so only one row per environment meets
    the hierarchy join, whatever the number of containers.
    """
    running = F.when(F.col("properties.num_instances") >= 1, F.col("properties.num_instances")).otherwise(F.lit(0))
    per_env = containers.groupBy("environment_id").agg(
        F.count(F.lit(1)).alias("_c"),
        F.sum(F.coalesce(F.col("properties.cpus"), F.lit(0.0)) * running).alias("_cpu"),
        F.sum(F.coalesce(F.col("properties.memory"), F.lit(0.0)) * running).alias("_mem"),
    )
    fn_per_env = lambdas.groupBy("environment_id").agg(F.count(F.lit(1)).alias("_l"))
    pairs = environment_orgs(resources, resource_paths(resources))
    sums = (
        pairs.join(per_env, "environment_id", "left")
        .join(fn_per_env, "environment_id", "left")
        .groupBy("org_id")
        .agg(F.sum("_c").alias("_c"), F.sum("_l").alias("_l"), F.sum("_cpu").alias("_cpu"), F.sum("_mem").alias("_mem"))
    )
    orgs = of_type(resources, "org").select(F.col("id").alias("org_id"))
    return orgs.join(sums, "org_id", "left").select(
        "org_id",
        F.coalesce(F.col("_c"), F.lit(0)).cast("bigint").alias("containers"),
        F.coalesce(F.col("_l"), F.lit(0)).cast("bigint").alias("lambdas"),
        F.coalesce(F.col("_cpu"), F.lit(0.0)).alias("cpus"),
        F.coalesce(F.col("_mem"), F.lit(0.0)).alias("memory"),
    )


def first_by_name(items: DataFrame, scope: str, id_col: str = "id") -> DataFrame:
    """What a by-name lookup finds in each scope: the smallest ``list_pos`` per exact name.

    Returns ``<scope>, name, <id_col>`` of the first match and ``matches``, the number of items
    sharing the name. A partial-then-final aggregation, so one crowded scope stays cheap.
    """
    return items.groupBy(scope, "name").agg(
        F.min_by(F.col(id_col), F.col("list_pos")).alias(id_col), F.count(F.lit(1)).alias("matches"))


# ---------------------------------------------------------------- access


def group_members(resources: DataFrame) -> DataFrame:
    """``(group_id, user_id)`` from each group's ``users`` list; unreadable lists give no members."""
    groups = of_type(resources, "group")
    users = F.try_variant_get(parse_json_or_null(F.col("properties")), "$.users", "array<string>")
    return groups.select(F.col("id").alias("group_id"), F.explode(users).alias("user_id")).where(
        F.col("user_id").isNotNull()).distinct()


def entitlement_edges(entitlements: DataFrame) -> DataFrame:
    """One row per distinct ``(resource_id, action, identity)`` listed by the entitlements."""
    return entitlements.select("resource_id", "action", F.explode("identities").alias("identity")).where(
        F.col("identity").isNotNull()).distinct()


def effective_access(entitlements: DataFrame, resources: DataFrame) -> DataFrame:
    """Distinct ``(user_id, resource_id, action)`` held directly or through a group."""
    edges = entitlement_edges(entitlements)
    members = group_members(resources)
    group_ids = of_type(resources, "group").select(F.col("id").alias("identity"))
    direct = edges.join(group_ids, "identity", "left_anti").select(
        F.col("identity").alias("user_id"), "resource_id", "action")
    via_group = edges.join(members, edges["identity"] == members["group_id"]).select(
        "user_id", "resource_id", "action")
    return direct.unionByName(via_group).distinct()


def grant_outcomes(entitlements: DataFrame, grants: DataFrame) -> DataFrame:
    """Outcome of each distinct grant ``(resource_id, action, identity)`` against the entitlements.

    'no_such_entitlement' when no entitlement has that resource and action, 'already_present'
    when one lists the identity, else 'added'.
    """
    grants = grants.select("resource_id", "action", "identity").distinct()
    pairs = entitlements.select("resource_id", "action").distinct().withColumn("_exists", F.lit(True))
    edges = entitlement_edges(entitlements).withColumn("_listed", F.lit(True))
    joined = (grants.join(pairs, ["resource_id", "action"], "left")
              .join(edges, ["resource_id", "action", "identity"], "left"))
    outcome = (F.when(F.col("_exists").isNull(), F.lit("no_such_entitlement"))
               .when(F.col("_listed").isNotNull(), F.lit("already_present")).otherwise(F.lit("added")))
    return joined.select("resource_id", "action", "identity", outcome.alias("outcome"))


def apply_grants(entitlements: DataFrame, outcomes: DataFrame) -> DataFrame:
    """New entitlements with each added identity appended to the first entitlement (by id) of its pair."""
    added = outcomes.where(F.col("outcome") == "added").groupBy("resource_id", "action").agg(
        F.array_sort(F.collect_set("identity")).alias("_new"))
    first = entitlements.groupBy("resource_id", "action").agg(F.min("id").alias("id"))
    targets = first.join(added, ["resource_id", "action"]).select("id", "_new")
    return entitlements.join(targets, "id", "left").select(
        "id", "resource_id", "action",
        F.when(F.col("_new").isNull(), F.col("identities"))
        .otherwise(F.concat(F.coalesce(F.col("identities"), F.array().cast("array<string>")), F.col("_new")))
        .alias("identities"),
    )


# ---------------------------------------------------------------- plans of creations and deletions


def stable_id(*parts: Column) -> Column:
    """A uuid-shaped id derived from the given text parts, the same on every run."""
    digest = F.sha2(F.concat_ws("\u0001", *parts), 256)
    return F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.substring(digest, 13, 4),
                       F.substring(digest, 17, 4), F.substring(digest, 21, 12))


def cascade_plan(resources: DataFrame, containers: DataFrame, lambdas: DataFrame, endpoints: DataFrame,
                 targets: DataFrame) -> DataFrame:
    """Everything deleted with the target workspaces (``id``), dependants first.

    Step 1 endpoints of the deleted workloads, 2 containers and lambdas, 3 environments,
    4 the workspaces. Each level is a semi-join on the level above.
    """
    targets = targets.select("id")
    envs = resources.join(targets.select(F.col("id").alias("parent_id")), "parent_id", "left_semi").select("id")
    env_ids = envs.select(F.col("id").alias("environment_id"))
    cons = containers.join(env_ids, "environment_id", "left_semi").select("id")
    fns = lambdas.join(env_ids, "environment_id", "left_semi").select("id")
    work = cons.unionByName(fns).select(F.col("id").alias("implementation_id"))
    eps = endpoints.join(work, "implementation_id", "left_semi").select("id")
    return (
        eps.select("id", F.lit("endpoint").alias("kind"), F.lit(1).alias("step"))
        .unionByName(cons.select("id", F.lit("container").alias("kind"), F.lit(2).alias("step")))
        .unionByName(fns.select("id", F.lit("lambda").alias("kind"), F.lit(2).alias("step")))
        .unionByName(envs.select("id", F.lit("environment").alias("kind"), F.lit(3).alias("step")))
        .unionByName(targets.select("id", F.lit("workspace").alias("kind"), F.lit(4).alias("step")))
    )


# The standard environments of every org's platform workspace.
PLATFORM_ENVIRONMENTS = ("dev", "prod", "qa")


def platform_setup(resources: DataFrame, environments: tuple[str, ...] = PLATFORM_ENVIRONMENTS) -> DataFrame:
    """Each non-root org's '<org>-platform' workspace and standard environments, and which exist.

    The template is an array literal exploded per org, so no join is needed to expand it.
    """
    orgs = of_type(resources, "org").where(F.col("parent_id").isNotNull()).select(
        F.col("id").alias("org_id"), F.concat(F.col("name"), F.lit("-platform")).alias("workspace_name"))
    wanted = orgs.select("org_id", "workspace_name",
                         F.explode(F.array(*[F.lit(e) for e in environments])).alias("environment_name"))
    spaces = of_type(resources, "workspace").select(
        F.col("id").alias("_ws"), F.col("parent_id").alias("org_id"), F.col("name").alias("workspace_name"))
    envs = of_type(resources, "environment").select(
        F.col("parent_id").alias("_ws"), F.col("name").alias("environment_name"))
    present = spaces.join(envs, "_ws").select("org_id", "workspace_name", "environment_name").distinct().withColumn(
        "_found", F.lit(True))
    return wanted.join(present, ["org_id", "workspace_name", "environment_name"], "left").select(
        "org_id", "workspace_name", "environment_name", F.coalesce(F.col("_found"), F.lit(False)).alias("exists"))


def platform_creations(resources: DataFrame, setup: DataFrame, as_of: Column) -> DataFrame:
    """Catalog rows to create for a setup plan: missing workspaces first, then missing environments.

    Ids derive from the org and names, so re-running the plan creates nothing twice.
    """
    spaces = of_type(resources, "workspace").select(
        F.col("id").alias("_ws"), F.col("parent_id").alias("org_id"), F.col("name").alias("workspace_name"))
    first_space = spaces.groupBy("org_id", "workspace_name").agg(F.min("_ws").alias("_ws"))
    missing = setup.where(~F.col("exists")).join(first_space, ["org_id", "workspace_name"], "left")
    ws_id = F.coalesce(F.col("_ws"), stable_id(F.col("org_id"), F.col("workspace_name")))
    new_spaces = missing.where(F.col("_ws").isNull()).select(
        ws_id.alias("id"), F.lit("workspace").alias("resource_type"), F.col("workspace_name").alias("name"),
        F.col("org_id").alias("parent_id"), F.col("org_id")).distinct()
    new_envs = missing.select(
        stable_id(ws_id, F.col("environment_name")).alias("id"), F.lit("environment").alias("resource_type"),
        F.col("environment_name").alias("name"), ws_id.alias("parent_id"), F.col("org_id"))
    created = new_spaces.unionByName(new_envs)
    return created.select(
        "id", "resource_type", "name", F.lit(None).cast("string").alias("description"), "parent_id", "org_id",
        F.lit(None).cast("bigint").alias("list_pos"), as_of.alias("created_at"),
        F.when(F.col("resource_type") == "environment",
               F.to_json(F.struct(F.col("name").alias("environment_type"))))
        .otherwise(F.lit("{}")).alias("properties"),
    )


def orphan_endpoints(endpoints: DataFrame, containers: DataFrame, lambdas: DataFrame) -> DataFrame:
    """Endpoints whose implementation id is no container (or lambda) id, and those of other types."""
    cons = containers.select(F.col("id").alias("implementation_id"), F.lit("container").alias("implementation_type"))
    fns = lambdas.select(F.col("id").alias("implementation_id"), F.lit("lambda").alias("implementation_type"))
    live = cons.unionByName(fns)
    return endpoints.join(live, ["implementation_type", "implementation_id"], "left_anti").select(
        "id", "api_id", "implementation_type", "implementation_id")


def inline_volumes(containers: DataFrame, resources: DataFrame) -> DataFrame:
    """One row per container volume reference, with the referenced volume's definition inlined.

    The definition is the volume's properties without ``provider``. References keep their list
    position; unknown volumes keep nulls and ``found`` false.
    """
    refs = containers.select(F.col("id").alias("container_id"), F.posexplode("properties.volumes").alias("pos", "v"))
    refs = refs.select("container_id", F.col("pos").cast("int").alias("pos"), F.col("v.volume_id").alias("volume_id"),
                       F.col("v.mount_path").alias("mount_path"))
    fields = F.from_json(F.col("properties"), "map<string,variant>")
    volumes = of_type(resources, "volume").select(
        F.col("id").alias("volume_id"), F.col("name").alias("volume_name"),
        F.try_variant_get(parse_json_or_null(F.col("properties")), "$.type", "string").alias("volume_type"),
        F.when(is_object(parse_json_or_null(F.col("properties"))),
               F.to_json(F.map_filter(fields, lambda k, _: k != "provider"))).alias("definition"),
        F.lit(True).alias("found"),
    )
    return refs.join(volumes, "volume_id", "left").select(
        "container_id", "pos", "volume_id", "mount_path", F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        "volume_name", "volume_type", "definition")


# ---------------------------------------------------------------- migrations, promotions and patches


def provider_settings(resources: DataFrame) -> DataFrame:
    """Per provider: ``provider_type``, ``registry_prefix`` and the list of network names."""
    doc = parse_json_or_null(F.col("properties"))
    return of_type(resources, "provider").select(
        F.col("id").alias("provider_id"),
        F.try_variant_get(doc, "$.provider_type", "string").alias("provider_type"),
        F.try_variant_get(doc, "$.registry_prefix", "string").alias("registry_prefix"),
        F.try_variant_get(doc, "$.config.networks", "array<variant>").alias("_nets"),
    ).select("provider_id", "provider_type", "registry_prefix",
             F.transform("_nets", lambda n: F.try_variant_get(n, "$.name", "string")).alias("networks"))


def rewrite_image(image: Column, provider_type: Column, prefix: Column) -> Column:
    """Image for the target provider: Kubernetes and ECS get their registry prefix on the last path part."""
    last = F.substring_index(image, "/", -1)
    rewritten = F.concat(prefix, F.lit("/"), last)
    return F.when(provider_type.isin("kubernetes", "ecs") & prefix.isNotNull(), rewritten).otherwise(image)


def choose_network(current: Column, provider_type: Column, networks: Column) -> Column:
    """The current network if the provider offers it, else Kubernetes' first, else ECS 'bridge', else null."""
    offered = F.coalesce(F.array_contains(networks, current), F.lit(False))
    return (
        F.when(offered, current)
        .when(provider_type == "kubernetes", F.get(networks, 0))
        .when((provider_type == "ecs") & F.coalesce(F.array_contains(networks, F.lit("bridge")), F.lit(False)),
              F.lit("bridge"))
    )


def distinct_events(events: DataFrame, action: str) -> DataFrame:
    """Policy events of one action, one per ``event_id``.

    Redeliveries are identical copies; should one id carry different bodies, the earliest
    received (then the smallest body text) is kept, so the choice is repeatable.
    """
    chosen = events.where(F.col("action") == action).groupBy("event_id").agg(
        F.min_by(F.struct(*[c for c in events.columns if c != "event_id"]),
                 F.struct("received_at", "resource")).alias("_e"))
    return chosen.select("event_id", "_e.*")


def migration_specs(events: DataFrame, containers: DataFrame, resources: DataFrame) -> DataFrame:
    """New container spec for each migrate request, or the first reason it cannot be built."""
    requests = distinct_events(events, "container.migrate").select(
        "event_id", "environment_id", "provider_id",
        json_string(parse_json_or_null(F.col("resource")), "$.id").alias("container_id"))
    envs = of_type(resources, "environment").select(F.col("id").alias("environment_id"), F.lit(True).alias("_env"))
    cons = containers.select(F.col("id").alias("container_id"), F.col("properties.image").alias("_image"),
                             F.col("properties.network").alias("_network"),
                             F.col("properties.num_instances").alias("_n"), F.lit(True).alias("_con"))
    providers = provider_settings(resources).withColumn("_prov", F.lit(True))
    joined = (requests.join(envs, "environment_id", "left")
              .join(cons, "container_id", "left")
              .join(providers, "provider_id", "left"))
    network = choose_network(F.col("_network"), F.col("provider_type"), F.col("networks"))
    reason = (F.when(F.col("_env").isNull(), F.lit("environment"))
              .when(F.col("_con").isNull(), F.lit("container"))
              .when(F.col("_prov").isNull(), F.lit("provider"))
              .when(network.isNull(), F.lit("network")))
    ok = reason.isNull()
    return joined.select(
        "event_id", "container_id",
        F.when(ok, F.lit("migrated")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        F.when(ok, F.col("provider_id")).alias("provider_id"),
        F.when(ok, rewrite_image(F.col("_image"), F.col("provider_type"), F.col("registry_prefix"))).alias("image"),
        F.when(ok, network).alias("network"),
        F.when(ok, F.when(F.col("_n") >= 1, F.col("_n")).otherwise(F.lit(1))).cast("int").alias("num_instances"),
    )


# Runtime translations between the platform's lambda provider and the cloud one:
# (from provider type, runtime in, runtime out, handler text replaced, replacement), first occurrence only.
RUNTIME_TRANSLATIONS = (
    ("lambda", "java;scala", "java8", ";", "::"),
    ("lambda", "golang", "go1.x", None, None),
    ("lambda", "nodejs", "nodejs8.10", ".js;", "."),
    ("aws-lambda", "nodejs4.3", "nodejs", ".", ".js;"),
    ("aws-lambda", "nodejs6.10", "nodejs", ".", ".js;"),
    ("aws-lambda", "nodejs8.10", "nodejs", ".", ".js;"),
    ("aws-lambda", "nodejs4.3-edge", "nodejs", ".", ".js;"),
    ("aws-lambda", "java8", "java;scala", "::", ";"),
    ("aws-lambda", "go1.x", "golang", None, None),
)


def replace_first(text: Column, old: str, new: str) -> Column:
    """``text`` with the first occurrence of ``old`` replaced by ``new``; unchanged when absent."""
    at = F.instr(text, old)
    return F.when(at > 0, F.concat(F.substring(text, F.lit(1), at - 1), F.lit(new),
                                   F.substring(text, at + len(old), F.length(text)))).otherwise(text)


def translate_lambdas(lambdas: DataFrame, resources: DataFrame) -> DataFrame:
    """Each lambda translated to the other lambda provider family, or rejected ('provider', 'runtime')."""
    providers = provider_settings(resources).select("provider_id", "provider_type")
    joined = lambdas.select(F.col("id").alias("lambda_id"), F.col("properties.provider.id").alias("provider_id"),
                            F.col("properties.runtime").alias("_rt"), F.col("properties.handler").alias("_h")).join(
        providers, "provider_id", "left")
    runtime = F.lit(None).cast("string")
    handler = F.lit(None).cast("string")
    for source, rt_in, rt_out, old, new in reversed(RUNTIME_TRANSLATIONS):
        hit = (F.col("provider_type") == source) & (F.col("_rt") == rt_in)
        runtime = F.when(hit, F.lit(rt_out)).otherwise(runtime)
        handler = F.when(hit, replace_first(F.col("_h"), old, new) if old else F.col("_h")).otherwise(handler)
    movable = F.coalesce(F.col("provider_type").isin("lambda", "aws-lambda"), F.lit(False))
    reason = F.when(~movable, F.lit("provider")).when(runtime.isNull(), F.lit("runtime"))
    ok = reason.isNull()
    return joined.select(
        "lambda_id", F.when(ok, F.lit("migrated")).otherwise(F.lit("rejected")).alias("status"), reason.alias("reason"),
        F.when(ok, runtime).alias("runtime"), F.when(ok, handler).alias("handler"))


def promotion_plan(events: DataFrame, containers: DataFrame) -> DataFrame:
    """For each promote request: the same-named container in the target environment and its new values."""
    requests = distinct_events(events, "container.promote").select(
        "event_id", "target_env_id", json_string(parse_json_or_null(F.col("resource")), "$.id").alias("source_id"))
    sources = containers.select(F.col("id").alias("source_id"), F.col("name").alias("_name"),
                                F.col("properties.image").alias("_image"), F.col("properties.env").alias("_env"))
    targets = first_by_name(containers, "environment_id").select(
        F.col("environment_id").alias("target_env_id"), F.col("name").alias("_name"), F.col("id").alias("target_id"))
    joined = requests.join(sources, "source_id", "left").join(targets, ["target_env_id", "_name"], "left")
    ok = F.col("_name").isNotNull() & F.col("target_id").isNotNull()
    return joined.select(
        "event_id", "source_id", "target_id",
        F.when(ok, F.lit("promoted")).otherwise(F.lit("rejected")).alias("status"),
        F.when(ok, F.col("_image")).alias("image"),
        F.when(ok, F.coalesce(F.size("_env"), F.lit(0))).cast("int").alias("env_size"),
        F.when(ok, F.col("_env")).alias("env"),
    )


def image_patches(events: DataFrame) -> DataFrame:
    """Replace patches of ``image`` from update events: ``container_id, event_id, image``."""
    doc = parse_json_or_null(F.col("resource"))
    return distinct_events(events, "container.update").select(
        json_string(doc, "$.id").alias("container_id"), "event_id",
        json_string(doc, "$.properties.image").alias("image")).where(
        F.col("container_id").isNotNull() & F.col("image").isNotNull())


def apply_image_patches(containers: DataFrame, patches: DataFrame) -> DataFrame:
    """``container_id, image_before, image_after`` for existing containers; the last patch wins."""
    last = patches.groupBy("container_id").agg(F.max_by("image", "event_id").alias("image_after"))
    return containers.select(F.col("id").alias("container_id"), F.col("properties.image").alias("image_before")).join(
        last, "container_id")


def patch_properties(containers: DataFrame, changes: DataFrame, fields: list[str]) -> DataFrame:
    """Containers with the given properties fields replaced from ``changes`` (``id`` plus those fields)."""
    renamed = changes.select("id", *[F.col(f).alias(f"_new_{f}") for f in fields], F.lit(True).alias("_hit"))
    joined = containers.join(renamed, "id", "left")
    props = F.col("properties")
    for f in fields:
        props = props.withField(f, F.when(F.col("_hit"), F.col(f"_new_{f}")).otherwise(F.col(f"properties.{f}")))
    return joined.withColumn("properties", props).select(*containers.columns)


def asset_records(containers: DataFrame) -> DataFrame:
    """One asset record per container; the service address is the first virtual host, over https."""
    with_hosts = F.filter("properties.port_mappings", lambda pm: F.coalesce(F.size(pm["virtual_hosts"]), F.lit(0)) > 0)
    host = F.get(F.get(with_hosts, 0).getField("virtual_hosts"), 0)
    return containers.select(
        "id", "name", F.col("properties.num_instances").alias("u_num_instances"),
        F.col("properties.cpus").alias("u_cpus"), F.col("properties.memory").alias("u_memory"),
        F.col("properties.image").alias("u_image"), F.concat(F.lit("https://"), host).alias("u_service_address"))


REGISTER_ACTIONS = ("container.create", "container.update", "container.delete")


def asset_register(events: DataFrame) -> DataFrame:
    """One asset record per container from its events (one row per ``event_id``); the largest id decides.

    A delete decides like any other event and leaves no record, so an earlier event that arrives late
    can't bring a container back. Fields that are missing or of another JSON type are null. The service
    address is that of ``asset_records``.
    """
    doc = parse_json_or_null(F.col("resource"))
    own = events.where(F.col("action").isin(*REGISTER_ACTIONS)).select("event_id", "action", F.when(is_object(doc), doc).alias("doc"))

    def prop(name: str) -> str:
        return f"$.properties.{name}"

    hosts = F.transform(
        F.coalesce(F.try_variant_get("doc", prop("port_mappings"), "array<variant>"), F.array().cast("array<variant>")),
        lambda mapping: F.try_variant_get(mapping, "$.virtual_hosts", "array<variant>"))
    host = F.get(F.get(F.filter(hosts, lambda h: F.size(h) > 0), F.lit(0)), F.lit(0))
    integer = json_type(F.col("doc"), prop("num_instances")).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    return own.select(
        json_string(F.col("doc"), "$.id").alias("container_id"), "event_id", "action", F.struct(
            json_string(F.col("doc"), "$.name").alias("name"),
            F.when(integer, F.try_variant_get("doc", prop("num_instances"), "int")).alias("u_num_instances"),
            json_number(F.col("doc"), prop("cpus")).alias("u_cpus"), json_number(F.col("doc"), prop("memory")).alias("u_memory"),
            json_string(F.col("doc"), prop("image")).alias("u_image"),
            F.concat(F.lit("https://"), json_string(host, "$")).alias("u_service_address")).alias("record"),
    ).where(F.col("container_id").isNotNull()).groupBy("container_id").agg(
        F.max_by(F.struct("action", "record"), "event_id").alias("last"), F.max("event_id").alias("event_id"),
    ).where(F.col("last.action") != "container.delete").select("container_id", "event_id", "last.record.*")


def global_rate_limits(resources: DataFrame, plugin: str = "rate-limiting") -> DataFrame:
    """Gateway plugins named ``plugin`` whose object has no ``api_id`` key (an explicit null counts as a key)."""
    doc = parse_json_or_null(F.col("properties"))
    keys = F.json_object_keys(F.col("properties"))
    return of_type(resources, "gateway_plugin").where(
        is_object(doc) & (json_string(doc, "$.name") == plugin)
        & ~F.coalesce(F.array_contains(keys, F.lit("api_id")), F.lit(False))).select("id")


def service_urls(resources: DataFrame) -> DataFrame:
    """``http://host:port`` of every provider from its public environment settings."""
    doc = parse_json_or_null(F.col("properties"))
    host = property_string(doc, "$.config.env.public.SERVICE_HOST")
    port = property_string(doc, "$.config.env.public.SERVICE_PORT")
    return of_type(resources, "provider").select("id", F.concat(F.lit("http://"), host, F.lit(":"), port).alias("url"))


def missing_cleaners(resources: DataFrame, lambdas: DataFrame) -> DataFrame:
    """One ``<provider>-cleaner`` lambda per logging provider that no lambda is named after yet."""
    logging = provider_settings(resources).where(F.col("provider_type") == "logging").select("provider_id")
    names = of_type(resources, "provider").select(F.col("id").alias("provider_id"), "name")
    desired = logging.join(names, "provider_id").select(
        "provider_id", F.concat(F.col("name"), F.lit("-cleaner")).alias("lambda_name"))
    return desired.join(lambdas.select(F.col("name").alias("lambda_name")), "lambda_name", "left_anti").select(
        "provider_id", "lambda_name")


# Default container limit rules of every environment: (name, property, value); operator '<='.
DEFAULT_LIMITS = (
    ("cpu-limit", "container.properties.cpus", 0.1),
    ("mem-limit", "container.properties.memory", 256.0),
    ("inst-limit", "container.properties.num_instances", 2.0),
)
DEFAULT_LIMIT_ACTIONS = ("container.create", "container.update")


def default_limit_plan(resources: DataFrame, rules: DataFrame) -> DataFrame:
    """Each environment's default limit rules, with ``missing`` when it has no limit rule on that property."""
    template = F.array(*[F.struct(F.lit(n).alias("rule_name"), F.lit(p).alias("property"), F.lit(v).alias("value"))
                         for n, p, v in DEFAULT_LIMITS])
    wanted = of_type(resources, "environment").select(F.col("id").alias("environment_id"), F.inline(template))
    have = rules.where(F.col("rule_type") == "limit").select("environment_id", "property").distinct().withColumn(
        "_have", F.lit(True))
    return wanted.join(have, ["environment_id", "property"], "left").select(
        "environment_id", "rule_name", "property", "value", F.col("_have").isNull().alias("missing"))


# Review deployments: name and image patterns, and the spec of a newly created review container.
REVIEW_NAME_PREFIX = "docs-review-"
REVIEW_IMAGE_PREFIX = "site/review:"


def review_deploys(hooks: DataFrame, containers: DataFrame) -> DataFrame:
    """One review container per (environment, git ref) from deploy hooks, updated or created.

    ``hooks`` has ``execution_id, received_at, environment_id, ref, sha``; hooks without a ref
    or sha are ignored, and the latest hook (by ``received_at``, then ``execution_id``) wins.
    An existing container of that name (first in listing order) is updated; otherwise a new
    one is created with a stable id.
    """
    valid = hooks.where(F.col("ref").isNotNull() & F.col("sha").isNotNull())
    latest = valid.groupBy("environment_id", "ref").agg(
        F.max_by(F.struct("execution_id", "sha"), F.struct("received_at", "execution_id")).alias("_h"))
    named = latest.select("environment_id", "ref", F.col("_h.sha").alias("commit_sha"),
                          F.concat(F.lit(REVIEW_NAME_PREFIX), F.col("ref")).alias("name"))
    existing = first_by_name(containers, "environment_id").select("environment_id", "name", F.col("id").alias("_id"))
    joined = named.join(existing, ["environment_id", "name"], "left")
    return joined.select(
        "environment_id", "ref",
        F.when(F.col("_id").isNotNull(), F.lit("updated")).otherwise(F.lit("created")).alias("action"),
        F.coalesce(F.col("_id"), stable_id(F.col("environment_id"), F.col("name"))).alias("container_id"),
        F.concat(F.lit(REVIEW_IMAGE_PREFIX), F.substring("commit_sha", 1, 8)).alias("image"),
        "commit_sha", "name",
        F.create_map(F.lit("COMMIT_SHA"), F.col("commit_sha"), F.lit("GIT_REF"), F.col("ref"),
                     F.lit("REVIEW_APP"), F.concat(F.lit("review-"), F.col("ref"))).alias("labels"),
    )


def retarget_endpoints(endpoints: DataFrame, id_map: DataFrame, implementation_type: str = "container") -> DataFrame:
    """Endpoints with implementations of ``implementation_type`` moved to new ids.

    ``id_map`` has ``old_id, new_id``; endpoints of other types or unmapped ids are unchanged.
    """
    mapped = id_map.select(F.col("old_id").alias("implementation_id"), F.col("new_id").alias("_new"))
    moved = F.when((F.col("implementation_type") == implementation_type) & F.col("_new").isNotNull(),
                   F.col("_new")).otherwise(F.col("implementation_id"))
    return endpoints.join(mapped, "implementation_id", "left").withColumn("implementation_id", moved).select(
        *endpoints.columns)


def subtree_plan(resources: DataFrame, containers: DataFrame, lambdas: DataFrame, endpoints: DataFrame,
                 targets: DataFrame) -> DataFrame:
    """Everything deleted with the target nodes (``id``) and all nodes below them, dependants first.

    Nodes below a target are those whose ancestor list (from :func:`resource_paths`) holds it.
    Step 1 endpoints, 2 containers and lambdas, 3 environments, 4 workspaces, 5 orgs; a deeper
    org comes before the org above it through ``depth`` (deeper first).
    """
    paths = resource_paths(resources)
    below = paths.select("id", "resource_type", "depth", F.explode("ancestors").alias("_anc")).join(
        targets.select(F.col("id").alias("_anc")), "_anc", "left_semi").select("id", "resource_type", "depth")
    chosen = paths.join(targets.select("id"), "id", "left_semi").select("id", "resource_type", "depth")
    nodes = below.unionByName(chosen).distinct()
    env_ids = nodes.where(F.col("resource_type") == "environment").select(F.col("id").alias("environment_id"))
    cons = containers.join(env_ids, "environment_id", "left_semi").select("id")
    fns = lambdas.join(env_ids, "environment_id", "left_semi").select("id")
    work = cons.unionByName(fns).select(F.col("id").alias("implementation_id"))
    eps = endpoints.join(work, "implementation_id", "left_semi").select("id")
    step = (F.when(F.col("resource_type") == "environment", F.lit(3))
            .when(F.col("resource_type") == "workspace", F.lit(4)).otherwise(F.lit(5)))
    return (
        eps.select("id", F.lit("endpoint").alias("kind"), F.lit(1).alias("step"), F.lit(None).cast("int").alias("depth"))
        .unionByName(cons.select("id", F.lit("container").alias("kind"), F.lit(2).alias("step"),
                                 F.lit(None).cast("int").alias("depth")))
        .unionByName(fns.select("id", F.lit("lambda").alias("kind"), F.lit(2).alias("step"),
                                F.lit(None).cast("int").alias("depth")))
        .unionByName(nodes.select("id", F.col("resource_type").alias("kind"), step.alias("step"), "depth"))
    )


def replace_patches(containers: DataFrame, patches: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Containers after ``replace`` patches (``container_id, seq, op, path, value``) on declared paths.

    ``paths`` maps a patch path (such as ``/properties/image``) to the properties field it
    replaces; the value is text cast to that field's type. The last patch per container and path
    wins; other operations and undeclared paths are ignored.
    """
    latest = (patches.where((F.col("op") == "replace") & F.col("path").isin(*paths))
              .groupBy("container_id", "path").agg(F.max_by("value", "seq").alias("value")))
    wide = latest.groupBy(F.col("container_id").alias("id")).pivot("path", list(paths)).agg(F.first("value"))
    props = containers.schema["properties"].dataType
    typed = wide.select("id", *[F.col(f"`{p}`").cast(props[f].dataType).alias(f) for p, f in paths.items()],
                        *[F.col(f"`{p}`").isNotNull().alias(f"_has_{f}") for p, f in paths.items()])
    joined = containers.join(typed, "id", "left")
    out = F.col("properties")
    for f in paths.values():
        out = out.withField(f, F.when(F.coalesce(F.col(f"_has_{f}"), F.lit(False)), F.col(f)).otherwise(
            F.col(f"properties.{f}")))
    return joined.withColumn("properties", out).select(*containers.columns)
