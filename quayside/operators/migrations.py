"""Moving workloads to other providers: complete container specs, lambdas of the other family, and their endpoints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.json import is_object, parse_json_or_null
from quayside.operators import catalog as C

# Each lambda provider family and the one that its lambdas move to.
OTHER_FAMILY = {"lambda": "aws-lambda", "aws-lambda": "lambda"}


def _or_empty(value: Column, empty: Column, kind: str) -> Column:
    return F.coalesce(value, empty.cast(kind))


def mounted_volumes(containers: DataFrame, resources: DataFrame) -> DataFrame:
    """Per container with volumes: their definitions as one JSON array in mount order, null if any can't be read.

    Each volume is its mount path with the name, description and properties of the volume resource; the
    properties lose their field ``provider``.
    """
    fields = F.from_json("properties", "map<string,variant>")
    known = C.of_type(resources, "volume").where(is_object(parse_json_or_null(F.col("properties")))).select(
        F.col("id").alias("volume_id"), F.struct("name", "description", F.map_filter(fields, lambda k, _: k != "provider").alias("properties")).alias("volume_resource"))
    mounts = containers.select(F.col("id").alias("container_id"), F.posexplode("properties.volumes").alias("pos", "v")).select(
        "container_id", "pos", F.col("v.volume_id").alias("volume_id"), F.col("v.mount_path").alias("mount_path"))
    text = F.when(F.col("volume_resource").isNotNull(), F.to_json(F.struct("mount_path", "volume_resource")))
    listed = mounts.join(known, "volume_id", "left").groupBy("container_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", text.alias("text")))).getField("text").alias("texts"))
    return listed.select("container_id", F.when(~F.exists("texts", lambda t: t.isNull()), F.concat(F.lit("["), F.array_join("texts", ","), F.lit("]"))).alias("volumes"))


def container_specs(events: DataFrame, containers: DataFrame, resources: DataFrame) -> DataFrame:
    """The complete spec of the new container of every accepted migrate request, as a JSON object.

    Lists and maps that the container lacks are empty, and volumes are written out. ``spec`` is null when
    a volume is unknown or unreadable: that migration fails. Also returns the new ``provider_id``,
    ``image``, ``network`` and ``num_instances``.
    """
    accepted = C.migration_specs(events, containers, resources).where(F.col("status") == "migrated")
    kinds = {f.name: f.dataType.simpleString() for f in containers.schema["properties"].dataType.fields}
    old = containers.select(F.col("id").alias("container_id"), "name", "description", F.col("properties").alias("p"))
    joined = accepted.join(old, "container_id").join(mounted_volumes(containers, resources), "container_id", "left")
    has_volumes = F.coalesce(F.size("p.volumes"), F.lit(0)) > 0
    volumes = F.when(has_volumes, F.col("volumes")).otherwise(F.lit("[]"))
    lists = [_or_empty(F.col(f"p.{n}"), F.array(), kinds[n]).alias(n) for n in ("health_checks", "port_mappings", "constraints", "accepted_resource_roles")]
    maps = [_or_empty(F.col(f"p.{n}"), F.create_map(), kinds[n]).alias(n) for n in ("labels", "env")]
    properties = F.struct(
        F.struct(F.col("provider_id").alias("id")).alias("provider"), "num_instances", "image", "network",
        *[F.col(f"p.{n}").alias(n) for n in ("cpus", "memory", "disk", "container_type", "args", "cmd", "user")], *lists, *maps,
        F.coalesce("p.force_pull", F.lit(False)).alias("force_pull"), F.parse_json(volumes).alias("volumes"))
    spec = F.to_json(F.struct("name", "description", properties.alias("properties")))
    return joined.select("event_id", "container_id", F.when(volumes.isNotNull(), spec).alias("spec"), "provider_id", "image", "network", "num_instances")


def container_moves(specs: DataFrame) -> DataFrame:
    """Of each container's requests with a spec, the first: it deletes the container, so later ones find nothing to move."""
    first = specs.where(F.col("spec").isNotNull()).groupBy("container_id").agg(F.min_by(F.struct("*"), "event_id").alias("s"))
    return first.select(F.col("container_id").alias("old_id"), C.stable_id(F.col("container_id"), F.lit("moved")).alias("new_id"), F.expr("s.* except (container_id)"))


def lambda_moves(lambdas: DataFrame, resources: DataFrame) -> DataFrame:
    """Every lambda that can move to a provider of the other family: ``old_id``, ``new_id``, ``provider_id``, ``runtime`` and ``handler``.

    The provider is the first listed of the wanted type; without one, the lambdas stay.
    """
    accepted = C.translate_lambdas(lambdas, resources).where(F.col("status") == "migrated").select("lambda_id", "runtime", "handler")
    types = C.provider_settings(resources).select("provider_id", "provider_type").where(F.col("provider_type").isin(*OTHER_FAMILY))
    places = C.of_type(resources, "provider").select(F.col("id").alias("provider_id"), "list_pos")
    first = types.join(places, "provider_id").groupBy("provider_type").agg(F.min(F.struct("list_pos", "provider_id")).alias("first")).select(
        F.col("provider_type").alias("wanted"), F.col("first.provider_id").alias("provider_id"))
    other = F.create_map(*[F.lit(x) for pair in OTHER_FAMILY.items() for x in pair])
    homes = lambdas.select(F.col("id").alias("lambda_id"), F.col("properties.provider.id").alias("provider_id")).join(types, "provider_id").select(
        "lambda_id", F.try_element_at(other, F.col("provider_type")).alias("wanted"))
    return accepted.join(homes, "lambda_id").join(first, "wanted").select(
        F.col("lambda_id").alias("old_id"), C.stable_id(F.col("lambda_id"), F.lit("moved")).alias("new_id"), "provider_id", "runtime", "handler")


def moved_lambdas(lambdas: DataFrame, moves: DataFrame) -> DataFrame:
    """All lambdas after the moves; what a move doesn't name stays as it was."""
    found = lambdas.join(moves.select(F.col("old_id").alias("id"), F.struct("new_id", "provider_id", "runtime", "handler").alias("_to")), "id", "left")
    properties, to = F.col("properties"), F.col("_to")
    changed = properties.withField("provider.id", to["provider_id"]).withField("runtime", to["runtime"]).withField("handler", to["handler"])
    return found.withColumn("properties", F.when(to.isNotNull(), changed).otherwise(properties)).withColumn(
        "id", F.coalesce(to["new_id"], "id")).select(*lambdas.columns)


def moved_containers(containers: DataFrame, moves: DataFrame) -> DataFrame:
    """All containers after the moves, with the new ones' complete ``spec``."""
    names = ("provider_id", "image", "network", "num_instances")
    found = containers.join(moves.select(F.col("old_id").alias("id"), F.struct("new_id", "spec", *names).alias("_to")), "id", "left")
    changed, to = F.col("properties").withField("provider.id", F.col("_to.provider_id")), F.col("_to")
    for name in names[1:]:
        changed = changed.withField(name, to[name])
    changed = changed.withField("force_pull", F.coalesce("properties.force_pull", F.lit(False)))
    return found.withColumn("properties", F.when(to.isNotNull(), changed).otherwise(F.col("properties"))).withColumn(
        "id", F.coalesce(to["new_id"], "id")).select(*containers.columns, to["spec"].alias("spec"))


def endpoint_moves(endpoints: DataFrame, moves: dict[str, DataFrame]) -> DataFrame:
    """Endpoints whose workload moves, with its old and new id and provider; ``moves`` are by implementation type."""
    found = None
    for kind, own in moves.items():
        part = endpoints.where(F.col("implementation_type") == kind).join(own.withColumnRenamed("old_id", "implementation_id"), "implementation_id").select(
            F.col("id").alias("endpoint_id"), "implementation_type", F.col("implementation_id").alias("old_target"), F.col("new_id").alias("new_target"), "provider_id")
        found = part if found is None else found.unionByName(part)
    return found
