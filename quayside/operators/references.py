"""Names and ids that requests and endpoints hold, followed to what they stand for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.json import json_string, parse_json_or_null
from quayside.functions.params import first_param
from quayside.operators import catalog as C
from quayside.operators.invocations import distinct_invocations

# What requests name, in the order in which they are checked.
REFERENCE_TYPES = ("org", "environment", "provider", "api")


def named_references(events: DataFrame, invocations: DataFrame) -> DataFrame:
    """What migrate and deploy requests name: ``kind``, ``request_id`` and a column for each reference type.

    Of deliveries with the same id, the first received counts. References that a kind of request doesn't
    have are null structs; those it has are structs whose ``name`` may be null.
    """
    def names(**found: str) -> list:
        return [(F.struct(found[t].cast("string").alias("name")) if t in found else F.lit(None).cast("struct<name: string>")).alias(t) for t in REFERENCE_TYPES]

    moves = C.distinct_events(events, "container.migrate").select(
        F.lit("migrate").alias("kind"), F.col("event_id").cast("string").alias("request_id"),
        *names(org=F.col("fqon"), environment=F.col("environment_id"), provider=F.col("provider_id")))
    params = F.col("context.params")
    deploys = distinct_invocations(invocations, "gitlab.deploy").where(F.col("execution_id").isNotNull()).select(
        F.lit("deploy").alias("kind"), F.col("execution_id").alias("request_id"),
        *names(environment=first_param(params, "environment"), api=first_param(params, "api")))
    return moves.unionByName(deploys)


def first_missing(requests: DataFrame, resources: DataFrame) -> DataFrame:
    """For each request, the first reference type whose name isn't found; null if all are.

    Orgs are found by the ``fqon`` of their properties, everything else by id among resources of its type,
    exactly as written. A name that is null or empty is never found.
    """
    fqon = json_string(parse_json_or_null(F.col("properties")), "$.fqon")
    known = resources.where(F.col("resource_type").isin(*REFERENCE_TYPES)).select(
        F.col("resource_type").alias("type"), F.when(F.col("resource_type") == "org", fqon).otherwise(F.col("id")).alias("name"),
    ).where(F.col("name") != "").distinct().withColumn("found", F.lit(True))
    named = requests.select("kind", "request_id", F.posexplode(F.array(*[
        F.when(F.col(t).isNotNull(), F.struct(F.lit(t).alias("type"), F.col(f"{t}.name").alias("name"))) for t in REFERENCE_TYPES])).alias("pos", "r")).where("r is not null")
    checked = named.select("kind", "request_id", "pos", "r.type", "r.name").join(known, ["type", "name"], "left")
    return checked.groupBy("kind", "request_id").agg(F.min_by("type", F.when(F.col("found").isNull(), F.col("pos"))).alias("missing"))


def gateway_routes(endpoints: DataFrame, resources: DataFrame, containers: DataFrame, lambdas: DataFrame) -> DataFrame:
    """Every endpoint's public address, the workload and port behind it, and the first reason why it is dead.

    The address joins the service URL of the API's provider, the API's name and the endpoint's path.
    ``sharing`` counts the endpoints with the same address. A container's port is that of its first port
    mapping with the endpoint's port name.
    """
    apis = C.of_type(resources, "api").select(
        F.col("id").alias("api_id"), F.col("name").alias("api_name"),
        json_string(parse_json_or_null(F.col("properties")), "$.provider.id").alias("provider_id"))
    hosts = C.service_urls(resources).select(F.col("id").alias("provider_id"), F.col("url").alias("host"))
    ports = F.transform("properties.port_mappings", lambda m: F.struct(m["name"].alias("name"), m["container_port"].alias("port")))
    targets = containers.select(F.lit("container").alias("implementation_type"), F.col("id").alias("implementation_id"), F.col("name").alias("target_name"), ports.alias("ports"))
    targets = targets.unionByName(lambdas.select(F.lit("lambda").alias("implementation_type"), F.col("id").alias("implementation_id"), F.col("name").alias("target_name")), allowMissingColumns=True)
    named = F.get(F.filter("ports", lambda m: m["name"] == F.col("container_port_name")), F.lit(0))
    routes = (
        endpoints.join(apis, "api_id", "left").join(hosts, "provider_id", "left")
        .join(targets.withColumn("known", F.lit(True)), ["implementation_type", "implementation_id"], "left")
        .select("id", F.concat("host", F.lit("/"), "api_name", "resource").alias("url"), "target_name", named["port"].cast("int").alias("port"), "known", "implementation_type")
    )
    status = (F.when(F.col("url").isNull(), "no_url").when(F.col("known").isNull(), "no_target")
              .when((F.col("implementation_type") == "container") & F.col("port").isNull(), "no_port").otherwise("ok"))
    shared = routes.where(F.col("url").isNotNull()).groupBy("url").agg(F.count("*").alias("sharing"))
    return routes.join(shared, "url", "left").select("id", "url", "target_name", "port", status.alias("status"), "sharing")
