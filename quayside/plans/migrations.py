"""Migration jobs: they carry out the moves, publish all changed tables together, and return what moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import catalog as C
from quayside.operators import migrations as M
from quayside.operators.keyed import materialize
from quayside.plans.catalog import MIGRATE_CONTAINERS_SQL, MIGRATE_LAMBDAS_SQL
from quayside.session import new_run_dir
from quayside.sources.snapshots import publish
from quayside.sources.tables import read_table


def _container_specs(spark: SparkSession, root: str) -> DataFrame:
    return materialize(M.container_specs(*[read_table(spark, root, n) for n in ("policy_events", "containers", "resources")]))


def _lambda_moves(spark: SparkSession, root: str) -> DataFrame:
    return materialize(M.lambda_moves(read_table(spark, root, "lambdas"), read_table(spark, root, "resources")))


def publish_moves(spark: SparkSession, root: str, out_dir: str, moves: dict[str, DataFrame]) -> None:
    """Write the workloads and endpoints that the moves leave, so that a reader gets all of the tables or none."""
    endpoints, tables = read_table(spark, root, "api_endpoints"), {}
    for kind, own in moves.items():
        endpoints = C.retarget_endpoints(endpoints, own, kind)
        change = {"container": M.moved_containers, "lambda": M.moved_lambdas}[kind]
        tables[f"{kind}s"] = change(read_table(spark, root, f"{kind}s"), own)
    publish(spark, {**tables, "api_endpoints": endpoints}, out_dir)


def migrated_container_specs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The complete spec of the new container of every accepted migrate request; null where the migration fails.

    The containers that this moves, with their specs, and their endpoints are published in ``out_dir``.
    """
    specs = _container_specs(spark, root)
    publish_moves(spark, root, out_dir or new_run_dir(spark, "migrated-containers"), {"container": M.container_moves(specs)})
    return specs.select("event_id", "container_id", "spec")


def apply_lambda_migrations(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Move every translatable lambda to the other provider family; the lambdas and their endpoints are published in ``out_dir``."""
    moves = _lambda_moves(spark, root)
    publish_moves(spark, root, out_dir or new_run_dir(spark, "migrated-lambdas"), {"lambda": moves})
    named = read_table(spark, root, "lambdas").select(F.col("id").alias("old_id"), "environment_id", "name")
    counts = M.endpoint_moves(read_table(spark, root, "api_endpoints"), {"lambda": moves}).groupBy(F.col("old_target").alias("old_id")).agg(F.count("*").alias("endpoints"))
    return moves.join(named, "old_id").join(counts, "old_id", "left").select(
        F.col("old_id").alias("lambda_id"), F.col("new_id").alias("new_lambda_id"), "environment_id", "name", "provider_id", "runtime", "handler",
        F.coalesce("endpoints", F.lit(0)).alias("endpoints"))


def retargeted_endpoints(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Endpoints that move when all container and lambda migrations are carried out; all tables that change are published in ``out_dir``."""
    moves = {"container": materialize(M.container_moves(_container_specs(spark, root))), "lambda": _lambda_moves(spark, root)}
    publish_moves(spark, root, out_dir or new_run_dir(spark, "migrated-workloads"), moves)
    return M.endpoint_moves(read_table(spark, root, "api_endpoints"), moves)


_LAMBDA_MOVES = f"""lm AS (SELECT lambda_id, runtime, handler FROM ({MIGRATE_LAMBDAS_SQL}) WHERE status = 'migrated'),
lp AS (SELECT id, list_pos, json_extract_string(properties, '$.provider_type') AS pt FROM resources
       WHERE resource_type = 'provider' AND json_valid(properties)),
lf AS (SELECT pt, arg_min(id, (list_pos, id)) AS provider_id FROM lp GROUP BY pt),
moved_lambdas AS (SELECT lm.*, l.environment_id, l.name, lf.provider_id FROM lm JOIN lambdas l ON l.id = lm.lambda_id
                  JOIN lp ON lp.id = l.properties.provider.id
                  JOIN lf ON lf.pt = CASE lp.pt WHEN 'lambda' THEN 'aws-lambda' ELSE 'lambda' END)"""

# DuckDB statement of apply_lambda_migrations, without the new ids, which are free.
APPLY_LAMBDA_MIGRATIONS_SQL = f"""WITH {_LAMBDA_MOVES}
SELECT lambda_id, environment_id, name, provider_id, runtime, handler,
       (SELECT count(*) FROM api_endpoints e WHERE e.implementation_type = 'lambda' AND e.implementation_id = lambda_id) AS endpoints
FROM moved_lambdas"""

# DuckDB statement of retargeted_endpoints, without the new ids, which are free. A migration fails if a volume can't be read.
RETARGETED_ENDPOINTS_SQL = f"""WITH {_LAMBDA_MOVES},
cm AS (SELECT event_id, container_id, provider_id FROM ({MIGRATE_CONTAINERS_SQL}) WHERE status = 'migrated'),
vol AS (SELECT id FROM resources WHERE resource_type = 'volume' AND json_valid(properties) AND json_type(properties) = 'OBJECT'),
bad AS (SELECT DISTINCT c.id FROM containers c, unnest(c.properties.volumes) AS u(v) WHERE v IS NULL OR v.volume_id IS NULL OR v.volume_id NOT IN (SELECT id FROM vol)),
moved AS (SELECT 'container' AS kind, container_id AS id, arg_min(provider_id, event_id) AS provider_id FROM cm
          WHERE container_id NOT IN (SELECT id FROM bad) GROUP BY container_id
          UNION ALL SELECT 'lambda', lambda_id, provider_id FROM moved_lambdas)
SELECT e.id AS endpoint_id, e.implementation_type, e.implementation_id AS old_target, m.provider_id
FROM api_endpoints e JOIN moved m ON m.kind = e.implementation_type AND m.id = e.implementation_id"""
