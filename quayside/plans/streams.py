"""Streaming jobs over whole tables: each run reads its table as a stream from the start into a
fresh folder of the shared checkpoint area, and returns the output table it wrote."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quayside.session import new_run_dir
from quayside.sources.tables import read_table, table_path
from quayside.streaming import jobs
from quayside.plans import keyed as keyed_plans
from quayside.plans import policy as policy_plans


def stream_fizzbuzz_labels(spark: SparkSession, root: str, topic: str = "fizzbuzz.in") -> DataFrame:
    """Fizzbuzz labels of every record of ``topic``, produced by the streaming job."""
    run = new_run_dir(spark, "fizzbuzz-stream")
    out = os.path.join(run, "labels")
    jobs.run_fizzbuzz_labels(spark, table_path(root, "log_records"), out, os.path.join(run, "checkpoint"), topic)
    return jobs.fizzbuzz_output(spark, out)


def stream_policy_events(spark: SparkSession, root: str) -> DataFrame:
    """Routing and limit findings of every policy event, produced by the streaming job."""
    run = new_run_dir(spark, "policy-stream")
    out = os.path.join(run, "outbox")
    rules = read_table(spark, root, "policy_rules")
    jobs.run_policy_findings(spark, table_path(root, "policy_events"), rules, out, os.path.join(run, "checkpoint"))
    return jobs.policy_outbox(spark, out)


def stream_keyed_state(spark: SparkSession, root: str) -> DataFrame:
    """Current values and counters of the keyed store, produced by the streaming job."""
    run = new_run_dir(spark, "keyed-stream")
    out = os.path.join(run, "state")
    jobs.run_keyed_state(spark, table_path(root, "key_changes"), out, os.path.join(run, "checkpoint"))
    return jobs.keyed_state_output(spark, out)


def stream_fan_out_messages(spark: SparkSession, root: str) -> DataFrame:
    """Receivers of every published message, produced by the streaming job."""
    run = new_run_dir(spark, "fan-out-stream")
    out = os.path.join(run, "fan_out")
    jobs.run_fan_out(spark, table_path(root, "key_changes"), out, os.path.join(run, "checkpoint"))
    return jobs.fan_out_output(spark, out)


def stream_asset_register(spark: SparkSession, root: str) -> DataFrame:
    """The register of containers, kept by the streaming job and written as a table at its end."""
    run = new_run_dir(spark, "register-stream")
    events, register = os.path.join(run, "events"), os.path.join(run, "register")
    jobs.run_asset_register(spark, table_path(root, "policy_events"), events, os.path.join(run, "checkpoint"))
    jobs.asset_register_output(spark, events).write.parquet(register)
    return spark.read.parquet(register)


# DuckDB statement of stream_asset_register: of each container, the event with the largest id.
STREAM_ASSET_REGISTER_SQL = """WITH e AS (
  SELECT event_id, arg_min(action, (received_at, resource)) AS action, arg_min(resource, (received_at, resource)) AS resource
  FROM policy_events GROUP BY event_id),
j AS (SELECT event_id, action, CASE WHEN json_valid(resource) THEN CAST(resource AS JSON) END AS r FROM e
      WHERE action IN ('container.create', 'container.update', 'container.delete')),
p AS (SELECT event_id, action, r ->> '$.id' AS container_id, r, r -> '$.properties' AS p FROM j WHERE json_type(r, '$.id') = 'VARCHAR'),
w AS (SELECT container_id, max(event_id) AS event_id FROM p GROUP BY container_id)
SELECT container_id, event_id,
       CASE WHEN json_type(r, '$.name') = 'VARCHAR' THEN r ->> '$.name' END AS name,
       CASE WHEN json_type(p, '$.num_instances') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(p ->> '$.num_instances' AS INT) END AS u_num_instances,
       CASE WHEN json_type(p, '$.cpus') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(p ->> '$.cpus' AS DOUBLE) END AS u_cpus,
       CASE WHEN json_type(p, '$.memory') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(p ->> '$.memory' AS DOUBLE) END AS u_memory,
       CASE WHEN json_type(p, '$.image') = 'VARCHAR' THEN p ->> '$.image' END AS u_image,
       'https://' || (list_filter(CAST(p -> '$.port_mappings' AS JSON[]), lambda m: json_array_length(m, '$.virtual_hosts') > 0)[1] ->> '$.virtual_hosts[0]')
         AS u_service_address
FROM p JOIN w USING (container_id, event_id) WHERE action <> 'container.delete'"""

# DuckDB statement of stream_fan_out_messages: the batch statement of the same result.
STREAM_FAN_OUT_MESSAGES_SQL = keyed_plans.FAN_OUT_MESSAGES_SQL

# DuckDB statement of stream_policy_events: the batch routing and limit statements together.
STREAM_POLICY_EVENTS_SQL = f"""
SELECT event_id, rule_id, 'route' AS kind, lambda_id FROM ({policy_plans.ROUTE_POLICY_EVENTS_SQL})
UNION ALL
SELECT event_id, rule_id, outcome AS kind, NULL AS lambda_id FROM ({policy_plans.LIMIT_VIOLATIONS_SQL})"""

# DuckDB statement of stream_keyed_state: latest values and counters, joined by key.
STREAM_KEYED_STATE_SQL = f"""
SELECT coalesce(v.key, c.key) AS key, v.value, c.value AS counter
FROM ({keyed_plans.LATEST_KEY_STATE_SQL}) v FULL JOIN ({keyed_plans.KEY_COUNTERS_SQL}) c ON c.key = v.key"""
