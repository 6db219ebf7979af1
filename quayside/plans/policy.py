"""Policy jobs: functions triggered by platform events, and limit rules the events break."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import policy as P
from quayside.sources.tables import read_table


def _events(spark: SparkSession, root: str) -> DataFrame:
    return P.one_per_event(read_table(spark, root, "policy_events"))


def route_policy_events(spark: SparkSession, root: str) -> DataFrame:
    """Each event with every lambda its environment's event rules trigger for its action."""
    return P.route(_events(spark, root), read_table(spark, root, "policy_rules"))


def limit_violations(spark: SparkSession, root: str) -> DataFrame:
    """Each event with every limit rule it violates or cannot be checked against."""
    return P.limit_findings(_events(spark, root), read_table(spark, root, "policy_rules"))


_EV = """ev AS (SELECT event_id, arg_min(environment_id, (received_at, resource)) AS environment_id,
                   arg_min(action, (received_at, resource)) AS action,
                   arg_min(resource, (received_at, resource)) AS resource
            FROM policy_events GROUP BY event_id),
evd AS (SELECT *, CASE WHEN json_valid(resource) THEN resource END AS doc FROM ev),
ra AS (SELECT DISTINCT id, environment_id, rule_type, lambda_id, property, operator, value, a AS action
       FROM policy_rules, unnest(coalesce(match_actions, actions)) AS t(a) WHERE a IS NOT NULL)"""

# DuckDB statement of route_policy_events.
ROUTE_POLICY_EVENTS_SQL = f"""WITH {_EV}
SELECT ev.event_id, ra.id AS rule_id, ra.lambda_id FROM ev
JOIN ra ON ra.environment_id = ev.environment_id AND ra.action = ev.action AND ra.rule_type = 'event'"""

# DuckDB statement of limit_violations.
LIMIT_VIOLATIONS_SQL = f"""WITH {_EV},
p AS (SELECT ev.event_id, ra.id AS rule_id, ra.operator AS op, ra.value AS lim,
             CASE WHEN starts_with(ra.property, 'container.properties.')
                   AND json_type(ev.doc, '$.properties.' || substr(ra.property, 22)) IN
                       ('BIGINT', 'UBIGINT', 'DOUBLE', 'INTEGER', 'UINTEGER', 'HUGEINT', 'UHUGEINT')
                  THEN CAST(json_extract(ev.doc, '$.properties.' || substr(ra.property, 22)) AS DOUBLE) END AS v
      FROM evd ev JOIN ra ON ra.environment_id = ev.environment_id AND ra.action = ev.action AND ra.rule_type = 'limit'),
o AS (SELECT event_id, rule_id,
             CASE WHEN v IS NULL OR lim IS NULL OR op NOT IN ('<=', '<', '>=', '>', '==', '!=') THEN 'unknown'
                  WHEN NOT (CASE op WHEN '<=' THEN v <= lim WHEN '<' THEN v < lim WHEN '>=' THEN v >= lim
                                    WHEN '>' THEN v > lim WHEN '==' THEN v = lim ELSE v <> lim END) THEN 'violated'
             END AS outcome FROM p)
SELECT * FROM o WHERE outcome IS NOT NULL"""
