"""Policy rules applied to platform events: which functions an event triggers and which limits it breaks.

Rules are a small table per environment. Each rule lists the actions it reacts to (older rules
spell the field ``actions``); events are matched on ``(environment_id, action)`` with an
equi-join, so adaptive execution can broadcast the rules after measuring them, and the
limit comparison runs as a built-in expression on the joined rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.json import parse_json_or_null

# Comparisons a limit rule may use; any other operator makes the outcome 'unknown'.
OPERATORS = ("<=", "<", ">=", ">", "==", "!=")
PROPERTY_PREFIX = "container.properties."


def rule_actions(rules: DataFrame) -> DataFrame:
    """One row per rule and listed action; ``match_actions`` wins over the older ``actions``."""
    return rules.select("*", F.explode(F.coalesce(F.col("match_actions"), F.col("actions"))).alias("_action")).where(
        F.col("_action").isNotNull()).dropDuplicates(["id", "_action"])


def one_per_event(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: redeliveries are copies; differing bodies keep the earliest received."""
    chosen = events.groupBy("event_id").agg(
        F.min_by(F.struct(*[c for c in events.columns if c != "event_id"]),
                 F.struct("received_at", "resource")).alias("_e"))
    return chosen.select("event_id", "_e.*")


def route(events: DataFrame, rules: DataFrame) -> DataFrame:
    """``event_id, rule_id, lambda_id`` for each event rule of the event's environment listing its action."""
    listed = rule_actions(rules.where(F.col("rule_type") == "event")).select(
        F.col("id").alias("rule_id"), "environment_id", F.col("_action").alias("action"), "lambda_id")
    return events.select("event_id", "environment_id", "action").join(listed, ["environment_id", "action"]).select(
        "event_id", "rule_id", "lambda_id")


def _compare(value: Column, op: Column, limit: Column) -> Column:
    return (F.when(op == "<=", value <= limit).when(op == "<", value < limit).when(op == ">=", value >= limit)
            .when(op == ">", value > limit).when(op == "==", value == limit).when(op == "!=", value != limit))


def limit_findings(events: DataFrame, rules: DataFrame) -> DataFrame:
    """``event_id, rule_id, outcome`` for each limit rule an event breaks ('violated') or cannot be checked against.

    The rule's property ``container.properties.X`` is field X of the event's resource JSON. A
    missing or non-numeric field, unreadable JSON, or an unknown operator gives 'unknown';
    passing pairs give no row.
    """
    listed = rule_actions(rules.where(F.col("rule_type") == "limit")).select(
        F.col("id").alias("rule_id"), "environment_id", F.col("_action").alias("action"), "property", "operator",
        F.col("value").alias("limit"))
    pairs = events.select("event_id", "environment_id", "action", "resource").join(
        listed, ["environment_id", "action"])
    field = F.when(F.col("property").startswith(PROPERTY_PREFIX),
                   F.concat(F.lit("$.properties."), F.substring(F.col("property"), len(PROPERTY_PREFIX) + 1, 1 << 20)))
    raw = pairs.withColumn("_raw", F.try_variant_get(parse_json_or_null(F.col("resource")), field, "variant")).withColumn(
        "_kind", F.schema_of_variant(F.col("_raw")))
    kind = F.col("_kind")
    numeric = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    valued = raw.withColumn("_number", F.when(numeric, F.try_variant_get(F.col("_raw"), "$", "double")))
    number = F.col("_number")
    known = number.isNotNull() & F.col("operator").isin(*OPERATORS) & F.col("limit").isNotNull()
    outcome = F.when(~known, F.lit("unknown")).when(~_compare(number, F.col("operator"), F.col("limit")),
                                                     F.lit("violated"))
    return valued.select("event_id", "rule_id", outcome.alias("outcome")).where(F.col("outcome").isNotNull())
