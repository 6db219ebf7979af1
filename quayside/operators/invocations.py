"""Handler invocations: deduplicated retries, parsed event bodies and consumer requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.json import parse_json_or_null
from quayside.functions.params import first_param, non_negative_integer

DEFAULT_TOPIC = "fizzbuzz.in"
DEFAULT_READ_SIZE = 100


def distinct_invocations(invocations: DataFrame, event_name: str | None = None) -> DataFrame:
    """One row per ``executionId`` (its earliest delivery), optionally of one ``eventName``.

    Retries share the ``executionId``; keeping the earliest is a partial aggregation with
    ``min_by``, so no window holds a whole group.
    """
    calls = invocations
    if event_name is not None:
        calls = calls.where(F.col("context.eventName") == event_name)
    first = calls.groupBy(F.col("context.executionId").alias("execution_id")).agg(
        F.min_by(F.struct("received_at", "event", "context"), "received_at").alias("_first"))
    return first.select("execution_id", "_first.received_at", "_first.event", "_first.context")


def event_document(event: Column) -> Column:
    """The event body as a VARIANT; unreadable or empty bodies become an empty object."""
    return F.coalesce(parse_json_or_null(event), F.parse_json(F.lit("{}")))


def consume_parameters(requests: DataFrame) -> DataFrame:
    """Resolve topic, read mode, start and size of consumer requests, with status and reason.

    Mode is 'offsets' when an offset map is given, else 'start' when a start offset is, else
    'tail'. Size defaults to 100; a size or start that is not a non-negative integer rejects
    the request.
    """
    params = F.col("context.params")
    n_text = first_param(params, "n")
    start_text = first_param(params, "start")
    offsets_text = first_param(params, "offsets")
    mode = (F.when(offsets_text.isNotNull(), F.lit("offsets"))
            .when(start_text.isNotNull(), F.lit("start")).otherwise(F.lit("tail")))
    n = F.when(n_text.isNull(), F.lit(DEFAULT_READ_SIZE).cast("bigint")).otherwise(non_negative_integer(n_text))
    start = non_negative_integer(start_text)
    reason = (F.when(n.isNull(), F.lit("n is not a non-negative integer"))
              .when(start_text.isNotNull() & start.isNull(), F.lit("start is not a non-negative integer")))
    return requests.select(
        "execution_id",
        F.coalesce(first_param(params, "topic"), F.lit(DEFAULT_TOPIC)).alias("topic"),
        mode.alias("mode"),
        F.when(mode == "start", start).alias("start"),
        n.alias("n"),
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        offsets_text.alias("offsets"),
    )


def event_string(doc: Column, path: str) -> Column:
    """The value at ``path`` of a parsed event as text (numbers written out); null when missing."""
    return F.try_variant_get(doc, path, "string")


def non_empty_json_string(doc: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string other than the empty string, else null."""
    kind = F.schema_of_variant(F.try_variant_get(doc, path, "variant"))
    text = F.try_variant_get(doc, path, "string")
    return F.when((kind == "STRING") & (text != ""), text)


# Text of a chat notification whose event carries no message.
DEFAULT_CHAT_TEXT = "Hello Lambda App!"


def chat_requests(calls: DataFrame) -> DataFrame:
    """One chat request per call: ``text`` from the event's text, else its data payload, else the default.

    ``body`` is the JSON request body, built by ``to_json`` so quotes and control characters are escaped.
    """
    doc = F.col("_doc")
    text = F.coalesce(non_empty_json_string(doc, "$.text"), non_empty_json_string(doc, "$.data.payload"),
                      F.lit(DEFAULT_CHAT_TEXT))
    parsed = calls.select("execution_id", event_document(F.col("event")).alias("_doc"))
    return parsed.select("execution_id", text.alias("text")).withColumn(
        "body", F.to_json(F.struct(F.col("text"))))


def phone_requests(calls: DataFrame, empty_is_missing: bool = True) -> DataFrame:
    """``to_number``, ``from_number`` and ``body`` of SMS or voice calls, with ``status`` 'ready' or 'rejected'.

    A call without a recipient or sender is rejected; with ``empty_is_missing`` an empty one is too.
    """
    doc = F.col("_doc")
    to = event_string(doc, "$.to")
    sender = event_string(doc, "$.from")
    calls = calls.select("execution_id", event_document(F.col("event")).alias("_doc"))

    def missing(c: Column) -> Column:
        return c.isNull() | (c == "") if empty_is_missing else c.isNull()

    return calls.select(
        "execution_id", to.alias("to_number"), sender.alias("from_number"),
        event_string(doc, "$.body").alias("body"),
        F.when(missing(to) | missing(sender), F.lit("rejected")).otherwise(F.lit("ready")).alias("status"),
    )


def idempotency_key(channel: str, execution_id: Column) -> Column:
    """Key of one outbox request: the same invocation always yields the same key."""
    return F.sha2(F.concat_ws(":", F.lit(channel), execution_id), 256)


# Selectors of the transform-chain demo and what each does to the text.
CHAIN_STEPS = {"lorem": lambda c: c, "upper": F.upper, "lower": F.lower}
INVALID_CHAIN = "invalid option"


def chain_results(calls: DataFrame) -> DataFrame:
    """Apply the chain named by the ``whch`` parameter to the event's text; unknown names are invalid."""
    selector = F.get(F.try_element_at(F.col("context.params"), F.lit("whch")), 0)
    text = event_string(event_document(F.col("event")), "$.text")
    result = F.lit(INVALID_CHAIN)
    for name, step in reversed(list(CHAIN_STEPS.items())):
        result = F.when(selector == name, step(text)).otherwise(result)
    return calls.select("execution_id", selector.alias("selector"), result.alias("result")).where(
        F.col("selector").isNotNull())


def compact_values(values: Column, element_type: str = "string") -> Column:
    """The array without its empty entries, order and repeats kept; a null array becomes empty.

    Empty means null, and also the empty string for text, 0 for numbers and false for booleans.
    """
    empty = {"string": lambda x: x != "", "boolean": lambda x: x, "bigint": lambda x: x != 0,
             "int": lambda x: x != 0, "double": lambda x: x != 0}
    if element_type not in empty:
        raise ValueError(f"unsupported element type {element_type!r}")
    keep = empty[element_type]
    return F.coalesce(F.filter(values, lambda x: x.isNotNull() & keep(x)), F.array().cast(f"array<{element_type}>"))


def daily_invocations(calls: DataFrame) -> DataFrame:
    """Invocations and distinct callers per lambda, event name and UTC day."""
    return calls.groupBy(
        F.col("context.lambdaId").alias("lambda_id"), F.col("context.eventName").alias("event_name"),
        F.to_date("received_at").alias("day"),
    ).agg(F.count(F.lit(1)).alias("invocations"), F.count_distinct("context.user").alias("users"))
