"""Invocation jobs: notification outboxes and their delivery, the transform-chain demo, consumer
request parameters, identity-list cleanup, daily call counts and user handlers.

Every job reads the whole ``invocations`` (or ``entitlements``) table under ``root``; retried
invocations share an ``executionId`` and count once, at their earliest delivery.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import handlers as H
from quayside.operators import invocations as I
from quayside.sources.outbox import DryRunTransport, Transport, build_outbox, deliver
from quayside.sources.snapshots import write_snapshot
from quayside.session import shared_dir
from quayside.sources.tables import read_table
from quayside.streaming.runner import list_names, path_is_dir

# Script the voice service plays on every call.
DEFAULT_SCRIPT_URL = "https://voice.example.test/welcome.xml"


def _calls(spark: SparkSession, root: str, event_name: str | None = None) -> DataFrame:
    return I.distinct_invocations(read_table(spark, root, "invocations"), event_name)


def chat_outbox(spark: SparkSession, root: str) -> DataFrame:
    """One chat request per chat notification, with its text and JSON body."""
    return I.chat_requests(_calls(spark, root, "notify.chat"))


def sms_outbox(spark: SparkSession, root: str) -> DataFrame:
    """One SMS request per SMS notification, rejected without recipient or sender."""
    return I.phone_requests(_calls(spark, root, "notify.sms"))


def voice_outbox(spark: SparkSession, root: str, script_url: str = DEFAULT_SCRIPT_URL) -> DataFrame:
    """One voice call request per call notification, playing ``script_url``."""
    calls = I.phone_requests(_calls(spark, root, "notify.call"), empty_is_missing=False)
    return calls.select("execution_id", "to_number", "from_number", F.lit(script_url).alias("url"), "status")


def outbox(spark: SparkSession, root: str, script_url: str = DEFAULT_SCRIPT_URL) -> DataFrame:
    """All ready requests of the three channels, with idempotency keys."""
    return build_outbox(chat_outbox(spark, root), sms_outbox(spark, root), voice_outbox(spark, root, script_url))


def write_outbox(spark: SparkSession, root: str, out_dir: str) -> str:
    """Write the outbox table (one row per request, keyed by its idempotency key)."""
    return write_snapshot(outbox(spark, root), os.path.join(out_dir, "outbox"))


def deliver_outbox(spark: SparkSession, root: str,
                   transport_factory: Callable[[], Transport] = DryRunTransport) -> DataFrame:
    """Send every outbox request through the transport and return one outcome per request.

    The default transport sends nothing and accepts every request, which makes this a
    planning run; pass a factory of real clients to deliver.
    """
    return deliver(outbox(spark, root), transport_factory)


def deliver_and_record(spark: SparkSession, root: str, ledger_dir: str,
                       transport_factory: Callable[[], Transport], run_id: str) -> str:
    """Deliver requests not yet in the ledger folder and add their outcomes as the run's part of it.

    The run's outcomes are computed once (checkpointed to the shared folder) and then written,
    so the ledger records each outcome once even if a later stage is retried.
    """
    shared_dir(spark)
    ledger = None
    if path_is_dir(spark, ledger_dir) and any(n.startswith("run=") for n in list_names(spark, ledger_dir)):
        ledger = spark.read.parquet(ledger_dir)
    outcomes = deliver(outbox(spark, root), transport_factory, ledger).checkpoint(eager=True)
    path = os.path.join(ledger_dir, f"run={run_id}")
    outcomes.write.mode("errorifexists").parquet(path)
    return path


def chain_transforms(spark: SparkSession, root: str) -> DataFrame:
    """Result of the transform chain each demo invocation selects."""
    return I.chain_results(_calls(spark, root, "chain.demo"))


def consume_request_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Topic, read mode, start and size of every consumer request, with its status."""
    return I.consume_parameters(_calls(spark, root, "log.consume")).select(
        "execution_id", "topic", "mode", "start", "n", "status")


def compact_identity_lists(spark: SparkSession, root: str) -> DataFrame:
    """Entitlement identity lists without null or empty entries."""
    return read_table(spark, root, "entitlements").select("id", I.compact_values(F.col("identities")).alias("identities"))


def lambda_daily_invocations(spark: SparkSession, root: str) -> DataFrame:
    """Invocations and distinct users per lambda, event name and day."""
    return I.daily_invocations(_calls(spark, root))


def apply_user_handler(spark: SparkSession, root: str, handler: Callable[..., str] = H.describe_event,
                       init=None, destroy=None) -> DataFrame:
    """Run a handler over every invocation; the default describes each event's fields."""
    return H.apply_handler(_calls(spark, root), handler, init, destroy)


_INV = """inv AS (SELECT received_at, event, context, context.executionId AS execution_id,
                    row_number() OVER (PARTITION BY context.executionId ORDER BY received_at) AS rn
             FROM invocations),
calls AS (SELECT * EXCLUDE (rn), CASE WHEN json_valid(event) THEN event ELSE '{}' END AS doc FROM inv WHERE rn = 1)"""

# DuckDB statement of chat_outbox.
CHAT_OUTBOX_SQL = f"""WITH {_INV},
c AS (SELECT execution_id,
             coalesce(CASE WHEN json_type(doc, '$.text') = 'VARCHAR' AND json_extract_string(doc, '$.text') <> ''
                           THEN json_extract_string(doc, '$.text') END,
                      CASE WHEN json_type(doc, '$.data.payload') = 'VARCHAR'
                                AND json_extract_string(doc, '$.data.payload') <> ''
                           THEN json_extract_string(doc, '$.data.payload') END,
                      'Hello Lambda App!') AS text
      FROM calls WHERE context.eventName = 'notify.chat')
SELECT execution_id, text, CAST(json_object('text', text) AS VARCHAR) AS body FROM c"""

# DuckDB statement of sms_outbox.
SMS_OUTBOX_SQL = f"""WITH {_INV},
c AS (SELECT execution_id, json_extract_string(doc, '$.to') AS to_number, json_extract_string(doc, '$.from') AS from_number,
             json_extract_string(doc, '$.body') AS body
      FROM calls WHERE context.eventName = 'notify.sms')
SELECT *, CASE WHEN coalesce(to_number, '') = '' OR coalesce(from_number, '') = '' THEN 'rejected' ELSE 'ready' END
          AS status FROM c"""

# DuckDB statement of voice_outbox.
VOICE_OUTBOX_SQL = f"""WITH {_INV},
c AS (SELECT execution_id, json_extract_string(doc, '$.to') AS to_number, json_extract_string(doc, '$.from') AS from_number
      FROM calls WHERE context.eventName = 'notify.call')
SELECT *, 'https://voice.example.test/welcome.xml' AS url,
       CASE WHEN to_number IS NULL OR from_number IS NULL THEN 'rejected' ELSE 'ready' END AS status FROM c"""

# DuckDB statement of chain_transforms.
CHAIN_TRANSFORMS_SQL = f"""WITH {_INV},
c AS (SELECT execution_id, context.params['whch'][1] AS selector, json_extract_string(doc, '$.text') AS text
      FROM calls WHERE context.eventName = 'chain.demo')
SELECT execution_id, selector,
       CASE selector WHEN 'lorem' THEN text WHEN 'upper' THEN upper(replace(text, 'ß', 'ss')) WHEN 'lower' THEN lower(text)
            ELSE 'invalid option' END AS result
FROM c WHERE selector IS NOT NULL"""

# DuckDB statement of consume_request_parameters.
CONSUME_REQUEST_PARAMETERS_SQL = f"""WITH {_INV},
r AS (SELECT execution_id, coalesce(nullif(context.params['topic'][1], ''), 'fizzbuzz.in') AS topic,
             nullif(context.params['offsets'][1], '') AS o, nullif(context.params['start'][1], '') AS s,
             nullif(context.params['n'][1], '') AS n_t
      FROM calls WHERE context.eventName = 'log.consume'),
m AS (SELECT *, CASE WHEN o IS NOT NULL THEN 'offsets' WHEN s IS NOT NULL THEN 'start' ELSE 'tail' END AS mode,
             CASE WHEN regexp_full_match(s, '[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS s_i,
             CASE WHEN n_t IS NULL THEN 100 WHEN regexp_full_match(n_t, '[0-9]+') THEN TRY_CAST(n_t AS BIGINT) END AS n
      FROM r)
SELECT execution_id, topic, mode, CASE WHEN mode = 'start' THEN s_i END AS start, n,
       CASE WHEN n IS NULL OR (s IS NOT NULL AND s_i IS NULL) THEN 'rejected' ELSE 'ok' END AS status
FROM m"""

# DuckDB statement of compact_identity_lists.
COMPACT_IDENTITY_LISTS_SQL = """
SELECT id, coalesce(list_filter(identities, lambda x: x IS NOT NULL AND x <> ''), []::VARCHAR[]) AS identities
FROM entitlements"""

# DuckDB statement of lambda_daily_invocations.
LAMBDA_DAILY_INVOCATIONS_SQL = f"""WITH {_INV}
SELECT context.lambdaId AS lambda_id, context.eventName AS event_name, CAST(received_at AS DATE) AS day,
       count(*) AS invocations, count(DISTINCT context.user) AS users
FROM calls GROUP BY ALL"""
