"""Outbox tables of notification requests, and their delivery to chat, SMS and voice services.

An outbox row is one request: ``request_key`` (its idempotency key), ``channel``,
``execution_id`` and ``payload`` (the JSON body). Delivery runs inside Spark tasks with
``mapInPandas``: each task opens one client from the injected transport factory and sends its
partition's requests, so sending scales with the number of tasks and never passes through the
driver. Requests already recorded in the delivery ledger are skipped by an anti join; a retried
task may send a request again, so services receive the idempotency key with every request.

Outcome of a response: 204 is 'no_content' and 404 'not_found', both without a body; other
codes from 300 up are 'error'; anything below is 'sent', with the body kept when it is JSON.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.invocations import idempotency_key

OUTCOME_SCHEMA = ("request_key string, channel string, execution_id string, status_code int, outcome string, "
                  "response string, error string")


class Transport(Protocol):
    """A client of the notification services, opened once per task."""

    def send(self, channel: str, request_key: str, payload: str) -> tuple[int, str | None]:
        """Send one request; return the status code and the response body (or None)."""

    def close(self) -> None:
        """Release the client at the end of the task."""


class DryRunTransport:
    """Sends nothing: every request is accepted with code 202 and no body, for planning runs."""

    def send(self, channel: str, request_key: str, payload: str) -> tuple[int, str | None]:
        return 202, None

    def close(self) -> None:
        return None


def outcome_of(code: int, body: str | None) -> tuple[str, str | None]:
    """Outcome name and kept body of one response."""
    if code == 204:
        return "no_content", None
    if code == 404:
        return "not_found", None
    if code >= 300:
        return "error", body
    if body is None:
        return "sent", None
    try:
        return "sent", json.dumps(json.loads(body), sort_keys=True)
    except ValueError:
        return "sent", None


def build_outbox(chat: DataFrame | None = None, sms: DataFrame | None = None,
                 voice: DataFrame | None = None) -> DataFrame:
    """Union of ready chat, SMS and voice requests as outbox rows with idempotency keys."""
    parts = []
    if chat is not None:
        parts.append(chat.select(F.lit("chat").alias("channel"), "execution_id", F.col("body").alias("payload")))
    if sms is not None:
        parts.append(sms.where(F.col("status") == "ready").select(
            F.lit("sms").alias("channel"), "execution_id",
            F.to_json(F.struct(F.col("to_number").alias("To"), F.col("from_number").alias("From"),
                               F.col("body").alias("Body"))).alias("payload")))
    if voice is not None:
        parts.append(voice.where(F.col("status") == "ready").select(
            F.lit("voice").alias("channel"), "execution_id",
            F.to_json(F.struct(F.col("to_number").alias("To"), F.col("from_number").alias("From"),
                               F.col("url").alias("Url"))).alias("payload")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("request_key", idempotency_key("outbox", F.concat_ws(":", "channel", "execution_id")))


def _sender(transport_factory: Callable[[], Transport]):
    def send_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        try:
            for batch in batches:
                rows = []
                for key, channel, execution_id, payload in zip(
                        batch["request_key"], batch["channel"], batch["execution_id"], batch["payload"]):
                    try:
                        code, body = transport.send(channel, key, payload)
                        outcome, kept = outcome_of(int(code), body)
                        rows.append((key, channel, execution_id, int(code), outcome, kept, None))
                    except Exception as exc:  # a failed send is recorded on its row; the others go on
                        rows.append((key, channel, execution_id, None, "failed", None, f"{type(exc).__name__}: {exc}"))
                yield pd.DataFrame(rows, columns=["request_key", "channel", "execution_id", "status_code", "outcome",
                                                  "response", "error"]).astype({"status_code": "Int32"})
        finally:
            transport.close()
    return send_partition


def deliver(outbox: DataFrame, transport_factory: Callable[[], Transport],
            ledger: DataFrame | None = None, max_concurrency: int | None = None) -> DataFrame:
    """Send every outbox request not yet in ``ledger`` and return one outcome row per request.

    ``max_concurrency`` caps the number of tasks sending at once (the services' limit).
    """
    pending = outbox.select("request_key", "channel", "execution_id", "payload").distinct()
    if ledger is not None:
        done = ledger.where(F.col("outcome") != "failed").select("request_key")
        pending = pending.join(done, "request_key", "left_anti")
    if max_concurrency:
        pending = pending.repartition(max_concurrency, "request_key")
    return pending.select("request_key", "channel", "execution_id", "payload").mapInPandas(
        _sender(transport_factory), OUTCOME_SCHEMA)
