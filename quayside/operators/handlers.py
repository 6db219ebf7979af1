"""Run user handlers over tables of invocations.

A handler is a Python function ``handler(event: str, context: dict) -> str`` with optional
``init() -> state`` and ``destroy(state)`` hooks. The handler runs inside Spark tasks with
``mapInPandas``: ``init`` runs once per task before its first row and ``destroy`` once after its
last, so clients and models are opened once per task, not per row. A handler that raises gives
that row an ``error`` and no ``result``; the other rows go on.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT_SCHEMA = "execution_id string, result string, error string"


def _runner(handler: Callable[..., str], init: Callable[[], Any] | None,
            destroy: Callable[[Any], None] | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = init() if init else None
        try:
            for batch in batches:
                results, errors = [], []
                for event, context in zip(batch["event"], batch["context_json"]):
                    ctx = json.loads(context) if context else {}
                    if state is not None:
                        ctx["state"] = state
                    try:
                        out = handler(event, ctx)
                        results.append(None if out is None else str(out))
                        errors.append(None)
                    except Exception as exc:  # recorded per row; the task continues
                        results.append(None)
                        errors.append(f"{type(exc).__name__}: {exc}")
                yield pd.DataFrame({"execution_id": batch["execution_id"], "result": results, "error": errors})
        finally:
            if destroy:
                destroy(state)
    return run


def apply_handler(calls: DataFrame, handler: Callable[..., str], init: Callable[[], Any] | None = None,
                  destroy: Callable[[Any], None] | None = None) -> DataFrame:
    """``execution_id, result, error`` of ``handler`` over every call (``execution_id, event, context``)."""
    prepared = calls.select("execution_id", "event", F.to_json("context").alias("context_json"))
    return prepared.mapInPandas(_runner(handler, init, destroy), RESULT_SCHEMA)


def describe_event(event: str, context: dict) -> str:
    """Sample handler: the event's top-level field names and the call's event name, as JSON.

    An event that is not a JSON object raises, so it is recorded as an error.
    """
    body = json.loads(event) if event else {}
    if not isinstance(body, dict):
        raise ValueError("event is not a JSON object")
    return json.dumps({"eventName": context.get("eventName"), "fields": sorted(body)}, sort_keys=True)
