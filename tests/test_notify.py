import json

import pytest
from pyspark.sql import functions as F

from quayside.operators import handlers as H
from quayside.operators import invocations as I
from quayside.plans import notify, policy
from quayside.sources import outbox as O
from tests.compare import assert_same_rows

WITH_SQL = [
    (notify, "chat_outbox"), (notify, "sms_outbox"), (notify, "voice_outbox"), (notify, "chain_transforms"),
    (notify, "consume_request_parameters"), (notify, "compact_identity_lists"), (notify, "lambda_daily_invocations"),
    (policy, "route_policy_events"), (policy, "limit_violations"),
]


@pytest.mark.parametrize("module,name", WITH_SQL)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, module, name, tables):
    root = request.getfixturevalue(tables)
    assert_same_rows(getattr(module, name)(spark, root), root, getattr(module, name.upper() + "_SQL"))


CALLS = "execution_id string, event string, context struct<eventName: string, params: map<string, array<string>>>"


def test_chat_text_choice_and_escaping(spark):
    # Made-up notification bodies for the test, including deliberately truncated and empty ones.
    rows = [("a", '{"text": "say \\"hi\\""}', None), ("b", '{"text": "", "data": {"payload": "p"}}', None),
            ("c", "{truncated", None), ("d", "", None), ("e", '{"text": 5}', None)]
    calls = spark.createDataFrame([(r[0], r[1], {"eventName": "notify.chat", "params": {}}) for r in rows], CALLS)
    got = {r.execution_id: (r.text, r.body) for r in I.chat_requests(calls).collect()}
    assert got["a"][0] == 'say "hi"' and json.loads(got["a"][1]) == {"text": 'say "hi"'}
    assert got["b"][0] == "p"
    assert got["c"][0] == got["d"][0] == got["e"][0] == "Hello Lambda App!"


def test_chain_full_case_mapping(spark):
    # Made-up demo texts for the test.
    rows = [("u", "upper", "straße"), ("l", "lower", "İSTANBUL"), ("x", "Upper", "a"), ("m", "lorem", "Keep")]
    calls = spark.createDataFrame(
        [(i, json.dumps({"text": t}), {"eventName": "chain.demo", "params": {"whch": [s]}}) for i, s, t in rows]
        + [("n", "{}", {"eventName": "chain.demo", "params": {}})], CALLS)
    got = {r.execution_id: r.result for r in I.chain_results(calls).collect()}
    assert got == {"u": "STRASSE", "l": "i̇stanbul", "x": "invalid option", "m": "Keep"}


class ScriptedTransport:
    """Answers by the channel with fixed codes and bodies; made up for the test, it sends nothing."""

    answers = {"chat": (200, '{"ok": true, "ts": "1"}'), "sms": (404, "gone"), "voice": (500, "boom")}

    def send(self, channel, request_key, payload):
        if channel == "voice" and "Url" not in json.loads(payload):
            raise RuntimeError("no url")
        return self.answers[channel]

    def close(self):
        return None


def test_outcomes_of_responses():
    assert O.outcome_of(204, "x") == ("no_content", None)
    assert O.outcome_of(404, "x") == ("not_found", None)
    assert O.outcome_of(302, "moved") == ("error", "moved")
    assert O.outcome_of(200, '{"b": 1, "a": 2}') == ("sent", '{"a": 2, "b": 1}')
    assert O.outcome_of(200, "plain") == ("sent", None)


def test_delivery_records_each_request_once(spark, sf001, tmp_path):
    ledger = str(tmp_path / "ledger")
    first = notify.deliver_and_record(spark, sf001, ledger, ScriptedTransport, "1")
    sent = spark.read.parquet(first)
    requests = notify.outbox(spark, sf001)
    assert sent.count() == requests.count() == sent.select("request_key").distinct().count()
    by_channel = {r.channel: r.outcome for r in sent.select("channel", "outcome").distinct().collect()}
    assert by_channel == {"chat": "sent", "sms": "not_found", "voice": "error"}
    second = notify.deliver_and_record(spark, sf001, ledger, ScriptedTransport, "2")
    assert spark.read.parquet(second).count() == 0
    assert spark.read.parquet(ledger).count() == sent.count()


def test_handler_errors_and_setup_once_per_task(spark, sf001):
    def init():
        return {"opened": 1}

    def handler(event, context):
        assert context["state"]["opened"] == 1
        return H.describe_event(event, context)

    out = notify.apply_user_handler(spark, sf001, handler, init)
    calls = spark.read.parquet(f"{sf001}/invocations.parquet").select("context.executionId").distinct().count()
    assert out.count() == calls
    assert out.where(F.col("error").isNotNull() & F.col("result").isNotNull()).count() == 0
    assert out.where(F.col("error").isNotNull()).count() > 0
    good = out.where(F.col("error").isNull()).first()
    assert set(json.loads(good.result)) == {"eventName", "fields"}


def test_default_delivery_is_a_dry_run(spark, sf0001):
    out = notify.deliver_outbox(spark, sf0001)
    assert out.where(F.col("outcome") != "sent").count() == 0
    assert out.count() == notify.outbox(spark, sf0001).count()


def test_compact_values_by_type(spark):
    df = spark.createDataFrame([(["a", "", None, "a"], [0, 3, None, 0, 5], [True, False, None])],
                               "s array<string>, n array<bigint>, b array<boolean>")
    row = df.select(I.compact_values(F.col("s")), I.compact_values(F.col("n"), "bigint"),
                    I.compact_values(F.col("b"), "boolean")).first()
    assert (row[0], row[1], row[2]) == (["a", "a"], [3, 5], [True])
