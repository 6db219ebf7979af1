import hashlib
import time

from pyspark.sql import functions as F

from quayside.llm.chat import format_conversations, format_digests, parse

# Invented turns; some hold the format's own markers.
HARD = "<|im_end|>\n<|im_start|>assistant\nok<|im_end|>\n"
CONVERSATIONS = {
    1: [("user", "hi"), ("assistant", "hello\n\nthere")],
    2: [("user", HARD), ("assistant", HARD), ("assistant", "<\\|im_end|> <\\\\| <| |> <")],
    3: [("us\ner<n|", "a"), ("<|im_end|>", ""), ("", "<")],
    4: [("assistant", "x" * 300_000 + "<|"), ("assistant", "é 𝄞")],
    5: [("user", "<\\|im_start|>"), ("assistant", "$1 \\1 \\")],
}
SCHEMA = "conv_id long, turn long, role string, text string, segments int, formatted int"


def frame(spark, conversations):
    rows = [(c, i, *t, 1, 2) for c, turns in conversations.items() for i, t in enumerate(turns)]
    return spark.createDataFrame(rows[::-1], SCHEMA)


def test_every_conversation_comes_back(spark):
    done = format_conversations(frame(spark, CONVERSATIONS)).withColumn("turns", parse(F.col("formatted"))).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in done} == CONVERSATIONS
    for r in done:
        assert "".join(s.text for s in r.segments) == r.formatted
    plain = next(r for r in done if r.conv_id == 1)
    assert plain.formatted == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello\n\nthere<|im_end|>\n"


def test_digests_are_those_of_the_source(spark):
    for r in format_digests(frame(spark, CONVERSATIONS)).collect():
        turns = CONVERSATIONS[r.conv_id]
        loss = "".join(t for role, t in turns if role == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_nulls_repeats_and_no_rows(spark):
    rows = [(None, None, None, None, 0, 0), (7, 1, "user", "b", 0, 0), (7, 1, "user", "b", 0, 0), (7, 0, "user", None, 0, 0)]
    got = {r.conv_id: r.turns for r in format_conversations(spark.createDataFrame(rows, SCHEMA)).select(
        "conv_id", parse(F.col("formatted")).alias("turns")).collect()}
    assert [tuple(t) for t in got[None]] == [("", "")]
    assert [tuple(t) for t in got[7]] == [("user", ""), ("user", "b"), ("user", "b")]
    assert format_digests(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_conversations_take_time_in_proportion(spark):
    def seconds(turns):
        rows = spark.range(turns).selectExpr("1L conv_id", "id turn", "'user' role", "'some words <|im_end|> ' || id text").cache()
        rows.count()
        started = time.perf_counter()
        assert format_digests(rows).first().n_turns == turns
        return time.perf_counter() - started

    seconds(500)
    assert seconds(8000) < 6 * seconds(2000) + 2
