"""The wildcard-to-regex translation against a direct recursive matcher, on generated patterns."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.functions.glob import glob_to_regex, literal_prefix

ALPHABET = "ab*?[]^-\\.:"


def _class_matches(body: str, ch: str) -> bool:
    negate = body.startswith("^")
    if negate:
        body = body[1:]
    hit, i = False, 0
    while i < len(body):
        c = body[i]
        if c == "\\" and i + 1 < len(body):
            hit |= body[i + 1] == ch
            i += 2
            continue
        if i + 2 < len(body) and body[i + 1] == "-":
            lo, hi = sorted((c, body[i + 2]))
            hit |= lo <= ch <= hi
            i += 3
            continue
        hit |= c == ch
        i += 1
    return hit != negate


def _class_end(pattern: str, i: int) -> int:
    """Index of the ']' closing the class opened at ``i``, or -1."""
    j = i + 1
    if j < len(pattern) and pattern[j] == "^":
        j += 1
    while j < len(pattern):
        if pattern[j] == "\\" and j + 1 < len(pattern):
            j += 2
            continue
        if pattern[j] == "]":
            return j
        j += 1
    return -1


def brute_match(pattern: str, text: str) -> bool:
    if not pattern:
        return not text
    c = pattern[0]
    if c == "*":
        return any(brute_match(pattern[1:], text[k:]) for k in range(len(text) + 1))
    if c == "?":
        return bool(text) and brute_match(pattern[1:], text[1:])
    if c == "\\" and len(pattern) > 1:
        return bool(text) and text[0] == pattern[1] and brute_match(pattern[2:], text[1:])
    if c == "[":
        end = _class_end(pattern, 0)
        if end >= 0:
            return bool(text) and _class_matches(pattern[1:end], text[0]) and brute_match(pattern[end + 1:], text[1:])
    return bool(text) and text[0] == c and brute_match(pattern[1:], text[1:])


def _java_to_python(regex: str) -> str:
    return regex.replace("\\A", "^").replace("\\z", r"\Z")


@settings(max_examples=400, deadline=None)
@given(st.text(ALPHABET, max_size=7), st.text("ab[]^-\\.:", max_size=6))
def test_translation_agrees_with_direct_matching(pattern, text):
    compiled = re.compile(_java_to_python(glob_to_regex(pattern)), re.S)
    assert bool(compiled.match(text)) == brute_match(pattern, text), (pattern, text, glob_to_regex(pattern))


@settings(max_examples=200, deadline=None)
@given(st.text(ALPHABET, max_size=7), st.text("ab:.", max_size=6))
def test_literal_prefix_is_a_prefix_of_every_match(pattern, text):
    prefix, _ = literal_prefix(pattern)
    if brute_match(pattern, text):
        assert text.startswith(prefix)


def test_translation_agrees_in_spark(spark):
    import random

    from pyspark.sql import functions as F

    rnd = random.Random(3)
    cases = []
    for _ in range(600):
        pattern = "".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 7)))
        text = "".join(rnd.choice("ab[]^-\\.:") for _ in range(rnd.randint(0, 6)))
        cases.append((pattern, text, glob_to_regex(pattern), brute_match(pattern, text)))
    df = spark.createDataFrame(cases, "pattern string, text string, regex string, expected boolean")
    wrong = df.where(F.regexp_like(F.col("text"), F.col("regex")) != F.col("expected"))
    assert wrong.count() == 0, wrong.limit(5).collect()


def test_patterns_find_all_their_channels(spark):
    import random

    from quayside.operators.keyed import pattern_matches

    rnd = random.Random(5)
    patterns = sorted({"".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 6))) for _ in range(400)} | {"ab", "a*b", "*ab", "ab*", "é*é", "*😀"})
    texts = sorted({"".join(rnd.choice("ab[]^-\\.:") for _ in range(rnd.randint(0, 4))) for _ in range(300)} | {"é", "éé", "a😀", "a\nb"})
    got = pattern_matches(spark.createDataFrame([(t,) for t in texts], "key string"), spark.createDataFrame([(p,) for p in patterns], "pattern string"))
    assert sorted(map(tuple, got.collect())) == sorted((t, p) for t in texts for p in patterns if brute_match(p, t))
