"""Find personal data by fixed forms, and further identifiers by the words that lead to them.

E-mail addresses, IP addresses, payment cards and phone numbers have fixed forms. They are the seeds
of a bootstrap: the one or two words before each seed, and before every other token with a long
number, are a *pattern*; tokens and patterns form a graph. Spark scores it in rounds. A pattern
scores by the share of its tokens that are known or likely personal data, a token by its best
pattern, so tokens found in one round support other patterns in the next. Patterns that score high, lead
to several such tokens, and are seldom followed by ordinary words then mark unseen identifiers, such as
an account number after "card number".

No pattern is left out for being rare. Trusted ones go to the tasks as a filter of fixed size, which may
take another pattern for a trusted one in rare cases, but never misses one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import array_slices, cut, text_slices
from quayside.llm.hashing import LETTERS, checksum, hashed, mix, pairs

KINDS = ("email", "ip", "card", "phone", "other")
#: Rounds of scoring; score from which a pattern is trusted; share of its uses that lead to an identifier.
ROUNDS, TRUSTED, SELECTIVE = 4, 0.6, 0.5
#: Different tokens, known or found likely, that a pattern must lead to.
LEAST_SUPPORT = 5
#: Size of the set of patterns that goes to all tasks: 16 MB.
FILTER_BITS = 1 << 27

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
TOKEN = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
#: Stretches that can hold an IP address, a card or a phone number; each of those lies in one stretch.
STRETCH = re.compile(r"[+0-9][+0-9 ().-]{6,}")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"[0-9]{4,}")
REST = re.compile(r"[A-Za-z0-9_-]*")
#: Characters before an identifier in which its leading words are looked for.
REACH = 80

Span = tuple[str, int, int]


def emails(text: str) -> Iterator[Span]:
    """Address by address from each ``@``, so that long words cost no more than short ones."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        after = DOMAIN.match(text, at + 1) if start < at else None
        if after:
            done = after.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def is_ip(found: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))


def is_card(found: str) -> bool:
    digits = [int(c) for c in found if c not in " -"] if len(found) < 40 else []
    return 13 <= len(digits) <= 19 and sum(sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(digits[::-1])) % 10 == 0


def is_phone(found: str) -> bool:
    return 9 <= sum(map(str.isdigit, found)) <= 15


def fixed_forms(text: str) -> list[Span]:
    """E-mail addresses, IP addresses, cards and phone numbers, by kind and position."""
    found = {"ip": [], "card": [], "phone": []}
    for s in STRETCH.finditer(text):
        for kind, form, holds in (("ip", IP, is_ip), ("card", CARD, is_card), ("phone", PHONE, is_phone)):
            found[kind] += [(kind, *m.span()) for m in form.finditer(text, *s.span()) if holds(m[0])]
    return [*emails(text), *found["ip"], *found["card"], *found["phone"]]


def identifiers(text: str, taken: list[Span]) -> Iterator[tuple[int, int]]:
    """Tokens with four digits or more in a row that touch no span in ``taken``."""
    busy, end = sorted((a, b) for _, a, b in taken), 0
    for m in NUMBER.finditer(text):
        if m.start() < end:
            continue
        start = m.start()
        while start > end and text[start - 1] in TOKEN:
            start -= 1
        end = REST.match(text, m.end()).end()
        while busy and busy[0][1] <= start:
            busy.pop(0)
        if not busy or busy[0][0] >= end:
            yield start, end


def leads(text: str, start: int) -> list[int]:
    """The patterns before a position: its last word, and its last two words."""
    h = hashed(LETTERS.findall(text[max(0, start - REACH):start].lower())[-2:])
    return [*h[-1:].view(np.int64).tolist(), *pairs(h[:-1], h[1:]).view(np.int64).tolist()]


class Patterns:
    """A set of pattern hashes of fixed size, however many they are: it has all of them, and very few others."""

    def __init__(self, place: np.ndarray, bits: np.ndarray) -> None:
        self.bits = np.zeros(FILTER_BITS // 64, np.uint64)
        self.bits[place] = bits.view(np.uint64)

    @staticmethod
    def places(patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the filter holds two bits for each pattern, and which."""
        h = mix(patterns.view(np.uint64))
        at = np.stack([h, h >> np.uint64(32)]) % np.uint64(FILTER_BITS)
        return (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63))

    def has(self, patterns: np.ndarray) -> np.ndarray:
        place, bit = self.places(patterns)
        return ((self.bits[place] & bit) != 0).all(axis=0)


def pattern_filter(patterns: DataFrame) -> Patterns:
    """The column ``pattern`` as a set for all tasks; tasks fill the words of its bits, which Spark merges."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, bit = Patterns.places(batch.column("pattern").to_numpy())
            yield pa.RecordBatch.from_pydict({"place": place.ravel(), "bits": bit.ravel().view(np.int64)})

    words = patterns.select("pattern").mapInArrow(run, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    return Patterns(words["place"].to_numpy(), words["bits"].to_numpy())


def trusted_patterns(texts: DataFrame) -> Patterns:
    """The patterns that mark identifiers, learnt from all of ``texts`` (a column ``text``)."""
    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = []
            for text in part.column("text").to_pylist():
                seeds = fixed_forms(text or "")
                for known, spans in ((True, [s[1:] for s in seeds]), (False, identifiers(text or "", seeds))):
                    rows += [(p, checksum(text[a:b]) - 2 ** 63, known) for a, b in spans for p in leads(text, a)]
            pattern, token, known = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_pydict({"pattern": pa.array(pattern, pa.int64()), "token": pa.array(token, pa.int64()), "known": pa.array(known, pa.bool_())})

    graph = cut(texts.mapInArrow(edges, "pattern long, token long, known boolean").groupBy("pattern", "token").agg(
        F.max("known").alias("known"), F.count("*").alias("uses")))
    likely = graph.groupBy("token").agg(F.max(F.col("known").cast("double")).alias("score"))
    for _ in range(ROUNDS):
        patterns = graph.join(likely, "token").groupBy("pattern").agg(
            (F.sum("score") / (F.count("*") + 1)).alias("value"), F.count_if(F.col("score") >= TRUSTED).alias("support"), F.sum("uses").alias("uses"))
        likely = cut(graph.join(patterns, "pattern").groupBy("token").agg(
            F.max(F.when(F.col("known"), 1.0).otherwise(F.col("value"))).alias("score")))
    chosen = cut(patterns.where((F.col("value") >= TRUSTED) & (F.col("support") >= LEAST_SUPPORT)).select("pattern", "uses"))
    wanted = pattern_filter(chosen)

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met, total = np.zeros((2, 0), np.int64)
        for part in text_slices(batches):
            h = [hashed(LETTERS.findall((text or "").lower())) for text in part.column("text").to_pylist()]
            every = np.concatenate([*h, *(pairs(x[:-1], x[1:]) for x in h)]).view(np.int64)
            new = every[wanted.has(every)]
            met, place = np.unique(np.concatenate([met, new]), return_inverse=True)
            total = np.bincount(place, np.concatenate([total, np.ones(len(new), np.int64)]), len(met)).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"pattern": met, "total": total})

    totals = texts.mapInArrow(occurrences, "pattern long, total long").groupBy("pattern").agg(F.sum("total").alias("total"))
    return pattern_filter(chosen.join(totals, "pattern").where(F.col("uses") >= SELECTIVE * F.col("total")))


def find_spans(text: str, trusted: Patterns) -> list[Span]:
    """Fixed forms, then the identifiers that a trusted pattern leads to."""
    found = fixed_forms(text)
    return found + [("other", a, b) for a, b in identifiers(text, found) if trusted.has(np.array(leads(text, a), np.int64)).any()]


def find_personal_data(docs: DataFrame, text_col: str = "text", name: str = "found") -> DataFrame:
    """``docs`` with ``name``: an array of (kind, start, end), by kind as in ``KINDS``, then by start.

    Positions count code points, and the end is exclusive. Spans of different kinds may overlap;
    those of kind ``other`` overlap none. A null or empty text has none. A column of that name
    in ``docs`` is replaced.
    """
    patterns = docs.sparkSession.sparkContext.broadcast(
        trusted_patterns(docs.select(F.col(text_col).alias("text"))))

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trusted = patterns.value
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in texts:
            yield pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_spans(value.as_py() or "", trusted)]
                            for value in batch], kind)

    return docs.withColumn(name, spans(text_col))


def masked(text: str, spans: list[Span]) -> str:
    """The text with each stretch of overlapping spans named by the one that begins first, the longest of those."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each stretch of personal data in the text replaced by its kind in brackets, as in ``[email]``."""
    patterns = docs.sparkSession.sparkContext.broadcast(
        trusted_patterns(docs.select(F.col(text_col).alias("text"))))

    @F.arrow_udf("string")
    def mask(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trusted = patterns.value
        for batch in texts:
            parts = [pa.array([t and masked(t, find_spans(t, trusted)) for t in part.to_pylist()], pa.string()) for part in array_slices(batch)]
            yield pa.concat_arrays(parts) if parts else batch

    return docs.withColumn(text_col, mask(text_col))
