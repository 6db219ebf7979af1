"""Alignment of two tokenizers: where their tokens end together, and which pairs of tokens that links.

All texts of a batch are worked on at once in Arrow. The token lists of both tokenizers are flattened
with the number of the text that each token belongs to, running sums of token lengths within each
text give the byte at which a token ends, and a hash join on text and end finds the links. Word
stretches repeat, so each different one of a batch is aligned once and its result is looked up afterwards.

Of two tokens that end together, one is the end of the other. So there are no more different pairs
than the bytes of all tokens of both vocabularies, however large the corpus: their counts are added up
in each task, merged by Spark, and small enough to be sent to all tasks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quayside.llm.common import text_slices

#: Bytes of text that are worked on at once.
SLICE = 1_200_000
#: Linked pairs that are counted at once.
PAIRS_AT_ONCE = 500_000
#: Stretches that the first tokenizer gets as one text.
AT_ONCE = 2_000
#: A pair of tokens is one number: the first tokenizer's id times this, plus the second's.
PAIR = 1 << 32
_SPACE = 32
#: Bytes that may begin a white-space character, in UTF-8.
_BLANK = np.isin(np.arange(256), [*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3])


def token_bytes(byte_level: Tokenizer, pieces: SentencePieceProcessor) -> tuple[pa.LargeBinaryArray, pa.LargeBinaryArray]:
    """The bytes of each token by id: of a byte-level tokenizer and of a piece model."""
    # A byte-level vocabulary writes printable bytes as themselves and the others as the letters from U+0100 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}
    vocab = {i: token for token, i in byte_level.get_vocab(with_added_tokens=False).items()}
    first = [bytes(byte_of[c] for c in vocab.get(i, "")) for i in range(max(vocab) + 1)]
    second = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("\u2581", " ").encode()
              for i, p in enumerate(pieces.id_to_piece(i) for i in range(pieces.get_piece_size()))]
    return pa.array(first, pa.large_binary()), pa.array(second, pa.large_binary())


def space_stretches(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All stretches of ``texts``, each with a space put before it, and where each text's stretches begin (one entry more).

    A stretch begins at a space that follows anything but a space and precedes a word. Neither tokenizer
    has a token across such a place, so the tokens of a text are those of its stretches.
    """
    texts = pa.concat_arrays([pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts.cast(pa.large_string()), pa.scalar("", pa.large_string()))])
    _, offsets, data = texts.buffers()
    offsets, data = np.frombuffer(offsets, np.int64)[:len(texts) + 1], np.frombuffer(data, np.uint8)
    data = data[:offsets[-1]]
    cut = np.zeros(len(data), bool)
    cut[1:-1] = (data[1:-1] == _SPACE) & (data[:-2] != _SPACE) & ~_BLANK[data[2:]]
    cut[offsets[1:] - 1] = False  # a space that ends a text
    cut[offsets[:-1]] = True
    starts = np.flatnonzero(cut)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data))
    return words.dictionary_encode(), np.append(np.searchsorted(starts, offsets[:-1]), len(starts))


def join_texts(tokens: pa.Array, offsets: np.ndarray, sign: str) -> pa.Array:
    """The texts between ``offsets``, joined by ``sign``."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens), sign)


class Aligner:
    """Aligns a byte-level tokenizer file, which must leave texts as they are, with a piece model that puts a space before each text."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks are the parallel part
        self.first, self.second = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
        if self.first.normalizer:
            raise ValueError(f"{byte_level} changes texts before it splits them")
        self.first.encode_special_tokens = True
        self.bytes = token_bytes(self.first, self.second)

    def first_ids(self, texts: list[str], plain: int) -> np.ndarray:
        """Ids of all texts in order. The first ``plain`` are a space and a word each, so many of them can be encoded as one text."""
        joined = ["".join(texts[at:min(at + AT_ONCE, plain)]) for at in range(0, plain, AT_ONCE)]
        found = [np.array(self.first.encode_batch_fast([t], add_special_tokens=False)[0].ids, np.int32) for t in joined + texts[plain:]]
        return np.concatenate([np.zeros(0, np.int32), *found])

    def tokens(self, ids: pa.Array, text: np.ndarray, starts: np.ndarray, side: int) -> pa.Table:
        """Tokens of many texts, with the ``text`` that they belong to and where they ``end`` in it."""
        ends = pc.cumulative_sum(pc.binary_length(self.bytes[side].take(ids))).to_numpy()
        return pa.table({"text": text, "end": ends - starts[text], f"id{side}": ids})

    def align(self, texts: pa.LargeStringArray, plain: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array, pa.Array]:
        """For each text: both token counts, the number of linked pairs, the pairs, and the groups, each ended by ``;``.

        Where the second tokenizer's tokens don't stand for the bytes of the text, the first count is -1.
        """
        own = texts.to_pylist()
        edge = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
        ids = pa.array(self.first_ids(own, plain))
        ends = pc.cumulative_sum(pc.binary_length(self.bytes[0].take(ids))).to_numpy()
        first = self.tokens(ids, np.searchsorted(edge, ends) - 1, edge[:-1], 0)

        lists = pa.array(self.second.encode([t[1:] for t in own], num_threads=1), pa.large_list(pa.int32()))
        taken = self.bytes[1].take(lists.flatten())
        begin = np.append(0, pc.cumulative_sum(pc.binary_length(taken)).to_numpy())[lists.offsets.to_numpy()]
        joined = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(own), [None, pa.py_buffer(begin), taken.buffers()[2] or pa.py_buffer(b"")])
        same = pc.equal(joined, texts.cast(pa.large_binary())).to_numpy(zero_copy_only=False)
        second = self.tokens(lists.flatten(), pc.list_parent_indices(lists).to_numpy(), begin[:-1], 1)

        sides = [t.filter(pa.array(same[t["text"].to_numpy()])) for t in (first, second)]
        sides = [t.append_column(f"at{i}", pa.array(np.arange(1, len(t) + 1))) for i, t in enumerate(sides)]
        links = sides[0].join(sides[1], ["text", "end"], join_type="inner", use_threads=False).sort_by("at0")
        groups = [join_texts(t[f"id{i}"].combine_chunks().cast(pa.string()), np.append(0, links[f"at{i}"].to_numpy()), ",") for i, t in enumerate(sides)]
        n_links = np.bincount(links["text"].to_numpy(), minlength=len(own))
        per_text = np.append(0, np.cumsum(n_links))
        groups = join_texts(pc.binary_join_element_wise(pc.binary_join_element_wise(*groups, "|"), ";", ""), per_text, "")
        pairs = pa.array(links["id0"].to_numpy().astype(np.int64) * PAIR + links["id1"].to_numpy())
        counts = [np.bincount(t["text"].to_numpy(), minlength=len(own)) for t in sides]
        return np.where(same, counts[0], -1), counts[1], n_links, pa.LargeListArray.from_arrays(pa.array(per_text), pairs), groups

    def align_slice(self, texts: pa.Array) -> dict[str, pa.Array]:
        """The columns of ``align_texts`` for some texts."""
        stretches, begin = space_stretches(pc.fill_null(texts, ""))
        different = stretches.dictionary
        offsets, data = (np.frombuffer(b, kind) for b, kind in zip(different.buffers()[1:], (np.int64, np.uint8), strict=True))
        odd = _BLANK[np.append(data, _SPACE)[offsets[:-1] + 1]] | (np.diff(offsets[:len(different) + 1]) == 1)
        order = np.argsort(odd, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        which = place[stretches.indices.to_numpy()]
        n_a, n_b, n_links, pairs, groups = self.align(different.take(pa.array(order)), int(len(odd) - odd.sum()))

        def total(counts: np.ndarray) -> np.ndarray:
            return np.append(0, np.cumsum(counts[which]))[begin]

        none = (pc.fill_null(pc.binary_length(texts), 0).to_numpy() == 0) | (np.diff(total(n_a < 0)) > 0)
        linked = pa.ListArray.from_arrays(pa.array(total(n_links), pa.int32()), pairs.take(pa.array(which)).flatten())
        taken = groups.cast(pa.large_string()).take(pa.array(which))
        ends = np.frombuffer(taken.buffers()[1], np.int64)[begin]
        joined = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends), taken.buffers()[2] or pa.py_buffer(b""))
        return {
            "n_a": pa.array(np.where(none, 0, np.diff(total(np.maximum(n_a, 0))))), "n_b": pa.array(np.where(none, 0, np.diff(total(n_b)))),
            "groups": pc.if_else(none, "", pc.utf8_rtrim(joined, ";")).cast(pa.string()),
            "pairs": pc.if_else(none, pa.scalar([], linked.type), linked)}


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """One aligner for each Python worker."""
    return Aligner(byte_level, pieces)


def tokenizer_files(folder: str | None = None) -> tuple[str, str]:
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def align_texts(docs: DataFrame, files: tuple[str, str] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and how the tokens of two tokenizers line up over a space and its whole text.

    ``files`` are the paths of a byte-level tokenizer file and a piece model, which every executor can open.
    ``n_a`` and ``n_b`` count the tokens of each. ``groups`` has the runs of ids between the places where
    tokens of both end, as in ``a1,a2|b1;a3|b2,b3``. ``pairs`` has the two tokens that end at each such
    place, as the first id times ``PAIR`` plus the second id. Texts that are null or
    empty, or for whose bytes the tokens of either don't stand, have no tokens. Other columns are ignored.
    """
    files = files or tokenizer_files()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*files)
        for part in text_slices(batches, most=SLICE):
            yield pa.RecordBatch.from_pydict({"id": part.column("id")} | own.align_slice(part.column("text")))

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_a long, n_b long, groups string, pairs array<long>").withColumnRenamed("id", id_col)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of tokens is linked in all texts: ``pair``, ``links``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[pa.Table] = []
        for batch in text_slices(batches, "pairs", PAIRS_AT_ONCE):
            flat = pa.table({"pair": batch.column("pairs").flatten()})
            found.append(flat.group_by("pair", use_threads=False).aggregate([([], "count_all")]).rename_columns(["pair", "links"]))
            if len(found) == 50:
                found = [merged(found)]
        if found:
            yield from merged(found).to_batches()

    def merged(tables: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(tables).group_by("pair", use_threads=False).aggregate([("links", "sum")]).rename_columns(["pair", "links"])

    return aligned.select("pairs").mapInArrow(run, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))


def add_link_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace ``pairs`` by ``n_links``, ``n_best`` and ``count_sum``.

    ``counts`` are those of ``pair_counts``; they go to every task, which is safe because both vocabularies
    bound them. A link is among the best when no other pair with the same second token is linked more
    often. ``count_sum`` adds up the counts of all links.
    """
    table = counts.orderBy("pair").toArrow()
    pairs, links = table["pair"].to_numpy(), table["links"].to_numpy()
    second = pairs % PAIR
    highest = np.zeros(second.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, second, links)
    best = links == highest[second]
    kept = [c for c in aligned.columns if c != "pairs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "pairs", PAIRS_AT_ONCE):
            lists = batch.column("pairs")
            flat = lists.flatten().dictionary_encode()
            at, which = np.searchsorted(pairs, flat.dictionary.to_numpy()), flat.indices.to_numpy()
            edges = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))

            def total(values: np.ndarray) -> np.ndarray:
                return np.diff(np.append(0, np.cumsum(values[at][which]))[edges])

            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in kept} | {
                "n_links": np.diff(edges), "n_best": total(best.astype(np.int64)), "count_sum": total(links)})

    fields = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept)
    return aligned.mapInArrow(run, f"{fields}, n_links long, n_best long, count_sum long")
