import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quayside.llm.packing import least_squares, pack_documents, plan_sequences, sequences, tokenizer_file, word_ids


def test_pieces_fill_sequences_without_gaps(spark):
    rng = random.Random(3)
    texts = ["", None, "It's <|endoftext|> É́ x y\x1fz\ttab\r\nend", "ÀÉ İ ΑΣ ς 123", "word " * 9000] + [
        " ".join(rng.choice(["alpha", "Beta,", "g's", "12"]) for _ in range(rng.randint(0, 3000))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id int, text string, length string, part int")
    packed = pack_documents(docs.repartition(5), keep_ids=True)
    rows, model = packed.collect(), Tokenizer.from_file(tokenizer_file())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        own = sorted(by_doc[i], key=lambda r: r.piece)
        assert [x for r in own for x in r.ids] == [*model.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in own] == [4096 * k for k in range(len(own))]
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= 4096
    assert len(by_sequence) <= 1.03 * sum(r.length for r in rows) / 4096 + 1
    whole = {r.sequence_id: r.ids for r in sequences(packed).collect()}
    assert all(whole[k] == [x for r in own for x in r.ids] for k, own in by_sequence.items())
    assert pack_documents(docs.limit(0)).count() == 0


def test_words_encoded_together_have_their_own_ids():
    model = Tokenizer.from_file(tokenizer_file())
    texts = ["İstanbul \u0958\u0958 Straße ﬁn 漢字 \u1e9b\u0323", " ".join(f"{a}{b}é" for a in "abcdefghij" for b in "klmnopqrst") * 3, "don't <|EndOfText|>, a² xⅣ"]
    found, begin = word_ids(tokenizer_file()).ids(pa.array(texts))
    assert [found[a:b].tolist() for a, b in zip(begin[:-1], begin[1:], strict=True)] == [model.encode(t, add_special_tokens=False).ids for t in texts]


def test_plan_uses_each_piece_once_and_is_tight():
    rng = np.random.default_rng(5)
    for lengths in (rng.integers(1, 4097, 5000), np.minimum(rng.lognormal(6, 1, 20_000), 4096).astype(int) + 0, np.full(10, 4096),
                    np.r_[np.full(3000, 1), np.full(7, 4095)], np.full(1000, 2049)):
        lengths = np.maximum(lengths, 1)
        values, counts = np.unique(lengths, return_counts=True)
        runs, fill, ends = plan_sequences(dict(zip(values.tolist(), counts.tolist(), strict=True))), defaultdict(int), {}
        for k, (n, first, sequence, times, offset) in enumerate(runs):
            last = runs[k + 1][1] if k + 1 < len(runs) and runs[k + 1][0] == n else counts[values == n][0]
            for i in range(last - first):
                fill[sequence + i // times] += n
                ends[sequence + i // times, offset + i % times * n] = n
        assert sum(ends.values()) == lengths.sum() == sum(fill.values()) and max(fill.values()) <= 4096
        bound = max(-(-lengths.sum() // 4096), (lengths > 2048).sum())
        assert len(fill) <= 1.03 * bound + 1


def test_least_squares_is_non_negative_and_optimal():
    rng = np.random.default_rng(2)
    a, b = rng.random((20, 60)), rng.random(20)
    x = least_squares(a, b)
    slope = a.T @ (b - a @ x)
    assert (x >= 0).all() and slope.max() < 1e-5 and abs(slope[x > 0]).max(initial=0) < 1e-5
