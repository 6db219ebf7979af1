import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.llm.alignment import add_link_counts, align_texts, pair_counts, tokenizer_files
from quayside.llm.common import text_slices

ODD = [None, "", " ", "  two  spaces ", "a▁b", "line\nnext\n\n  x\t y ", "<|endoftext|> </s> <0x0A>", "  x 　 y　z", "naïve 日本語のテキスト 😀",
       "word" * 5000, " lead", "trail ", "don't, we'll; (ok) 12 345", "\r\n a", "é ​ b", "\x00 \x7f"]


@pytest.fixture(scope="module")
def direct():
    """Both tokenizers applied to whole texts, and their tokens' bytes found one by one."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = tokenizer_files()
    first, second = Tokenizer.from_file(a), SentencePieceProcessor(model_file=b)
    first.encode_special_tokens = True

    def tokens(text):
        ids_a = first.encode(" " + text, add_special_tokens=False).ids
        ids_b = second.encode(text)
        pieces = [second.id_to_piece(i) for i in ids_b]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, pieces, strict=True)]
        return ids_a, [len(first.id_to_token(i)) for i in ids_a], ids_b, bytes_b

    return tokens


def ends(lengths):
    total, found = 0, []
    for n in lengths:
        found.append(total := total + n)
    return found


def test_alignment_equals_one_by_one(spark, sf0001, direct):
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choices("ab  \n,.é \tX1'", k=40)) for _ in range(300)]
    texts += [r.text for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("text").collect()]
    expected, counts = [], Counter()
    for text in texts:
        groups, pairs, n = [], [], (0, 0)
        if text:
            ids_a, lens_a, ids_b, bytes_b = direct(text)
            if b"".join(bytes_b) == (" " + text).encode():
                end_a, end_b = ends(lens_a), ends(map(len, bytes_b))
                assert end_a[-1] == end_b[-1]
                own, i, j = sorted(set(end_a) & set(end_b)), 0, 0
                for e in own:
                    i2, j2 = end_a.index(e) + 1, end_b.index(e) + 1
                    groups.append(",".join(map(str, ids_a[i:i2])) + "|" + ",".join(map(str, ids_b[j:j2])))
                    pairs.append((ids_a[i2 - 1], ids_b[j2 - 1]))
                    i, j = i2, j2
                n = len(ids_a), len(ids_b)
        counts.update(pairs)
        expected.append((*n, ";".join(groups), pairs))
    best = Counter()
    for (_, b), c in counts.items():
        best[b] = max(best[b], c)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a string").repartition(3)
    aligned = align_texts(docs)
    rows = {r.doc_id: r for r in add_link_counts(aligned, pair_counts(aligned)).collect()}
    for i, (n_a, n_b, groups, pairs) in enumerate(expected):
        r = rows[i]
        assert (r.n_a, r.n_b, r.groups) == (n_a, n_b, groups), repr(texts[i])[:200]
        assert (r.n_links, r.n_best, r.count_sum) == (
            len(pairs), sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs))


def test_empty_table(spark):
    aligned = align_texts(spark.createDataFrame([], "doc_id long, text string"))
    assert add_link_counts(aligned, pair_counts(aligned)).count() == 0
    texts = spark.createDataFrame([(None, None)], "doc_id long, text string")
    assert align_texts(texts).select(F.size("pairs"), "groups", "n_a").first()[:] == (0, "", 0)


def test_slices_of_lists_hold_few_values():
    lists = pa.array([[1] * 4, None, [2] * 5, [3] * 30, [], [4] * 9], pa.list_(pa.int64()))
    slices = list(text_slices(iter([pa.RecordBatch.from_pydict({"pairs": lists})]), "pairs", 10))
    assert [s.column("pairs").to_pylist() for s in slices] == [lists.to_pylist()[:3], [[3] * 30], [[], [4] * 9]]
