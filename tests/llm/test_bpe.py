import random

import pytest
import tiktoken

from quayside.llm import bpe

# Invented texts with odd scripts, control signs and very long pre-tokens.
TEXTS = ["", " ", "Hello, world's end\n\n  x", "àéî ñandú 漢字かな 🙂🙂 123456 \x00\x1f", "a" * 30_000, "ab" * 9_999 + "!" * 5_000,
         "<|endoftext|>", " \t\n   ", "".join(random.Random(1).choice("the nation ingß漢🙂é\n.1") for _ in range(20_000))]


@pytest.fixture(scope="module")
def known():
    own = bpe.encoder(bpe.rank_file())
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=own.ranks, special_tokens={})


def test_ids_and_round_trip(spark, known):
    rows = [(i, t, [1], "x") for i, t in enumerate(TEXTS)] + [(None, None, None, None), (0, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids array<int>, decoded string")
    got = bpe.decode_ids(bpe.encode_texts(docs)).collect()
    assert len(got) == len(rows)
    for r in got:
        text = TEXTS[r.doc_id or 0]
        assert r.ids == known.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()
    together = bpe.encode_texts(docs, decoded=True).collect()
    assert sorted((str(r.doc_id), bytes(r.decoded)) for r in together) == sorted((str(r.doc_id), bytes(r.decoded)) for r in got)
    assert bpe.encode_texts(docs.limit(0)).count() == 0


def test_random_words_merge_alike(known):
    own, rng = bpe.encoder(bpe.rank_file()), random.Random(7)
    for _ in range(3000):
        word = "".join(rng.choice("aeinorst thlgéüß") for _ in range(rng.randint(1, 25)))
        assert own.encode(word).tolist() == known.encode_ordinary(word)
