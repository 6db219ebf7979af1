import random

import numpy as np
import pyarrow as pa

from quayside.llm.near_dedup import BANDS, SLOT_BITS, drop_near_duplicates, near_groups, shingles, signature, tile_links, weigh


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_groups_hold_near_copies_only(spark):
    rng = random.Random(1)
    originals = [words(rng, 200) for _ in range(40)]
    texts = [" ".join(w) for w in originals]
    for w in originals[:20]:
        for _ in range(3):
            copy = list(w)
            copy[rng.randrange(200)] = "changed"
            texts.append(" ".join(copy))
    half = originals[30][:100] + words(rng, 100)
    texts += [" ".join(half), *[texts[5]] * 50, None, None, "", "two words", "two words", "x" * 200_000]
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in enumerate(texts)] + [(None, texts[0], "a", 1)],
                                 "doc_id long, text string, id string, band int")
    got = {r.doc_id: (r.group_id, r.kept) for r in near_groups(docs).collect()}
    for i in range(60):
        assert got[40 + i] == (i // 3, False)
    assert all(got[i] == (i, True) for i in range(40)) and got[100] == (100, True)
    assert all(got[i] == (5, False) for i in range(101, 151))
    assert [got[i][0] for i in range(151, 157)] == [151, 152, 153, 154, 154, 156] and got[None] == (None, True)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == 40 + 1 + 3 + 1 + 1 + 1
    assert near_groups(docs.limit(0)).count() == 0


def test_copies_that_resemble_only_their_original_are_one_group(spark):
    rng = random.Random(4)
    original = words(rng, 300)
    texts = [" ".join(original)]
    for i in range(1000):
        copy = list(original)
        for at in rng.sample(range(10), 6):
            copy[at * 30 + rng.randrange(5, 25)] = f"changed{i}"
        texts.append(" ".join(copy))
    own = [shingles(pa.array([t]))[0] for t in texts]
    found = [set(f.tolist()) for f, _ in own]

    def alike(a, b):
        return len(a & b) / len(a | b)

    assert all(0.8 < alike(found[0], f) < 0.85 for f in found[1:])
    assert sum(alike(found[i], found[i + 1]) >= 0.8 for i in range(1, 1000)) < 10
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.group_id for r in near_groups(docs).collect()} == {0}


def test_tiles_find_the_pairs_that_single_comparisons_find():
    rng = np.random.default_rng(5)
    rarity = rng.uniform(0.9, 1, 2 ** SLOT_BITS).astype(np.float32)
    pool = np.unique(rng.integers(0, 2 ** 32, 3000, dtype=np.uint32))
    sets = []
    for _ in range(40):
        start = int(rng.integers(0, 500))
        sets.append((pool[start:start + 2500], rng.choice([1] * 17 + [2, 2, 200], 2500).astype(np.uint8)))
    expected = set()
    for i, (a, na) in enumerate(sets):
        for k, (b, nb) in enumerate(sets):
            wa, wb = (dict(zip(f.tolist(), weigh(f, n, rarity).tolist(), strict=True)) for f, n in ((a, na), (b, nb)))
            shared = sum(min(w, wb[f]) for f, w in wa.items() if f in wb)
            if i < 20 <= k and shared / (sum(wa.values()) + sum(wb.values()) - shared) >= 0.58:
                expected.add((i, k))
    i, k = tile_links(sets, np.arange(20), np.arange(20, 40), rarity, 0.58)
    assert 0 < len(expected) < 400 and set(zip(i.tolist(), k.tolist(), strict=True)) == expected


def test_samples_agree_as_often_as_weighted_similarity_says():
    rng = np.random.default_rng(3)
    same = total = 0
    for _ in range(300):
        found = np.unique(rng.integers(0, 2 ** 32, 60, dtype=np.uint32))
        weight = rng.choice([1.0, 0.9, 1.7], len(found)).astype(np.float32)
        other = weight.copy()
        other[:3] = 1e-6
        same += (signature(found, weight) == signature(found, other)).sum()
        total += BANDS
    expected = np.mean([(1 - 3 / 60) ** 4])
    assert abs(same / total - expected) < 0.04


def test_shingles_are_those_of_the_text_alone():
    texts = ["a b c d e f", "", "A B  c\nd e F", "one", None, "a b c d e f a b c d e"]
    together = shingles(pa.array(texts))
    for text, (found, count) in zip(texts, together, strict=True):
        alone = shingles(pa.array([text], pa.string()))[0]
        assert (found == alone[0]).all() and (count == alone[1]).all()
    assert (together[0][0] == together[2][0]).all() and together[5][1].max() == 2


def test_numbers_of_repeats_tell_texts_apart(spark):
    texts = ["word " * 300, "word " * 100_000, "word " * 100_001, "word " * 290]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.group_id for r in near_groups(docs).collect()} == {0: 0, 1: 1, 2: 1, 3: 0}
