import random
from collections import Counter

from quayside.llm.passages import RECALL, bands_for, digest_leaders, shared_passages


def prose(rng, sentences):
    return " ".join(" ".join(f"w{rng.randrange(3000)}" for _ in range(rng.randint(5, 11))) + "." for _ in range(sentences))


def test_shared_passages_are_found_wherever_they_stand(spark):
    rng = random.Random(8)
    passage = prose(rng, 12)
    texts = [prose(rng, 10) + " " + passage + " " + prose(rng, 5) for _ in range(30)] + [prose(rng, 25) for _ in range(30)]
    texts += [None, "", "Is. " * 500, "x" * 100_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, passage, 0)], "doc_id long, text string, start int")
    rows = shared_passages(docs).collect()
    assert {r.doc_id for r in rows} == set(range(30))
    for r in rows:
        found = texts[r.doc_id][r.start:r.end].split()
        assert len(found) == r.n_words >= 20 and r.keep_id == 0 and r.kept == (r.doc_id == 0)
        assert sum(w in passage for w in found) >= 0.8 * len(found)  # a neighbouring sentence may be part of a like paragraph
    assert shared_passages(docs.limit(0)).count() == 0


def test_changed_paragraphs_are_compared_exactly(spark):
    rng = random.Random(2)
    base = [f"w{rng.randrange(3000)}" for _ in range(80)]
    near, far = base.copy(), base.copy()
    near[40] = "other"
    far[::4] = ["other"] * 20
    docs = spark.createDataFrame([(i, " ".join(w) + " end.") for i, w in enumerate((base, near, far))], "doc_id long, text string")
    assert {r.doc_id for r in shared_passages(docs).collect()} == {0, 1}


def test_equal_paragraphs_link_behind_unlike_ones_that_share_a_phrase(spark):
    rng = random.Random(3)

    def some(n):
        return " " + " ".join(f"w{rng.randrange(100_000)}" for _ in range(n))

    phrases = [some(12) for _ in range(200)]
    twice = [p + some(10) for p in phrases]
    docs = spark.createDataFrame(list(enumerate([p + some(10) for p in phrases] + twice + twice)), "doc_id long, text string")
    assert {r.doc_id: r.keep_id for r in shared_passages(docs).collect()} == {i: 200 + i % 200 for i in range(200, 600)}


def test_paragraphs_that_resemble_only_a_common_one_are_one_group(spark):
    rng = random.Random(7)
    base = [f"w{rng.randrange(3000)}" for _ in range(120)]
    texts = []
    for i in range(200):
        copy = base.copy()
        for at in rng.sample(range(8), 2):
            copy[at * 14 + rng.randrange(5, 12)] = f"changed{i}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate([*texts, " ".join(base)])), "doc_id long, text string")
    groups = Counter(r.keep_id for r in shared_passages(docs).collect())
    assert max(groups.values()) >= RECALL * 201


def test_bands_reach_the_recall():
    assert bands_for(0.8, 0.95) == 2 and 1 - (1 - 0.8 ** 2) ** bands_for(0.8, 0.99, 2) >= 0.99


def test_passages_without_sentence_ends_are_found(spark):
    rng = random.Random(9)

    def some(n):
        return " ".join(f"w{rng.randrange(100_000)}" for _ in range(n))

    shared = some(100)
    texts = [f"{some(rng.randint(20, 60))} {shared} {some(30)}" for _ in range(20)] + [some(150) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = shared_passages(docs).collect()
    assert {r.doc_id for r in rows} == set(range(20)) and {r.keep_id for r in rows if r.kept} == {r.keep_id for r in rows}
    for r in rows:
        found = texts[r.doc_id][r.start:r.end].split()
        assert sum(w in texts[r.keep_id].split() for w in found) >= 0.8 * len(found) and r.kept == (r.doc_id == r.keep_id)


def test_neighbouring_passages_from_two_documents_are_two(spark):
    rng = random.Random(10)
    one, two = (" ".join(f"w{rng.randrange(100_000)}" for _ in range(120)) for _ in range(2))
    docs = spark.createDataFrame([(0, one), (1, two), (2, f"{one} {two}")], "doc_id long, text string")
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in shared_passages(docs).collect()) == [(0, 0, True), (1, 1, True), (2, 0, False), (2, 1, False)]


def test_short_passages_are_found_with_nearly_all_their_words(spark):
    rng = random.Random(12)

    def some(n):
        return " ".join(f"w{rng.randrange(100_000)}" for _ in range(n))

    shared = [some(52) for _ in range(300)]
    texts = [f"{some(rng.randint(0, 60))} {p} {some(rng.randint(0, 60))}".strip() for p in shared * 2] + [some(100) for _ in range(50)]
    rows = shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len({r.doc_id for r in rows}) >= RECALL * 600
    whole = 0
    for r in rows:
        found, passage = texts[r.doc_id][r.start:r.end], shared[r.doc_id % 300]
        # Paragraphs at the edge that are like each other, but not equal, may be cut apart by a fifth of their words.
        assert len(set(found.split()) & set(passage.split())) >= 0.9 * 52 and r.n_words == len(found.split()) <= 52 + 8
        whole += found == passage
        assert r.keep_id == r.doc_id % 300 and r.kept == (r.doc_id < 300)
    assert whole >= 0.9 * 600


def test_leaders_are_members_of_their_bucket(spark):
    rng = random.Random(3)
    placed = [(rng.randrange(-2 ** 63, 2 ** 63), band, key) for key in range(40) for band in (0, 1) for _ in range(1 + key % 4)]
    found = {(r.band, r.key): r for r in digest_leaders(spark.createDataFrame(placed, "id long, band int, key int")).collect()}
    assert set(found) == {(band, key) for band in (0, 1) for key in range(40) if key % 4}
    for (band, key), r in found.items():
        own = {i for i, b, k in placed if (b, k) == (band, key)}
        assert {r.first, r.last} <= own and r.first != r.last and r.members == len(own)
