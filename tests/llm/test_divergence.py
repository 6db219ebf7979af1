import random
import re
from collections import Counter, defaultdict

from quayside.llm import divergence
from quayside.llm.divergence import source_divergence

WORD = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def one_by_one(rows, top=200):
    """The same comparison over a dense table of all words and sources."""
    by_lang, docs = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for lang, source, text in ((a or "", b or "", t or "") for a, b, t in rows):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text)]
        by_lang[lang][source].update(words)
        docs[lang].update(set(words))
    found = []
    for lang, sources in by_lang.items():
        kept = [w for w, n in docs[lang].items() if n >= 3]

        def shares(counts, kept=kept):
            total = sum(counts[w] for w in kept) + len(kept)
            return {w: 1 + 10**9 * (counts[w] + 1) // total for w in kept}

        p = {s: shares(c) for s, c in sources.items()}
        q = shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(o, sum((p[s][w] - p[o][w]) ** 2 // p[o][w] for w in kept)) for o in sources if o != s]
            terms = [(w, (p[s][w] - q[w]) ** 2 // q[w]) for w in kept if sources[s][w] and p[s][w] > q[w]]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))
                found += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked) if part == "pair" or i < top]
    return sorted(found)


def made_up(rng, n):
    words = ["".join(rng.choices("abcdeéÉXYZ", k=rng.randint(1, 3))) for _ in range(300)]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "S2", None, "s 3"]),
             "".join(w + rng.choice([" ", ", ", "\n", "7"]) for w in rng.choices(words, weights=range(1, 301), k=rng.randint(0, 60)))) for _ in range(n)]
    return rows + [("fr", "only", None), ("it", "a", ""), ("it", "b", "x y"), ("en", "no words", "12 34"), ("en", "s1", "ab" * 9000), rows[0], rows[0]]


def test_equals_a_dense_comparison(spark, monkeypatch):
    rows = made_up(random.Random(5), 400)
    docs = spark.createDataFrame([(*r, 0) for r in rows], "lang string, source string, text string, value int").repartition(3)
    expected = one_by_one(rows, 50)
    assert sorted(map(tuple, source_divergence(docs, top_terms=50).collect())) == expected
    monkeypatch.setattr(divergence, "PAIR_ROWS", 7)  # sums leave the tasks in many parts
    assert sorted(map(tuple, source_divergence(docs, top_terms=50).collect())) == expected


def test_blocks_leave_memory_as_sorted_runs(spark):
    texts = [("x", "s", "b a"), ("x", "s", "c a a"), ("x", "t", "a")]
    docs = spark.createDataFrame(texts, "lang string, source string, text string").coalesce(1)
    sources = {("x", "s"): 0, ("x", "t"): 1}
    whole = divergence.index_runs(docs, sources).collect()
    assert [(r.source, r.term, r.n, r.docs) for r in whole if r.source == 0] == [(0, "a", 3, 2), (0, "b", 1, 1), (0, "c", 1, 1)]
    assert [r.term for r in whole] == sorted(r.term for r in whole)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        runs = divergence.index_runs(docs, sources, block_rows=1).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [r.term for r in runs] == ["a", "b", "a", "c", "a"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence(docs).count() == 0
