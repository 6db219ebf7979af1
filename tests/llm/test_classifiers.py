import random

from pyspark.sql import functions as F

from quayside.llm import quality, toxicity
from quayside.llm.hashing import held_out

WORDS = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]


def sample(spark, make, n=1500):
    rng = random.Random(4)
    rows = [(i, *make(rng)) for i in range(n)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, None, None), (n, "", None), (n + 1, "y" * 100_000, None)],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (3, None), (5, rows[5][2])], "doc_id long, y int")
    return docs, labels


def test_toxicity_on_held_out_texts(spark):
    # Invented insults: a stem with endings, so that most forms are new to the classifier.
    def make(rng):
        toxic = rng.random() < 0.2
        words = [rng.choice(WORDS) for _ in range(rng.randint(5, 80))]
        if toxic:
            words.insert(rng.randrange(len(words)), "grobix" + rng.choice(WORDS)[4:])
        return " ".join(words), int(toxic)

    docs, labels = sample(spark, make)
    labels = labels.withColumnRenamed("y", "toxic")
    model = toxicity.train(docs, labels)
    scored = toxicity.add_scores(docs, model)
    assert scored.count() == 1503 and scored.where("score < 0 or score > 1 or score is null").count() == 0
    own = scored.join(labels.dropna(), "doc_id").where(held_out(F.col("doc_id")))
    assert own.where((F.col("score") >= 0.5) == (F.col("toxic") == 1)).count() >= 0.97 * own.count()
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and 1150 < kept.count() < 1300
    assert toxicity.train(docs, labels.limit(0)).keys() == {-1} and toxicity.add_scores(docs.limit(0), model).count() == 0


def test_grades_on_held_out_texts(spark):
    def make(rng):
        grade = rng.randrange(4)
        return " ".join(rng.choice(WORDS) + ("###" if rng.random() < (3 - grade) * 0.2 else "") for _ in range(60)), grade

    docs, ratings = sample(spark, make)
    model = quality.train(docs, ratings, F.col("y"))
    cuts = [model[-1 - k] for k in range(3)]
    assert cuts == sorted(cuts)
    graded = quality.add_grades(docs, model).join(ratings.dropna(), "doc_id").where(held_out(F.col("doc_id")))
    error, apart = graded.agg(F.avg(F.abs(F.col("expected_grade") - F.col("y"))), F.avg(F.when(F.col("y") == 3, F.col("top_probability"))) - F.avg(F.when(F.col("y") < 2, F.col("top_probability")))).first()
    assert error < 0.5 and apart > 0.5
    assert quality.add_grades(docs, quality.train(docs, ratings.limit(0), F.col("y"))).where("expected_grade is not null").count() == 0
