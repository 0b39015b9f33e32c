from __future__ import annotations

import random

from pyspark.sql import functions as F

from solstice.llm.quality_model import fit_quality_model, labelled_sample, quality_score


def made_up_texts(n: int, seed: int) -> list[tuple[str, int]]:
    """Good texts are plain sentences, bad ones shout and carry symbols; all invented here."""
    draw, words = random.Random(seed), "river stone light under over green house walk talk seven moon letter".split()
    rows = []
    for i in range(n):
        own = [draw.choice(words) for _ in range(draw.randint(30, 90))]
        rows.append((" ".join(own) + ".", 1) if i % 4 else (" ".join(w.upper() + "$$!!" for w in own), 0))
    return rows


def test_held_out_texts_are_told_apart(spark):
    model = fit_quality_model(spark.createDataFrame(made_up_texts(600, 1), "text string, quality int"))
    new = spark.createDataFrame(made_up_texts(200, 2), "text string, quality int")
    rows = new.select("quality", quality_score("text", model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum((r.score >= 0.7) == (r.quality == 1) for r in rows) >= 190


def test_long_texts_are_scored_over_their_whole_length(spark):
    model = fit_quality_model(spark.createDataFrame(made_up_texts(600, 1), "text string, quality int"))
    good, bad = (" ".join(text for text, label in made_up_texts(4000, 3) if label == mark) for mark in (1, 0))
    texts = spark.createDataFrame([(1, good), (2, bad), (3, good[:5000] + bad)], "id int, text string")
    scores = {r.id: r.score for r in texts.select("id", quality_score("text", model).alias("score")).collect()}
    assert scores[1] >= 0.7 and scores[2] < 0.3 and scores[3] < 0.3


def test_odd_texts_and_labels(spark, odd_documents):
    labelled = odd_documents.withColumn("quality", F.when(F.col("doc_id") < 9, F.col("doc_id") % 2))
    for rows in (labelled, labelled.limit(0), labelled.where("quality = 1")):
        model = fit_quality_model(rows)
        scores = odd_documents.select(quality_score("text", model).alias("s")).collect()
        assert len(scores) == odd_documents.count() and all(0 <= r.s <= 1 for r in scores)


def test_sample_holds_the_lowest_hashes_of_each_label(spark):
    # Repeated ids and texts, a null text and id, one too long, and labels that are missing or unknown.
    texts = [(i, f"text {i % 90}") for i in range(100)] + [(3, "text 3"), (100, None), (None, "lost"), (101, "long " * 20)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(95)] + [(96, 2), (97, None), (100, 1), (101, 0), (None, 1)],
                                   "doc_id long, quality int")
    found = labelled_sample(documents, labels, samples=10, longest=50).groupBy("quality").agg(F.collect_set("text").alias("texts"))
    hashes = {row.text: row.place for row in documents.select("text", F.xxhash64("text").alias("place")).collect()}
    for row in found.collect():
        own = sorted((hashes[f"text {i % 90}"], i) for i in range(95) if i % 2 == row.quality)[:10]
        assert set(row.texts) == {f"text {i % 90}" for _, i in own}
    assert labelled_sample(documents, labels.limit(0)).count() == 0
