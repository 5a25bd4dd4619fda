"""The quality classifier by held-out accuracy, and its updates against a plain version."""

import math

import numpy as np
from pyspark.sql import functions as F

from coursegrid.llm import quality


def test_scores_of_held_out_documents(spark, root, odd_documents, no_documents):
    documents = spark.read.parquet(f"{root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{root}/sf0.1/labels.parquet")
    labelled = documents.join(labels, "doc_id")
    apart = quality.held_out(F.col("doc_id"))
    model = quality.train(documents, labels.filter(~apart))
    tested = labelled.filter(apart).select("quality", quality.quality_score(labelled, model).alias("score")).toPandas()
    good, bad = tested.score[tested.quality == 1].to_numpy(), tested.score[tested.quality == 0].to_numpy()
    assert (good[:, None] > bad[None, :]).mean() > 0.99
    assert (good >= 0.5).mean() > 0.99 and (bad < 0.5).mean() > 0.9
    again = quality.train(documents.repartition(7), labels.filter(~apart).repartition(5))
    assert np.allclose(model.weights, again.weights)

    odd = odd_documents.select("doc_id", quality.quality_score(odd_documents, model).alias("score")).collect()
    assert len(odd) == odd_documents.count() and all(0 <= r.score <= 1 for r in odd)
    assert len({r.score for r in odd if r.doc_id in (3, 4, 5)}) == 1
    assert quality.train(documents, labels, sample_rows=1).weights[-1] != 0
    unlearned = quality.train(odd_documents, odd_documents.select("doc_id", F.lit(None).cast("int").alias("quality")))
    assert not quality.train(no_documents, labels).weights.any()
    assert {r[0] for r in odd_documents.select(quality.quality_score(odd_documents, unlearned)).collect()} == {0.5}


def test_updates_equal_those_of_one_weight_at_a_time():
    # Documents and labels made up for the test.
    documents = [("good plain words", 1), ("bad | bad | bad", 0), ("plain words again", 1), ("", 0), ("| | words", 0)] * 3
    features, learner = quality.Features(), quality.FtrlLearner(rate=0.5, l1=0.05)
    lead, squares = {}, {}

    def weight(i):
        z = lead.get(i, 0.0)
        return 0.0 if abs(z) <= 0.05 else -(z - math.copysign(0.05, z)) / ((1 + math.sqrt(squares[i])) / 0.5 + 1)

    for text, label in documents:
        grams = features.of(text)
        learner.learn(grams, label)
        values = {quality.SIZE - 1: 1.0}
        for i in grams.tolist():
            values[i] = values.get(i, 0.0) + 1 / math.sqrt(len(grams))
        weights = {i: weight(i) for i in values}
        error = 1 / (1 + math.exp(-sum(weights[i] * x for i, x in values.items()))) - label
        for i, x in values.items():
            before = squares.get(i, 0.0)
            squares[i] = before + (error * x) ** 2
            lead[i] = lead.get(i, 0.0) + error * x - (math.sqrt(squares[i]) - math.sqrt(before)) / 0.5 * weights[i]
    learned = learner.weights()
    assert np.allclose([learned[i] for i in lead], [weight(i) for i in lead]) and np.count_nonzero(learned) <= len(lead)


def test_repetition_and_word_order_are_features():
    of = quality.Features().of
    assert sorted(of("a b")) != sorted(of("b a")) and len(of("one")) == 1 and len(of(None)) == 0
    repeats = lambda text: {int(i) for i in of(text) if i >= quality.SIZE - 1 - quality.REPEATS}
    assert repeats("x x") == repeats("y y") != set() and not repeats("a b c d e")
