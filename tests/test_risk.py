"""The SLA-miss model: held-out accuracy on finished pieces, and scores for open ones only."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from docfold.plans import risk


def test_model_ranks_held_out_pieces_well(spark, sf001):
    finished = risk.piece_features(spark, sf001).where(F.col("finished"))
    train, test = finished.randomSplit([0.7, 0.3], seed=3)
    model = risk.risk_model().fit(train)
    evaluator = BinaryClassificationEvaluator(labelCol="missed", rawPredictionCol="rawPrediction")
    assert evaluator.evaluate(model.transform(test)) > 0.75


def test_scores_cover_exactly_the_open_pieces(spark, odd):
    features = risk.piece_features(spark, odd)
    open_pieces = {r[0] for r in features.where(~F.col("finished")).select("imb").collect()}
    scored = risk.sla_miss_risk(spark, odd).collect()
    assert {r["imb"] for r in scored} == open_pieces
    assert all(0.0 <= r["risk"] <= 1.0 for r in scored)


def test_features_are_computed_once(spark, sf001):
    scored = risk.sla_miss_risk(spark, sf001)
    assert scored.inputFiles() and not any("delivery_scans" in f for f in scored.inputFiles())
