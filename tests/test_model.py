"""Weighted metrics against MLlib, and the model runs on the smallest dataset."""

from __future__ import annotations

from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from crashlens.operators import model as ml


def _predictions(spark):
    rows = [(0.0, 0.0)] * 50 + [(0.0, 1.0)] * 10 + [(1.0, 1.0)] * 20 + [(1.0, 0.0)] * 15 + [(2.0, 0.0)] * 5
    return spark.createDataFrame(rows, "label double, prediction double")


def test_metrics_equal_mllib_evaluator(spark):
    preds = _predictions(spark)
    ours = ml.weighted_metrics(ml.confusion_matrix(preds, "label", "prediction"), "label", "prediction").first()
    for metric, value in (("weightedRecall", ours.weighted_recall), ("weightedPrecision", ours.weighted_precision)):
        expected = MulticlassClassificationEvaluator(metricName=metric).evaluate(preds)
        assert abs(value - expected) < 1e-9
    accuracy = preds.where("label = prediction").count() / preds.count()
    assert abs(ours.weighted_recall - accuracy) < 1e-9
    assert ours.majority_share == 0.6


def test_holdout_keeps_accidents_on_one_side(spark, small):
    from crashlens.plans.study import Study

    details = Study(spark, small).details_table
    fitted = ml.fit_severity_model(details, 0, holdout=True)
    rows = fitted.rebalanced
    both = rows.groupBy("accident_id").agg(F.countDistinct("is_train").alias("sides")).where("sides > 1")
    assert both.count() == 0
    assert "max_severity_vec" not in fitted.pipeline.stages[1].getInputCols()
    report = ml.model_report(fitted.predictions(), fitted.train_rows).first()
    assert 0.0 <= report.weighted_recall <= 1.0


def test_one_hot_width_is_the_largest_code(spark):
    df = spark.createDataFrame([(0,), (1,), (3,), (3,)], "c int")
    fitted = ml.encoder(["c"]).fit(df)
    assert ml.encoded_widths(fitted, ["c"]) == [("c", 3)]
    vectors = [r.c_vec.toArray().tolist() for r in fitted.transform(df).collect()]
    assert vectors == [[1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 0.0], [0.0, 0.0, 0.0]]


def test_label_index_ranks_by_frequency_then_text(spark):
    df = spark.createDataFrame([(4,)] * 5 + [(1,)] * 3 + [(2,)] * 3 + [(3,)], "severity int")
    labels = ml.label_indexer().fit(df).labelsArray[0]
    assert list(labels) == ["4", "1", "2", "3"]


def test_holdout_encoding_gives_unseen_codes_an_extra_slot(spark):
    train = spark.createDataFrame([(0,), (1,), (3,)], "c int")
    fitted = ml.encoder(["c"], handle_invalid="keep", drop_last=False).fit(train)
    assert ml.encoded_widths(fitted, ["c"]) == [("c", 5)]
    unseen = spark.createDataFrame([(7,), (3,)], "c int")
    vectors = [r.c_vec.toArray().tolist() for r in fitted.transform(unseen).collect()]
    assert vectors == [[0.0, 0.0, 0.0, 0.0, 1.0], [0.0, 0.0, 0.0, 1.0, 0.0]]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_forest_gets_only_features_that_differ(spark, small):
    from crashlens.plans.study import Study

    stages = ml.fit_severity_model(Study(spark, small).details_table).pipeline.stages
    used, whole = stages[-1].numFeatures, sum(stages[0].categorySizes)
    assert 100 < used < 600 < 2000 < whole  # every birth year has a slot, and so do those before 1900


def test_few_rows_tell_which_features_differ(spark, small):
    from pyspark.ml import PipelineModel
    from pyspark.ml.stat import Summarizer

    from crashlens.plans.study import Study

    rows = Study(spark, small).details().where("severity > 0")
    encode = ml.encoder().fit(rows)
    values, n = ml.value_table(rows, encode.getInputCols())
    assert n == rows.count() and values.count() < 200 < n
    ends = Summarizer.metrics("min", "max").summary(F.col("features"))
    vectors = PipelineModel(stages=[encode, ml.assembler()])
    few, all_rows = (vectors.transform(df).select(ends.alias("s")).select("s.*").first() for df in (values, rows))
    assert few == all_rows
