"""Severity model: rebalancing, one-hot features, label index, random forest, metrics.

The default run mirrors the classic study: rebalance the whole details table
(killed persons repeated about twelve times), encode, index the label, split
the rows 70/30 and train an 8-tree forest. Two leaks make its scores
optimistic: copies of one killed person land on both sides of the split, and
``max_severity`` (the worst injury of the person's accident) is a feature.
``fit_severity_model(..., holdout=True)`` removes both: accidents are split
before rebalancing, only the training side is rebalanced, ``max_severity`` is
not a feature and the encoder is fitted on training rows only, with unseen
codes mapped to an extra slot.

A fitted model is one pipeline of encoder, assembler, label index, feature selection and forest.
``save`` stores it as a whole, and ``PipelineModel.load`` gives it back for
scoring rows that were never seen: ``score_test_rows`` for the two runs above,
``score_severity`` for rows without a known severity.

Metrics come from one aggregation of the test predictions into a confusion
matrix of at most (classes x classes) rows; weighted recall, weighted
precision and the majority share are then sums over that tiny table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, OneHotEncoder, OneHotEncoderModel, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.accidents import DETAILS_COLUMNS
from crashlens.operators.sampling import COPY, oversample, split_flag

# The categorical code columns that are one-hot encoded, in encoder order.
ENCODED_COLUMNS = (
    "month", "light", "agglomeration", "intersection", "weather", "collision_type", "hour",
    "road_category", "traffic_regime", "lane_count", "cycle_lane", "longitudinal_profile",
    "plan_layout", "user_type", "max_severity", "pedestrian_location", "pedestrian_action",
    "pedestrian_alone", "surface", "infrastructure", "situation", "near_school", "gender",
    "birth_year", "equipment_1", "equipment_2", "equipment_3", "vehicle_type", "fixed_obstacle",
    "movable_obstacle", "impact_point", "maneuver", "motor",
)

# The model inputs in assembly order; all are encoded vectors except person_count.
ASSEMBLED_COLUMNS = (
    "month", "light", "agglomeration", "intersection", "weather", "collision_type", "hour",
    "road_category", "traffic_regime", "longitudinal_profile", "pedestrian_location",
    "pedestrian_action", "pedestrian_alone", "plan_layout", "surface", "infrastructure",
    "person_count", "max_severity", "situation", "gender", "birth_year", "equipment_1",
    "equipment_2", "user_type", "equipment_3", "vehicle_type", "fixed_obstacle",
    "movable_obstacle", "impact_point", "maneuver", "motor",
)

NUMERIC_COLUMNS = ("person_count",)
LABEL_SOURCE = "severity"
KILLED = 4
KILLED_RATE = 12.0
CLASSES = (1, 2, 3, 4)
NUM_TREES = 8
#: The features that differ between training rows.
SELECTED = "selected_features"
#: Training rows in one partition, at most about 100 MB.
ROWS_PER_TASK = 250_000


def vec(c: str) -> str:
    return f"{c}_vec"


def row_key(with_copy: bool = False) -> list[str]:
    """Columns identifying a details row: its content plus the person's copy number."""
    return [*DETAILS_COLUMNS, "person_copy", *([COPY] if with_copy else [])]


def rebalance(details: DataFrame, seed: int = 0, rate: float = KILLED_RATE) -> DataFrame:
    """Severity 1-4 rows; killed rows repeated Poisson(``rate``) times, the rest kept once."""
    return oversample(details, LABEL_SOURCE, {KILLED: rate}, CLASSES, seed, row_key())


def with_split(rows: DataFrame, seed: int = 0, train_fraction: float = 0.7) -> DataFrame:
    """Add ``is_train``: an independent keyed draw per row (copies drawn separately)."""
    return rows.withColumn("is_train", split_flag(seed, "split", row_key(with_copy=True), train_fraction))


def accident_split(details: DataFrame, seed: int = 0, train_fraction: float = 0.7) -> DataFrame:
    """Add ``is_train`` drawn once per accident, so no accident is on both sides."""
    return details.withColumn("is_train", split_flag(seed, "accident", ["accident_id"], train_fraction))


def encoder(
    columns: Sequence[str] = ENCODED_COLUMNS, handle_invalid: str = "error", drop_last: bool = True
) -> OneHotEncoder:
    """Codes used directly as categories.

    By default the width is the largest code, which encodes as all zeros.
    With ``handle_invalid="keep"`` and ``drop_last=False`` every fitted code
    has its own slot and a code above the fitted largest one sets one extra
    last slot instead of failing.
    """
    return OneHotEncoder(
        inputCols=list(columns), outputCols=[vec(c) for c in columns], dropLast=drop_last, handleInvalid=handle_invalid
    )


def encoded_widths(model: OneHotEncoderModel, columns: Sequence[str] = ENCODED_COLUMNS) -> list[tuple[str, int]]:
    """Vector width of each encoded column of a fitted encoder."""
    extra = 1 if model.getHandleInvalid() == "keep" else 0
    drop = 1 if model.getDropLast() else 0
    return [(c, int(n) - drop + extra) for c, n in zip(columns, model.categorySizes)]


def assembler(columns: Sequence[str] = ASSEMBLED_COLUMNS) -> VectorAssembler:
    inputs = [c if c in NUMERIC_COLUMNS else vec(c) for c in columns]
    return VectorAssembler(inputCols=inputs, outputCol="features")


def label_indexer(handle_invalid: str = "error") -> StringIndexer:
    """Classes numbered by descending frequency; ties by the class written as text."""
    return StringIndexer(
        inputCol=LABEL_SOURCE, outputCol="label", stringOrderType="frequencyDesc", handleInvalid=handle_invalid
    )


def forest(num_trees: int = NUM_TREES, seed: int = 0) -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=num_trees, seed=seed, featuresCol=SELECTED, labelCol="label")


def feature_count(df: DataFrame) -> int:
    """Length of the assembled feature vector, read from the column's ML metadata."""
    attrs = df.schema["features"].metadata["ml_attr"]
    return int(attrs["num_attrs"])


@dataclass
class SeverityModel:
    """A fitted run: the whole pipeline, and the rows that it did not learn from."""

    pipeline: PipelineModel
    rebalanced: DataFrame
    train_rows: int
    test: DataFrame

    def predictions(self) -> DataFrame:
        return score_test_rows(self.pipeline, self.test)

    def save(self, path: str) -> None:
        self.pipeline.save(path)


def score_test_rows(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Scored rows of known severity: severity, label, class probabilities, prediction, predicted severity."""
    labels = list(model.stages[2].labelsArray[0])
    to_sev = IndexToString(inputCol="prediction", outputCol="_pred_text", labels=labels)
    return to_sev.transform(model.transform(rows)).select(
        "accident_id",
        F.col(LABEL_SOURCE).cast("int").alias("severity"),
        "label",
        vector_to_array("probability").alias("probability"),
        "prediction",
        F.col("_pred_text").cast("int").alias("predicted_severity"),
    )


def score_severity(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``probability``, one for each of severity 1 to 4, and ``predicted_severity``, the most probable.

    Severities that the model never saw have probability 0; the lower severity wins a tie. The rows'
    own severity is not read, so it may be unknown.
    """
    encode, assemble, index, *trees = model.stages
    place = {int(label): i for i, label in enumerate(index.labelsArray[0])}
    scored = PipelineModel(stages=[encode, assemble, *trees]).transform(rows)
    by_label = vector_to_array("probability")
    by_severity = F.array(*[by_label[place[c]] if c in place else F.lit(0.0) for c in CLASSES])
    best = F.array_position("probability", F.array_max("probability")).cast("int")
    return scored.select(*rows.columns, by_severity.alias("probability")).withColumn("predicted_severity", best)


def _spread(df: DataFrame, n: int) -> DataFrame:
    """Deal ``n`` training rows into as many partitions as the session's shuffles have, or more if those would be large.

    The forest samples by partition, so it must not depend on cores or on how the input was split.
    """
    return df.repartition(max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), n // ROWS_PER_TASK))


def value_table(rows: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, int]:
    """A small table with every code of ``columns`` in ``rows``, and the least and greatest head count; and the number of ``rows``.

    A feature depends on a single column, so over this table it takes the same least and greatest value as over ``rows``.
    """
    inputs = [*columns, *NUMERIC_COLUMNS]
    sets = [F.array(F.min(c), F.max(c)) if c in NUMERIC_COLUMNS else F.collect_set(c) for c in inputs]
    n, *present = rows.agg(F.count(F.lit(1)), *sets).first()
    lines = [tuple(values[i % len(values)] for values in present) for i in range(max(map(len, present)) if n else 0)]
    return rows.sparkSession.createDataFrame(lines, rows.select(*inputs).schema), n


def _fit_forest(features: PipelineModel, train: DataFrame, seed: int) -> tuple[list[Transformer], int]:
    """The forest over the ``features`` and labels of the training rows, after a selection of features, and the rows' number.

    A feature with one value in all rows splits nothing. Most slots of the codes are such (birth years start at 0),
    and the forest holds every feature of every row, so it gets the others only. They are found from the codes, so
    that the training rows are turned into vectors once.
    """
    encode, assemble, _ = features.stages
    values, n = value_table(train, encode.getInputCols())
    ends = Summarizer.metrics("min", "max").summary(F.col("features"))
    low, high = PipelineModel(stages=[encode, assemble]).transform(values).select(ends.alias("s")).select("s.*").first()
    varying = np.flatnonzero(low.toArray() < high.toArray()).tolist() or [0]
    select = VectorSlicer(inputCol="features", outputCol=SELECTED, indices=varying)
    cached = _spread(select.transform(features.transform(train).select("features", "label")).select(SELECTED, "label"), n).cache()
    try:
        return [select, forest(seed=seed).fit(cached)], n
    finally:
        cached.unpersist()


def _fit_fair(rows: DataFrame, seed: int, unseen_labels: str) -> tuple[PipelineModel, int]:
    """Learn from ``rows`` alone: no worst injury of the accident, and a slot for codes not seen here."""
    columns = [c for c in ENCODED_COLUMNS if c != "max_severity"]
    features = PipelineModel(
        stages=[
            encoder(columns, handle_invalid="keep", drop_last=False).fit(rows),
            assembler([c for c in ASSEMBLED_COLUMNS if c != "max_severity"]),
            label_indexer(handle_invalid=unseen_labels).fit(rows),
        ]
    )
    trees, n = _fit_forest(features, rows, seed)
    return PipelineModel(stages=[*features.stages, *trees]), n


def classic_split(details: DataFrame, seed: int = 0) -> DataFrame:
    """The rebalanced rows with ``is_train``; a saved model's test rows are found again with it."""
    return with_split(rebalance(details, seed), seed)


def fit_severity_model(details: DataFrame, seed: int = 0, holdout: bool = False) -> SeverityModel:
    """Rebalance, encode, index, split, and train the forest.

    ``details`` must carry ``person_copy`` so that every row has a stable key.
    The training side is cached as ``features`` and ``label`` only.
    """
    if holdout:
        split = accident_split(details.where(F.col(LABEL_SOURCE).isin(list(CLASSES))), seed)
        train, test = rebalance(split.where("is_train"), seed), split.where(~F.col("is_train")).withColumn(COPY, F.lit(0))
        pipeline, n = _fit_fair(train, seed, unseen_labels="keep")
        return SeverityModel(pipeline, train.unionByName(test), n, test)
    rows = classic_split(details, seed)
    features = PipelineModel(stages=[encoder().fit(rows), assembler(), label_indexer().fit(rows)])
    trees, n = _fit_forest(features, rows.where("is_train"), seed)
    return SeverityModel(PipelineModel(stages=[*features.stages, *trees]), rows, n, rows.where(~F.col("is_train")))


def fit_scorer(details: DataFrame, seed: int = 0) -> PipelineModel:
    """A model for new accidents: trained on all of ``details`` (with ``person_copy``) of known severity, rebalanced."""
    return _fit_fair(rebalance(details, seed), seed, unseen_labels="error")[0]


def confusion_matrix(predictions: DataFrame, truth: str = "severity", predicted: str = "predicted_severity") -> DataFrame:
    """Test rows per (true, predicted) pair, one aggregation pass."""
    return predictions.groupBy(F.col(truth), F.col(predicted)).agg(F.count(F.lit(1)).alias("n"))


def weighted_metrics(confusion: DataFrame, truth: str = "severity", predicted: str = "predicted_severity") -> DataFrame:
    """Weighted recall, weighted precision and majority share from a confusion matrix.

    ``confusion`` has one row per (truth, predicted) pair with count ``n``.
    Per class c with share w_c: recall r_c = correct_c / rows_c and precision
    p_c = correct_c / predicted_c (0 if never predicted). Weighted recall is
    sum w_c r_c (which equals accuracy), weighted precision sum w_c p_c. A class
    that is predicted but absent from the truth has weight 0.
    """
    whole = Window.partitionBy()
    by_truth = Window.partitionBy(truth)
    by_pred = Window.partitionBy(predicted)
    cells = confusion.select(
        truth,
        predicted,
        "n",
        F.sum("n").over(whole).alias("total"),
        F.sum("n").over(by_truth).alias("truth_rows"),
        F.sum("n").over(by_pred).alias("pred_rows"),
    )
    diag = F.col(truth) == F.col(predicted)
    return cells.agg(
        F.sum(F.when(diag, F.col("n")).otherwise(F.lit(0))).cast("double").alias("_correct"),
        F.sum(
            F.when(diag, (F.col("truth_rows") / F.col("total")) * (F.col("n") / F.col("pred_rows"))).otherwise(F.lit(0.0))
        ).alias("weighted_precision"),
        F.max(F.col("truth_rows") / F.col("total")).alias("majority_share"),
        F.max("total").alias("test_rows"),
    ).select(
        (F.col("_correct") / F.col("test_rows")).alias("weighted_recall"),
        "weighted_precision",
        "majority_share",
        F.col("test_rows").cast("bigint").alias("test_rows"),
    )


def model_report(predictions: DataFrame, train_rows: int) -> DataFrame:
    """One row: split sizes, weighted recall and precision, majority share."""
    metrics = weighted_metrics(confusion_matrix(predictions, "label", "prediction"), "label", "prediction")
    return metrics.select(
        F.lit(train_rows).cast("bigint").alias("train_rows"), "test_rows", "weighted_recall", "weighted_precision", "majority_share"
    )
