"""The winner classifier: class-weighted boosted trees on MLlib.

Five inputs in fixed order (start slot, driver points form, driver finishing
form, team points form, places gained), label ``is_winner``.  100 trees of depth
3, step 0.1, logistic loss; every winner weighs ``negatives / positives`` of the
training rows, every other row 1.  MLlib's boosting is first-order, so scores
are not calibrated chances: they rank contenders and do not sum to 1 per race.

Boosting passes over its input some hundred times.  So the inputs are cut into
ranges first, as the trees would do anyway, and equal rows are added up: the
fit's time then hardly grows with the number of results.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock import schemas

TREES = 100
DEPTH = 3
STEP = 0.1
BINS = 32
SEED = 42


# An input as the trees see it: the number of the range that its value lies in.
RANGE_COLUMNS = [f"{c}_range" for c in schemas.MODEL_INPUTS]
# Cuts taken from each class.  Both classes' cuts make 31 ranges at most, and one
# more for missing values, so every cut can become a split of a tree.
CLASS_CUTS = BINS // 2 - 1


def pipeline(depth: int = DEPTH, step: float = STEP) -> Pipeline:
    """The classifier of rows whose inputs are numbers of ranges."""
    # A missing start slot gets the highest number or NaN ("keep"): trees send both to the
    # high side of every split on the slot, i.e. it reads as the back of the grid.
    assembler = VectorAssembler(inputCols=RANGE_COLUMNS, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features", labelCol=schemas.LABEL, weightCol="weight",
                        maxIter=TREES, maxDepth=depth, stepSize=step, lossType="logistic",
                        maxBins=BINS, seed=SEED)
    return Pipeline(stages=[assembler, gbt])


def _inputs(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in schemas.MODEL_INPUTS})


def input_ranges(train: DataFrame) -> Bucketizer:
    """Cut every input at evenly spaced quantiles of the winners and of the other rows.

    In training the winners weigh as much as all others together, so each class gives half of the cuts.
    """
    shares = [k / (CLASS_CUTS + 1) for k in range(1, CLASS_CUTS + 1)]
    # A summary a core and not one a partition: a single task merges them.
    found = (_inputs(train).coalesce(train.sparkSession.sparkContext.defaultParallelism)
             .groupBy(F.col(schemas.LABEL) == 1)
             .agg(*[F.percentile_approx(c, shares).alias(c) for c in schemas.MODEL_INPUTS])
             .collect())  # one row a class
    cuts = [sorted({q for row in found for q in row[c] or [] if math.isfinite(q)}) or [0.0] for c in schemas.MODEL_INPUTS]
    return Bucketizer(splitsArray=[[-math.inf, *c, math.inf] for c in cuts], inputCols=schemas.MODEL_INPUTS,
                      outputCols=RANGE_COLUMNS, handleInvalid="keep")


def condensed(train: DataFrame, weight: float, ranges: Bucketizer) -> DataFrame:
    """Training rows added up: one row for all that share their label and the ranges of their inputs.

    ``weight`` is the class weight of a winner; other rows weigh 1.  Trees only tell
    ranges apart, so they learn the same from the sums, whose number is bounded by
    the ranges and not by the rows.
    """
    # Marked as numbers: trees would take the ranges for names without an order.
    numbers = [F.col(c).alias(c, metadata={"ml_attr": {"type": "numeric"}}) for c in RANGE_COLUMNS]
    each = F.when(F.col(schemas.LABEL) == 1, F.lit(float(weight))).otherwise(F.lit(1.0))
    return (ranges.transform(_inputs(train)).groupBy(*RANGE_COLUMNS, schemas.LABEL).count()
            .select(*numbers, F.col(schemas.LABEL).cast("double").alias(schemas.LABEL),
                    (F.col("count") * each).alias("weight")))


def fit(train: DataFrame, weight: float, depth: int = DEPTH, step: float = STEP) -> PipelineModel:
    """Fit on all training rows, which are read twice: for the ranges and for the sums."""
    return fit_each(train, weight, [(depth, step)])[0]


def fit_each(train: DataFrame, weight: float, settings: list[tuple[int, float]], at_once: int = 1) -> list[PipelineModel]:
    """A model for each tree depth and learning rate, ``at_once`` side by side, from the same sums."""
    ranges = input_ranges(train)
    # Every boosting round runs a few short jobs: more partitions than cores only add overhead.
    cores = train.sparkSession.sparkContext.defaultParallelism
    rows = condensed(train, weight, ranges).repartition(cores).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        def one(setting: tuple[int, float]) -> PipelineModel:
            return PipelineModel([ranges, *pipeline(*setting).fit(rows).stages])

        with ThreadPoolExecutor(at_once) as pool:
            return list(pool.map(inheritable_thread_target(train.sparkSession)(one), settings))
    finally:
        rows.unpersist()


def win_probability(model: PipelineModel, df: DataFrame, out: str = "win_probability") -> DataFrame:
    """Class-1 probability of each row; ``df`` keeps its columns."""
    scored = model.transform(_inputs(df))
    return scored.withColumn(out, vector_to_array("probability")[1]).drop(
        *RANGE_COLUMNS, "features", "rawPrediction", "probability", "prediction")


def save(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
