"""Training, evaluation and persistence of the winner model for one source folder.

The fit is the expensive step (100 boosting rounds), so a model is fitted once
per source folder and session and shared by every job that scores with it.  It
is saved under the work folder as a committed version; later sessions load the
newest committed model fitted on the same inputs.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import schemas
from paddock.functions.scoring import standin_score
from paddock.operators import metrics, model, split
from paddock.plans import tables
from paddock.sources import storage

_FITTED: dict[tuple, PipelineModel] = {}
INPUT_TABLES = ("event_schedule", "race_results")
# What fitting and scoring need of the training table.
MODEL_COLUMNS = ["season", schemas.LABEL, *schemas.MODEL_INPUTS]
WALK_FORWARD = ("season int, train_rows bigint, test_rows bigint, test_winners bigint, class_weight double,"
                " accuracy double, roc_auc double")


# Tree depths and learning rates that are compared, simplest first.
SETTINGS = [(depth, rate) for depth in (2, 3, 5) for rate in (0.05, 0.1)]


def source_fingerprint(spark: SparkSession, source_dir: str, names=INPUT_TABLES) -> str:
    """Sizes and modification times of the input tables: a model is reused only
    while its inputs are unchanged."""
    parts = []
    for name in names:
        path = f"{source_dir.rstrip('/')}/{name}.parquet"
        fs, jpath = storage.filesystem(spark, path)
        status = fs.getFileStatus(jpath)
        size = fs.getContentSummary(jpath).getLength()
        parts.append(f"{name}:{size}:{status.getModificationTime()}")
    return "|".join(parts)


def model_root(spark: SparkSession, source_dir: str) -> str:
    return f"{storage.dataset_dir(spark, source_dir)}/model"


def tuned_root(spark: SparkSession, source_dir: str) -> str:
    return f"{storage.dataset_dir(spark, source_dir)}/tuned_model"


def fit_for(spark: SparkSession, source_dir: str,
            feats: DataFrame | None = None) -> tuple[PipelineModel, dict]:
    """Fit the classifier on the training seasons of a source folder.

    Fails when there are no training rows or no winner among them.  The
    columns that the model needs are computed once and kept (memory, then disk)
    for the class weight, the ranges of inputs and the sums that boosting works
    on; they are deterministic, so a lost block is simply recomputed.
    """
    if feats is not None:
        return _fit(feats)
    feats = tables.model_features(spark, source_dir).select(*MODEL_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit(feats)
    finally:
        feats.unpersist()


def _fit(feats: DataFrame) -> tuple[PipelineModel, dict]:
    weight_row = split.class_weight(feats).first()
    if weight_row["positives"] == 0:
        raise ValueError("no winner among the training rows: the class weight is undefined")
    weight = float(weight_row["class_weight"])
    fitted = model.fit(split.training_rows(feats), weight)
    return fitted, {"class_weight": weight, "negatives": weight_row["negatives"],
                    "positives": weight_row["positives"]}


def _known_model(spark: SparkSession, source_dir: str, fingerprint: str, reuse_saved: bool = True) -> PipelineModel | None:
    """This session's fit, else the newest saved model of the same inputs (with ``reuse_saved``), if any."""
    key = (storage.dataset_dir(spark, source_dir), fingerprint)
    if key in _FITTED:
        return _FITTED[key]
    root = model_root(spark, source_dir)
    for path in reversed(storage.committed_versions(spark, root) if reuse_saved else []):
        if storage.commit_info(spark, path).get("fingerprint") == fingerprint:
            _FITTED[key] = model.load(path)
            return _FITTED[key]
    return None


def model_and_features(spark: SparkSession, source_dir: str) -> tuple[PipelineModel, DataFrame]:
    """The model, and the training table with each driver's latest start marked.

    When a model has to be fitted, the table is built once for the fit and for
    what the caller does with it.
    """
    feats = tables.model_features(spark, source_dir, mark_latest=True)
    fitted = _known_model(spark, source_dir, source_fingerprint(spark, source_dir))
    if fitted is None:
        feats = feats.checkpoint()
        fitted = trained_model(spark, source_dir, feats=feats)
    return fitted, feats


def trained_model(spark: SparkSession, source_dir: str, reuse_saved: bool = True,
                  feats: DataFrame | None = None) -> PipelineModel:
    """The model of this source folder: a known one, else a new fit that is saved."""
    fingerprint = source_fingerprint(spark, source_dir)
    found = _known_model(spark, source_dir, fingerprint, reuse_saved)
    if found is not None:
        return found
    fitted, info = fit_for(spark, source_dir, feats)
    save_model(spark, source_dir, fitted, {**info, "fingerprint": fingerprint})
    _FITTED[storage.dataset_dir(spark, source_dir), fingerprint] = fitted
    return fitted


def save_model(spark: SparkSession, source_dir: str, fitted: PipelineModel, info: dict) -> str:
    """Save as a new committed version; earlier saves stay until superseded."""
    path = storage.new_version(model_root(spark, source_dir))
    model.save(fitted, path)
    storage.commit(spark, path, info)
    return path


def scored_test_rows(spark: SparkSession, source_dir: str, fitted: PipelineModel,
                     feats: DataFrame | None = None) -> DataFrame:
    if feats is None:
        feats = tables.model_features(spark, source_dir)
    return model.win_probability(fitted, split.test_rows(feats))


def standin_test_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test rows scored by the fixed stand-in score instead of the model."""
    test = split.test_rows(tables.model_features(spark, source_dir))
    return test.withColumn("score", standin_score(F.col("driver_form_points"), F.col("grid")))


def evaluation(feats: DataFrame, scored: DataFrame) -> DataFrame:
    """One row: split sizes, class weight, accuracy and exact ROC area on the test seasons."""
    counts = split.split_counts(feats)
    weight = split.class_weight(feats).select("class_weight")
    winners = scored.agg(F.coalesce(F.sum(F.col(schemas.LABEL).cast("long")), F.lit(0))
                         .cast("long").alias("test_winners"))
    acc = metrics.accuracy(scored).select("accuracy")
    auc = metrics.roc_auc(scored).select("roc_auc")
    return (counts.crossJoin(winners).crossJoin(weight).crossJoin(acc).crossJoin(auc)
            .select("train_rows", "test_rows", "test_winners", "class_weight", "accuracy", "roc_auc"))


def walk_forward(feats: DataFrame, at_once: int = 4) -> DataFrame:
    """Score every season with a model of all earlier seasons.

    Seasons whose past lacks winners or others are left out.  Each model sees
    only rows of earlier seasons, so later results change none.  ``at_once`` fits
    run side by side: boosting is a long chain of short jobs, which alone leave
    most of a cluster idle.  No model is saved.
    """
    feats = feats.select(*MODEL_COLUMNS).checkpoint()
    seasons = (feats.groupBy("season").agg(F.count_if(F.col(schemas.LABEL) == 1).alias("won"), F.count("*").alias("rows"))
               .orderBy("season").collect())  # one row a season

    def score(at: int) -> DataFrame | None:
        won, rows = sum(s.won for s in seasons[:at]), sum(s.rows for s in seasons[:at])
        if not 0 < won < rows:
            return None
        fitted = model.fit(feats.where(F.col("season") < seasons[at].season), (rows - won) / won)
        test = model.win_probability(fitted, feats.where(F.col("season") == seasons[at].season), "score")
        return metrics.scores_by_group(test, ["season"]).select(
            "season", F.lit(rows).cast("bigint").alias("train_rows"), F.col("rows").alias("test_rows"),
            F.col("winners").alias("test_winners"), F.lit((rows - won) / won).alias("class_weight"), "accuracy", "roc_auc")

    with ThreadPoolExecutor(at_once) as pool:
        found = [df for df in pool.map(inheritable_thread_target(feats.sparkSession)(score), range(len(seasons))) if df]
    if not found:
        return feats.sparkSession.createDataFrame([], WALK_FORWARD)
    return reduce(DataFrame.union, found)


def tune_classifier(spark: SparkSession, source_dir: str, at_once: int = 3) -> DataFrame:
    """Compare tree depths and learning rates on the newest training seasons; refit and save the best.

    The held-out seasons take no part in the choice.  Their ROC area for the refitted
    model is reported in its commit record.  Fails without winners and others to fit
    on or to compare by.
    """
    feats = tables.model_features(spark, source_dir).select(*MODEL_COLUMNS).checkpoint()
    train = split.training_rows(feats)
    parts = {"fitting": split.training_rows(train), "validation": split.test_rows(train)}
    rows, won = {}, {}
    for name, part in parts.items():
        rows[name], won[name] = part.agg(F.count("*"), F.count_if(F.col(schemas.LABEL) == 1)).first()
        if not 0 < won[name] < rows[name]:
            raise ValueError(f"the {name} rows need winners and others: {won[name]} of {rows[name]} rows won")

    def area(fitted: PipelineModel) -> float:
        return metrics.roc_auc(model.win_probability(fitted, parts["validation"], "score")).first()["roc_auc"]

    tried = model.fit_each(parts["fitting"], (rows["fitting"] - won["fitting"]) / won["fitting"], SETTINGS, at_once)
    with ThreadPoolExecutor(at_once) as pool:
        areas = dict(zip(SETTINGS, pool.map(inheritable_thread_target(spark)(area), tried)))
    best = max(SETTINGS, key=areas.get)  # the first of equals
    all_rows, all_won = sum(rows.values()), sum(won.values())
    fitted = model.fit(train, (all_rows - all_won) / all_won, *best)
    held_out = metrics.roc_auc(model.win_probability(fitted, split.test_rows(feats), "score")).first()["roc_auc"]
    path = storage.new_version(tuned_root(spark, source_dir))
    model.save(fitted, path)
    storage.commit(spark, path, {"max_depth": best[0], "learning_rate": best[1], "holdout_roc_auc": held_out,
                                 "fingerprint": source_fingerprint(spark, source_dir)})
    return spark.createDataFrame(
        [(*s, rows["fitting"], rows["validation"], areas[s], int(s == best)) for s in SETTINGS],
        "max_depth int, learning_rate double, fit_rows bigint, validation_rows bigint, roc_auc double, chosen int")


def train_and_evaluate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit (or reuse this session's fit), save the model, write metrics, return the metrics row.

    The training table is checkpointed once to the shared checkpoint folder:
    the fit, the split counts, the weight and every metric read it from there.
    """
    feats = tables.model_features(spark, source_dir).select(*MODEL_COLUMNS).checkpoint(eager=True)
    fitted = trained_model(spark, source_dir, reuse_saved=False, feats=feats)
    scored = (model.win_probability(fitted, split.test_rows(feats), "score")
              .select(schemas.LABEL, "score").checkpoint())
    result = evaluation(feats, scored)
    report = metrics.classification_report(scored)
    metrics_root = f"{storage.dataset_dir(spark, source_dir)}/metrics"
    row = result.first()
    summary = row.asDict()
    path = storage.new_version(metrics_root)
    report.write.mode("errorifexists").json(f"{path}/classification_report")
    storage.commit(spark, path, {"metrics": json.loads(json.dumps(summary, default=str))})
    return spark.createDataFrame([row], result.schema)
