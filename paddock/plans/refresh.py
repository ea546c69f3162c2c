"""The whole chain as one resumable scheduled run.

Stages run in order, each reading what the previous one wrote:

1. ingest   -> results table (+ reports of races with no results and of the files read)
2. features -> features table (+ per-driver form lookup)
3. train    -> saved model (+ metrics and classification report)
4. predict  -> top-three predictions for all requests (+ JSON records and
               reports of unmatched requests and dropped entrants)

Every stage output is a committed version whose marker names the inputs it was
built from.  A stage is complete when a committed output exists for its current
inputs; a rerun skips complete stages and resumes at the first incomplete one.
A stage that fails raises, and nothing after it runs, so later stages keep
their earlier outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import schemas
from paddock.operators import entrants, form, ingest, model, ranking, schedule, split, validation
from paddock.plans import training
from paddock.sources import landed, storage


def _done(spark: SparkSession, root: str, inputs: dict) -> str | None:
    """The committed output of a stage built from exactly these inputs, if any."""
    for path in reversed(storage.committed_versions(spark, root)):
        if storage.commit_info(spark, path).get("inputs") == inputs:
            return path
    return None


def ingest_stage(spark: SparkSession, source_dir: str, root: str, skip_unreadable: bool = False) -> str:
    """Write the results table, with reports of skipped races and of the files read.

    A damaged file fails the stage.  With ``skip_unreadable`` it is left out, and
    listed in ``files`` as not whole.
    """
    inputs = {"source": training.source_fingerprint(spark, source_dir)} | (
        {"skip_unreadable": True} if skip_unreadable else {})
    done = _done(spark, f"{root}/results", inputs)
    if done:
        return done
    schedule_df = landed.event_schedule(spark, source_dir)
    raw = landed.race_results(spark, source_dir, skip_unreadable)
    results = ingest.ingest_results(schedule_df, raw)
    if results.isEmpty():
        raise RuntimeError("ingest produced no rows: nothing written, later stages not run")
    path = storage.new_version(f"{root}/results")
    results.write.mode("errorifexists").parquet(f"{path}/table")
    validation.skipped_races(schedule_df, raw).write.mode("errorifexists").parquet(
        f"{path}/skipped_races")
    files = (landed.file_report(spark, source_dir, "race_results") if skip_unreadable else
             raw.groupBy(landed.file_column().alias("file")).agg(F.count("*").alias("rows")).withColumn("whole", F.lit(True)))
    files.write.mode("errorifexists").parquet(f"{path}/files")
    storage.commit(spark, path, {"inputs": inputs})
    return path


def features_stage(spark: SparkSession, results_path: str, root: str) -> str:
    inputs = {"results": results_path}
    done = _done(spark, f"{root}/features", inputs)
    if done:
        return done
    if not storage.exists(spark, f"{results_path}/table"):
        raise FileNotFoundError(
            f"results table {results_path}/table is missing: run the ingest stage first")
    results = spark.read.schema(schemas.RESULTS).parquet(f"{results_path}/table")
    marked = form.build_features(results, mark_latest=True).checkpoint(eager=True)
    path = storage.new_version(f"{root}/features")
    marked.select(*schemas.FEATURE_COLUMNS).write.mode("errorifexists").parquet(f"{path}/table")
    form.latest_driver_form(marked).write.mode("errorifexists").parquet(f"{path}/lookup")
    storage.commit(spark, path, {"inputs": inputs})
    return path


def train_stage(spark: SparkSession, features_path: str, root: str) -> str:
    inputs = {"features": features_path}
    done = _done(spark, f"{root}/model", inputs)
    if done:
        return done
    from paddock.operators import metrics
    feats = spark.read.schema(schemas.FEATURES).parquet(f"{features_path}/table")
    weight_row = split.class_weight(feats).first()
    if weight_row["positives"] == 0:
        raise RuntimeError("no winner among the training rows: the class weight is undefined")
    fitted = model.fit(split.training_rows(feats), float(weight_row["class_weight"]))
    path = storage.new_version(f"{root}/model")
    model.save(fitted, f"{path}/model")
    scored = model.win_probability(fitted, split.test_rows(feats), "score").select(schemas.LABEL, "score").checkpoint()
    metrics.classification_report(scored).write.mode("errorifexists").parquet(
        f"{path}/classification_report")
    summary = metrics.accuracy(scored).crossJoin(metrics.roc_auc(scored).select("roc_auc")).first()
    storage.commit(spark, path, {"inputs": inputs, "class_weight": weight_row["class_weight"],
                                 "accuracy": summary["accuracy"], "roc_auc": summary["roc_auc"]})
    return path


def predict_stage(spark: SparkSession, source_dir: str, features_path: str, model_path: str,
                  root: str) -> str:
    inputs = {"features": features_path, "model": model_path,
              "requests": training.source_fingerprint(
                  spark, source_dir, ("event_schedule", "qualifying", "prediction_requests"))}
    done = _done(spark, f"{root}/predictions", inputs)
    if done:
        return done
    fitted = model.load(f"{model_path}/model")
    lookup = spark.read.parquet(f"{features_path}/lookup")
    requests = landed.prediction_requests(spark, source_dir)
    resolved = schedule.resolve_race(landed.event_schedule(spark, source_dir), requests)
    firsts = entrants.first_qualifying_position(landed.qualifying(spark, source_dir))
    wanted = firsts.join(schedule.requested_races(resolved), ["season", "round"], "left_semi")
    rows = entrants.entrant_features(wanted, lookup)
    top = ranking.top_contenders(model.win_probability(fitted, rows, "p"), "p")
    path = storage.new_version(f"{root}/predictions")
    top.write.mode("errorifexists").parquet(f"{path}/table")
    written = spark.read.schema(schemas.PREDICTION).parquet(f"{path}/table")
    ranking.prediction_json(written).write.mode("errorifexists").json(f"{path}/json")
    schedule.unmatched_requests(requests, resolved).write.mode("errorifexists").parquet(
        f"{path}/unmatched_requests")
    entrants.dropped_entrants(wanted, lookup).write.mode("errorifexists").parquet(
        f"{path}/dropped_entrants")
    storage.commit(spark, path, {"inputs": inputs})
    return path


def run(spark: SparkSession, source_dir: str, root: str | None = None, skip_unreadable: bool = False) -> str:
    """Run (or resume) the chain; returns the committed predictions folder.

    Damaged files of race results stop it, unless they are to be skipped.
    """
    root = root or f"{storage.dataset_dir(spark, source_dir)}/refresh"
    results_path = ingest_stage(spark, source_dir, root, skip_unreadable)
    features_path = features_stage(spark, results_path, root)
    model_path = train_stage(spark, features_path, root)
    return predict_stage(spark, source_dir, features_path, model_path, root)


def refresh_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run or resume the scheduled chain and return its top-three predictions."""
    path = run(spark, source_dir)
    return spark.read.schema(schemas.PREDICTION).parquet(f"{path}/table").select(
        "season", "round", F.col("rank").cast("int"), "driver", "win_probability")
