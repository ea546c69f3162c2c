"""Physical plans: filters reach the scan, columns are pruned, no Python in the
hot path of the feature job, and one window node serves all driver form."""

import re
import shutil

import pytest

from paddock.operators import model
from paddock.plans import jobs


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_ingest_pushes_filters_and_prunes_columns(spark, sf001):
    plan = _plan(jobs.ingest_results(spark, sf001))
    assert "EqualTo(EventFormat,conventional)" in plan
    assert "GreaterThanOrEqual(season,2018)" in plan
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and not any("DriverNumber" in s or "landed_at" in s for s in schemas)


def test_driver_form_is_one_window_without_python(spark, sf001):
    plan = _plan(jobs.driver_form(spark, sf001))
    assert len([line for line in plan.splitlines() if line.endswith(") Window")]) == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("hashpartitioning(driverId") == 1


def test_top_three_limits_each_race_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.top_contenders(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_no_window_gathers_everything_in_one_task(spark, sf001):
    jobs_to_check = [jobs.build_features, jobs.as_of_form, jobs.latest_driver_form,
                     jobs.season_schedule, jobs.top_contenders, jobs.entrant_features]
    for job in jobs_to_check:
        lines = _plan(job(spark, sf001)).splitlines()
        windows = [i for i, line in enumerate(lines) if line.endswith(") Window")]
        assert windows or job is not jobs.build_features
        for i in windows:
            args = next(line for line in lines[i:] if line.startswith("Arguments:"))
            assert "], [], [" not in args, (job.__name__, args)
        assert "Exchange SinglePartition" not in "\n".join(
            line for line in lines if "Window" in line), job.__name__


def test_form_and_metrics_run_without_python_and_split_a_team_in_every_race(spark, sf001):
    for job in (jobs.build_features, jobs.as_of_form, jobs.constructor_form, jobs.latest_driver_form,
                jobs.season_schedule, jobs.holdout_roc_auc, jobs.roc_auc_approx):
        plan = _plan(job(spark, sf001))
        assert "Python" not in plan and "InPandas" not in plan and "InArrow" not in plan, job.__name__
    assert "hashpartitioning(constructorId#" in (plan := _plan(jobs.constructor_form(spark, sf001)))
    assert "block#" in plan


@pytest.fixture
def no_broadcast(spark):
    """Joins as they are planned for tables too large to send to every task."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_result_rows_are_not_shuffled_by_team(spark, sf001, no_broadcast):
    plan = _plan(jobs.build_features(spark, sf001))
    assert len(re.findall(r"Arguments: hashpartitioning\(driverId#", plan)) == 1
    by_team = re.findall(r"Input \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(season#\d+, round#\d+, constructorId#", plan)
    assert not any("driverId#" in columns for columns in by_team)  # only the totals of teams are


def test_names_of_races_are_not_sent_with_every_start(spark, sf001):
    for job in (jobs.entrant_features, jobs.latest_driver_form, jobs.holdout_roc_auc):
        assert "Location:string" not in _plan(job(spark, sf001)), job.__name__


def test_known_drivers_are_found_without_their_form(spark, sf001):
    for job in (jobs.dropped_entrants, jobs.races_without_known_entrants):
        assert ") Window" not in _plan(job(spark, sf001)), job.__name__


def test_as_of_form_sorts_each_driver_once(spark, sf001, no_broadcast):
    plan = _plan(jobs.as_of_form(spark, sf001))
    assert len(re.findall(r"Arguments: \[driverId#\d+ ASC NULLS FIRST", plan)) == 1


def test_first_positions_are_shuffled_once_and_not_grouped_before(spark, sf001):
    plan = _plan(jobs.first_qualifying_position(spark, sf001))
    assert len(re.findall(r"Arguments: hashpartitioning\(", plan)) == 1
    assert plan.count("hashpartitioning(season#") == 1 and "SortAggregate" not in plan


def test_training_table_is_built_once_for_fit_and_predictions(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(model, "TREES", 2)
    source = shutil.copytree(sf001, tmp_path / "landed")  # a folder without a saved model
    top = jobs.predict_top3(spark, str(source))
    assert "race_results" not in _plan(top)  # what was built for the fit is read again
    assert top.count() > 0
