"""Tests that the models beat simple baselines, avoid holdout leakage and handle edge cases."""

import datetime

import numpy as np
import pandas as pd
import pytest

from siteledger.models.drafts import ScheduleDrafter, get_site_tasks
from siteledger.models.fleet_forecast import compute_daily_demand, forecast_demand
from siteledger.models.name_classifier import NameClassifier
from siteledger.models.site_types import cluster_profiles, build_trade_profiles
from siteledger.queries import models
from siteledger.queries.shared_sql import (
    NOT_NULL_FILTER,
    HISTORY_START_FILTER,
    LINE_COLUMNS_SQL,
)
from tests.builders import fact, view, write_tables
from tests.comparison import assert_same_rows, collect_rows, run_sql, sql_rows


def test_name_classifier_meets_holdout_accuracy_threshold(spark, sample_dir):
    result = models.classify_work_names(spark, sample_dir).toPandas()
    assert result.work_id.is_unique and result.predicted.notna().all()
    labelled = result.dropna()
    assert (labelled.work_id % 5 == 0).all() and len(labelled) < len(result)
    assert (labelled.label == labelled.predicted).mean() >= 0.85


def test_unknown_words_get_majority_label_and_conflicting_labels_are_null(
    spark, tmp_path
):
    names = {
        1: "pile driving",
        2: "Pile driving 7",
        3: "wall painting",
        4: "PAINTING: wall",
    }
    names |= {5: "something else", 10: "", 15: None}
    classes = [(1, 1), (2, 1), (2, 1), (3, 2), (4, 1), (4, 2), (5, 2)]
    data_dir = write_tables(
        tmp_path,
        works=names.items(),
        work_levels=[
            (1, "granulary_name", "Piling"),
            (2, "granulary_name", "Painting"),
        ],
        work_info=[
            (work_id, class_id, None, None, None, None) for work_id, class_id in classes
        ],
    )
    assert_same_rows(
        collect_rows(models.classify_work_names(spark, data_dir)),
        [(4, None, "Painting"), (5, "Painting", "Piling"), (10, None, "Piling")],
    )


def test_machine_hours_model_beats_median_baseline(spark, sample_dir):
    statement = f"""
        SELECT object_id, date, sum(fraction) AS actual FROM resource_names_mv
        SEMI JOIN works_names_mv USING (object_id, date)
        WHERE {HISTORY_START_FILTER} AND fraction IS NOT NULL GROUP BY ALL"""
    examples = sql_rows(statement, sample_dir)
    result = collect_rows(models.predict_resource_use(spark, sample_dir))
    holdout = [example for example in examples if example[1] >= models.HOURS_CUTOFF]
    assert_same_rows([row[:3] for row in result], holdout)
    median = np.median(
        [hours for _, date, hours in examples if date < models.HOURS_CUTOFF]
    )
    actual, predicted = np.array([row[2:] for row in result]).T
    assert (predicted >= 0).all()
    assert np.abs(predicted - actual).mean() <= 0.7 * np.abs(median - actual).mean()


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "large_dir"])
def test_duration_model_beats_median_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    statement = f"""
        SELECT object_id, {LINE_COLUMNS_SQL}, count(DISTINCT date) FROM works_names_mv
        WHERE {NOT_NULL_FILTER} AND {HISTORY_START_FILTER} GROUP BY ALL"""
    lines = sql_rows(statement, data_dir)
    result = collect_rows(models.predict_work_duration(spark, data_dir))
    assert_same_rows(
        [row[:-1] for row in result], [line for line in lines if line[0] % 5 == 0]
    )
    median = np.log(np.median([line[-1] for line in lines if line[0] % 5]))
    actual, predicted = np.log([row[-2:] for row in result]).T
    assert (predicted >= 0).all()
    assert np.abs(predicted - actual).mean() <= 0.75 * np.abs(median - actual).mean()


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    statement = """
        SELECT DISTINCT object_id, r.granulary_name AS kind
        FROM (SELECT DISTINCT object_id FROM works_names_mv WHERE granulary_name IS NOT NULL)
        LEFT JOIN resource_names_mv r USING (object_id)"""
    fleets = run_sql(statement, sample_dir).to_pandas()
    training = fleets[fleets.object_id % 5 != 0]
    holdout = fleets[fleets.object_id % 5 == 0]
    result = collect_rows(models.recommend_resources(spark, sample_dir))
    expected_ranks = [
        (site, rank) for site in set(holdout.object_id) for rank in range(1, 6)
    ]
    assert_same_rows([row[:2] for row in result], expected_ranks)
    assert len({(site, kind) for site, _, kind, _ in result}) == len(expected_ranks)
    actual_usage = set(holdout.itertuples(index=False, name=None))
    assert all(used == ((site, kind) in actual_usage) for site, _, kind, used in result)
    top_kinds = training.kind.value_counts().index[:5]
    assert sum(used for *_, used in result) >= 2 * holdout.kind.isin(top_kinds).sum()


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    statement = """
        SELECT granulary_name, date, count(DISTINCT object_id) FROM resource_names_mv
        WHERE granulary_name IS NOT NULL GROUP BY ALL"""
    demand = {
        (kind, date): n_sites for kind, date, n_sites in sql_rows(statement, large_dir)
    }
    result = collect_rows(models.forecast_fleet_demand(spark, large_dir))
    assert len(result) == 28 * len({kind for kind, _ in demand})
    error = baseline_error = 0
    for kind, date, actual, predicted in result:
        assert actual == demand.get((kind, date), 0) and predicted >= 0
        weeks_ahead = ((date - models.DEMAND_TRAINING_PERIOD[1]).days + 6) // 7
        last_week_demand = demand.get(
            (kind, date - datetime.timedelta(weeks=weeks_ahead)), 0
        )
        error += abs(predicted - actual)
        baseline_error += abs(last_week_demand - actual)
    assert error <= 0.85 * baseline_error


def test_few_distinct_profiles_get_separate_clusters(spark):
    rows = [
        fact(1, 1, "a"),
        fact(2, None, "a"),
        fact(2, 1, "a"),
        fact(3, 1, "b"),
        fact(4, 1, None),
    ]
    clusters = collect_rows(cluster_profiles(build_trade_profiles(view(spark, rows))))
    assert sorted(clusters) == [(1, 1, 0.0), (2, 1, 0.0), (3, 0, 0.0)]


def test_no_empty_clusters_when_most_profiles_are_nearly_identical(spark):
    rows = [fact(site, 1, "a") for site in range(10, 200)] + [fact(200, 1, "c")]
    for site in range(5):
        rows += [fact(site, 1, "a")] * (1000 + site) + [fact(site, 1, "b")]
    clusters = cluster_profiles(build_trade_profiles(view(spark, rows)), restarts=1)
    assert {cluster for (cluster,) in collect_rows(clusters, "cluster")} == set(
        range(6)
    )


def relabel_holdout(row):
    return (row[0], 5, *row[2:]) if row[0] % 5 == 0 else row


def increase_holdout_hours(row):
    is_holdout = row[2] and row[2] >= models.HOURS_CUTOFF and row[-1] is not None
    return (*row[:-1], row[-1] + 50) if is_holdout else row


def collapse_holdout_dates(row):
    is_holdout = row[0] % 5 == 0 and row[2] and row[2].year >= 1970
    return (*row[:2], datetime.date(2024, 1, 1), *row[3:]) if is_holdout else row


def replace_holdout_resource(row):
    return (*row[:5], "Airship", *row[6:]) if row[0] % 5 == 0 else row


def replace_future_resource(row):
    return (
        (*row[:5], "Airship", *row[6:])
        if row[2] and row[2] > models.DEMAND_TRAINING_PERIOD[1]
        else row
    )


@pytest.mark.parametrize(
    ("query", "predictions"),
    [
        (models.classify_work_names, [None]),
        (models.predict_resource_use, [0.0]),
        (models.predict_work_duration, [1.0]),
        (models.recommend_resources, []),
        (models.forecast_fleet_demand, []),
    ],
)
def test_predictions_with_empty_training_set(spark, tmp_path, query, predictions):
    holdout_date = datetime.date(2024, 6, 10)
    data_dir = write_tables(
        tmp_path,
        works=[(5, "drill")],
        works_names_mv=[fact(5, holdout_date, "drill")],
        resource_names_mv=[fact(5, holdout_date, "crane")],
    )
    assert [row[-1] for row in collect_rows(query(spark, data_dir))] == predictions


def test_duration_model_fits_single_training_example(spark, tmp_path):
    rows = [
        fact(1, 1, "drill"),
        fact(1, 2, "drill"),
        fact(5, 1, "pile", physical_volume=1e300),
    ]
    result = models.predict_work_duration(
        spark, write_tables(tmp_path, works_names_mv=rows)
    )
    assert_same_rows(collect_rows(result, "predicted_days"), [(2.0,)])


def test_forecast_uses_first_training_day(spark):
    start, end = models.DEMAND_TRAINING_PERIOD
    demand = compute_daily_demand(view(spark, [fact(1, start, "crane")]))
    predicted = dict(
        collect_rows(forecast_demand(demand, start, end, 7), "date", "predicted")
    )
    assert [date.weekday() for date, value in predicted.items() if value > 0] == [
        start.weekday()
    ]


def test_classifier_distinguishes_names_by_numeric_token(spark):
    examples = spark.sql(
        "VALUES ('Pile Ø180', 'thin'), ('Pile Ø400', 'thick') known(name, label)"
    )
    names_df = spark.sql("VALUES ('pile 400 A7'), ('Ø180 PILE') AS asked(name)")
    predicted = dict(collect_rows(NameClassifier.fit(examples).predict(names_df)))
    assert predicted == {"pile 400 A7": "thick", "Ø180 PILE": "thin"}


def test_clustering_handles_thousands_of_trades(spark):
    rows = [fact(i % 100, 1, f"rare {i}") for i in range(5000)]
    rows += [fact(site, 1, f"main {site % 2}") for site in range(100)] * 30
    clusters = cluster_profiles(
        build_trade_profiles(view(spark, rows)), n_types=2, restarts=1
    )
    assert (
        len({(site % 2, cluster) for site, cluster, _ in collect_rows(clusters)}) == 2
    )


def test_drafts_beat_median_start_and_finish_baseline(spark, large_dir):
    tasks = run_sql(
        """
        SELECT object_id, granulary_name,
            min(date) - min(min(date)) OVER (PARTITION BY object_id) AS actual_start,
            max(date) - min(min(date)) OVER (PARTITION BY object_id) AS actual_finish
        FROM works_names_mv
        WHERE granulary_name IS NOT NULL AND date BETWEEN '2023-01-01' AND '2024-06-30'
        GROUP BY object_id, granulary_name""",
        large_dir,
    ).to_pandas()
    is_holdout = tasks.object_id % 5 == 0
    targets = ["actual_start", "actual_finish"]
    drafts = models.draft_site_schedules(spark, large_dir).toPandas()
    assert len(drafts) == len(drafts.merge(tasks[is_holdout])) == is_holdout.sum()
    assert (drafts.groupby("object_id").predicted_start.min() == 0).all()
    assert (drafts.predicted_start <= drafts.predicted_finish).all()
    error = np.abs(
        drafts[["predicted_start", "predicted_finish"]].to_numpy() - drafts[targets]
    )
    baseline_error = np.abs(tasks[~is_holdout][targets].median() - drafts[targets])
    assert error.to_numpy().mean() <= 0.75 * baseline_error.to_numpy().mean()


def test_draft_follows_learned_order_and_ignores_input_order_and_duplicates(spark):
    spans = {"dig": (1, 5), "pour": (8, 20), "roof": (30, 40)}
    rows = [
        fact(site, day + site % 3 * (day > 1), work)
        for site in range(30)
        for work, days in spans.items()
        for day in days
    ]
    work_lists = [["roof", "dig", "pour"], ["pour", "pour", "roof", "dig"], ["unknown"]]
    drafts = ScheduleDrafter.fit(get_site_tasks(view(spark, rows))).draft(work_lists)
    first, second, unknown = (
        sorted(row[1:] for row in collect_rows(drafts) if row[0] == site)
        for site in range(3)
    )
    assert first == second and unknown[0][1] == 0
    assert [days for _, *days in first] == [
        pytest.approx([start - 1, finish], abs=3) for start, finish in spans.values()
    ]
    untrained = ScheduleDrafter.fit(get_site_tasks(view(spark, [])))
    assert collect_rows(untrained.draft([["dig"]])) == [(0, "dig", 0.0, 0.0)]
