"""Predict a draft schedule for a new site using only its list of work types."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.model import BIGINT, STRING, schema
from siteledger.plans.joins import splittable_join
from siteledger.plans.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from siteledger.sources.tables import create_local_dataframe

_TASK_KEYS = ["object_id", "granulary_name"]

#: Offset added to days since the site's start before the log transform.
_LOG_OFFSET_DAYS = 10.0

#: Cap of 100 years, which keeps predictions finite for out-of-distribution work lists.
_MAX_DAYS = 36_500.0

#: Pseudo-count, in tasks, for shrinking a work type's feature means towards the global means.
_PRIOR_TASKS = 5

#: Log-day residuals below this get least-squares weighting; larger ones are down-weighted.
_ROBUST_LOSS_THRESHOLD = 0.05

#: L2 penalty on the slopes. Prevents large coefficients on low-variance features.
_RIDGE_PENALTY = 1e-3


def get_site_tasks(works: DataFrame) -> DataFrame:
    """Return each task's ``actual_start`` and ``actual_finish`` in days since its site started.

    Rows are aggregated into one task per site and catalogue name.
    """
    by_task = works.dropna(subset=["granulary_name", "date"]).groupBy(*_TASK_KEYS)
    site_start = F.min("first").over(Window.partitionBy("object_id"))
    return by_task.agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    ).select(
        *_TASK_KEYS,
        F.date_diff("first", site_start).alias("actual_start"),
        F.date_diff("last", site_start).alias("actual_finish"),
    )


@dataclass(frozen=True)
class ScheduleDrafter:
    """Predicts task timing from work type features, their site averages and the site's task count.

    The features describe a work type's typical timing, duration and site duration. Their ``sums``
    stay in a DataFrame to scale to any number of work types. Two linear models, each stored as an
    intercept followed by slopes, predict the start and finish in log days.
    """

    sums: DataFrame
    usual: Mapping[str, float]
    start: Sequence[float] = ()
    finish: Sequence[float] = ()

    @classmethod
    def fit(cls, tasks: DataFrame, n_reweights: int = 3) -> "ScheduleDrafter":
        """Fit on the output of `get_site_tasks`, minimising the absolute error in days.

        Uses leave-one-out target encoding, so each training task is encoded as if it were unseen.
        """
        features = _build_task_features()
        mean_exprs = {name: F.coalesce(F.avg(name), F.lit(0.0)) for name in features}
        examples, global_means = materialize_with_metrics(
            tasks.withColumns(features), **mean_exprs
        )
        sum_exprs = [F.sum(name).alias(f"sum_{name}") for name in features]
        sums = examples.groupBy("granulary_name").agg(
            F.count("*").alias("n_tasks"), *sum_exprs
        )
        model = cls(materialize(sums), global_means)
        if examples.isEmpty():
            return model
        loo_sums = {
            f"sum_{name}": F.col(f"sum_{name}") - F.col(name) for name in features
        }
        loo_examples = model._with_sums(examples).withColumns(
            loo_sums | {"n_tasks": F.col("n_tasks") - 1}
        )
        with scratch_scope():
            train_df = materialize(model._described(loo_examples))
            start, finish = (
                _fit_days_model(train_df, target, n_reweights)
                for target in ("start", "finish")
            )
        return replace(model, start=start, finish=finish)

    def draft(self, new_sites: DataFrame | Sequence[Sequence[str]]) -> DataFrame:
        """Add ``predicted_start`` and ``predicted_finish``, in days from the site's first work.

        ``new_sites`` has one row per ``object_id`` and ``granulary_name``, or is a list of name
        lists whose indices serve as site ids. Identical lists get identical drafts. Unseen work
        types fall back to the global means, and a model fitted on no data predicts 0.
        """
        if not isinstance(new_sites, DataFrame):
            rows = [
                (site_id, name)
                for site_id, names in enumerate(new_sites)
                for name in set(names)
            ]
            task_schema = schema(object_id=BIGINT, granulary_name=STRING)
            new_sites = create_local_dataframe(
                self.sums.sparkSession, rows, task_schema
            )
        predictions = self._described(self._with_sums(new_sites)).withColumns(
            {"_start": _predict_days(self.start), "_finish": _predict_days(self.finish)}
        )
        is_first = F.col("_start") == F.min("_start").over(
            Window.partitionBy("object_id")
        )
        start = F.when(is_first, 0.0).otherwise(F.col("_start"))
        return predictions.select(
            *new_sites.columns,
            start.alias("predicted_start"),
            F.greatest(start, "_finish").alias("predicted_finish"),
        )

    def _with_sums(self, tasks: DataFrame) -> DataFrame:
        joined = splittable_join(tasks, self.sums, "granulary_name", "left")
        return joined.fillna(0, subset=self.sums.columns[1:])

    def _described(self, tasks: DataFrame) -> DataFrame:
        """Add the ``inputs`` feature array. Sums run in name order for bitwise reproducibility."""
        smoothed_count = F.col("n_tasks") + _PRIOR_TASKS
        features = {
            name: (F.col(f"sum_{name}") + _PRIOR_TASKS * global_mean) / smoothed_count
            for name, global_mean in sorted(self.usual.items())
        }
        features["commonness"] = F.log1p("n_tasks")
        site_window = Window.partitionBy("object_id")
        full_window = site_window.orderBy("granulary_name").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        site_feature_names = ("starts_at", "duration", "site_duration", "commonness")
        site_means = [
            F.avg(features[name]).over(full_window) for name in site_feature_names
        ]
        size = F.count("*").over(full_window)
        rank = F.rank().over(site_window.orderBy(features["starts_at"]))
        size_rank_features = [
            F.log(size),
            F.log(size) ** 2,
            1 / size,
            rank / size,
            F.log(rank),
        ]
        return tasks.withColumn(
            "inputs", F.array(*features.values(), *site_means, *size_rank_features)
        )


def _build_task_features() -> dict[str, Column]:
    start = F.col("actual_start")
    finish = F.col("actual_finish")
    site_days = F.max(finish).over(Window.partitionBy("object_id")) + 1
    return {
        "starts_at": start / site_days,
        "finishes_at": finish / site_days,
        "start": F.log(start + _LOG_OFFSET_DAYS),
        "finish": F.log(finish + _LOG_OFFSET_DAYS),
        "duration": F.log1p(finish - start),
        "site_duration": F.log(site_days),
    }


def _fit_days_model(
    train_df: DataFrame, target: str, n_reweights: int
) -> tuple[float, ...]:
    """Fit log days by iteratively reweighted least squares to minimise absolute error in days."""
    weight = F.lit(1.0)
    for _ in range(1 + n_reweights):
        coefficients = _fit_ridge_regression(train_df, target, weight)
        error = F.abs(F.col(target) - _predict_log_days(coefficients))
        weight = (_predict_days(coefficients) + _LOG_OFFSET_DAYS) / F.greatest(
            error, F.lit(_ROBUST_LOSS_THRESHOLD)
        )
    return coefficients


def _fit_ridge_regression(
    train_df: DataFrame, target: str, weight: Column
) -> tuple[float, ...]:
    """Solve the normal equations, aggregated in Spark so only a few hundred sums are collected."""
    values = F.concat(F.array(F.lit(1.0)), "inputs", F.array(target))
    products = (
        train_df.select(weight.alias("weight"), values.alias("values"))
        .select("weight", "values", F.posexplode("values").alias("row", "one"))
        .select("weight", "row", "one", F.posexplode("values").alias("column", "other"))
        .groupBy("row", "column")
        .agg(F.sum(F.col("weight") * F.col("one") * F.col("other")))
    )
    sums = np.array([total for _, _, total in sorted(products.collect())])
    moments = sums.reshape(math.isqrt(len(sums)), -1)[:-1] / sums[0]
    penalty = np.diag([0.0] + [_RIDGE_PENALTY] * (len(moments) - 1))
    return tuple(np.linalg.solve(moments[:, :-1] + penalty, moments[:, -1]).tolist())


def _predict_log_days(coefficients: Sequence[float]) -> Column:
    intercept, *slopes = coefficients
    return intercept + sum(
        slope * F.col("inputs")[index] for index, slope in enumerate(slopes)
    )


def _predict_days(coefficients: Sequence[float]) -> Column:
    if not coefficients:
        return F.lit(0.0)
    days = F.exp(_predict_log_days(coefficients)) - _LOG_OFFSET_DAYS
    return F.least(F.greatest(days, F.lit(0.0)), F.lit(_MAX_DAYS))
