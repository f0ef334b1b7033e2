"""Predict a work's duration in working days from its names and planned volume."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.model import LINE_KEYS, SITE_LINE_KEYS
from siteledger.operators.facts import filter_complete_rows, since
from siteledger.plans.joins import splittable_join
from siteledger.plans.scratch import materialize, materialize_with_metrics

#: Log-day residuals below this get least-squares weighting; larger ones are down-weighted.
_ROBUST_LOSS_THRESHOLD = 0.1

#: Pseudo-count, in full-weight lines, for shrinking a work type's intercept towards its unit's.
_SHRINKAGE = 0.1

#: Candidate log-day multipliers for lines duplicated across sites. Ties go to the first.
_ECHO_FACTORS = (1.0, 0.75, 0.5, 0.25, 0.0)

#: Cap of 100 years, which keeps predictions finite for mistyped volumes.
_MAX_DAYS = 36_500.0

_PLAN_COLUMNS = [column for column in LINE_KEYS if column != "object_name"]


def compute_line_durations(works: DataFrame) -> DataFrame:
    """Count the distinct dates of each site's work lines as ``actual_days``."""
    lines = filter_complete_rows(since(works)).groupBy(*SITE_LINE_KEYS)
    return lines.agg(F.size(F.collect_set("date")).cast("bigint").alias("actual_days"))


@dataclass(frozen=True)
class DurationModel:
    """Linear regression of log days on log volume, with one intercept per work type.

    A line whose names, volume and unit all match a multi-day line at another site is a cross-site
    duplicate. These are often a few misfiled reports rather than separate works, so their log
    days are scaled by a learned ``echo_factor``.
    """

    regression: "_Regression"
    lasting: DataFrame
    echo_factor: float = 1.0

    @classmethod
    def fit(cls, examples: DataFrame, n_reweights: int = 3) -> "DurationModel":
        """Fit on the output of `compute_line_durations`.

        Iteratively down-weighting large residuals keeps abandoned and misfiled lines, which last
        one day regardless of volume, from biasing the estimates downwards.
        """
        examples = _with_features(examples).withColumn(
            "_log_days", F.log("actual_days")
        )
        regression = _Regression.fit(examples, F.lit(1.0))
        error = F.abs(F.col("_log_days") - F.col("_estimate"))
        for _ in range(n_reweights):
            weight = _ROBUST_LOSS_THRESHOLD / F.greatest(
                error, F.lit(_ROBUST_LOSS_THRESHOLD)
            )
            regression = _Regression.fit(regression.estimate(examples), weight)

        multi_day_lines = examples.where(F.col("actual_days") > 1).groupBy(
            *_PLAN_COLUMNS
        )
        site_id_bounds = F.array(F.min("object_id"), F.max("object_id")).alias("_sites")
        model = cls(regression, materialize(multi_day_lines.agg(site_id_bounds)))
        duplicates = model._estimate(examples).where(
            F.exists("_sites", lambda site_id: site_id != F.col("object_id"))
        )
        losses = duplicates.agg(
            *[
                F.coalesce(
                    F.sum(F.abs(F.col("_log_days") - factor * F.col("_estimate"))),
                    F.lit(0),
                )
                for factor in _ECHO_FACTORS
            ]
        ).first()
        losses = [round(loss, 6) for loss in losses]
        return replace(model, echo_factor=_ECHO_FACTORS[losses.index(min(losses))])

    def predict(self, lines: DataFrame) -> DataFrame:
        """Add ``predicted_days``, which is at least 1. A model fitted on no data predicts 1."""
        factor = F.when(F.isnull("_sites"), 1.0).otherwise(self.echo_factor)
        days = F.least(
            F.greatest(F.exp(factor * F.col("_estimate")), F.lit(1.0)), F.lit(_MAX_DAYS)
        )
        scored = self._estimate(_with_features(lines))
        return scored.select(*lines.columns, days.alias("predicted_days"))

    def _estimate(self, lines: DataFrame) -> DataFrame:
        return splittable_join(
            self.regression.estimate(lines), self.lasting, _PLAN_COLUMNS, "left"
        )


@dataclass(frozen=True)
class _Regression:
    """A fixed-effects regression, solved in closed form by the within estimator.

    The sufficient statistics are weighted sums per work type and unit. They stay in a DataFrame
    to scale to any number of work types; only the slope and intercept are kept on the driver.
    """

    sums: DataFrame
    slope: float
    intercept: float

    @classmethod
    def fit(cls, examples: DataFrame, weight: Column) -> "_Regression":
        x, y = F.col("_log_volume"), F.col("_log_days")
        terms = {"w": F.lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y}
        sum_exprs = {name: F.coalesce(F.sum(name), F.lit(0.0)) for name in terms}
        sums, totals = materialize_with_metrics(
            examples.groupBy("_work", "_unit").agg(
                *[F.sum(weight * term).alias(name) for name, term in terms.items()]
            ),
            **sum_exprs,
        )
        work_sums = sums.groupBy("_work").agg(
            *[expr.alias(name) for name, expr in sum_exprs.items()]
        )
        covariance, variance = work_sums.agg(
            F.sum(F.expr("xy - x * y / w")), F.sum(F.expr("xx - x * x / w"))
        ).first()
        slope = (covariance or 0.0) / ((variance or 0.0) + _SHRINKAGE)
        return cls(
            sums, slope, (totals["y"] - slope * totals["x"]) / (totals["w"] or 1.0)
        )

    def estimate(self, lines: DataFrame) -> DataFrame:
        """Add the ``_estimate`` of log days. Unseen work types use their unit's intercept."""
        intercept = F.lit(self.intercept)
        for group in ("_unit", "_work"):
            offset = F.sum(F.col("y") - self.slope * F.col("x")).alias("offset")
            stats_expr = F.struct(offset, F.sum("w").alias("weight")).alias(
                f"{group}_seen"
            )
            lines = splittable_join(
                lines, self.sums.groupBy(group).agg(stats_expr), group, "left"
            )
            stats = F.col(f"{group}_seen")
            pooled = (stats["offset"] + _SHRINKAGE * intercept) / (
                stats["weight"] + _SHRINKAGE
            )
            intercept = F.coalesce(pooled, intercept)
        return lines.withColumn(
            "_estimate", intercept + self.slope * F.col("_log_volume")
        )


def _with_features(lines: DataFrame) -> DataFrame:
    """Add features. Intercepts represent work rates, so lines without a volume share one group."""
    has_volume = F.col("physical_volume") > 0

    def build_group_key(column: str) -> Column:
        return F.struct(F.when(has_volume, F.col(column)).alias("name"))

    return lines.withColumns(
        {
            "_work": build_group_key("granulary_name"),
            "_unit": build_group_key("measurement_unit"),
            "_log_volume": F.coalesce(F.log("physical_volume"), F.lit(0.0)),
        }
    )
