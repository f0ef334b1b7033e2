"""Predict a site's daily machine hours from the works performed that day."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteledger.model import SITE_DAY_KEYS, DOUBLE, STRING, schema
from siteledger.operators.facts import since
from siteledger.plans.joins import splittable_join
from siteledger.plans.scratch import materialize
from siteledger.sources.tables import create_local_dataframe

#: Daily actual-to-predicted ratios are clipped to this factor in either direction.
_MAX_ERROR = 4.0

#: Pseudo-count, in days, for shrinking a work type's rate towards its previous value.
_PRIOR_DAYS = 5


def count_daily_tasks(works: DataFrame) -> DataFrame:
    """Count distinct tasks as ``n_tasks`` per site, date and work type (``work``)."""
    return (
        since(works)
        .groupBy(*SITE_DAY_KEYS, F.coalesce("granulary_name", F.lit("")).alias("work"))
        .agg(F.count_distinct(F.xxhash64("name", "physical_volume")).alias("n_tasks"))
    )


def sum_daily_hours(resources: DataFrame) -> DataFrame:
    """Sum machine hours as ``actual`` for each site and date with a reported amount."""
    reported = since(resources).where(F.col("fraction").isNotNull())
    return reported.groupBy(*SITE_DAY_KEYS).agg(F.sum("fraction").alias("actual"))


@dataclass(frozen=True)
class MachineHoursModel:
    """Models daily machine hours as a sum over tasks, with one ``rate`` per work type."""

    rates: DataFrame
    usual_rate: float

    @classmethod
    def fit(cls, examples: DataFrame, n_iterations: int = 2) -> "MachineHoursModel":
        """Fit on the output of `count_daily_tasks` joined to `sum_daily_hours`.

        All work types start at the same rate. Each iteration scales a rate by the geometric mean
        of its daily actual-to-predicted ratios, clipped to limit the effect of mistyped amounts.
        """
        daily_rates = examples.groupBy(*SITE_DAY_KEYS).agg(
            (F.max("actual") / F.sum("n_tasks")).alias("rate")
        )
        base_rate = daily_rates.agg(F.exp(F.avg(F.log("rate")))).first()[0]
        empty_rates = create_local_dataframe(
            examples.sparkSession, [], schema(work=STRING, rate=DOUBLE)
        )
        model = cls(empty_rates, base_rate or 0.0)
        for _ in range(n_iterations if base_rate else 0):
            model = cls(materialize(model._refined(examples)), base_rate)
        return model

    def predict(self, tasks: DataFrame) -> DataFrame:
        """Aggregate `count_daily_tasks` rows to daily ``predicted`` hours, keeping other columns."""
        group_keys = [
            column for column in tasks.columns if column not in ("work", "n_tasks")
        ]
        hours = F.sum(F.col("n_tasks") * F.col("rate"))
        return self._rated(tasks).groupBy(*group_keys).agg(hours.alias("predicted"))

    def _rated(self, tasks: DataFrame) -> DataFrame:
        return splittable_join(tasks, self.rates, "work", "left").fillna(
            {"rate": self.usual_rate}
        )

    def _refined(self, examples: DataFrame) -> DataFrame:
        hours = F.col("n_tasks") * F.col("rate")
        ratio = F.col("actual") / F.col("predicted")
        clipped_ratio = F.least(
            F.greatest(ratio, F.lit(1 / _MAX_ERROR)), F.lit(_MAX_ERROR)
        )
        # Weight each day by the work type's share of that day's predicted hours.
        share = hours / F.col("predicted")
        correction = F.exp(
            F.sum(share * F.log(clipped_ratio)) / (F.sum(share) + _PRIOR_DAYS)
        )
        return (
            self._rated(examples)
            .withColumn(
                "predicted", F.sum(hours).over(Window.partitionBy(*SITE_DAY_KEYS))
            )
            .groupBy("work")
            .agg((F.max("rate") * correction).alias("rate"))
        )
