"""A persisted cache of every site's schedule cells, updated incrementally by site and day."""

from pyspark.sql import DataFrame, SparkSession

from siteledger.model import CELL_SCHEMA, SITE_DAY_KEYS, PIVOT_KEYS
from siteledger.operators.facts import aggregate_mean_cells, since
from siteledger.operators.schedules import get_schedule_rows, build_schedules
from siteledger.plans.joins import splittable_join
from siteledger.plans.scratch import materialize
from siteledger.sources.store import KeyedTable

_LINE_KEYS = ["object_id", *PIVOT_KEYS]


class ScheduleCache:
    """Unpaginated schedule cells for all sites, stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, folder, CELL_SCHEMA, key=SITE_DAY_KEYS, unique=False
        )

    def rebuild(self, works: DataFrame, resources: DataFrame) -> None:
        """Recompute all cells from the works and resources views and overwrite the cache."""
        self.table.replace(build_schedules(works, resources).cells)

    def update(
        self, works: DataFrame, resources: DataFrame, arrived: DataFrame
    ) -> DataFrame:
        """Upsert cells for the rows newly ``arrived`` in the views and return the inserted cells.

        ``arrived`` needs only ``object_id`` and ``date``. For each affected site, this recomputes
        days with new rows and days not yet cached, which an extended work date range may now
        cover. Cells are recomputed from the views rather than added to stored values, so the
        update is idempotent.
        """
        changed_days = materialize(since(arrived).select(*SITE_DAY_KEYS).distinct())
        affected_sites = changed_days.select("object_id").distinct()
        cached_cells = splittable_join(
            self.table.read(), affected_sites, "object_id", "left_semi"
        )
        unchanged_days = (
            cached_cells.select(*SITE_DAY_KEYS)
            .distinct()
            .join(changed_days, list(SITE_DAY_KEYS), "left_anti")
        )
        schedule_rows = get_schedule_rows(works, resources, affected_sites)
        rows_to_recompute = splittable_join(
            schedule_rows, unchanged_days, SITE_DAY_KEYS, "left_anti"
        )
        self.table.upsert(aggregate_mean_cells(rows_to_recompute, _LINE_KEYS))
        replaced_cells = splittable_join(
            cached_cells, changed_days, SITE_DAY_KEYS, "left_semi"
        )
        return self.table.read_last_write().join(
            replaced_cells, [*_LINE_KEYS, "date"], "left_anti"
        )

    def cells(self) -> DataFrame:
        """Return the cached cells."""
        return self.table.read()
