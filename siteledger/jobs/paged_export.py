"""Resumable, paginated export of all schedules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.model import (
    BIGINT,
    DATE,
    DEFAULT_PAGE_SIZE,
    INT,
    TAGGED_FACT_SCHEMA,
    schema,
)
from siteledger.operators.batching import paginate_by_date
from siteledger.operators.facts import union_views, filter_by_date_range, since
from siteledger.plans.joins import interval_join
from siteledger.sources.store import StoredTable
from siteledger.sources.tables import Tables

_PLAN_SCHEMA = schema(
    object_id=BIGINT, page=INT, from_date=DATE, to_date=DATE, instalment=INT
)


class PagedExport:
    """Export the schedule rows of all sites to ``folder``, labelled with their page number.

    The first run persists a plan that assigns each page a date range and an instalment (a batch of
    pages). An instalment's rows and its completion marker are committed atomically, so an
    interrupted run never leaves a page partially exported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.plan = StoredTable(spark, f"{folder}/plan", _PLAN_SCHEMA)
        self.rows = StoredTable(
            spark, f"{folder}/rows", schema(TAGGED_FACT_SCHEMA, page=INT)
        )

    def run(
        self,
        tables: Tables,
        page_size: int = DEFAULT_PAGE_SIZE,
        instalments: int = 4,
        stop_after: int | None = None,
    ) -> bool:
        """Write pending instalments, up to ``stop_after`` if set, and return whether all are done.

        ``page_size`` and ``instalments`` apply only to a new plan; a resumed run uses the stored
        one. With more instalments an interruption loses less progress, but each scans the views.
        """
        if instalments < 1:
            raise ValueError("An export needs at least one instalment")
        works, resources = tables.fact_views()
        if not self.plan.commits():
            instalment = F.pmod(F.hash("object_id", "page"), F.lit(instalments))
            pages = paginate_by_date(since(works), page_size)
            self.plan.replace(pages.withColumn("instalment", instalment))
        pending = self.pending_pages()
        ranges = (
            pending.groupBy("instalment")
            .agg(F.min("from_date"), F.max("to_date"))
            .collect()
        )
        for instalment_id, from_date, to_date in sorted(ranges)[:stop_after]:
            facts = filter_by_date_range(
                union_views(works, resources), from_date, to_date
            )
            pages = pending.where(F.col("instalment") == instalment_id)
            self.rows.append(interval_join(facts, pages, "object_id"), instalment_id)
        return stop_after is None or stop_after >= len(ranges)

    def pending_pages(self) -> DataFrame:
        """Return the planned pages that have not been written yet."""
        return self.plan.read().where(F.col("instalment") >= self.rows.next_number())
