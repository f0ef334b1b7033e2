"""Structured Streaming jobs that process journal reports."""

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siteledger.model import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    FACT_SCHEMA,
    INT,
    LOCAL_TIME,
    TABLE_SCHEMAS,
    schema,
)
from siteledger.operators.facts import union_views, since
from siteledger.operators.journal import enrich_work_reports
from siteledger.plans.joins import splittable_join
from siteledger.plans.scratch import scratch_scope
from siteledger.sources.store import KeyedTable, StoredTable
from siteledger.sources.tables import Tables
from siteledger.streaming.job import StreamJob
from siteledger.warehouse.upkeep import Warehouse

_REPORT_SCHEMA = TABLE_SCHEMAS["work_completeness"]
_FOREIGN_KEYS = ("id_work", "id_object_day")

#: Offset for streamed delivery numbers, so they do not collide with manually applied deliveries.
_FIRST_STREAMED_DELIVERY = 1 << 30


class WarehouseFeed(StreamJob):
    """Merges each micro-batch of reports into the existing warehouse in ``folder`` as one delivery."""

    def start(
        self, work_reports: DataFrame, resource_reports: DataFrame, tables: Tables
    ) -> StreamingQuery:
        """Start joining both report streams to the days, works and resources in ``tables``."""
        reports = union_views(work_reports, resource_reports)
        return self._start(reports, "append", partial(self._store, tables))

    def result(self) -> DataFrame:
        """Return the union of both stored views, distinguished by ``is_work``."""
        return union_views(*Warehouse(self.spark, self.folder).facts.views())

    def _store(self, tables: Tables, batch_df: DataFrame, batch_id: int) -> bool:
        delivery = tables.with_frames(
            work_completeness=batch_df.where("is_work"),
            resource_usage=batch_df.where("NOT is_work"),
        )
        with scratch_scope():
            Warehouse(self.spark, self.folder).deliver(
                delivery, _FIRST_STREAMED_DELIVERY + batch_id
            )
        return True


class WorkFactFeed(StreamJob):
    """Appends enriched work reports to the work view and quarantines unmatched reports."""

    @cached_property
    def facts(self) -> StoredTable:
        """Work view rows, each with its report timestamp."""
        table_schema = schema(FACT_SCHEMA, reported_at=LOCAL_TIME)
        return StoredTable(self.spark, f"{self.folder}/facts", table_schema)

    @cached_property
    def quarantine(self) -> StoredTable:
        """Raw reports with no matching site or no matching classified work."""
        return StoredTable(self.spark, f"{self.folder}/quarantine", _REPORT_SCHEMA)

    def start(self, reports: DataFrame, tables: Tables) -> StreamingQuery:
        """Start joining the ``reports`` stream to the days and works in ``tables``."""
        return self._start(reports, "append", partial(self._store, tables))

    def result(self) -> DataFrame:
        """Return the view rows appended so far."""
        return self.facts.read()

    def _store(self, tables: Tables, batch_df: DataFrame, batch_id: int) -> bool:
        enriched = enrich_work_reports(batch_df, tables).persist()
        try:
            matched_keys = enriched.select(*_FOREIGN_KEYS).distinct()
            self.quarantine.append(
                splittable_join(batch_df, matched_keys, _FOREIGN_KEYS, "left_anti"),
                batch_id,
            )
            return self.facts.append(enriched, batch_id)
        finally:
            enriched.unpersist()


class LatestReports(StreamJob):
    """Maintains the latest report per work and site day, breaking ties by highest ``fraction``."""

    @cached_property
    def reports(self) -> KeyedTable:
        """One report per ``id_work`` and ``id_object_day``."""
        return KeyedTable(
            self.spark, f"{self.folder}/reports", _REPORT_SCHEMA, key=_FOREIGN_KEYS
        )

    def start(self, reports: DataFrame) -> StreamingQuery:
        """Start upserting ``reports``, dropping rows with a null work or day key."""
        latest = (
            reports.dropna(subset=_FOREIGN_KEYS)
            .groupBy(*_FOREIGN_KEYS)
            .agg(F.max(F.struct("reported_at", "fraction")).alias("latest"))
        )
        return self._start(
            latest.select(*_FOREIGN_KEYS, "latest.*"), "update", self.reports.upsert
        )

    def result(self) -> DataFrame:
        """Return the latest reports."""
        return self.reports.read()


class ReportingDelay(StreamJob):
    """Tracks the delay in days between work date and report date, aggregated by report date."""

    @cached_property
    def delays(self) -> StoredTable:
        """Delay metrics, with one row per report type and report date."""
        table_schema = schema(
            is_work=BOOLEAN,
            report_date=DATE,
            n_reports=BIGINT,
            n_late=BIGINT,
            mean_delay=DOUBLE,
            max_delay=INT,
        )
        return StoredTable(self.spark, f"{self.folder}/delays", table_schema)

    def start(
        self,
        work_reports: DataFrame,
        resource_reports: DataFrame,
        object_day: DataFrame,
        late_after_days: int = 7,
    ) -> StreamingQuery:
        """Start computing delays for both report streams, relative to the dates in ``object_day``."""
        days = since(object_day).select(F.col("id").alias("id_object_day"), "date")
        delay = F.datediff("report_date", "date")
        delays = (
            union_views(work_reports, resource_reports)
            .where(F.col("reported_at").isNotNull())
            .withColumn("report_date", F.col("reported_at").cast("date"))
            .join(days, "id_object_day")
            .groupBy("is_work", "report_date")
            .agg(
                F.count("*").alias("n_reports"),
                F.count_if(delay > late_after_days).alias("n_late"),
                F.avg(delay).alias("mean_delay"),
                F.max(delay).alias("max_delay"),
            )
        )
        return self._start(delays, "complete", self.delays.replace)

    def result(self) -> DataFrame:
        """Return the delay metrics for all reports processed so far."""
        return self.delays.read()
