"""Build the materialized views and their two indexes, and keep them in sync with the journal."""

from pyspark.sql import DataFrame, SparkSession

from siteledger.operators.journal import build_journal_facts
from siteledger.sources.tables import Tables
from siteledger.warehouse.facts import SiteFacts
from siteledger.warehouse.layout import Layout
from siteledger.warehouse.pull_index import PullIndex
from siteledger.warehouse.site_index import SiteIndex


class Warehouse:
    """The materialized views, site index and pull index stored in ``folder``.

    Query it through `SiteHistory.from_warehouse`. Each method writes the three components
    sequentially and is safe to retry after a partial failure.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.facts = SiteFacts(spark, f"{folder}/facts")
        self.sites = SiteIndex(spark, f"{folder}/sites")
        self.pulls = PullIndex(spark, f"{folder}/pulls")

    def build(self, tables: Tables, layout: Layout | None = None) -> None:
        """Materialize and index the history in ``tables``, overwriting the existing warehouse."""
        self.facts.build(*tables.fact_views(), layout)
        self.sites.build(tables)
        self.pulls.build(self.facts.day_sets())

    def deliver(self, tables: Tables, delivery_number: int) -> DataFrame:
        """Apply the journal in ``tables`` as one delivery; see `SiteFacts.deliver`."""
        return self._indexed(
            tables, self.facts.deliver(build_journal_facts(tables), delivery_number)
        )

    def refresh(self, tables: Tables) -> DataFrame:
        """Apply the full journal; see `SiteFacts.refresh`.

        If the views do not exist yet, they are first built from ``tables``, without indexes.
        """
        if not self.facts.exists():
            self.facts.build(*tables.fact_views())
        return self._indexed(tables, self.facts.refresh(build_journal_facts(tables)))

    def _indexed(self, tables: Tables, changed_days: DataFrame) -> DataFrame:
        if self.sites.exists():
            self.sites.add(tables)
        if self.pulls.exists():
            self.pulls.update(self.facts.rows_on(changed_days.where("is_work")))
        return changed_days
