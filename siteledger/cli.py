"""Command-line interface with one subcommand per schedulable job."""

import argparse
import datetime
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from siteledger.history import SiteHistory
from siteledger.jobs import exports, fact_views, repairs
from siteledger.jobs.paged_export import PagedExport
from siteledger.jobs.sheets import write_sheets
from siteledger.model import (
    DEFAULT_PAGE_SIZE,
    FACT_VIEWS,
    HISTORY_START,
    LEVEL_COLUMNS,
    Level,
)
from siteledger.operators.journal import resource_facts, work_facts
from siteledger.quality import journal
from siteledger.queries import (
    analytics,
    lookups,
    models,
    pulls,
    schedules,
    steps,
    stored,
    upkeep,
)
from siteledger.session import build_session
from siteledger.sources.database import Database
from siteledger.sources.replies import ReplyStore
from siteledger.sources.tables import Tables
from siteledger.streaming.job import read_file_stream
from siteledger.streaming.pulls import StandingPulls, StandingSearches
from siteledger.streaming.reports import (
    LatestReports,
    ReportingDelay,
    WarehouseFeed,
    WorkFactFeed,
)
from siteledger.streaming.schedules import LiveSchedules, WorkSpells
from siteledger.warehouse.upkeep import Warehouse

#: Built-in queries, keyed by name.
QUERIES: dict[str, Callable] = {
    name: function
    for module in (schedules, pulls, lookups, steps, upkeep, stored, analytics, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and "data_dir" in inspect.signature(function).parameters
}

_JOURNAL_TABLES = ["work_completeness", "resource_usage"]

#: Maps each streaming job name to its class, source tables and static inputs.
_STREAMS = {
    "warehouse": (WarehouseFeed, _JOURNAL_TABLES, lambda tables: [tables]),
    "work-facts": (WorkFactFeed, _JOURNAL_TABLES[:1], lambda tables: [tables]),
    "latest-reports": (LatestReports, _JOURNAL_TABLES[:1], lambda tables: []),
    "reporting-delay": (
        ReportingDelay,
        _JOURNAL_TABLES,
        lambda tables: [tables.object_day],
    ),
    "schedules": (LiveSchedules, FACT_VIEWS, lambda tables: []),
    "spells": (WorkSpells, FACT_VIEWS[:1], lambda tables: []),
    "pulls": (StandingPulls, FACT_VIEWS[:1], lambda tables: [tables.pulls]),
    "searches": (StandingSearches, FACT_VIEWS, lambda tables: [tables.pulls]),
}

_ARGUMENTS = {
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "a query from the list below",
    },
    "job": {"choices": _STREAMS},
    "--data": {
        "required": True,
        "help": "folder of the input tables, each <table>.parquet",
    },
    "--out": {"required": True, "help": "folder to write to"},
    "--views": {
        "help": "warehouse, or stored fact views, to use instead of those in --data"
    },
    "--number": {
        "required": True,
        "type": int,
        "help": "number of the delivery, from 1",
    },
    "--anew": {
        "action": "store_true",
        "help": "rewrite all views in a newly fitted layout",
    },
    "--validated": {
        "action": "store_true",
        "help": "only clean days, as totals by site and work",
    },
    "--sites": {"nargs": "+", "type": int, "default": (), "metavar": "ID"},
    "--work-ids": {"nargs": "+", "type": int, "default": (), "metavar": "ID"},
    "--resource-ids": {"nargs": "+", "type": int, "default": (), "metavar": "ID"},
    "--works": {"nargs": "+", "default": (), "metavar": "NAME"},
    "--resources": {"nargs": "+", "default": (), "metavar": "NAME"},
    "--pull": {
        "nargs": "+",
        "action": "append",
        "metavar": "WORK",
        "help": "repeat for each pull",
    },
    "--level": {"choices": LEVEL_COLUMNS, "default": Level.GRANULARY.column},
    "--both": {
        "action": "store_true",
        "help": "require a named work and a named resource",
    },
    "--batch-size": {
        "type": int,
        "default": 1,
        "help": "sites that share a pivot; -1 for all",
    },
    "--log": {"help": "log of the pulls not found; by default <out>/_misses"},
    "--inbox": {"required": True, "help": "folder in which files arrive"},
    "--url": {"required": True, "help": "JDBC address of the database"},
    "--slices": {"type": int, "default": 8, "help": "parts in which to read the view"},
    "--start": {"type": datetime.date.fromisoformat, "default": HISTORY_START},
    "--page-size": {
        "type": int,
        "default": DEFAULT_PAGE_SIZE,
        "help": "rows that end a page",
    },
    "--instalments": {
        "type": int,
        "default": 4,
        "help": "steps in which progress is recorded",
    },
    "--interval": {
        "help": 'keep running, with a batch every interval such as "5 minutes"'
    },
    "--files-per-batch": {
        "type": int,
        "default": 1000,
        "help": "size of a backlog's batches",
    },
}


def query(spark: SparkSession, name: str, data: str, out: str) -> None:
    """Write the result of a built-in query as Parquet to a new folder."""
    QUERIES[name](spark, data).write.parquet(out)


def export(spark: SparkSession, data: str, out: str) -> None:
    """Export every site's schedule cells, by month."""
    exports.export_cells(Tables.from_parquet(spark, data), out)


def export_sheets(spark: SparkSession, data: str, out: str) -> None:
    """Export every site's schedule as monthly CSV sheets."""
    exports.export_month_sheets(Tables.from_parquet(spark, data), out)


def export_pages(
    spark: SparkSession, data: str, out: str, page_size: int, instalments: int
) -> None:
    """Start or resume a paginated export of all schedules."""
    PagedExport(spark, out).run(
        Tables.from_parquet(spark, data), page_size, instalments
    )


def search_sheets(
    spark: SparkSession,
    data: str,
    views: str | None,
    out: str,
    sites: Sequence[int],
    work_ids: Sequence[int],
    resource_ids: Sequence[int],
    works: Sequence[str],
    resources: Sequence[str],
    level: str,
    both: bool,
    start: datetime.date,
    **sizes: int,
) -> None:
    """Write one sheet per schedule page for the given sites, or those matching ids or names."""
    if [bool(sites), bool(work_ids or resource_ids), bool(works or resources)].count(
        True
    ) != 1:
        raise SystemExit(
            "Give either sites, or work and resource ids, or work and resource names"
        )
    if both and not (works and resources):
        raise SystemExit("--both needs --works and --resources")
    history = SiteHistory.from_parquet(spark, data, views).since(start)
    if sites:
        pivots = history.schedules_of(sites, **sizes)
    elif works or resources:
        pivots = history.search_by_names(works, resources, level, both, **sizes)
    else:
        pivots = history.search_by_ids(work_ids, resource_ids, level, **sizes)
    write_sheets(pivots, out)


def pull_sheets(
    spark: SparkSession,
    data: str,
    views: str | None,
    out: str,
    pull: Sequence[Sequence[str]] | None,
    resources: Sequence[str],
    level: str,
    log: str | None,
    validated: bool,
) -> None:
    """Write one sheet per pull, defaulting to the pulls table, and log unmatched pulls."""
    history = SiteHistory.from_parquet(spark, data, views)
    fetch = history.validated_days if validated else history.pull_schedules
    log_path = log or f"{out}/_misses"
    write_sheets(fetch(pull or history.tables.pulls, resources, level, log_path), out)


def build_facts(spark: SparkSession, data: str, out: str) -> None:
    """Build the work and resource views from the journal, for use with --views."""
    tables = Tables.from_parquet(spark, data)
    fact_views.store_views(work_facts(tables), resource_facts(tables), out)


def refresh_views(spark: SparkSession, data: str, out: str) -> None:
    """Merge the journal into copies of the views, for use with --views."""
    Warehouse(spark, out).refresh(Tables.from_parquet(spark, data))


def build_warehouse(spark: SparkSession, data: str, out: str) -> None:
    """Store the views sharded by site, with search and pull indexes, for use with --views."""
    Warehouse(spark, out).build(Tables.from_parquet(spark, data))


def deliver(spark: SparkSession, data: str, out: str, number: int) -> None:
    """Apply the reports in --data to a warehouse as one delivery, and show changed row counts."""
    changes = Warehouse(spark, out).deliver(Tables.from_parquet(spark, data), number)
    changes.groupBy("is_work").sum("removed_rows", "added_rows").show()


def rebalance(spark: SparkSession, out: str, anew: bool) -> None:
    """Move a warehouse's large sites to dedicated shards, and print their ids."""
    facts = Warehouse(spark, out).facts
    if anew:
        facts.rearrange()
    for object_id in (
        facts.partitions.layout().large_sites if anew else facts.rebalance()
    ):
        print(object_id)


def list_superseded(spark: SparkSession, out: str) -> None:
    """Print the folders of a warehouse that are no longer read, for a retention policy."""
    warehouse = Warehouse(spark, out)
    for table in (
        warehouse.facts.partitions,
        warehouse.sites.table,
        warehouse.pulls.table,
    ):
        for folder in table.superseded():
            print(folder)


def merge_sites(spark: SparkSession, data: str, out: str) -> None:
    """Merge duplicate sites under one id and write the views, for use with --views."""
    repairs.merge_sites(Tables.from_parquet(spark, data), out)


def fill_names(spark: SparkSession, data: str, out: str) -> None:
    """Write a copy of the work view with missing granulary names imputed."""
    repairs.fill_granulary_names(Tables.from_parquet(spark, data), out)


def check_links(spark: SparkSession, data: str, out: str) -> None:
    """Quarantine journal rows with foreign key violations and show their counts."""
    journal.check_foreign_keys(Tables.from_parquet(spark, data), out).orderBy(
        "link"
    ).show(truncate=False)


def load_replies(spark: SparkSession, inbox: str, out: str) -> None:
    """Load JSON fact records, quarantining the malformed lines."""
    ReplyStore(spark, out).load(inbox)


def extract(
    spark: SparkSession, url: str, out: str, slices: int, start: datetime.date
) -> None:
    """Extract the work view from a database over JDBC."""
    exports.extract_work_view(Database(spark, url, slices=slices), out, start)


def stream(
    spark: SparkSession,
    job: str,
    inbox: str,
    data: str,
    out: str,
    interval: str | None,
    files_per_batch: int,
) -> None:
    """Run a streaming job over the Parquet files that arrive in <inbox>/<table>."""
    job_class, sources, get_static_inputs = _STREAMS[job]
    streams = [
        read_file_stream(spark, f"{inbox}/{table}", table, files_per_batch)
        for table in sources
    ]
    static_inputs = get_static_inputs(Tables.from_parquet(spark, data))
    job_class(spark, out, interval).start(*streams, *static_inputs).awaitTermination()


_COMMANDS = {
    query: ["name", "--data", "--out"],
    export: ["--data", "--out"],
    export_sheets: ["--data", "--out"],
    export_pages: ["--data", "--out", "--page-size", "--instalments"],
    search_sheets: [
        *(
            "--data",
            "--views",
            "--out",
            "--sites",
            "--work-ids",
            "--resource-ids",
            "--works",
        ),
        *("--resources", "--level", "--both", "--start", "--page-size", "--batch-size"),
    ],
    pull_sheets: [
        *(
            "--data",
            "--views",
            "--out",
            "--pull",
            "--resources",
            "--level",
            "--log",
            "--validated",
        )
    ],
    build_facts: ["--data", "--out"],
    refresh_views: ["--data", "--out"],
    build_warehouse: ["--data", "--out"],
    deliver: ["--data", "--out", "--number"],
    rebalance: ["--out", "--anew"],
    list_superseded: ["--out"],
    merge_sites: ["--data", "--out"],
    fill_names: ["--data", "--out"],
    check_links: ["--data", "--out"],
    load_replies: ["--inbox", "--out"],
    extract: ["--url", "--out", "--slices", "--start"],
    stream: ["job", "--inbox", "--data", "--out", "--interval", "--files-per-batch"],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="siteledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for function, arguments in _COMMANDS.items():
        command = commands.add_parser(
            function.__name__.replace("_", "-"),
            help=function.__doc__,
            description=function.__doc__,
            epilog=_format_query_list() if function is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(function=function)
        for argument in arguments:
            command.add_argument(argument, **_ARGUMENTS[argument])
    options = vars(parser.parse_args(argv))
    options.pop("function")(build_session(), **options)


def _format_query_list() -> str:
    return "\n".join(
        f"{name}\n    {function.__doc__}" for name, function in QUERIES.items()
    )
