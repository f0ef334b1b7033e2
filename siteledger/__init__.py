"""Construction schedule history on Spark. `SiteHistory` is the main entry point."""

from siteledger.history import NoSitesFound, SiteHistory
from siteledger.model import NO_LIMIT, CustomLevel, Level
from siteledger.operators.pivot import Pivots
from siteledger.session import build_session
from siteledger.sources.tables import SchemaError, Tables
from siteledger.warehouse.upkeep import Warehouse

__all__ = [
    "NO_LIMIT",
    "CustomLevel",
    "Level",
    "NoSitesFound",
    "Pivots",
    "SchemaError",
    "SiteHistory",
    "Tables",
    "Warehouse",
    "build_session",
]
