"""Small random tables with many nulls, duplicates, dangling foreign keys, ties and text edge cases.

All data is synthetic. The views are skewed: site 3 holds a third of the rows.
"""

import datetime
import random
from siteledger.queries import schedules
from tests.builders import EDGE_CASE_NAMES

SPELLING_VARIANTS = ["PADDED", "No break", "Мой сарай", "Мои\u0306 сараи\u0306"]
RAW_NAMES = [*EDGE_CASE_NAMES, *SPELLING_VARIANTS, "Screw pile"]
MACHINES = [*schedules.WELDING_EQUIPMENT, *schedules.HEAVY_EQUIPMENT, "Автокран", ""]
SITES = [-7, 0, *range(2, 22), 2**40]
OUTLIER_DATES = [
    datetime.date(1899, 12, 30),
    datetime.date(1969, 12, 31),
    datetime.date(1970, 1, 1),
]
AMOUNTS = [0.0, -2.5, 2.5, 0.1, 0.7, 1.0, 1.0, 3.0, 4.25]
