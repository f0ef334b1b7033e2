"""Tests that packing rows for a shuffle is lossless."""

import pytest

from siteledger.model import FACT_COLUMNS
from siteledger.plans import packing
from tests.builders import EDGE_CASE_NAMES, fact, view
from tests.comparison import collect_rows

PER_ROW_COLUMNS = ["date", "fraction"]
NAMES = (*EDGE_CASE_NAMES, None)
VOLUMES = (0.0, -0.0, None)
ROWS = [
    fact(1, day, name, amount, physical_volume=volume, object_name=None)
    for day, amount in [(1, 2.0), (1, 2.0), (None, -0.0), (-45_000, None)]
    for name in NAMES
    for volume in VOLUMES
]
N_LINES = len(NAMES) * len(VOLUMES)


@pytest.mark.parametrize(
    "intake, held, n_packs",
    [(1 << 20, 1 << 20, N_LINES), (1, 1 << 20, N_LINES), (1, 1, len(ROWS))],
)
def test_round_trip_preserves_rows_for_any_buffer_size(
    spark, settings, monkeypatch, intake, held, n_packs
):
    monkeypatch.setattr(packing, "_INTAKE_BYTES", intake)
    monkeypatch.setattr(packing, "_HELD_BYTES", held)
    df = view(spark, ROWS).coalesce(1)
    with settings({"spark.sql.execution.arrow.maxBytesPerBatch": "1000"}):
        packed_df = packing.packed(df, PER_ROW_COLUMNS)
        assert packed_df.count() == n_packs
        unpacked_rows = collect_rows(
            packing.unpack_rows(packed_df, PER_ROW_COLUMNS), *FACT_COLUMNS
        )
    assert sorted(map(repr, unpacked_rows)) == sorted(map(repr, ROWS))


def test_empty_input_produces_no_packs(spark):
    assert (
        packing.packed(
            view(spark, ROWS).repartition(2).where("rand() > 2"), PER_ROW_COLUMNS
        ).count()
        == 0
    )
