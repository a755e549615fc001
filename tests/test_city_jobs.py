import pytest

from aerogrid.plans import layouts
from aerogrid.plans.ingest import import_gazetteer, get_rejects_table
from aerogrid.sources.published import PublishedTable
from tests.builders import (
    START,
    city_row,
    gazetteer_line,
    live_row,
    place_row,
    create_dataframe,
    write_zip,
)


@pytest.fixture
def forecast(spark):
    return create_dataframe(
        spark, "live_forecast", [live_row(60.05, 20.05), live_row(65.05, 25.05)]
    )


@pytest.fixture
def stored(spark, tmp_path):
    return PublishedTable(spark, str(tmp_path / "cities"), layouts.CITIES)


@pytest.fixture
def landing(spark, tmp_path):
    rows = [
        place_row(9, name="Undated"),
        place_row(9, name="Newest", modification_date="2026-01-02"),
        place_row(9, name="Older", modification_date="2026-01-01"),
        place_row(9, name="x" * 201, modification_date="2026-01-03"),
        place_row(4, 70.05, 31.4, "Corner"),
        place_row(5, 70.051, 20.0, "Too far north"),
        place_row(6, country_code="RU"),
        place_row(7, name=""),
        place_row("g8"),
    ]
    return write_zip(
        tmp_path / "landing" / "places.zip", [*map(gazetteer_line, rows), "a\tb"]
    )


def test_imported_and_rejected_counts_sum_to_input_count(spark, landing, tmp_path):
    imported_table = import_gazetteer(spark, landing, str(tmp_path / "places"))
    assert imported_table.read().count() == 7
    assert get_rejects_table(imported_table, layouts.REJECTED_LINES).read().count() == 3
