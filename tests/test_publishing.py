import gzip
import json
from pathlib import Path
from xml.etree import ElementTree

import pytest

from aerogrid.plans import publishing
from aerogrid.queries import serving
from tests.builders import NOW, city_row, live_row, request_row, create_dataframe

SPECIAL_CHARS_NAME = 'A <b>&"}\\\n%s'


@pytest.fixture
def forecast(spark):
    """Return a forecast with active, inactive and unlisted species, spanning a DST transition."""
    birch = [
        live_row(value=2000.0 if lead == 49 else 2.0, lead=lead)
        for lead in range(30, 50)
    ]
    other_species = [
        live_row(value=0.0, lead=48, code="Alnus"),
        live_row(lead=49, code="64017"),
    ]
    return create_dataframe(spark, "live_forecast", birch[::-1] + other_species)


@pytest.fixture
def cities(spark):
    return create_dataframe(
        spark,
        "cities",
        [city_row(1, SPECIAL_CHARS_NAME), city_row(2, "Orphan", stored_at=(1, 1))],
    )


def test_documents_are_plain_json_in_local_time(spark, cities, forecast, tmp_path):
    query_texts = [SPECIAL_CHARS_NAME.lower(), "orphan", " nowhere ", None]
    requests = create_dataframe(
        spark,
        "city_requests",
        (request_row(*entry) for entry in enumerate(query_texts)),
    )
    publishing.write_documents(requests, cities, forecast, str(tmp_path / "out"), NOW)
    lines = [
        line
        for path in tmp_path.glob("out/part-*")
        for line in path.read_text().splitlines()
    ]
    successful, *failed = sorted(
        map(json.loads, lines), key=lambda document: document["request_id"]
    )

    errors = [
        "Error generating plots",
        "City 'nowhere' not found",
        "City parameter is required",
    ]
    assert failed == [
        {"request_id": i, "success": False, "error": error}
        for i, error in enumerate(errors, 1)
    ]
    assert (successful["city"], successful["axis_label"]) == (
        SPECIAL_CHARS_NAME,
        f"{SPECIAL_CHARS_NAME} Local Time (UTC+2)",
    )
    birch, unlisted, alder = successful["panels"]
    assert (birch["label"], birch["active"], birch["log_axis_max"]) == (
        "Birch / Koivu",
        True,
        4,
    )
    assert birch["local_times"][-2:] == ["2026-03-29T02:00", "2026-03-29T04:00"]
    assert birch["values"][-2:] == [2.0, 2000.0]
    assert birch["bands"][0] == {"level": "Low", "lower_edge": 0.1, "upper_edge": 10.0}
    assert (unlisted["label"], unlisted["bands"], alder["values"]) == (
        "64017",
        [],
        [1.0],
    )


def test_plot_endpoint_writes_traces_instead_of_panels(
    spark, cities, forecast, tmp_path
):
    requests = create_dataframe(
        spark,
        "city_requests",
        [
            request_row(1, SPECIAL_CHARS_NAME, "plot"),
            request_row(2, SPECIAL_CHARS_NAME),
        ],
    )
    publishing.write_documents(
        requests, cities, forecast, f"{tmp_path}/out", NOW, endpoint="plot"
    )
    document = json.loads(
        "".join(path.read_text() for path in tmp_path.glob("out/part-*"))
    )
    unlisted, alder, birch = document["traces"]
    assert "panels" not in document
    assert unlisted == {
        "label": "64017",
        "local_times": ["2026-03-29T04:00"],
        "values": [5.0],
    }
    assert alder == {
        "label": "Alder / Leppä",
        "local_times": ["2026-03-29T02:00"],
        "values": [1.0],
    }
    assert birch["values"] == [2.0] * 19 + [2000.0]


@pytest.mark.parametrize("query", [serving.forecast_documents, serving.chart_documents])
def test_writes_compressed_documents_for_all_requests(
    spark, sample_dir, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(serving, "work_folder", lambda *_: str(tmp_path / "out"))
    counts = {
        row.request_id: row.point_count or 0
        for row in query(spark, sample_dir).collect()
    }
    compressed = b"".join(path.read_bytes() for path in tmp_path.glob("out/part-*"))
    lines = gzip.decompress(compressed).splitlines()
    assert len(lines) == len(counts) and 5 * len(compressed) < sum(map(len, lines))
    for document in map(json.loads, lines):
        all_series = document.get("panels", document.get("traces", []))
        assert (
            sum(len(series["values"]) for series in all_series)
            == counts[document["request_id"]]
        )


def test_small_report_is_written_as_single_file(spark, forecast, tmp_path):
    locations = create_dataframe(
        spark, "named_locations", [{"name": "Pier", "lat": 60.05, "lon": 20.05}]
    )
    report = publishing.publish_location_report(
        locations, forecast, str(tmp_path)
    ).read()
    assert (report.count(), len(report.inputFiles())) == (22, 1)


def test_publishes_well_formed_page_for_each_place(spark, cities, forecast, tmp_path):
    locations = create_dataframe(
        spark, "named_locations", [{"name": "../Pier", "lat": 60.05, "lon": 20.05}]
    )
    manifest = publishing.publish_pages(cities, locations, forecast, str(tmp_path), NOW)
    folder = Path(manifest.current().notes["folder"].removeprefix("file:"))
    entries = {entry.title: entry for entry in manifest.read().collect()}
    assert {path.name: path.stat().st_size for path in folder.iterdir()} == {
        entry.file_name: entry.byte_count for entry in entries.values()
    }
    counts = {
        title: (entry.panel_count, entry.point_count)
        for title, entry in entries.items()
    }
    assert counts == {SPECIAL_CHARS_NAME: (3, 22), "../Pier": (3, 22), "Orphan": (0, 0)}

    def find_texts(title, xpath):
        page = ElementTree.parse(folder / entries[title].file_name)
        return [node.text for node in page.findall(xpath)]

    assert find_texts(SPECIAL_CHARS_NAME, ".//h1") == [SPECIAL_CHARS_NAME]
    assert find_texts(SPECIAL_CHARS_NAME, ".//h2") == [
        "Birch / Koivu",
        "64017",
        "Alder / Leppä",
    ]
    assert find_texts(SPECIAL_CHARS_NAME, ".//section/p")[0] == "Peak 2,000, Very High"
    assert (
        len(find_texts(SPECIAL_CHARS_NAME, ".//rect")) == 8
        and len(find_texts(SPECIAL_CHARS_NAME, ".//line")) == 3
    )
    assert find_texts(SPECIAL_CHARS_NAME, ".//text[@class='x']")[-1] == "03-29 04:00"
    assert find_texts("../Pier", ".//text[@class='x']")[-1] == "03-29 01:00"
    assert "no forecast" in find_texts("Orphan", ".//p")[-1]
