import math
import sys
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from zoneinfo import available_timezones

import pytest
from pyspark.sql import functions as F

from aerogrid.defaults import FORECAST_AREA
from aerogrid.functions import clock, geo, text, values
from aerogrid.functions.bitset import BitSet
from aerogrid.functions.species import STANDARD_SPECIES, SpeciesCatalog
from aerogrid.session import create_local_dataframe


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression on rows with columns ``a``, ``b``, etc."""

    def evaluate_expression(expression, types, inputs):
        rows = [item if isinstance(item, tuple) else (item,) for item in inputs]
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in zip("abcd", types.split())
        )
        df = create_local_dataframe(spark, rows, schema)
        return df.select(expression(*map(F.col, df.columns))).toArrow()[0].to_pylist()

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    def assert_cases(expression, types, cases):
        assert dict(zip(cases, evaluate(expression, types, cases))) == cases

    return assert_cases


def test_coordinates_round_half_up_and_invalid_values_are_null(check):
    cases = {
        60.150000000000006: Decimal("60.15"),
        60.1234565: Decimal("60.123457"),
        -60.1234565: Decimal("-60.123457"),
        999.9999994: Decimal("999.999999"),
        **dict.fromkeys([999.9999995, -1000.0, 1e300, math.nan, math.inf, None]),
    }
    check(geo.as_coordinate, "double", cases)
    check(lambda a: geo.from_micro_degrees(geo.to_micro_degrees(a)), "double", cases)
    check(
        geo.fits_coordinate,
        "double",
        {key: value is not None for key, value in cases.items()},
    )


def test_micro_degrees_match_decimal_cast_on_rounding_ties(spark):
    df = spark.range(-100_000, 100_000).select((F.col("id") * 7919 / 1e7).alias("a"))
    round_tripped = geo.from_micro_degrees(geo.to_micro_degrees(F.col("a")))
    assert df.filter(~round_tripped.eqNullSafe(geo.as_coordinate(F.col("a")))).isEmpty()


def test_bounding_box_check_is_inclusive_and_never_null(check):
    outside_points = [(70.051, 20.0), (None, 20.0), (60.0, None), (math.nan, 20.0)]
    cases = {(53.0, 10.0): True, (70.05, 31.4): True} | dict.fromkeys(
        outside_points, False
    )
    check(lambda a, b: geo.in_box(a, b, FORECAST_AREA), "double double", cases)


def test_haversine(evaluate):
    cases = {
        (0.0, 0.0, 0.0, 1.0): 111.194927,
        (0.0, 0.0, 0.0, 180.0): 20015.086796,
        (0.0, 179.99, 0.0, -179.95): 6.671696,
        (60.15, 24.95, 60.15, 24.95): 0.0,
        (0.0, 0.0, None, 0.0): None,
    }
    actual = evaluate(geo.haversine_km, "double " * 4, cases)
    assert actual == pytest.approx(list(cases.values()), abs=1e-6)


def test_run_start_is_null_for_invalid_dates_and_hours(check):
    invalid_inputs = [
        (20260230, 0),
        (20260329, 24),
        (20260329, -1),
        (260329, 0),
        (-20260329, 0),
    ]
    cases = {(20260329, 3): datetime(2026, 3, 29, 3)} | dict.fromkeys(invalid_inputs)
    check(clock.run_start, "int int", cases)


def test_run_id_time(check):
    invalid_ids = [
        "20260230_100000",
        "20260329_240000",
        "20260329_100060",
        "2026",
        "",
        "x",
    ]
    cases = {"20260329_033059": datetime(2026, 3, 29, 3, 30, 59)} | dict.fromkeys(
        invalid_ids
    )
    check(clock.run_id_time, "string", cases)


def test_local_time_follows_daylight_saving_and_falls_back_to_utc(check):
    dst_start = datetime(2026, 3, 29)
    dst_end = datetime(2026, 10, 25)
    hour = timedelta(hours=1)
    cases = {
        (dst_start, "Europe/Helsinki"): dst_start + 2 * hour,
        (dst_start + hour, "Europe/Helsinki"): dst_start + 4 * hour,
        (dst_end, "Europe/Helsinki"): dst_end + 3 * hour,
        (dst_end + hour, "Europe/Helsinki"): dst_end + 3 * hour,
        (dst_start, "ROC"): dst_start + 8 * hour,
        **{(dst_start, zone): dst_start for zone in (None, "", "Bad/Zone")},
        **{(dst_start, zone): dst_start for zone in ("+02:00", "PST", "europe/oslo")},
    }
    check(
        lambda a, b: clock.to_local_time(a, clock.resolve_timezone("b")),
        "timestamp_ntz string",
        cases,
    )


def test_all_timezone_names_resolve_without_error(evaluate):
    timezone_names = sorted(available_timezones())
    now = datetime(2026, 1, 15)
    label = clock.utc_offset_label(clock.resolve_timezone("a"), now)
    assert all(evaluate(lambda a: label, "string", timezone_names))


def test_offset_label_truncates_toward_zero(check):
    cases = {
        "Europe/Helsinki": "UTC+2",
        "Australia/Eucla": "UTC+8",
        "America/St_Johns": "UTC-3",
        "UTC": "UTC+0",
    }
    check(lambda a: clock.utc_offset_label(a, datetime(2026, 1, 15)), "string", cases)


def test_timestamps_in_session_dst_gap_are_not_shifted(check):
    gap_time = datetime(2026, 3, 29, 3, 30, 0, 7)
    check(clock.hour_start, "timestamp_ntz", {gap_time: datetime(2026, 3, 29, 3)})
    check(clock.epoch_micros, "timestamp_ntz", {gap_time: 1_774_755_000_000_007})
    aware_time = datetime(2026, 3, 29, 5, 30, 0, 7, timezone(timedelta(hours=2)))
    check(lambda a: clock.timestamp_literal(aware_time), "int", {0: gap_time})


def test_clean_query_trims_exactly_the_unicode_white_space(check):
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(text.WHITESPACE) == spaces - set("\x1c\x1d\x1e\x1f")
    cases = {
        f"{text.WHITESPACE}à b\xa0": "à b",
        text.WHITESPACE: None,
        "": None,
        None: None,
    }
    check(text.clean_query, "string", cases)


def test_prefix_patterns(check):
    cases = {
        ("helsinki", "h_l"): True,
        ("helsinki", "%s%k"): True,
        ("helsinki", "%k%s"): False,
        ("helsinki", "el"): False,
        ("helsinki", "h."): False,
        ("a\\b[c", "a\\b["): True,
        ("a\n😀b", "a__b"): True,
        ("a" * 200, "%a" * 100 + "b"): False,
    }
    check(lambda a, b: F.rlike(a, text.prefix_regex(b)), "string string", cases)


def test_labels(check):
    check(text.suggestion_label, "string string", {("Oulu", "FI"): "Oulu, FI"})
    check(
        text.axis_label, "string string", {("Oulu", "UTC+2"): "Oulu Local Time (UTC+2)"}
    )
    check(
        lambda a: text.default_if_empty(a, F.lit("UTC")),
        "string",
        {None: "UTC", "": "UTC", " ": " "},
    )
    check(text.escape_html, "string", {'<a b="&">': "&lt;a b=&quot;&amp;&quot;&gt;"})


def test_clip_floor_preserves_nulls(check):
    check(
        values.clip_floor, "double", {-1.0: 1.0, 0.1231: 1.0, 6.768: 6.768, None: None}
    )


def test_log_axis_max_covers_peak_value(check):
    cases = {
        1.0: 3,
        1000.0: 3,
        math.nextafter(1000.0, math.inf): 4,
        1e4: 4,
        99_999.0: 5,
        1e15: 15,
    }
    check(values.log_axis_max, "double", cases)


def test_value_at_threshold_gets_lower_level(check):
    cases = {
        ("Betula", -1.0): "Low",
        ("Betula", 10.0): "Low",
        ("Betula", 10.01): "Medium",
        ("Betula", 100.0): "Medium",
        ("Betula", 200.0): "High",
        ("Betula", 200.01): "Very High",
        ("Poaceae", 100.0): "High",
        ("Betula", None): None,
        ("betula", 500.0): None,
    }
    check(STANDARD_SPECIES.level, "string double", cases)


def test_unknown_species_keep_their_codes_and_have_no_bands(check):
    check(
        STANDARD_SPECIES.label, "string", {"64002": "Olive / Oliivi", "64017": "64017"}
    )
    check(STANDARD_SPECIES.code_of, "int", {62101: "Betula", 64017: "64017"})
    upper_bounds = {"Poaceae": [3.0, 50.0, 100.0, 1e9], "64017": []}
    check(lambda a: STANDARD_SPECIES.bands(a)["upper_edge"], "string", upper_bounds)
    check(SpeciesCatalog([]).lists, "string", {"Betula": False})


def test_bitset_spans_multiple_words_and_ignores_duplicates_and_nulls(spark):
    bitset = BitSet(range(-3, 130))
    members = [-3, 28, 60, 61, 124, 129]
    rows = [(i % 2, member) for i, member in enumerate([*members, *members, None])]
    grouped = create_local_dataframe(spark, rows, "half int, member int").groupBy(
        "half"
    )
    subsets_df = grouped.agg(bitset.collect(F.col("member")).alias("subset"))
    union_df = subsets_df.agg(bitset.union(F.col("subset")).alias("all"))
    size, absent = union_df.select(
        bitset.size(F.col("all")), bitset.absent(F.col("all"))
    ).first()
    assert (size, absent) == (
        6,
        [member for member in range(-3, 130) if member not in members],
    )
