"""A small synthetic test dataset covering edge cases that typical data lacks.

Runs overlap and start off the hour, the grid spans the equator and has an offset copy, a third of
the rows are skewed to one point and one name, and strings contain many special characters.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from aerogrid.functions.species import STANDARD_SPECIES
from aerogrid.sources.tables import TABLES
from tests import builders as build

HOT_POINT = (56.05, 10.05)
POINTS = [
    *(
        (56.05 + lat_step / 10, 9.95 + lon_step / 10)
        for lat_step in range(3)
        for lon_step in range(3)
    ),
    *((lat, lon) for lat in (-0.05, 0.05) for lon in (-0.05, 0.05)),
    (56.1, 10.1),
    (70.05, 31.4),
    (-2.0, 179.95),
]
SPECIES = [*build.SPECIES_CODES, "betula", "64017"]
VALUES = [
    -0.25,
    0.0,
    0.5,
    1.0,
    1.5,
    3.0,
    10.0,
    50.0,
    50.5,
    100.0,
    200.0,
    200.5,
    1000.0,
    2e9,
]
NAMES = [
    *(
        "Oulu",
        "OULU",
        " Oulu",
        "Oulu ",
        "Oulunsalo",
        "Åbo",
        "Abo",
        "Ii",
        "X",
        "",
        "Выборг",
    ),
    *(
        "a%b",
        "a_b",
        "a\\b",
        "a.b",
        "a(b)*",
        'Say "hi", ok',
        "Two\nlines",
        "<b>&",
        "Ou😀lu",
        "}",
    ),
]
SEARCH_INPUTS = [
    *(None, "", " \t\xa0", "o", "ou", "OU ", "oul", "å", "ÅB", "вы", "nowhere", "Oula"),
    *(
        "%%",
        "__",
        "_%_",
        "%u",
        "o%o",
        "o_l",
        "%a%b",
        "a\\",
        "a.",
        "a(",
        "ou_l",
        "two_l",
        "%",
        "o%",
    ),
]
TIMEZONES = [
    None,
    "",
    "Bad/Zone",
    "Europe/Helsinki",
    "Europe/Oslo",
    "Asia/Kolkata",
    "America/St_Johns",
]
COUNTRIES = ["FI", "FI", "SE", "fi", "RU"]


def write_edge_case_tables(data_dir: Path) -> str:
    rng = random.Random(7)
    tables = {
        "live_forecast": _generate_live_forecast(rng),
        "forecast_snapshots": _generate_snapshots(rng),
        "grid_messages": _generate_messages(rng),
        "cities": _generate_cities(rng),
        "gazetteer": _generate_gazetteer(rng),
        "city_requests": _generate_requests(rng),
        "named_locations": [
            {"name": name, "lat": lat, "lon": lon}
            for name, (lat, lon) in zip(
                NAMES, [HOT_POINT, (91.0, 0.0), (math.nan, 1.0), *POINTS]
            )
        ],
    }
    return _write_tables(data_dir, tables)


def write_empty_tables(data_dir: Path) -> str:
    return _write_tables(data_dir, {})


def _write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    columns = (
        "constituent_type",
        "grib_code",
        "display_label",
        "low",
        "medium",
        "high",
    )
    tables = tables | {
        "species": [dict(zip(columns, entry)) for entry in STANDARD_SPECIES.species],
        "allowed_countries": [{"country_code": "FI"}, {"country_code": "SE"}],
    }
    for name in TABLES:
        build.write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def _random_grid_point(rng: random.Random) -> tuple[float, float]:
    return HOT_POINT if rng.random() < 1 / 3 else rng.choice(POINTS)


def _random_value(rng: random.Random) -> float:
    return rng.choice(VALUES) if rng.random() < 0.5 else rng.randrange(4000) / 16


def _generate_live_forecast(rng: random.Random) -> list[dict]:
    start_dates = [build.START] * 4 + [
        datetime(2026, 3, 27, 6),
        datetime(2026, 3, 27, 0, 30),
    ]
    rows = [
        build.live_row(
            *_random_grid_point(rng),
            value=_random_value(rng),
            lead=rng.randrange(28, 64),
            code=rng.choice(SPECIES),
            start=rng.choice(start_dates),
        )
        for _ in range(5000)
    ]
    return rows + rows[:300]


def _generate_snapshots(rng: random.Random) -> list[dict]:
    def generate_run(
        run_id: str, day: int, num_rows: int = 1500, include_invalid: bool = False
    ) -> list[dict]:
        rows = []
        for _ in range(num_rows):
            lat, lon = (
                value + rng.choice([0, 1e-13, -1e-13])
                for value in _random_grid_point(rng)
            )
            lead = rng.choice([-6, *range(0, 103, 6)])
            code = rng.choice(SPECIES)
            start = datetime(2026, 3, day, rng.choice([0, 0, 0, 12]))
            rows.append(
                build.snapshot_row(
                    lat, lon, _random_value(rng), lead, code, start, run_id
                )
            )
        invalid_overrides = [
            *(
                {"constituent_value": invalid}
                for invalid in (None, math.nan, math.inf, -math.inf)
            ),
            *({"lat": invalid} for invalid in (9999.0, math.nan, -math.inf)),
            {"constituent_type": "x" * 51},
        ]
        return rows + [
            row | override
            for row, override in zip(
                rows, invalid_overrides * 20 if include_invalid else []
            )
        ]

    return [
        *generate_run("20260322_100000", 22),
        *generate_run("20260323_100000", 23, include_invalid=True),
        *generate_run("20260324_100000", 24),
        *generate_run("20260324_240000", 24),
        *(
            row | {"lon": 1000.0}
            for row in generate_run("20260325_090000", 25, num_rows=5)
        ),
        *generate_run("20260325_100000", 25, num_rows=999),
        *generate_run("20260327_100000", 27),
        *generate_run("20260328_120000", 23),
    ]


def _generate_messages(rng: random.Random) -> list[dict]:
    def generate_delivery(
        run_id: str, run_date: int, num_leads: int = 14
    ) -> list[dict]:
        lats, lons = ([list(axis[:8]), list(axis[8:])] for axis in zip(*POINTS))
        return [
            build.message_row(
                run_id, code, run_date, forecast_time=lead * 8, lats=lats, lons=lons
            )
            | {"grid_values": [[_random_value(rng) for _ in row] for row in lats]}
            for code in SPECIES
            for lead in range(num_leads)
        ]

    invalid_overrides = [
        {"run_date": 20260230},
        {"run_hour": 24},
        {"run_hour": -1},
        {"grid_values": [[1.0], [2.0, 3.0, 4.0]]},
        {"grid_values": [[1.0, 2.0], None]},
        {"lats": [[60.15, None], [60.05, 60.05]]},
        {"lats": [], "lons": [], "grid_values": []},
    ]
    rows = [
        *generate_delivery("20260330_100000", 20260330),
        *generate_delivery("20260330_110000", 20260330),
        *(
            build.message_row("20260330_110000", run_date=20260330) | override
            for override in invalid_overrides
        ),
        *generate_delivery("20260331_100000", 20260331),
        build.message_row("20260331_100000", run_date=20260331, value=math.nan),
        *generate_delivery("20260331_110000", 20260331, num_leads=1),
    ]
    return [row | {"message_id": i} for i, row in enumerate(rows + rows[:5])]


def _random_position(rng: random.Random) -> tuple[float, float]:
    lat, lon = _random_grid_point(rng)
    return round(lat + rng.randrange(-5, 6) / 100, 5), round(
        lon + rng.randrange(-5, 6) / 100, 5
    )


def _random_place_attributes(rng: random.Random) -> dict:
    return {
        "country_code": rng.choice(COUNTRIES),
        "admin1_code": rng.choice([None, "", "01"]),
        "population": rng.choice([None, 0, 500, 500, 90_000]),
        "timezone": rng.choice(TIMEZONES),
    }


def _random_name(rng: random.Random) -> str:
    return "Oulu" if rng.random() < 1 / 3 else rng.choice(NAMES)


def _generate_cities(rng: random.Random) -> list[dict]:
    return [
        build.city_row(
            i * 3,
            _random_name(rng),
            _random_position(rng),
            rng.choice([_random_grid_point(rng)] * 6 + [(1, 1)]),
        )
        | {
            "id": 1000 - i,
            "ascii_name": _random_name(rng),
            **_random_place_attributes(rng),
        }
        for i in range(70)
    ]


def _generate_gazetteer(rng: random.Random) -> list[dict]:
    rows = [
        build.place_row(
            i * 2,
            *_random_position(rng),
            _random_name(rng),
            **_random_place_attributes(rng),
        )
        for i in range(120)
    ]
    overrides = [
        *(
            {name: None}
            for name in ("name", "asciiname", "country_code", "latitude", "longitude")
        ),
        *(
            {"latitude": lat}
            for lat in (math.nan, math.inf, 90.0, 90.1, 1000.0, 70.050001)
        ),
        *({"name": "😀" * length} for length in (200, 201)),
        {"asciiname": "a" * 201, "country_code": "FIN"},
        {"admin1_code": "1" * 21},
        {"timezone": "z" * 41},
        {"latitude": -2.0, "longitude": -180.0},
    ]
    edge_cases = [
        build.place_row(2**33 + i, *HOT_POINT) | override
        for i, override in enumerate(overrides)
    ]
    return rows + edge_cases + rows[:10] + edge_cases[:3]


def _generate_requests(rng: random.Random) -> list[dict]:
    rows = [
        build.request_row(
            i,
            rng.choice([_random_name(rng), rng.choice(SEARCH_INPUTS)]),
            rng.choice(["cities", "plots", "plot", "health"]),
            datetime(2026, 3, 22) + timedelta(minutes=30 * rng.randrange(400)),
        )
        for i in range(400)
    ]
    search_requests = [
        build.request_row(1000 + i, text, "cities")
        for i, text in enumerate(SEARCH_INPUTS)
    ]
    return rows + search_requests + rows[:40]
