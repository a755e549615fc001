import hashlib
import random
import re
from collections import Counter

from aerogrid.operators import autocomplete, search, spelling
from aerogrid.operators.autocomplete import suggest
from aerogrid.operators.spelling import find_fuzzy_matches
from aerogrid.plans.name_store import NameStore
from aerogrid.session import create_local_dataframe
from tests.brute_force import edit_distance
from tests.builders import city_row, request_row, create_dataframe
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_rows


def test_suggestions_match_ascii_names_and_require_two_characters(spark):
    cities = [
        city_row(1, "Helsinki", population=9),
        city_row(2, "Hämeenlinna", ascii_name="Hameenlinna"),
    ]
    query_texts = ["h", " HE ", "hä", "h_", "%linn", "h%%", "%%"]
    requests = [request_row(i, text, "cities") for i, text in enumerate(query_texts)]
    result = suggest(
        create_dataframe(spark, "city_requests", requests),
        create_dataframe(spark, "cities", cities),
    )
    all_labels = ["Helsinki, FI", "Hämeenlinna, FI"]
    expected_labels = [
        [],
        all_labels[:1],
        [],
        all_labels,
        all_labels[1:],
        all_labels,
        all_labels,
    ]
    assert collect_sorted_rows(result, "request_id", "position", "label") == [
        (i, *entry)
        for i, labels in enumerate(expected_labels)
        for entry in enumerate(labels, 1)
    ]


def test_wildcard_suggestions_match_brute_force(spark, either_size):
    rng = random.Random(11)
    names = ["".join(rng.choices("aabö😀%", k=rng.randrange(9))) for _ in range(300)]
    query_texts = [
        "".join(rng.choices("aabö😀%%_", k=rng.randrange(2, 7))) for _ in range(600)
    ]
    expected = []
    for i, text in enumerate(query_texts):
        regex = re.compile(text.replace("%", ".*").replace("_", "."))
        matching_ids = [
            geoname_id for geoname_id, name in enumerate(names) if regex.match(name)
        ]
        expected += [(i, *entry) for entry in enumerate(matching_ids[:10], 1)]
    requests = [request_row(i, text, "cities") for i, text in enumerate(query_texts)]
    cities = [city_row(*entry) for entry in enumerate(names)]
    result = suggest(
        create_dataframe(spark, "city_requests", requests),
        create_dataframe(spark, "cities", cities),
    )
    assert (
        collect_sorted_rows(result, "request_id", "position", "geoname_id") == expected
    )


def test_resolves_most_populous_city_by_name_or_ascii_name(spark):
    cities = [
        city_row(1, "Ii", population=None),
        city_row(2, "Ii", population=0),
        city_row(3, "II", population=0),
        city_row(4, "Åbo", ascii_name="Abo", timezone=""),
        city_row(5, "", ascii_name="Nameless"),
    ]
    query_texts = ["ii", "ÅBO", "abo\t", "NAMELESS", "Äbo", " ", None]
    requests = create_dataframe(
        spark,
        "city_requests",
        (request_row(*entry) for entry in enumerate(query_texts)),
    )
    unique_requests = search.deduplicate_requests(requests, search.FORECAST_ENDPOINTS)
    result = search.resolve_requests(
        unique_requests, create_dataframe(spark, "cities", cities)
    )
    assert collect_sorted_rows(
        result, "request_id", "status", "geoname_id", "city", "timezone"
    ) == [
        (0, "ok", 2, "Ii", "Europe/Helsinki"),
        (1, "ok", 4, "Åbo", "UTC"),
        (2, "ok", 4, "Åbo", "UTC"),
        (3, "ok", 5, "NAMELESS", "Europe/Helsinki"),
        (4, "not_found", None, None, None),
        (5, "missing_city", None, None, None),
        (6, "missing_city", None, None, None),
    ]


def test_fuzzy_search_matches_brute_force(spark):
    rng, alphabet = random.Random(8), "abcö😀"

    def add_typos(name):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice([*alphabet, ""])
                + name[pos + rng.randrange(2) :]
            )
        return name

    lengths = [0, 1, 2, 3, 3, 5, 5, 5, 8, 8, 30, 31, 32, 33, 34, 35, 60]
    names = ["".join(rng.choices(alphabet, k=length)) for length in lengths * 2]
    cities = [
        city_row(
            i,
            name.upper(),
            ascii_name=add_typos(name),
            population=rng.choice([None, 1, 2]),
        )
        for i, name in enumerate(names)
    ]
    query_texts = [add_typos(rng.choice(names)) for _ in range(500)] + ["z" * 255]

    spellings = [
        (city[column].lower(), -(city["population"] or 0), city["geoname_id"])
        for city in cities
        for column in ("name", "ascii_name")
        if city[column]
    ]
    expected = []
    for text, count in Counter(filter(None, query_texts)).items():
        candidates = (
            entry for entry in spellings if abs(len(entry[0]) - len(text)) <= 2
        )
        scored = (
            (edit_distance(text, name), *tie_breakers)
            for name, *tie_breakers in candidates
        )
        distance, _, geoname_id = min(scored, default=(3, 0, 0))
        if distance:
            best_match = (geoname_id, distance) if distance <= 2 else (None, None)
            expected.append((text, count, *best_match))
    requests = create_dataframe(
        spark,
        "city_requests",
        (request_row(*entry) for entry in enumerate(query_texts)),
    )
    result = find_fuzzy_matches(
        requests.union(requests), create_dataframe(spark, "cities", cities)
    )
    assert_same_rows(result, expected)


def test_wildcard_candidates_are_selected_by_rarest_substring(spark, either_size):
    cities = create_dataframe(
        spark, "cities", (city_row(i, f"Ba{i:03d}a") for i in range(300))
    )
    pattern_rows = [(f"%a%{i:03d}_",) for i in range(600)]
    patterns = create_local_dataframe(spark, pattern_rows, "pattern string")
    assert autocomplete.find_candidates(patterns, cities).count() == 300


def test_long_names_with_common_prefix_avoid_all_pairs_comparison(spark):
    def make_name(i):
        return f"the free and most serene republic of {hashlib.md5(bytes(i)).hexdigest()[:8]}"

    city_count = 150
    cities = create_dataframe(
        spark, "cities", (city_row(i, make_name(i)) for i in range(city_count))
    )
    query_texts = [
        make_name(i).replace("free", "fre")[:-1] + "?" for i in range(city_count)
    ]
    requests = create_dataframe(
        spark,
        "city_requests",
        (request_row(*entry) for entry in enumerate(query_texts)),
    )
    expected = [(text, 1, i, 2) for i, text in enumerate(query_texts)]
    assert_same_rows(find_fuzzy_matches(requests, cities), expected)

    names = cities.selectExpr("name AS spelling", "geoname_id", "population")
    pairs = spelling.generate_candidates(
        requests.selectExpr("query_text AS search_text"), names
    )
    assert pairs.count() < 4 * city_count


def test_name_and_prefix_lookups_use_predicate_pushdown(spark, tmp_path):
    cities = [
        city_row(1, "Åbo", ascii_name="Abo", population=5),
        city_row(2, "ABO", ascii_name="Zabo", population=9),
        city_row(3, "Aboa"),
        city_row(4, "A%"),
    ]
    store = NameStore(spark, str(tmp_path))
    store.publish(create_dataframe(spark, "cities", cities))
    lookups = [
        (store.named("åBO"), [1], "EqualTo(search_text,åbo)"),
        (store.named("abo"), [2], "EqualTo(search_text,abo)"),
        (store.starting_with("AB"), [1, 3], "StringStartsWith(search_text,ab)"),
        (store.starting_with("a%"), [4], "StringStartsWith(search_text,a%)"),
    ]
    for result, expected_ids, pushed_filter in lookups:
        assert collect_sorted_rows(result, "position", "geoname_id") == list(
            enumerate(expected_ids, 1)
        )
        assert pushed_filter in get_physical_plan(result)
