"""Tests for PII detection. All addresses and numbers are synthetic."""

import hashlib
import re
from random import Random

from aerogrid.llm import queries
from aerogrid.llm.personal_data import find_personal_data
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import create_dataframe, with_conflicting_columns


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_base_spans(text):
    return [
        (kind, *match.span())
        for kind, (regex, is_valid) in BASE_DETECTORS.items()
        for match in re.finditer(regex, text or "")
        if is_valid(match[0])
    ]


def collect_spans(df, base):
    return [
        (
            doc_id,
            sorted(
                (span["kind"], span["start"], span["end"])
                for span in spans
                if span["base"] == base
            ),
        )
        for doc_id, spans in collect_sorted_rows(df)
    ]


def collect_discovered_values(spark, texts, **options):
    result_df = find_personal_data(
        create_dataframe(spark, list(enumerate(texts))), **options
    )
    discovered_spans = collect_spans(result_df, base=False)
    return {
        (kind, texts[doc_id][start:end])
        for doc_id, spans in discovered_spans
        for kind, start, end in spans
    }


def test_base_spans_match_reference_regexes_on_random_fragments(spark):
    rng = Random(0)
    fragments = [
        *"..@@+- ()_9\n",
        "😀",
        "ab",
        "1.2",
        "255",
        "256",
        "007",
        "a@b.c",
        "+1 (555) 010",
    ]
    fragments += ["4111111111111111", "4111-1111 1111-1111", "10.0.0.1", "Éx", "1234"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)]
    result_df = find_personal_data(create_dataframe(spark, list(enumerate(texts))))
    assert collect_spans(result_df, base=True) == [
        (i, sorted(find_base_spans(text))) for i, text in enumerate(texts)
    ]


def test_trusted_patterns_find_identifiers_missed_by_base_detectors(spark):
    texts = [f"Please ring us, tel: +358 40 555 01{n:02d} any day" for n in range(30)]
    texts += [f"Write to user{n}@example.org" for n in range(30)]
    texts += [f"The server 10.0.0.{n}" for n in range(30)]
    texts += [f"Order number 555 7{n:03d} was sent" for n in range(30)]
    texts += [
        "Tel: 040 555 0199",
        "write to kim [at] example [dot] org",
        "The server 10.0.0.999",
    ]
    texts += ["Write to room-101", "Order number +358 40 555 0100 was sent"]
    assert collect_discovered_values(spark, texts) == {
        ("phone", "040 555 0199"),
        ("email", "kim [at] example [dot] org"),
    }


def test_discovered_values_bootstrap_new_patterns_in_later_iterations(spark):
    texts = [f"patient PX-{n:04d}" for n in range(300)]
    texts += [f"chart PX-{n:04d}" for n in range(270, 300)] + ["chart QQ-7777"]
    seed_rows = [("record", f"PX-{n:04d}") for n in range(270)] + [
        (None, "QQ-7777"),
        ("record", None),
    ]
    seeds_df = create_dataframe(spark, seed_rows, "kind string, value string")
    first_iteration_values = collect_discovered_values(
        spark, texts, seeds=seeds_df, iterations=1
    )
    assert first_iteration_values == {("record", f"PX-{n:04d}") for n in range(300)}
    assert collect_discovered_values(
        spark, texts, seeds=seeds_df
    ) == first_iteration_values | {("record", "QQ-7777")}


def test_handles_edge_case_rows(spark, either_size, native_only):
    phone_text = "call +1 555 010 9999"
    cases = [
        (None, "😀 A@b.cc", [("email", 2, 8)]),
        (1, None, []),
        (2, "", []),
        *[(3, phone_text, [("phone", 5, 20)])] * 40,
        (4, "call 555 010 1111", []),
        (5, "7" * 300_000 + " and 1.2.3.4 @", [("ip", 300_005, 300_012)]),
        (6, "a@b" + ".c" * 100_000, [("email", 0, 200_003)]),
        (7, "1 " * 200_000 + "1x", []),
        (
            8,
            "1.1.1.1, " * 5_000,
            [("ip", start, start + 7) for start in range(0, 45_000, 9)],
        ),
    ]
    result_df = find_personal_data(
        with_conflicting_columns(create_dataframe(spark, [case[:2] for case in cases]))
    )
    assert collect_spans(result_df, base=True) == [
        (doc_id, spans) for doc_id, _, spans in cases
    ]
    assert not any(spans for _, spans in collect_spans(result_df, base=False))


def test_handles_empty_input(spark):
    assert find_personal_data(create_dataframe(spark, [])).collect() == []


def test_sample_corpus_contains_only_base_spans(spark, sample_dir):
    expected = []
    for doc_id, text in collect_sorted_rows(
        queries.read(spark, sample_dir), "doc_id", "text"
    ):
        spans = find_base_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_DETECTORS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(queries.personal_data_spans(spark, sample_dir), expected)
