from random import Random

import pytest

from aerogrid.llm import batching, shared_keys
from aerogrid.llm.substrings import difference_cover, remove_repeated_passages
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    generate_words,
    split_words,
    create_dataframe,
    with_conflicting_columns,
)


def brute_force_duplicate_substrings(rows, width):
    def enumerate_windows(text):
        words = split_words(text)
        return enumerate(
            tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)
        )

    min_id_by_window = {}
    for doc_id, text in rows:
        for _, window in enumerate_windows(text) if doc_id is not None else ():
            min_id_by_window[window] = min(min_id_by_window.get(window, doc_id), doc_id)
    expected = []
    for doc_id, text in rows:
        doc_windows = enumerate_windows(text) if doc_id is not None else ()
        duplicate_starts = [
            pos for pos, window in doc_windows if min_id_by_window[window] < doc_id
        ]
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(width)
        }
        retained_words = [
            word
            for pos, word in enumerate(split_words(text))
            if pos not in removed_positions
        ]
        expected.append(
            (
                doc_id,
                len(retained_words) + len(removed_positions),
                len(removed_positions),
                " ".join(retained_words),
            )
        )
    return expected


@pytest.mark.parametrize("period", [1, 2, 3, 7, 13, 20, 31])
def test_difference_cover_generates_all_residues(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 1 + (2 * period) ** 0.5


def test_removes_full_windows_at_all_offsets_and_keeps_shorter_matches(spark):
    rows = []
    for case in range(2 * 49):
        passage = generate_words(case, 13 if case < 49 else 12, 10**9)
        for offset in (case % 7, case // 7 % 7):
            padding = generate_words(1000 + len(rows), offset + case % 3, 10**9)
            rows.append(
                (len(rows), " ".join(padding[:offset] + passage + padding[offset:]))
            )
    deduplicated_rows = collect_sorted_rows(
        remove_repeated_passages(create_dataframe(spark, rows))
    )
    assert [n_removed for _, _, n_removed, _ in deduplicated_rows] == [0, 13] * 49 + [
        0,
        0,
    ] * 49
    assert_same_rows(deduplicated_rows, brute_force_duplicate_substrings(rows, 13))


@pytest.mark.parametrize(("width", "period"), [(13, 7), (5, 5), (1, 1)])
def test_dense_repeats_and_hot_keys_match_brute_force(
    spark, monkeypatch, width, period
):
    monkeypatch.setattr(batching, "SLICE_BYTES", 1500)
    monkeypatch.setattr(shared_keys, "BUCKET_CROWD", 5)
    monkeypatch.setattr(shared_keys, "BUCKET_ENTRIES", 300)
    rng = Random(width)
    shared_words = generate_words(1, 30)
    rows = [
        (
            rng.randrange(-(2**63), 2**63),
            " ".join(generate_words(n, n % 90, 2) + shared_words[: n % 3 * 15]),
        )
        for n in range(400)
    ]
    deduplicated_df = remove_repeated_passages(
        create_dataframe(spark, rows), width, period
    )
    assert_same_rows(deduplicated_df, brute_force_duplicate_substrings(rows, width))


def test_handles_edge_case_rows(spark):
    passage = " ".join(generate_words(1, 20))
    long_text = " ".join(generate_words(2, 400_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (None, passage),
        (4, f"{passage} {passage}"),
        (4, f"{passage} {passage}"),
        (5, passage.replace(" ", "\n\t")),
        (5, "other words under a repeated id"),
        (6, passage.upper()),
        (7, passage.replace(" ", " ")),
        (8, "😀 ä \x00 " * 9 + "x" * 100_000),
        (9, "😀 ä \x00 " * 9 + "x" * 99_999 + "y"),
        (10, long_text),
        (11, f"new {long_text[5000:]}"),
        (None, None),
    ]
    deduplicated_df = remove_repeated_passages(
        with_conflicting_columns(create_dataframe(spark, rows))
    )
    assert deduplicated_df.columns == ["doc_id", "n_words", "n_removed", "kept_text"]
    assert_same_rows(deduplicated_df, brute_force_duplicate_substrings(rows, 13))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_same_rows(
        remove_repeated_passages(create_dataframe(spark, rows)),
        brute_force_duplicate_substrings(rows, 13),
    )
