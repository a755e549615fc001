from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerogrid.llm import crowds, jaccard, linkage, shared_keys
from aerogrid.llm.parity_sketch import Sketcher
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    apply_random_edits,
    fold_case,
    find_connected_components,
    generate_words,
    split_words,
    create_dataframe,
    with_conflicting_columns,
)

TEXT = " ".join(generate_words(1, 60))
LONG = generate_words(2, 120_000)
NEAR_DUPLICATE_ROWS = [
    (n, " ".join([*generate_words(1, 100), f"visitor{n}"])) for n in range(1000)
]
EDGE_CASE_ROWS = [
    (1, None),
    (2, None),
    (3, ""),
    (4, " \n"),
    (4, " \n"),
    (5, "Two words"),
    (6, "two\tWORDS "),
    (7, "Ä"),
    (8, "ä"),
    (None, TEXT),
    (9, TEXT),
    (9, TEXT),
    (10, f"{TEXT} more"),
    (10, "another text under the same id"),
    (None, "no id at all"),
    (11, " ".join(LONG)),
    (12, " ".join(apply_random_edits(LONG, 500, 0))),
]


def build_shingles(text, width):
    words = split_words(fold_case(text))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def meets_jaccard_threshold(a, b, threshold):
    return bool(a) and len(a & b) >= Fraction(str(threshold)) * (
        len(a) + len(b) - len(a & b)
    )


def brute_force_clusters(rows, width, threshold):
    ids = [row[0] for row in rows]
    shingle_sets = [build_shingles(text, width) for _, text in rows]
    components = find_connected_components(
        ids,
        lambda a, b: meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], threshold
        ),
    )
    return [
        (doc_id, len(shingles), *component)
        for doc_id, shingles, component in zip(ids, shingle_sets, components)
    ]


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 400), st.integers(0, 100), st.sampled_from([0.5, 0.8, 0.85, 1.0]))
def test_similar_sets_share_required_number_of_sketch_cells(size, start, threshold):
    words = [f"w{i}" for i in range(start, start + int(size / threshold + 1e-9))]
    sketcher = Sketcher(1, threshold)
    texts = [" ".join(words[:size]), " ".join(words)]
    batches = [pa.record_batch({"text": [text.encode()]}) for text in texts]
    shared_cells = set.intersection(
        *(set(sketcher.cells(batch)[1].tolist()) for batch in batches)
    )
    required_small, required_large = (
        profile["needed"][0].as_py() for profile in sketcher.profiles(batches)
    )
    assert any(
        sum(key & 1 == parity for key in shared_cells)
        >= max(required_small[parity], required_large[parity], 1)
        for parity in (0, 1)
    )


def generate_similarity_corpus():
    texts = [
        apply_random_edits(generate_words(n % 25, 4 + n % 25 * 9), n % 6, n)
        for n in range(150)
    ]
    texts += [apply_random_edits(generate_words(99, 150), n % 7, n) for n in range(120)]
    texts += [generate_words(98, 400)[5 * n : 5 * n + 100] for n in range(50)]
    texts += [generate_words(97, 70) + generate_words(n, n % 20) for n in range(60)]
    texts += [generate_words(96, 200)[:n] for n in range(1, 120, 2)]
    return [((i * 7919) % 1009 - 500, " ".join(words)) for i, words in enumerate(texts)]


@pytest.fixture
def small_chunks(monkeypatch):
    monkeypatch.setattr(jaccard, "CHUNK_TEXTS", 16)
    monkeypatch.setattr(shared_keys, "BUCKET_CROWD", 6)


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (5, 0.8), (1, 0.5)])
def test_clusters_chains_and_templates_match_brute_force(
    spark, small_chunks, width, threshold
):
    rows = generate_similarity_corpus()
    result_df = jaccard.cluster_by_jaccard(
        create_dataframe(spark, rows), width, threshold
    )
    assert_same_rows(result_df, brute_force_clusters(rows, width, threshold))


def test_deduplication_keeps_min_id_per_component(spark, small_chunks):
    rows = generate_similarity_corpus()
    min_ids = {(min_id,) for _, _, min_id, _ in brute_force_clusters(rows, 5, 0.8)}
    deduplicated_df = jaccard.drop_near_duplicates(create_dataframe(spark, rows))
    assert_same_rows(deduplicated_df.select("doc_id"), list(min_ids))


@pytest.fixture
def pairs(small_chunks, monkeypatch):
    """Record an upper bound on pairwise comparisons for each group compared in tiles."""
    pair_counts = []

    def compare_in_tiles_spy(members_df, *args):
        group_sizes_df = members_df.groupBy("group").agg(
            F.count_if(~F.col("visitor")), F.count("*")
        )
        pair_counts.extend(
            home_count * size for _, home_count, size in group_sizes_df.collect()
        )
        return linkage.compare_in_tiles(members_df, *args)

    monkeypatch.setattr(crowds, "compare_in_tiles", compare_in_tiles_spy)
    return pair_counts


def test_near_duplicates_are_compared_only_with_pivot(spark, pairs):
    result_df = jaccard.cluster_by_jaccard(create_dataframe(spark, NEAR_DUPLICATE_ROWS))
    assert_same_rows(result_df, [(n, 97, 0, 999) for n in range(1000)])
    assert sum(pairs) <= 10 * len(NEAR_DUPLICATE_ROWS)


def test_deduplicating_large_cluster_uses_linear_comparisons(spark, pairs):
    assert_same_rows(
        jaccard.drop_near_duplicates(create_dataframe(spark, NEAR_DUPLICATE_ROWS)),
        NEAR_DUPLICATE_ROWS[:1],
    )
    assert 0 < sum(pairs) <= 10 * len(NEAR_DUPLICATE_ROWS)


def test_jaccard_threshold_is_inclusive(spark):
    first = generate_words(1, 103, 10**9)
    second = generate_words(2, 103, 10**9)
    rows = list(enumerate(map(" ".join, [first, first[:88], second, second[:87]])))
    result_df = jaccard.cluster_by_jaccard(create_dataframe(spark, rows), 4, 0.85)
    assert collect_sorted_rows(result_df) == [
        (0, 100, 0, 1),
        (1, 85, 0, 1),
        (2, 100, 2, 0),
        (3, 84, 3, 0),
    ]


def test_handles_edge_case_rows(spark):
    result_df = jaccard.cluster_by_jaccard(
        with_conflicting_columns(create_dataframe(spark, EDGE_CASE_ROWS))
    )
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert_same_rows(result_df, brute_force_clusters(EDGE_CASE_ROWS, 5, 0.8))


def test_deduplication_keeps_one_row_per_component(spark, either_size):
    docs_df = with_conflicting_columns(create_dataframe(spark, EDGE_CASE_ROWS))
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        row for i, row in enumerate(EDGE_CASE_ROWS) if i not in (6, 9, 11, 12, 16)
    ]
    assert_same_rows(
        deduplicated_df,
        [row + ("extra",) * (len(docs_df.columns) - 2) for row in expected],
    )


def test_handles_empty_input(spark):
    assert jaccard.cluster_by_jaccard(create_dataframe(spark, [])).collect() == []
