from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from aerogrid.llm.mixing import MixLevel, allocate_leaf_budgets, mix_sources
from tests.compare import collect_sorted_rows
from tests.llm.corpus import create_dataframe, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
LEVELS = [MixLevel("lang", {"en": 1, "fi": 1}), MixLevel("source", {"big": 3})]
NESTED_LEVELS = [
    MixLevel("domain", {"web": 1, "books": 1, "spam": 0}),
    MixLevel("lang", {"en": 3}),
    MixLevel("source"),
]
AVAILABLE_BY_GROUP = {
    "books en a": 10,
    "books en b": 100,
    "books fi c": 40,
    "web en d": 1000,
    "spam en e": 9,
}


@pytest.mark.parametrize(
    ("budget", "shares"),
    [
        (80, [15, 15, 10, 40]),
        (400, [20, 130, 50, 200]),
        (592, [20, 200, 76, 296]),
        (1000, [20, 200, 80, 700]),
        (9999, [20, 200, 80, 2000]),
        (0, [0, 0, 0, 0]),
    ],
)
def test_reallocates_unused_budget_to_siblings_before_ancestors(spark, budget, shares):
    rows = [
        (path.split(), available_tokens)
        for path, available_tokens in AVAILABLE_BY_GROUP.items()
    ]
    leaves_df = create_dataframe(spark, rows, "path array<string>, supply bigint")
    allocations = (
        allocate_leaf_budgets(leaves_df, NESTED_LEVELS, budget, max_epochs=2)
        .orderBy("path")
        .collect()
    )
    assert [row.budget for row in allocations] == shares


def test_fills_each_leaf_budget_in_epoch_and_seeded_hash_order(spark, either_size):
    rows = [
        (
            n,
            "word " * (1 + n * n % 23),
            "fi" if n % 9 == 0 else "en",
            "big" if n % 4 else "small",
        )
        for n in range(900)
    ]
    docs_df = create_dataframe(spark, rows, DOCUMENT_SCHEMA)
    mixed_rows = mix_sources(
        docs_df.repartition(5), LEVELS, budget=7001, seed=5
    ).collect()
    budgets = {(row.lang, row.source): row.leaf_budget for row in mixed_rows}
    assert sum(budgets.values()) == 7001

    token_count = F.size(F.split(F.trim("text"), " ")).cast("bigint")
    epochs_df = docs_df.withColumn(
        "epoch", F.explode(F.lit(list(range(4))).cast("array<bigint>"))
    )
    sort_key = F.xxhash64(F.lit(5), "epoch", F.xxhash64("doc_id"), token_count)
    sampled_tokens, expected = Counter(), []
    for row in epochs_df.orderBy("epoch", sort_key).collect():
        if sampled_tokens[row.lang, row.source] < budgets[row.lang, row.source]:
            sampled_tokens[row.lang, row.source] += len(row.text.split())
            expected.append((row.doc_id, row.epoch))
    assert sorted((row.doc_id, row.epoch) for row in mixed_rows) == sorted(expected)
    assert max(epoch for _, epoch in expected) > 1


def test_changing_seed_changes_sample_but_preserves_proportions(spark):
    docs_df = create_dataframe(
        spark,
        [(n, "x", "en", "big" if n % 2 else "small") for n in range(400)],
        DOCUMENT_SCHEMA,
    )
    mixes = [
        collect_sorted_rows(
            mix_sources(docs_df, LEVELS, 500, seed=seed, tokens=F.lit(5)),
            "source",
            "doc_id",
        )
        for seed in (0, 1)
    ]
    assert mixes[0] != mixes[1]
    assert all(
        Counter(row[0] for row in mix) == {"big": 75, "small": 25} for mix in mixes
    )


def test_handles_edge_case_rows(spark, native_only):
    rows = [
        (1, None, "en", "a"),
        (2, " ", "en", "a"),
        (3, "long " * 200_000, "en", "a"),
        (4, "one two", None, "en"),
        (4, "one two", None, "en"),
        (None, "one two three", "en", None),
    ]
    docs_df = with_conflicting_columns(
        create_dataframe(spark, rows, DOCUMENT_SCHEMA)
    ).withColumn("epoch", F.lit("old"))
    mixed_df = mix_sources(docs_df, LEVELS, budget=12)
    assert mixed_df.columns == [*docs_df.columns, "n_tokens", "leaf_budget"]
    rows_by_doc_id = defaultdict(list)
    for doc_id, *values in collect_sorted_rows(
        mixed_df, "doc_id", "epoch", "n_tokens", "leaf_budget", "plan"
    ):
        rows_by_doc_id[doc_id].append(tuple(values))
    assert rows_by_doc_id == {
        3: [(0, 200_000, 3, "extra")],
        None: [(0, 3, 3, "extra")],
        4: [(0, 2, 6, "extra")] * 2 + [(1, 2, 6, "extra")] * 2,
    }
    assert (
        mix_sources(create_dataframe(spark, [], DOCUMENT_SCHEMA), LEVELS).collect()
        == []
    )
