import hashlib

import pytest

import corpus_pipeline
from aerogrid.llm import queries
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import create_dataframe, with_conflicting_columns

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Synthetic password, used only for testing.
LEAKED_SECRET = "password=" + hashlib.sha1(b"grass").hexdigest()[:20]


@pytest.fixture(scope="module")
def texts(spark, sample_dir):
    """Return two English and two French benchmark items in reverse word order, plus one leaked verbatim."""
    benchmark_texts = [
        text
        for (text,) in collect_sorted_rows(
            queries.read(spark, sample_dir, "benchmark"), "text"
        )
    ]
    samples = [
        [text for text in benchmark_texts if f" {word} " in text][:2]
        for word in ("the", "le")
    ]
    return [" ".join(text.split()[::-1]) for text in samples[0] + samples[1]] + [
        samples[0][0]
    ]


def test_each_stage_transforms_edge_case_rows(spark, sample_dir, tmp_path, texts):
    english, other_english, french, other_french, benchmark_text = texts
    long_text = " ".join([other_french] * 3000)
    rows = [
        (1, english, "en", "src0", len(english)),
        (1, english, "en", "src0", len(english)),
        (2, english.upper(), "en", "src1", None),
        (3, None, "en", "src1", None),
        (4, "", None, None, 0),
        (5, "12 + 3", "fr", "src1", 6),
        (None, french, "fr", None, None),
        (6, long_text, None, "src4", len(long_text)),
        (7, benchmark_text, "en", "src0", len(benchmark_text)),
        (
            8,
            f"{other_english} {LEAKED_SECRET}",
            "en",
            "src9",
            len(other_english) + 1 + len(LEAKED_SECRET),
        ),
    ]
    docs_df = with_conflicting_columns(create_dataframe(spark, rows, DOCUMENT_SCHEMA))
    columns, ids_per_stage = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, sample_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs_df.columns == columns
        ids_per_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]
        )
    assert ids_per_stage == [
        [None, 1, 1, 2, 6, 7, 8],
        [None, 1, 6, 7, 8],
        [None, 1, 6, 8],
        [None, 1, 6, 8],
    ]

    redacted_text = f"{other_english} password=<secret>"
    updated_rows = [
        (6, long_text, "fr", "src4", len(long_text)),
        (8, redacted_text, "en", "src9", len(redacted_text)),
    ]
    assert_same_rows(docs_df.select(columns[:5]), [rows[0], rows[6], *updated_rows])
    mixed_rows = collect_sorted_rows(
        corpus_pipeline.mix_sources(spark, docs_df, sample_dir), "doc_id", "domain"
    )
    assert set(mixed_rows) == {(None, "web"), (1, "web"), (6, "news"), (8, "forums")}


def test_handles_empty_input(spark, sample_dir, tmp_path):
    create_dataframe(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    queries.read(spark, sample_dir, "benchmark").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_sample_corpus_is_cleaned_and_mixed_to_target_weights(spark, sample_dir):
    mixed_df = corpus_pipeline.run(spark, sample_dir)
    tokens_by_domain = dict(mixed_df.groupBy("domain").sum("n_tokens").collect())
    for domain, weight in queries.MIX_LEVELS[0].weights.items():
        assert tokens_by_domain[domain] / sum(
            tokens_by_domain.values()
        ) == pytest.approx(weight, abs=0.03)
    assert mixed_df.count() == mixed_df.select("text", "epoch").distinct().count() > 500
    assert mixed_df.filter(mixed_df.text.rlike("AKIA|password=[0-9a-f]")).isEmpty()
