import pytest
from pyspark.sql import functions as F

from aerogrid.llm import queries
from aerogrid.llm.language import fit_dictionaries, identify_language
from tests.compare import collect_sorted_rows
from tests.llm.corpus import create_dataframe, with_conflicting_columns

LABELLED_SCHEMA = "lang string, text string"
ENGLISH = "The birch trees are flowering early this year, and the wind carries their pollen north."
FINNISH = "Koivut kukkivat tänä vuonna aikaisin, ja tuuli kuljettaa niiden siitepölyä pohjoiseen."


def test_held_out_documents_have_high_accuracy_and_low_rejection_rate(
    spark, sample_dir
):
    result_df = queries.document_languages(spark, sample_dir).join(
        queries.read(spark, sample_dir), "doc_id"
    )
    rows = (
        result_df.filter("held_out")
        .select("lang", "lang_pred", "score", "rejected")
        .collect()
    )
    assert 250 < len(rows) < 420
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.98 * len(rows)
    assert sum(row.rejected for row in rows) <= 0.01 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)


def test_held_out_labels_do_not_affect_predictions(spark, sample_dir, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    masked_lang = F.when(is_held_out, "xx").otherwise(F.col("lang"))
    docs_df = queries.read(spark, sample_dir).withColumns(
        {"lang": masked_lang, "source": F.lit("x")}
    )
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    before_df, after_df = (
        queries.document_languages(spark, path) for path in (sample_dir, str(tmp_path))
    )
    assert collect_sorted_rows(before_df) == collect_sorted_rows(after_df)


def test_handles_edge_case_rows(spark):
    labelled_rows = [
        ("fi", FINNISH),
        ("en", ENGLISH),
        ("en", ENGLISH),
        (None, "x"),
        ("sv", None),
    ]
    dictionaries = fit_dictionaries(
        with_conflicting_columns(
            create_dataframe(spark, labelled_rows, LABELLED_SCHEMA)
        )
    )
    assert list(dictionaries) == ["en", "fi"]
    cases = [
        (None, "und", True),
        ("", "und", True),
        ("12 + 3 = 15 😀", "und", True),
        ("THE WIND CARRIES POLLEN!!", "en", False),
        ("tuuli kuljettaa", "fi", False),
        ("tuuli kuljettaa", "fi", False),
        ("ветер", "en", True),
        (f"{ENGLISH} " * 2_000 + f"{FINNISH} " * 9_000, "fi", False),
    ]
    docs_df = with_conflicting_columns(
        create_dataframe(spark, [(i or None, case[0]) for i, case in enumerate(cases)])
    )
    result_df = identify_language(docs_df, dictionaries)
    assert result_df.columns == [*docs_df.columns, "lang_pred"]
    predictions = collect_sorted_rows(result_df, "doc_id", "lang_pred", "rejected")
    assert [row[1:] for row in predictions] == [case[1:] for case in cases]


def test_handles_single_language_no_languages_and_empty_input(spark):
    docs_df = create_dataframe(spark, [(1, FINNISH)])
    prediction_columns = ("lang_pred", "score", "rejected")
    english_only = fit_dictionaries(
        create_dataframe(spark, [("en", "a")], LABELLED_SCHEMA)
    )
    assert collect_sorted_rows(
        identify_language(docs_df, english_only), *prediction_columns
    ) == [("en", 1.0, False)]
    no_dictionaries = fit_dictionaries(create_dataframe(spark, [], LABELLED_SCHEMA))
    assert collect_sorted_rows(
        identify_language(docs_df, no_dictionaries), *prediction_columns
    ) == [("und", 0.0, True)]
    assert identify_language(create_dataframe(spark, []), english_only).collect() == []


def test_enforces_dictionary_size_and_language_limits(spark):
    rows = [(f"l{i % 3}", f"{ENGLISH} {'x' * i}") for i in range(300)]
    labelled_df = create_dataframe(spark, rows, LABELLED_SCHEMA)
    dictionaries = fit_dictionaries(labelled_df, sample_rows=5, excerpt_chars=1)
    assert all(0 < len(content) <= 5 * 3 for content in dictionaries.values())
    assert (
        identify_language(labelled_df, dictionaries).filter("lang_pred = 'und'").count()
        == 0
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_dictionaries(labelled_df, max_languages=2)
