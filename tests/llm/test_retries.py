"""Check that results stay correct when every task fails once, simulating executor loss."""

from aerogrid.llm import warc
from aerogrid.llm.substrings import remove_repeated_passages
from tests.compare import collect_sorted_rows
from tests.faults import fail_first_task_attempt
from tests.llm.corpus import generate_words, create_dataframe


def test_frequent_passages_are_removed_after_task_retries(spark):
    rows = [
        (doc_id, " ".join(generate_words(doc_id, doc_id) + generate_words(-1, 20, 9)))
        for doc_id in range(80)
    ]
    deduplicated_df = remove_repeated_passages(
        fail_first_task_attempt(create_dataframe(spark, rows).repartition(4))
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "n_removed") == [
        (0, 0),
        *((n, 20) for n in range(1, 80)),
    ]


def test_task_retries_do_not_write_duplicate_records(spark, tmp_path, monkeypatch):
    original_save_files = warc.save_files
    monkeypatch.setattr(
        warc,
        "save_files",
        lambda *args: fail_first_task_attempt(original_save_files(*args)),
    )
    rows = [
        (page_id, None, " ".join(generate_words(page_id, 50))) for page_id in range(100)
    ]
    pages_df = create_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(3)
    warc.write_archives(pages_df, str(tmp_path), archive_bytes=5_000)
    index_df = warc.build_page_index(warc.read_archives(spark, str(tmp_path)))
    assert collect_sorted_rows(index_df, "page_id", "error") == [
        (page_id, None) for page_id in range(100)
    ]
