"""Tests for secret scanning. All credentials are synthetic, derived from hashes of ordinary words."""

import base64
import hashlib

import pytest

from aerogrid.llm import queries
from aerogrid.llm.secret_candidates import find_candidates
from aerogrid.llm.secret_examples import FINDINGS_SCHEMA, generate_training_findings
from aerogrid.llm.secret_scan import redact_secrets, scan_secrets, train_filter
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import create_dataframe, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
HEX_TOKEN = hashlib.sha1(b"birch").hexdigest()
ALPHANUMERIC_TOKEN = base64.b64encode(
    hashlib.sha512(b"alder").digest(), b"aZ"
).decode()[:64]
ACCESS_KEY = "AKIA" + ALPHANUMERIC_TOKEN[:16].upper()


@pytest.fixture(scope="module")
def model(spark):
    return train_filter(generate_training_findings(spark))


def test_held_out_findings_have_high_recall_and_low_false_positive_rate(spark, model):
    findings = generate_training_findings(spark, rows=1500, seed=1).collect()
    docs_df = create_dataframe(
        spark,
        [(i, row.text, row.path) for i, row in enumerate(findings)],
        DOCUMENT_SCHEMA,
    )
    scan_results = list(
        zip(findings, collect_sorted_rows(scan_secrets(docs_df, model)))
    )
    secret_predictions = [
        bool(secrets) for row, (_, _, secrets) in scan_results if row.is_secret
    ]
    non_secret_predictions = [
        bool(secrets)
        for row, (_, n_candidates, secrets) in scan_results
        if n_candidates and not row.is_secret
    ]
    assert sum(secret_predictions) >= 0.98 * len(secret_predictions)
    assert len(non_secret_predictions) > 500 and sum(
        non_secret_predictions
    ) <= 0.02 * len(non_secret_predictions)


def test_classifier_filters_false_positive_candidates(spark, model):
    secrets = [
        f"then password={HEX_TOKEN[:18]} and",
        f'{{"api_key": "{HEX_TOKEN}"}}',
        f"we used {ACCESS_KEY} there",
        f"git clone https://kim:{ALPHANUMERIC_TOKEN[:14]}@example.org/x",
        f"-----BEGIN RSA PRIVATE KEY-----\n{ALPHANUMERIC_TOKEN}\n{ALPHANUMERIC_TOKEN[::-1]}\n-----END RSA PRIVATE KEY-----",
    ]
    false_positives = [
        f"fixed in commit {HEX_TOKEN}",
        "password = ${DATABASE_PASSWORD}",
        'api_key = "your-api-key-here"',
        "token = request.get_token()",
        "password: ********",
        "see AbstractConnectionFactoryProvider",
    ]
    docs_df = create_dataframe(
        spark,
        [(i, text, "web") for i, text in enumerate(secrets + false_positives)],
        DOCUMENT_SCHEMA,
    )
    counts = [
        (n_candidates, len(detected))
        for _, n_candidates, detected in collect_sorted_rows(
            scan_secrets(docs_df, model)
        )
    ]
    assert counts == [(1, 1)] * len(secrets) + [(1, 0)] * len(false_positives)


def test_classifier_learns_from_path_features(spark):
    text = f"key = {ALPHANUMERIC_TOKEN}"
    findings = [
        (f"{text} {n}", 6, len(text), "tests/data" if n % 2 else None, not n % 2)
        for n in range(60)
    ]
    custom_model = train_filter(
        create_dataframe(spark, [*findings, (None, 0, 1, None, None)], FINDINGS_SCHEMA)
    )
    docs_df = create_dataframe(
        spark, [(1, text, "tests/more"), (2, text, "src/main")], DOCUMENT_SCHEMA
    )
    assert [
        len(row[2]) for row in collect_sorted_rows(scan_secrets(docs_df, custom_model))
    ] == [0, 1]
    with pytest.raises(ValueError, match="both"):
        train_filter(create_dataframe(spark, findings[:1], FINDINGS_SCHEMA))


def test_candidates_never_overlap():
    text = f'secret_key = "{ACCESS_KEY}" {HEX_TOKEN}'
    assert find_candidates(text) == [(14, 34, "aws_access_key"), (36, 76, "long_token")]


def test_handles_edge_case_rows(spark, model, either_size):
    long_text = "word " * 200_000
    cases = [
        (1, None, None),
        (2, "", ""),
        (None, f"😀 {ACCESS_KEY} ä token={HEX_TOKEN}", "😀 <secret> ä token=<secret>"),
        (3, ACCESS_KEY, "<secret>"),
        (3, ACCESS_KEY, "<secret>"),
        (3, "a clean text under the same id", "a clean text under the same id"),
        (4, long_text + ACCESS_KEY, f"{long_text}<secret>"),
    ]
    docs_df = with_conflicting_columns(
        create_dataframe(spark, [(*case[:2], None) for case in cases], DOCUMENT_SCHEMA)
    )
    redacted_df = redact_secrets(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    assert_same_rows(
        redacted_df.select("doc_id", "text"), [case[::2] for case in cases]
    )
    counts_df = scan_secrets(docs_df, model).selectExpr("doc_id", "size(secrets)")
    assert_same_rows(
        counts_df, [(case[0], (case[2] or "").count("<")) for case in cases]
    )
    assert (
        scan_secrets(create_dataframe(spark, [], DOCUMENT_SCHEMA), model).collect()
        == []
    )


def test_sample_corpus_detections_match_documents_with_keys(spark, sample_dir, model):
    docs_df = queries.read(spark, sample_dir)
    expected_df = docs_df.filter(docs_df.text.rlike('AKIA|[="][0-9a-f]{16}'))
    result_df = scan_secrets(docs_df, model).filter("size(secrets) > 0")
    assert (
        collect_sorted_rows(result_df, "doc_id")
        == collect_sorted_rows(expected_df, "doc_id")
        != []
    )
