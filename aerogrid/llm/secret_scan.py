"""Leaked credential scanning, with a random forest to filter out false positives.

High-recall regexes find candidate secrets. A random forest trained on labelled findings then
classifies each candidate by its length, character transitions, dictionary coverage, path and
context words.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aerogrid.llm.batching import with_memory_release, split_batches
from aerogrid.llm.rows import (
    ROW_KEY,
    join_findings,
    join_sparse_findings,
    content_hash,
    unique_column_name,
)
from aerogrid.llm.secret_candidates import (
    COMMON_WORDS,
    PREFILTER_PATTERN,
    extract_features,
    find_candidates,
)
from aerogrid.session import materialize

_CANDIDATE_SCHEMA = pa.schema(
    {
        ROW_KEY: pa.binary(),
        "start": pa.int32(),
        "end": pa.int32(),
        "kind": pa.string(),
        "measures": pa.list_(pa.float64()),
    }
)

# Use a fixed partition count for the training sample so that the model is reproducible.
_TRAINING_PARTITIONS = 4


@dataclass(frozen=True)
class SecretFilter:
    """A trained ``forest`` with its feature ``dictionary`` and probability ``threshold``."""

    forest: RandomForestClassificationModel
    dictionary: frozenset[str]
    threshold: float = 0.5


def train_filter(
    findings: DataFrame,
    dictionary: Collection[str] = COMMON_WORDS,
    sample_rows: int = 50_000,
    num_trees: int = 40,
    max_depth: int = 10,
) -> SecretFilter:
    """Fit a random forest on up to ``sample_rows`` distinct labelled ``findings``, sampled by hash.

    Each finding has a ``text``, the candidate's ``start`` and ``end`` offsets, a ``path`` and an
    ``is_secret`` label. Rows with a null in any of these except ``path`` are dropped. Raises
    ``ValueError`` unless the sample contains both secrets and false positives.
    """
    dictionary = frozenset(dictionary)

    @F.arrow_udf("array<double>")
    def compute_features(
        text: pa.Array, start: pa.Array, end: pa.Array, path: pa.Array
    ) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in (text, start, end, path)))
        return pa.array(
            [extract_features(*row, dictionary) for row in rows], pa.list_(pa.float64())
        )

    input_cols = ("text", "start", "end", "path")
    labelled = findings.select(*input_cols, "is_secret").dropna(
        subset=[*input_cols[:3], "is_secret"]
    )
    sampled = (
        labelled.distinct().orderBy(F.xxhash64(*labelled.columns)).limit(sample_rows)
    )
    training_data = materialize(
        sampled.repartition(_TRAINING_PARTITIONS).select(
            array_to_vector(compute_features(*input_cols)).alias("features"),
            F.col("is_secret").cast("double").alias("label"),
        )
    )
    if tuple(training_data.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        raise ValueError("the findings must include both secrets and false positives")
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="onethird", seed=0
    )
    return SecretFilter(classifier.fit(training_data), dictionary)


def scan_secrets(
    docs: DataFrame,
    model: SecretFilter,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str = "source",
) -> DataFrame:
    """Return the id, ``n_candidates`` and detected ``secrets`` for each row of ``docs``.

    Each secret has ``start`` and exclusive ``end`` offsets in code points, a ``kind`` and a
    predicted ``probability`` at or above the model's threshold. Secret values are not included in
    the output. The full text is scanned, and secrets are sorted by position and never overlap.

    Null or empty text has no candidates, and a null path is treated as empty. Rows are classified
    independently, so duplicate rows and duplicate or null ids are allowed. Other columns are
    ignored regardless of name. Empty input produces empty output.
    """
    keys = docs.select(
        F.col(id_col).alias("id"), content_hash(id_col, text_col, path_col).alias("key")
    )
    return join_findings(
        keys,
        F.col("key"),
        _classify_candidates(docs, model, id_col, text_col, path_col),
    ).select(
        F.col("id").alias(id_col),
        F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates"),
        F.coalesce("secrets", F.array()).alias("secrets"),
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretFilter,
    replacement: str = "<secret>",
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str = "source",
) -> DataFrame:
    """Replace each secret that :func:`scan_secrets` detects in the text with ``replacement``.

    All rows and columns of ``docs`` are preserved. Null text and text with no secrets is unchanged.
    """
    secrets_col = unique_column_name(docs, "secrets")
    classified = _classify_candidates(docs, model, id_col, text_col, path_col)
    findings = classified.where(F.size("secrets") > 0).select(
        ROW_KEY, F.col("secrets").alias(secrets_col)
    )
    text = F.col(text_col)
    secrets = F.col(secrets_col)
    clean_segments = F.zip_with(
        F.array_prepend(secrets["end"], 0),
        F.array_append(secrets["start"], F.length(text)),
        lambda start, end: F.substring(text, start + 1, end - start),
    )
    joined = join_sparse_findings(
        docs, content_hash(id_col, text_col, path_col), findings
    )
    return joined.withColumn(
        text_col, F.coalesce(F.array_join(clean_segments, replacement), text)
    ).drop(secrets_col)


def _classify_candidates(
    docs: DataFrame, model: SecretFilter, id_col: str, text_col: str, path_col: str
) -> DataFrame:
    """Return ``n_candidates`` and ``secrets`` for each ``row_key`` with at least one candidate."""
    dictionary = model.dictionary

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            candidates = [
                (
                    key,
                    *span,
                    extract_features(text, span.start, span.end, path, dictionary),
                )
                for key, text, path in zip(
                    *(column.to_pylist() for column in batch.columns)
                )
                for span in find_candidates(text)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(candidates, pa.struct(_CANDIDATE_SCHEMA))
            )

    texts = docs.where(F.col(text_col).rlike(PREFILTER_PATTERN)).select(
        content_hash(id_col, text_col, path_col).alias(ROW_KEY),
        F.make_valid_utf8(text_col).alias("text"),
        F.col(path_col).cast("string").alias("path"),
    )
    candidates = texts.mapInArrow(
        with_memory_release(extract_candidates), from_arrow_schema(_CANDIDATE_SCHEMA)
    )
    scored = model.forest.transform(
        candidates.withColumn("features", array_to_vector("measures"))
    )
    probability = F.round(vector_to_array(F.col("probability"))[1], 4).alias(
        "probability"
    )
    grouped = scored.groupBy(ROW_KEY).agg(
        F.sort_array(
            F.collect_set(F.struct("start", "end", "kind", probability))
        ).alias("all")
    )
    return grouped.select(
        ROW_KEY,
        F.size("all").alias("n_candidates"),
        F.filter("all", lambda span: span["probability"] >= model.threshold).alias(
            "secrets"
        ),
    )
