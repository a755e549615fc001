"""Pipeline that turns raw documents into a training mix, writing each stage's output to Parquet.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
but the last preserve their input columns, whatever those are. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerogrid.llm import contamination, jaccard, language, queries, secret_scan
from aerogrid.llm.secret_examples import generate_training_findings
from aerogrid.session import work_folder


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose compression-based language ID is ambiguous, and fill in null ``lang``.

    The model is fitted on the labelled documents. Null texts, texts without letters and ties are
    dropped; duplicate rows are kept or dropped together. If no model can be fitted, all documents
    are returned unchanged.
    """
    dictionaries = language.fit_dictionaries(docs)
    if not dictionaries:
        return docs
    nested_docs = docs.select(F.struct("*").alias("doc"), "text")
    predictions = language.identify_language(nested_docs, dictionaries)
    labelled_doc = F.col("doc").withField("lang", F.coalesce("doc.lang", "lang_pred"))
    return (
        predictions.filter(~F.col("rejected"))
        .select(labelled_doc.alias("doc"))
        .select("doc.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles).

    One copy of each duplicate row is kept. Null IDs sort last, and all texts without words are kept.
    """
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a shorter item in full.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return contamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact the secrets in each text and adjust ``n_chars`` by the change in length.

    All rows are kept, including duplicates. A null text or ``n_chars`` stays null.
    """
    model = secret_scan.train_filter(generate_training_findings(spark))
    text_length = F.coalesce(F.length("text"), F.lit(0))
    docs_with_offset = docs.withColumn("n_chars", F.col("n_chars") - text_length)
    redacted_docs = secret_scan.redact_secrets(docs_with_offset, model)
    return redacted_docs.withColumn("n_chars", F.col("n_chars") + text_length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target domain, language and source weights.

    Adds or replaces ``domain``, ``epoch``, ``n_tokens`` and ``leaf_budget``. A null language or
    source forms its own group, texts without words are dropped, and duplicates are sampled together.
    """
    return queries.mix_to_targets(docs)


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run :data:`STAGES` in order, each reading the persisted output of the previous stage."""
    docs = queries.read(spark, sf_dir)
    work_dir = work_folder(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{work_dir}/{name}")
    return docs
