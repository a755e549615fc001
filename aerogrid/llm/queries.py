"""Queries that run each corpus operator with production settings on a data directory's tables."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerogrid.llm import (
    contamination,
    embeddings,
    jaccard,
    language,
    licences,
    mixing,
    personal_data,
    secret_scan,
    substrings,
    warc,
)
from aerogrid.llm.secret_examples import generate_training_findings
from aerogrid.session import work_folder
from aerogrid.sources.tables import table_path

# Sources for each domain in the training mix. Unlisted sources default to the "web" domain.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7", "src8"),
    "forums": ("src9", "src10", "src11", "src12"),
}
MIX_LEVELS = (
    mixing.MixLevel("domain", {"web": 0.45, "news": 0.2, "books": 0.2, "forums": 0.15}),
    mixing.MixLevel(
        "lang", {"en": 0.46, "de": 0.18, "es": 0.18, "fr": 0.18}, default=0.05
    ),
    mixing.MixLevel("source", {"src0": 5.0}),
)
MIX_EPOCHS = 3


def read(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def get_reference_sql(query_name: str) -> str:
    """Load a query's brute-force DuckDB reference. Only queries expressible in SQL have one."""
    return (resources.files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document and hash the remaining text."""
    deduplicated = substrings.remove_repeated_passages(
        read(spark, data_dir), window_words=13
    )
    return deduplicated.withColumn("kept_sha256", F.sha2("kept_text", 256)).drop(
        "kept_text"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return jaccard.cluster_by_jaccard(
        read(spark, data_dir), shingle_words=4, threshold=0.85
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return licences.scan_licences(read(spark, data_dir))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized training mix, with one row per document per epoch it appears in."""
    return mix_to_targets(read(spark, data_dir))


def mix_to_targets(docs: DataFrame) -> DataFrame:
    """Derive each document's ``domain`` from its source and mix by :data:`MIX_LEVELS`."""
    cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    with_domain = docs.withColumn("domain", F.coalesce(*cases, F.lit("web")))
    return mixing.mix_sources(with_domain, MIX_LEVELS, max_epochs=MIX_EPOCHS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, then read them back and build a page index."""
    archive_dir = work_folder(spark, "archives")
    warc.write_archives(
        read(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=100
    )
    return warc.build_page_index(warc.read_archives(spark, archive_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's validated identifiers by kind and list all of its PII spans."""
    findings = personal_data.find_personal_data(read(spark, data_dir))
    base_spans = F.filter("spans", lambda span: span["base"])

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def format_spans(spans: Column) -> Column:
        by_kind = F.concat(
            *(filter_by_kind(spans, kind) for kind in personal_data.PII_KINDS)
        )
        labels = F.transform(
            by_kind, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(labels, ",")

    return findings.select(
        "doc_id",
        *(
            F.size(filter_by_kind(base_spans, x)).cast("bigint").alias(f"n_{x}")
            for x in personal_data.PII_KINDS
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets in each document with a random forest trained on synthetic findings."""
    model = secret_scan.train_filter(generate_training_findings(spark))
    findings = secret_scan.scan_secrets(read(spark, data_dir), model)
    return findings.withColumn("n_secrets", F.size("secrets").cast("bigint"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each embedding's links and cluster at a cosine similarity threshold of 0.9."""
    return embeddings.cluster_embeddings(
        read(spark, data_dir, "embeddings"), threshold=0.9
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on the two thirds that are not ``held_out``."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read(spark, data_dir).select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    dictionaries = language.fit_dictionaries(docs.filter(~F.col("held_out")))
    return language.identify_language(docs.drop("lang"), dictionaries).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination and matched items, using ten-word windows."""
    overlaps = contamination.find_benchmark_overlaps(
        read(spark, data_dir), read(spark, data_dir, "benchmark"), window_words=10
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
