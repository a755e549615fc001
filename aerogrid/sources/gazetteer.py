"""Readers for the gazetteer's headerless, tab-separated files, plain or zipped."""

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType, StructType

from aerogrid import schemas
from aerogrid.session import get_shuffle_partitions
from aerogrid.sources.files import list_files, open_file

# Stricter than Spark's casts, which accept surrounding whitespace, "NaN" and suffixes as in "1d".
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_FLOAT_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_CHARACTERS_PER_BATCH = 4_000_000
_BUFFER_BYTES = 1 << 20


def read_gazetteer(spark: SparkSession, path: str) -> DataFrame:
    """Parse the UTF-8 text files at ``path``; see :func:`parse_lines`."""
    return parse_lines(spark.read.text(path).withColumnRenamed("value", "line"))


def read_zipped_gazetteer(spark: SparkSession, path: str) -> DataFrame:
    """Parse every member of a zip archive or a folder of archives; see :func:`parse_lines`.

    Zip archives are not splittable, so the decompressing task only streams out lines, which are
    then rebalanced across the cluster for parsing.
    """
    archives = list_files(spark, path, "*.zip").repartition(
        get_shuffle_partitions(spark), "path"
    )
    return parse_lines(archives.mapInArrow(_unzip, "line string").hint("rebalance"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split each ``line`` on tabs into the gazetteer's 19 typed columns.

    Quotes and backslashes are treated literally and nothing is trimmed. Empty fields and
    unparsable numbers become null. Every line is retained with its raw text, and ``well_formed``
    indicates whether it has the expected number of fields.
    """
    schema_fields = StructType.fromDDL(schemas.GAZETTEER).fields
    split_lines = lines.select("line", F.split("line", "\t").alias("fields"))
    return split_lines.select(
        "line",
        (F.size("fields") == len(schema_fields)).alias("well_formed"),
        *(
            _cast_field(F.get("fields", i), field.dataType).alias(field.name)
            for i, field in enumerate(schema_fields)
        ),
    )


def _cast_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return F.when(text != "", text)
    pattern = _FLOAT_PATTERN if isinstance(data_type, DoubleType) else _INTEGER_PATTERN
    return F.when(text.rlike(pattern), text.try_cast(data_type.simpleString()))


def _unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            with open_file(path, _BUFFER_BYTES) as file, zipfile.ZipFile(
                file
            ) as archive:
                for member in archive.infolist():
                    yield from _read_line_batches(archive.open(member))


def _read_line_batches(member: io.BufferedIOBase) -> Iterator[pa.RecordBatch]:
    with io.TextIOWrapper(member, encoding="utf-8", errors="replace") as reader:
        while lines := reader.readlines(_CHARACTERS_PER_BATCH):
            yield pa.record_batch(
                {"line": pc.utf8_rtrim(pa.array(lines), characters="\n")}
            )
