"""Content-based row keys, and helpers for joining findings back to their source rows.

Ids may be null or duplicated, so the join key is a hash of a row's id and content.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerogrid.operators.joins import fits_broadcast, hint_by_size, bitmap_prefilter
from aerogrid.session import materialize

ROW_KEY = "row_key"


def content_hash(*columns: Column | str) -> Column:
    """Return a 16-byte hash of ``columns``. The result is never null."""
    hex_hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *columns)), 16, "0") for seed in (1, 2)
    )
    return F.unhex(F.concat(*hex_hashes))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def join_findings(df: DataFrame, key: Column, findings: DataFrame) -> DataFrame:
    """Left join ``df`` to ``findings`` on ``key == row_key``, expecting a unique ``row_key``.

    Columns from ``findings`` replace those of the same name and are null for unmatched rows.
    """
    df = df.withColumn(join_col := unique_column_name(df, ROW_KEY), key)
    finding_cols = [name for name in findings.columns if name != ROW_KEY]
    hinted_findings = hint_by_size(
        materialize(findings.withColumnRenamed(ROW_KEY, join_col))
    )
    return df.drop(*finding_cols).join(hinted_findings, join_col, "left").drop(join_col)


def join_sparse_findings(df: DataFrame, key: Column, findings: DataFrame) -> DataFrame:
    """Left join like :func:`join_findings`, optimised for large rows with few matches.

    Most unmatched rows skip the shuffle.
    """
    finding_cols = [name for name in findings.columns if name != ROW_KEY]
    return _join_with_prefilter(df.drop(*finding_cols), key, findings, "left")


def anti_join_keys(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Anti join ``df`` to ``keys`` on ``key == row_key``. Most unmatched rows skip the shuffle."""
    return _join_with_prefilter(df, key, keys.select(ROW_KEY), "left_anti")


def semi_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join ``df`` to a small set of ``keys``. Most unmatched rows skip the shuffle."""
    if fits_broadcast(keys):
        return df.join(F.broadcast(keys), keys.columns, "left_semi")
    return bitmap_prefilter(df, keys, keys.columns).join(
        keys.hint("merge"), keys.columns, "left_semi"
    )


def _join_with_prefilter(
    df: DataFrame, key: Column, findings: DataFrame, how: str
) -> DataFrame:
    """Join rows that pass a bitmap filter of ``findings``; pass the rest through unshuffled."""
    findings = materialize(findings)
    keyed = df.select(key.alias(ROW_KEY), F.struct("*").alias("row"))
    candidates, unmatched = (
        bitmap_prefilter(keyed, findings, [ROW_KEY], invert) for invert in (False, True)
    )
    joined = candidates.join(findings.hint("merge"), ROW_KEY, how)
    finding_cols = joined.drop(*keyed.columns).columns
    return joined.unionByName(unmatched, allowMissingColumns=True).select(
        "row.*", *finding_cols
    )
