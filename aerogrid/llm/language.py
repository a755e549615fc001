"""Compression-based language identification.

A text compresses best with a dictionary built from the same language. Each language gets a
Zstandard raw-content dictionary of sampled excerpts. The smallest output determines the predicted
language, and the margin over the second smallest is the confidence score.
"""

from collections.abc import Iterator, Mapping
from functools import cache, partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerogrid.llm.batching import release_memory
from aerogrid.llm.rows import unique_column_name

UNDETERMINED = "und"

# Compress in chunks of this size, since a long text would otherwise act as its own dictionary.
_CHUNK_BYTES = 2048

# Compress every text at the quick level, and retry at the thorough level if the margin is small.
_QUICK_LEVEL, _THOROUGH_LEVEL = 5, 16
_DOUBTFUL_MARGIN, _DOUBTFUL_BYTES = 0.02, 6

# Very short texts would be stored uncompressed, at the same size for every language. Zero padding
# forces compression. The padding and the Zstandard frame add a fixed overhead.
_FILLER, _FIXED_BYTES = bytes(64), 14

_ASCII_LETTERS_ONLY = bytes(
    c if c > 127 or chr(c).isalpha() else 32 for c in range(256)
)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


def fit_dictionaries(
    labelled: DataFrame,
    sample_rows: int = 512,
    excerpt_chars: int = 384,
    max_languages: int = 256,
    text_col: str = "text",
    lang_col: str = "lang",
) -> dict[str, bytes]:
    """Build a compression dictionary for each language in ``labelled``, most frequent first.

    Each dictionary contains excerpts of ``excerpt_chars`` characters from at most ``sample_rows``
    rows. Rows and excerpts are sampled by text hash, and duplicate texts are used once. Rows with
    a null language or no letters are ignored. Raises ``ValueError`` if there are more than
    ``max_languages`` languages, since all dictionaries are broadcast to every task.
    """
    valid_rows = labelled.select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")
    ).filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    text_hash = F.xxhash64("text")
    hash_counts = valid_rows.groupBy("lang", text_hash.alias("draw")).count()
    lang_counts = hash_counts.groupBy("lang").agg(
        F.sum("count").alias("rows"), F.count("*").alias("texts")
    )
    languages = lang_counts.orderBy(F.desc("rows"), "lang").take(max_languages + 1)
    if len(languages) > max_languages:
        raise ValueError(f"{lang_col} has more than {max_languages} languages")
    if not languages:
        return {}

    # Prefilter to a few times the sample size so that the window has few rows to rank.
    fractions = (
        F.lit(x) for row in languages for x in (row.lang, 4 * sample_rows / row.texts)
    )
    is_sampled = (
        F.pmod(text_hash, 1 << 52) / (1 << 52) < F.create_map(*fractions)[F.col("lang")]
    )
    start = (
        F.pmod(text_hash, F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1)))
        + 1
    )
    excerpt = F.substring("text", start.cast("int"), excerpt_chars)
    excerpts = (
        valid_rows.filter(is_sampled)
        .select("lang", excerpt.alias("excerpt"))
        .distinct()
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("excerpt"), "excerpt")
    )
    sample = (
        excerpts.withColumn("rank", rank).filter(F.col("rank") <= sample_rows).collect()
    )

    excerpts_by_lang = {row.lang: [] for row in languages}
    for row in sorted(sample, key=lambda row: row.rank):
        excerpts_by_lang[row.lang].append(_normalize_text(row.excerpt))
    return {lang: b"".join(parts) for lang, parts in excerpts_by_lang.items()}


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.005,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, the language whose dictionary best compresses each row's full text.

    ``score``, from 0 to 1, is the fraction of bytes saved relative to the second-best language, or
    1 if there is only one language. Rows scoring below ``min_margin`` are flagged as ``rejected``
    but still get a prediction. Ties go to the language listed first in ``dictionaries``.

    If a text is null or has no letters, or ``dictionaries`` is empty, the row is labelled ``und``
    with a score of 0 and rejected. Predictions depend only on the text, so duplicate rows get the
    same result. The three output columns overwrite any with the same names, and other columns are
    unchanged. Empty input returns an empty DataFrame.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _LanguageClassifier(broadcast_dicts.value)
        for texts in batches:
            results = (classifier.best(text.as_py() or b"") for text in texts)
            predictions = [
                (
                    (UNDETERMINED, 0.0, True)
                    if result is None
                    else (*result, result[1] < min_margin)
                )
                for result in results
            ]
            yield pa.array(predictions, _PREDICTION_TYPE)
        del classifier
        release_memory()

    # Mark the UDF nondeterministic so that filtering on its output does not evaluate it twice.
    prediction = classify.asNondeterministic()(F.col(text_col).cast("binary"))
    prediction_col = unique_column_name(docs, "verdict")
    fields = {
        field.name: F.col(prediction_col)[field.name] for field in _PREDICTION_TYPE
    }
    return (
        docs.withColumn(prediction_col, prediction)
        .withColumns(fields)
        .drop(prediction_col)
    )


class _LanguageClassifier:
    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._dictionaries = dictionaries
        self._compressors = cache(partial(_compressors, dictionaries))

    def best(self, encoded: bytes) -> tuple[str, float] | None:
        """Return the best language and margin, or None if there are no letters or dictionaries."""
        text = encoded.decode(errors="replace")
        if not self._dictionaries or not any(map(str.isalpha, text)):
            return None
        if len(self._dictionaries) == 1:
            return next(iter(self._dictionaries)), 1.0
        normalized = _normalize_text(text)
        offsets = range(0, len(normalized), _CHUNK_BYTES)
        chunks = [
            normalized[offset : offset + _CHUNK_BYTES] + _FILLER for offset in offsets
        ]
        for level in (_QUICK_LEVEL, _THOROUGH_LEVEL):
            sizes = {
                lang: sum(
                    max(len(compressor.compress(x)) - _FIXED_BYTES, 1) for x in chunks
                )
                for lang, compressor in self._compressors(level).items()
            }
            best_size, second_size = sorted(sizes.values())[:2]
            if second_size - best_size >= max(
                _DOUBTFUL_BYTES, _DOUBTFUL_MARGIN * second_size
            ):
                break
        return min(sizes, key=sizes.get), 1 - best_size / second_size


def _compressors(
    dictionaries: Mapping[str, bytes], level: int
) -> dict[str, zstandard.ZstdCompressor]:
    compressors = {}
    for lang, content in dictionaries.items():
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=level)
        compressors[lang] = zstandard.ZstdCompressor(
            level, dictionary, write_content_size=False, write_dict_id=False
        )
    return compressors


def _normalize_text(text: str) -> bytes:
    """Lowercase and encode, collapse ASCII non-letters to single spaces, and pad both ends."""
    return b" ".join(
        [b"", *text.lower().encode().translate(_ASCII_LETTERS_ONLY).split(), b""]
    )
