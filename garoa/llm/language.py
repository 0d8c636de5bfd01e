"""Compression-based language identification: a text compresses best with a dictionary built from its own language."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    desc,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    substring,
    when,
    xxhash64,
)

from garoa.llm.documents import map_texts
from garoa.llm.words import normalize_text
from garoa.workspace import materialize

UNDETERMINED = "und"
SAMPLE_ROWS = 512
EXCERPT_CHARS = 1024
MAX_LANGUAGES = 128
MIN_MARGIN = 0.02

_EXTRA_SAMPLES = 30
_COMPRESSION_LEVEL = 5
# Compress in blocks, because a long text would otherwise act as its own dictionary.
_BLOCK_BYTES = 4096


def fit_dictionaries(
    labelled_df: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    excerpt_chars: int = EXCERPT_CHARS,
    max_languages: int = MAX_LANGUAGES,
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang`` in ``labelled_df(text, lang)``, most frequent language first.

    Each contains one excerpt of ``excerpt_chars`` from each of up to ``sample_rows`` distinct texts, sampled by hash
    so that row order does not matter. Rows with no language or no letters are ignored. More than ``max_languages``
    languages raises ``ValueError``, so the three parameters bound the model size.
    """
    valid_df = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    hashed_df = valid_df.select("lang", "text", xxhash64("text").alias("draw"))
    distinct_hashes_df = materialize(hashed_df.drop("text").distinct())
    language_counts = (
        distinct_hashes_df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(max_languages + 1)
    )
    if len(language_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages; raise max_languages if they are all meant"
        )
    if not language_counts:
        return {}

    # Downsample each language to about twice the sample size first, so a dominant one does not skew the window.
    count_by_lang = create_map(
        *[lit(value) for row in language_counts for value in row]
    )
    downsampled_df = distinct_hashes_df.filter(
        pmod("draw", count_by_lang[col("lang")]) < 2 * sample_rows + _EXTRA_SAMPLES
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample_keys_df = downsampled_df.withColumn("rank", rank).filter(
        col("rank") <= sample_rows
    )
    start = (
        pmod("draw", greatest(length("text") - excerpt_chars, lit(0)) + 1).cast("int")
        + 1
    )
    sample_df = hashed_df.join(broadcast(sample_keys_df), ["lang", "draw"], "left_semi")
    sample_df = sample_df.select(
        "draw", "lang", make_valid_utf8(substring("text", start, excerpt_chars))
    ).distinct()

    excerpts = {row.lang: [] for row in language_counts}
    for _, lang, excerpt in sorted(sample_df.collect()):
        excerpts[lang].append(excerpt)
    text_by_lang = {
        lang: pa.array([" ".join(texts)]) for lang, texts in excerpts.items()
    }
    return {
        lang: normalize_text(text)[0].as_py().encode()
        for lang, text in text_by_lang.items()
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return ``doc_id, closest, margin, language`` for every row of ``docs``, based only on its full text.

    ``closest`` is the language that compresses the text's words best; ties go to the earlier dictionary. ``margin``,
    from 0 to 1, is the fraction of bytes saved over the second-best language, or over using no dictionary if there is
    only one language. ``language`` is ``closest``, or ``und`` if the margin is below ``min_margin``. The result is
    ``und`` with margin 0 if the text is null or has no letters, or if there are no dictionaries. Ids are unchanged.
    """
    prediction = map_texts(
        partial(_LanguageClassifier, dict(dictionaries)),
        "struct<closest: string, margin: double>",
    )
    predictions_df = docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )
    accepted_lang = when(col("margin") >= min_margin, col("closest")).otherwise(
        UNDETERMINED
    )
    return predictions_df.withColumn("language", accepted_lang)


class _LanguageClassifier:
    def __init__(self, dictionaries: dict[str, bytes]):
        self.compressors = {
            lang: _build_compressor(content) for lang, content in dictionaries.items()
        }
        self.unaided = _build_compressor(b"")

    def __call__(self, texts: pa.StringArray) -> list[tuple[str, float]]:
        letter_mask = pc.match_substring_regex(texts, r"\p{L}").to_pylist()
        normalized_texts = normalize_text(texts).cast(pa.binary()).to_pylist()
        return [
            (
                self._judge(text)
                if has_letter and self.compressors
                else (UNDETERMINED, 0.0)
            )
            for text, has_letter in zip(normalized_texts, letter_mask)
        ]

    def _judge(self, text: bytes) -> tuple[str, float]:
        blocks = [
            text[start : start + _BLOCK_BYTES]
            for start in range(0, len(text), _BLOCK_BYTES)
        ]

        def get_compressed_size(compressor: zstandard.ZstdCompressor) -> int:
            return sum(map(len, map(compressor.compress, blocks)))

        sizes = {
            lang: get_compressed_size(compressor)
            for lang, compressor in self.compressors.items()
        }
        best_lang = min(sizes, key=sizes.get)
        best_size = sizes.pop(best_lang)
        return best_lang, max(
            0.0,
            1
            - best_size
            / (min(sizes.values()) if sizes else get_compressed_size(self.unaided)),
        )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_BLOCK_BYTES,
        dict_size=len(content),
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)
