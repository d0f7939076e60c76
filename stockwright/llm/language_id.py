"""Identify languages with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams, and all filters share the same hash
functions. Each slot stores one bit per language, so ANDing an n-gram's slots gives a bitmask of all
languages that contain it. The predicted language is the one with the highest hit rate over the text,
after correcting for its filter's false positive rate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.llm.arrays import to_python_list, extend_ngram_hashes, split_words
from stockwright.llm.tasks import (
    apply_text_udf,
    prepare_workers,
    split_text_batches,
    sanitize_text,
)
from stockwright.sources.scratch import materialize

UNDETERMINED = "und"
# Each language takes 128 KiB, so this caps the broadcast filters at 128 MiB.
MAX_LANGUAGES = 1024
_SLOT_BITS = 20
_NUM_HASHES = 3
_MAX_NGRAM_LENGTH = 4
_COUNTS_PER_FLUSH = 1_000_000


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    Bit `i % 8` of `masks[i // 8, slot]` belongs to the filter for `languages[i]`. `false_positives[i]` is
    that filter's false positive rate, and `usual_scores[i]` is its expected score: the fraction of the
    language's training n-grams that it contains.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positives: np.ndarray
    usual_scores: np.ndarray


def train_language_filters(
    docs: DataFrame,
    *,
    min_frequency: float = 5e-6,
    min_contrast: float = 0.1,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageFilters:
    """Train a Bloom filter per language on character 2- to 4-grams (including word boundaries) from labelled `docs`.

    An n-gram is added to a filter if its relative frequency in that language is at least `min_frequency`,
    which bounds the filter's load. That frequency must also be at least `min_contrast` times its frequency
    in any other language, which filters out noise from quotations and mislabelled rows.

    Rows with a null label, or whose text is null, empty or has no letters, are ignored, as are other
    columns. Texts are never truncated and rows are not deduplicated. With no usable rows, the result has
    no languages. Raises ValueError if there are more than `MAX_LANGUAGES` distinct labels.
    """
    prepare_workers(docs.sparkSession)
    labelled_docs = docs.select(
        F.col(label_column).cast("string").alias("lang"),
        sanitize_text(text_column).alias("text"),
    )
    partial_counts = labelled_docs.filter("lang IS NOT NULL").mapInArrow(
        _count_ngrams, "lang string, ngram long, seen long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "ngram").agg(F.sum("seen").alias("seen")),
        "language-ngrams",
    )
    totals = counts.groupBy("lang").agg(F.sum("seen").alias("total"))
    if totals.count() > MAX_LANGUAGES:
        raise ValueError(f"{label_column} has more than {MAX_LANGUAGES} values")
    languages = tuple(
        row.lang
        for row in sorted(totals.collect(), key=lambda row: (-row.total, row.lang))
    )

    frequencies = counts.join(F.broadcast(totals), "lang").withColumn(
        "share", F.col("seen") / F.col("total")
    )
    frequent_ngrams = frequencies.filter(F.col("share") >= min_frequency)
    with_max_frequency = frequent_ngrams.withColumn(
        "highest", F.max("share").over(Window.partitionBy("ngram"))
    )
    ngrams_by_lang = with_max_frequency.filter(
        F.col("share") >= min_contrast * F.col("highest")
    ).groupBy("lang")

    masks = np.zeros((-(-len(languages) // 8), 1 << _SLOT_BITS), np.uint8)
    false_positive_rates, expected_scores = np.zeros((2, len(languages)))
    for language, packed_bits, coverage in ngrams_by_lang.applyInArrow(
        _build_bloom_filter, "lang string, bits binary, share double"
    ).collect():
        lang_idx = languages.index(language)
        bits = np.unpackbits(np.frombuffer(packed_bits, np.uint8))
        masks[lang_idx // 8] |= bits << lang_idx % 8
        false_positive_rates[lang_idx], expected_scores[lang_idx] = (
            bits.mean() ** _NUM_HASHES,
            coverage,
        )
    return LanguageFilters(languages, masks, false_positive_rates, expected_scores)


def identify_language(
    docs: DataFrame, filters: LanguageFilters, *, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score` to `docs` based only on the text, replacing any existing columns of those names.

    The score ranges from 0 to 1 and is the fraction of the text's n-grams that match the language,
    corrected for false positives. Ties go to the language with more training text. A text that is null,
    empty or has no letters is labelled `und` with score 0, as is every text if the filters have no
    languages. Texts are never truncated. All rows (including duplicates and rows with nulls) are
    preserved, with no shuffle. Empty input returns an empty DataFrame.
    """
    prediction = _language_prediction_column(docs, filters, text_column)
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_identified_docs(
    docs: DataFrame,
    filters: LanguageFilters,
    min_score_ratio: float = 0.5,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows that score at least `min_score_ratio` times the expected score of their predicted language.

    This drops gibberish, unknown scripts and texts that are null, empty or have no letters, but keeps
    texts that quote another language. If the filters have no languages, every text containing a letter
    is kept. The schema is unchanged.
    """
    if not filters.languages:
        return docs.filter(sanitize_text(text_column).rlike(r"\p{L}"))
    prediction = _language_prediction_column(docs, filters, text_column)
    expected_scores = F.map_from_arrays(
        F.lit(list(filters.languages)), F.lit(filters.usual_scores.tolist())
    )
    return docs.filter(
        prediction["score"]
        >= min_score_ratio * F.try_element_at(expected_scores, prediction["language"])
    )


def _language_prediction_column(
    docs: DataFrame, filters: LanguageFilters, text_column: str
) -> Column:
    spark = docs.sparkSession
    predict_fn = partial(
        _predict_languages, shared=spark.sparkContext.broadcast(filters)
    )
    return apply_text_udf(
        spark, predict_fn, text_column, "struct<language: string, score: double>"
    )


def _hash_char_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the character n-gram hashes of `words` and each n-gram's word index. Non-letters are word boundaries."""
    lowercase_words = pc.utf8_lower(words)
    code_points = np.frombuffer(
        " ".join(["", *to_python_list(lowercase_words), ""]).encode("utf-32-le"), "<u4"
    )
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    code_points = np.where(is_letter, code_points, ord(" ")).astype(np.uint64)
    char_to_word = np.repeat(
        np.arange(len(words)), pc.utf8_length(lowercase_words).to_numpy() + 1
    )
    keys = code_points
    is_valid = is_letter[:-1] | is_letter[1:]
    results = []
    for offset in range(1, _MAX_NGRAM_LENGTH):
        keys = extend_ngram_hashes(keys[:-1], code_points[offset:])
        results.append((keys[is_valid], char_to_word[: len(is_valid)][is_valid]))
        is_valid = (is_valid & is_letter[offset:])[:-1]
    hashes, word_indices = zip(*results)
    return np.concatenate(hashes), np.concatenate(word_indices)


def _compute_bloom_slots(hashes: np.ndarray) -> Iterator[np.ndarray]:
    return (
        hashes.view(np.int64) >> (_SLOT_BITS * i) & (1 << _SLOT_BITS) - 1
        for i in range(_NUM_HASHES)
    )


def _sum_counts(counts: pa.Table) -> pa.Table:
    keys = counts.column_names[:-1]
    return (
        counts.group_by(keys, use_threads=False)
        .aggregate([("seen", "sum")])
        .rename_columns([*keys, "seen"])
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in split_text_batches(batches):
        for language in batch["lang"].unique():
            words = split_words(batch["text"].filter(pc.equal(batch["lang"], language)))
            hashes, word_indices = _hash_char_ngrams(words.distinct)
            occurrences = np.bincount(words.codes, minlength=len(words.distinct))[
                word_indices
            ]
            counts = _sum_counts(
                pa.table({"ngram": hashes.view(np.int64), "seen": occurrences})
            )
            buffer.append(
                counts.add_column(0, "lang", pa.repeat(language, len(counts)))
            )
        if sum(map(len, buffer)) >= _COUNTS_PER_FLUSH:
            yield from _sum_counts(pa.concat_tables(buffer)).to_batches()
            buffer = []
    if buffer:
        yield from _sum_counts(pa.concat_tables(buffer)).to_batches()


def _build_bloom_filter(marks: pa.Table) -> pa.Table:
    bits = np.zeros(1 << _SLOT_BITS, bool)
    for slots in _compute_bloom_slots(marks["ngram"].to_numpy()):
        bits[slots] = True
    coverage = math.fsum(marks["share"].to_numpy())
    return pa.table(
        {
            "lang": marks["lang"][:1],
            "bits": [np.packbits(bits).tobytes()],
            "share": [coverage],
        }
    )


def _predict_languages(texts: pa.Array, shared: Broadcast) -> pa.Array:
    filters, words = shared.value, split_words(texts)
    hashes, word_indices = _hash_char_ngrams(words.distinct)

    def count_per_text(ngram_to_word: np.ndarray) -> np.ndarray:
        return np.bincount(
            words.rows,
            np.bincount(ngram_to_word, minlength=len(words.distinct))[words.codes],
            len(texts),
        )

    ngram_counts = count_per_text(word_indices)
    best_lang_idx = np.zeros(len(texts), np.int64)
    best_score = np.zeros(len(texts))
    for lang_idx, false_positive_rate in enumerate(filters.false_positives):
        if lang_idx % 8 == 0:
            masks = reduce(
                np.bitwise_and,
                (
                    filters.masks[lang_idx // 8][slots]
                    for slots in _compute_bloom_slots(hashes)
                ),
            )
        hits = count_per_text(word_indices[masks & 1 << lang_idx % 8 > 0])
        score = (hits / np.maximum(ngram_counts, 1) - false_positive_rate) / (
            1 - false_positive_rate
        )
        best_lang_idx = np.where(score > best_score, lang_idx, best_lang_idx)
        best_score = np.fmax(score, best_score)
    labels = pa.array([*filters.languages, UNDETERMINED]).take(
        np.where(ngram_counts > 0, best_lang_idx, len(filters.languages))
    )
    return pa.StructArray.from_arrays([labels, best_score], ["language", "score"])
