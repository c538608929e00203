"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists the top n-grams of a text or language in descending order of frequency. Each text
is assigned the language whose profile has the smallest out-of-place distance from its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.llm import batches
from casemill.llm.frames import with_struct_fields
from casemill.operators.ranking import top_per_group

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
PROFILE_SIZE = 1_000
MAX_LANGUAGES = 500

Profiles = Mapping[str, Sequence[str]]
NgramTable = tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]

_SLICE_BYTES = 1 << 19
_WORDS_PER_STEP = 1 << 17
_PARTS_PER_LANGUAGE = 64


def learn_profiles(docs: DataFrame, profile_size: int = PROFILE_SIZE) -> Profiles:
    """Return the ``profile_size`` most frequent n-grams per ``lang``, breaking ties by n-gram.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows are counted each time.
    Raises ``ValueError`` above ``MAX_LANGUAGES`` labels, since all profiles are sent to every task.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), _valid_utf8_text()
    )
    partial_counts = labelled.mapInArrow(
        _count_ngrams_by_language, "lang string, gram string, count bigint"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    # Take the top n-grams per hash bucket first to limit the rows sent to one task per language.
    bucketed = counts.withColumn(
        "part", F.pmod(F.hash("gram"), F.lit(_PARTS_PER_LANGUAGE))
    )
    top_ngrams = top_per_group(
        bucketed, ["lang", "part"], [F.desc("count"), "gram"], profile_size
    )
    ranked = F.sort_array(F.collect_list(F.struct(-F.col("count"), "gram")))["gram"]
    profiles_df = top_ngrams.groupBy("lang").agg(F.slice(ranked, 1, profile_size))
    profiles = profiles_df.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    return dict(profiles)


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, from 0 (disjoint profiles) to 1 (matching profiles).

    Uses only ``text``, without truncation. Ties are broken by language name. Texts that are null
    or have no letters get ``und`` and a score of 0, as do all texts if ``profiles`` is empty.
    """
    predict = _RankTable(profiles).nearest
    predict_udf = batches.make_text_udf(
        predict, "lang_pred string, score double", _SLICE_BYTES
    )
    return with_struct_fields(
        docs, predict_udf(_valid_utf8_text()), "lang_pred", "score"
    )


class _RankTable:
    """Lookup table of n-gram ranks for each language."""

    def __init__(self, profiles: Profiles) -> None:
        self._names = [*sorted(profiles), UNDETERMINED]
        self._size = max(map(len, profiles.values()), default=1)
        ngrams = sorted({ngram for profile in profiles.values() for ngram in profile})
        self._grams = pa.array(ngrams, pa.large_string())
        ngram_to_id = {ngram: ngram_id for ngram_id, ngram in enumerate(ngrams)}
        self._profiles = [
            np.array([ngram_to_id[ngram] for ngram in profiles[name]], np.int32)
            for name in self._names[:-1]
        ]

    def nearest(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's nearest language and score. Missing n-grams get the maximum penalty."""
        ngrams, doc_ids, ngram_ids, ranks = self._text_profiles(texts)
        vocab_ids = (
            pc.index_in(ngrams, self._grams)
            .fill_null(len(self._grams))
            .to_numpy()[ngram_ids]
        )
        max_distance = np.bincount(doc_ids, minlength=len(texts)) * self._size
        best_lang_ids = np.full(len(texts), len(self._profiles))
        min_distance = np.full(len(texts), np.inf)
        for lang_id, profile in enumerate(self._profiles):
            expected_ranks = np.full(len(self._grams) + 1, 2 * self._size)
            expected_ranks[profile] = np.arange(len(profile))
            out_of_place = np.minimum(
                np.abs(expected_ranks[vocab_ids] - ranks), self._size
            )
            distance = np.bincount(doc_ids, out_of_place, len(texts))
            is_closer = (distance < min_distance) & (max_distance > 0)
            best_lang_ids[is_closer], min_distance[is_closer] = (
                lang_id,
                distance[is_closer],
            )
        score = np.maximum(1 - min_distance / np.maximum(max_distance, 1), 0)
        columns = {
            "lang_pred": pa.array(self._names).take(best_lang_ids),
            "score": score,
        }
        return pa.record_batch(columns).to_struct_array()

    def _text_profiles(self, texts: pa.Array) -> NgramTable:
        """Return the n-grams, plus the document ID, n-gram ID and rank of each profile entry."""
        ngrams, doc_ids, ngram_ids, counts = _build_ngram_table(
            texts, np.arange(len(texts))
        )
        distinct_counts = batches.distinct(counts)
        rank_by_count = np.zeros(counts.max(initial=0) + 1, np.int64)
        rank_by_count[distinct_counts] = np.arange(len(distinct_counts))[::-1]
        bits = len(ngrams).bit_length()
        ngram_ids = np.sort(
            (doc_ids * len(distinct_counts) + rank_by_count[counts]) << bits | ngram_ids
        ) & (2**bits - 1)
        ranks = (
            np.arange(len(doc_ids))
            - np.searchsorted(doc_ids, np.arange(len(texts)))[doc_ids]
        )
        in_profile = ranks < self._size
        return ngrams, doc_ids[in_profile], ngram_ids[in_profile], ranks[in_profile]


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def _count_ngrams_by_language(
    labelled: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in labelled:
        languages = batch["lang"].dictionary_encode()
        partial_counts = []
        for rows, texts in batches.iter_slices(batch["text"], _SLICE_BYTES):
            ngrams, lang_ids, ngram_ids, counts = _build_ngram_table(
                texts, languages.indices[rows].to_numpy()
            )
            columns = [
                languages.dictionary.take(lang_ids),
                ngrams.take(ngram_ids).cast("string"),
                counts,
            ]
            partial_counts.append(pa.table(columns, ["lang", "gram", "count"]))
        grouped = pa.concat_tables(partial_counts).group_by(
            ["lang", "gram"], use_threads=False
        )
        totals = grouped.aggregate([("count", "sum")])
        yield from totals.rename_columns(["lang", "gram", "count"]).to_batches()


def _build_ngram_table(texts: pa.Array, group_ids: np.ndarray) -> NgramTable:
    """Count the n-grams in each group of texts.

    Returns the sorted n-grams and parallel arrays of group ID, n-gram ID and count, ordered by
    group and n-gram.
    """
    vocabulary, word_ids, offsets = batches.split_words(
        texts, batches.ASCII_NON_LETTERS
    )
    ngrams, ngrams_by_word = _extract_word_ngrams(vocabulary.view(pa.large_string()))
    bits = len(ngrams).bit_length()
    key_type = (
        np.uint32
        if int(group_ids.max(initial=0)).bit_length() + bits <= 32
        else np.int64
    )
    word_groups = np.repeat(group_ids.astype(key_type) << bits, np.diff(offsets))

    unique_keys = counts = np.zeros(0, np.int64)
    for start in range(0, len(word_ids), _WORDS_PER_STEP):
        chunk_ngrams = ngrams_by_word.take(word_ids[start : start + _WORDS_PER_STEP])
        keys = word_groups[start : start + _WORDS_PER_STEP].repeat(
            chunk_ngrams.value_lengths().to_numpy()
        )
        keys |= chunk_ngrams.values.to_numpy()
        keys.sort()
        run_starts = batches.find_run_starts(keys)
        unique_keys = np.concatenate([unique_keys, keys[run_starts]])
        counts = np.concatenate([counts, np.diff(run_starts, append=len(keys))])
        if start:
            order = unique_keys.argsort(kind="stable")
            run_starts = batches.find_run_starts(unique_keys[order])
            unique_keys = unique_keys[order[run_starts]]
            counts = np.add.reduceat(counts[order], run_starts)
    return ngrams, unique_keys >> bits, unique_keys & (2**bits - 1), counts


def _extract_word_ngrams(words: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Return the sorted n-grams of lowercased, space-padded words, and each word's n-gram IDs."""
    letters = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", "")
    space, empty = (pa.scalar(text, pa.large_string()) for text in (" ", ""))
    padded = pc.binary_join_element_wise(space, letters, space, empty)
    padded = pc.if_else(pc.match_substring_regex(letters, r"\pL"), padded, empty)
    data, _ = batches.flatten_bytes(padded)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_offsets = batches.lengths_to_offsets(pc.utf8_length(padded).to_numpy())

    remaining_chars = word_offsets[1:][
        batches.parent_indices(word_offsets)
    ] - np.arange(word_offsets[-1])
    is_valid = remaining_chars[:, None] > np.arange(MAX_NGRAM_LENGTH)
    is_valid[:, 0] = data[char_offsets[:-1]] != ord(" ")
    # N-grams starting at every n-th character are contiguous, so Arrow can read them zero-copy.
    ngram_arrays = []
    indices = np.zeros(is_valid.shape, np.int64)
    total = 0
    for n in range(1, MAX_NGRAM_LENGTH + 1):
        for start in range(min(n, len(char_offsets))):
            ngrams = batches.to_binary_array(data, char_offsets[start::n])
            indices[start::n, n - 1][: len(ngrams)] = np.arange(
                total, total + len(ngrams)
            )
            ngram_arrays.append(ngrams)
            total += len(ngrams)
    encoded = pa.concat_arrays(ngram_arrays).take(indices[is_valid]).dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    ngram_ids = np.argsort(order).astype(np.uint32)[encoded.indices.to_numpy()]
    ngram_offsets = batches.lengths_to_offsets(is_valid.sum(axis=1))[word_offsets]
    return encoded.dictionary.take(order).view(
        pa.large_string()
    ), batches.to_list_array(ngram_offsets, ngram_ids)
