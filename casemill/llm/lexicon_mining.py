"""Mine words and word stems that indicate toxic documents, in any language with labelled data."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.llm import batches

STEM_BYTES = range(3, 10)
STEM_WILDCARD = b"*"

# A term's minimum precision and minimum log-likelihood ratio (in nats) against the base rate.
MIN_PRECISION = 0.6
MIN_EVIDENCE = 8.0
# A term's minimum total credit. Each toxic document splits one unit among its candidate terms.
MIN_CREDIT = 1.0


class LexiconTerm(NamedTuple):
    """A word or stem (ending in ``STEM_WILDCARD``) and the toxic fraction of matching documents."""

    text: bytes
    precision: float


def expand_terms(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words and their shorter stems, with the index of each term's source word."""
    lengths = pc.binary_length(vocabulary).to_numpy()
    wildcard, empty = (
        pa.scalar(text, pa.large_binary()) for text in (STEM_WILDCARD, b"")
    )
    terms = [vocabulary]
    word_ids = [np.arange(len(vocabulary))]
    for size in STEM_BYTES:
        word_ids.append(np.flatnonzero(lengths > size))
        stems = pc.binary_slice(vocabulary.take(word_ids[-1]), 0, size)
        terms.append(pc.binary_join_element_wise(stems, wildcard, empty))
    return pa.concat_arrays(terms), np.concatenate(word_ids)


def mine_lexicon(examples: DataFrame, toxic_rate: float) -> list[LexiconTerm]:
    """Mine terms from documents with ``text`` and a binary ``label``, strongest evidence first.

    The credit threshold filters out words that merely co-occur with toxic terms, as in heavily
    duplicated text. All qualifying terms are returned, so only the input size bounds the result.
    """
    if not 0 < toxic_rate < 1:
        return []
    partial_counts = examples.mapInArrow(
        _count_terms, "cue binary, toxic bigint, total bigint"
    )
    counts = partial_counts.groupBy("cue").agg(
        *(F.sum(c).alias(c) for c in ("toxic", "total"))
    )
    toxic_count = F.col("toxic")
    clean_count = F.col("total") - F.col("toxic")
    precision = toxic_count / F.col("total")
    evidence = toxic_count * F.log(precision / toxic_rate) + F.coalesce(
        clean_count * F.log((1 - precision) / (1 - toxic_rate)), F.lit(0.0)
    )
    significant_terms = counts.filter(
        (precision >= MIN_PRECISION) & (evidence >= MIN_EVIDENCE)
    )
    ranked = (
        significant_terms.orderBy(evidence.desc(), "cue")
        .select("cue", precision)
        .collect()
    )
    candidates = [
        LexiconTerm(bytes(term), term_precision) for term, term_precision in ranked
    ]

    candidate_texts = pa.array([term.text for term in candidates], pa.large_binary())
    positives = examples.filter(F.col("label") == 1)
    matches = positives.mapInArrow(
        partial(_emit_term_credits, cues=candidate_texts), "cue bigint, rivals bigint"
    )
    credits = matches.groupBy("cue").agg(
        F.sum((1 / F.col("rivals")).cast("decimal(9, 6)"))
    )
    selected_ids = {
        term_id for term_id, credit in credits.collect() if credit >= MIN_CREDIT
    }
    return [term for term_id, term in enumerate(candidates) if term_id in selected_ids]


def _extract_document_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the terms in ``texts`` and the distinct (document ID, term ID) pairs as two arrays."""
    vocabulary, token_ids, offsets = batches.split_words(
        texts, batches.ASCII_NON_ALPHANUMERIC
    )
    terms, source_word_ids = expand_terms(vocabulary)
    encoded = terms.dictionary_encode()
    term_ids_by_word = encoded.indices.to_numpy()[
        source_word_ids.argsort(kind="stable")
    ]
    counts = np.bincount(source_word_ids, minlength=len(vocabulary))
    doc_ids, word_ids = np.divmod(
        batches.distinct(batches.parent_indices(offsets) << 32 | token_ids), 1 << 32
    )
    term_ids = term_ids_by_word[
        batches.concat_ranges(
            batches.lengths_to_offsets(counts)[word_ids], counts[word_ids]
        )
    ]
    pairs = batches.distinct(doc_ids.repeat(counts[word_ids]) << 32 | term_ids)
    return encoded.dictionary, pairs >> 32, pairs & (2**32 - 1)


def _count_terms(examples: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in examples:
        partial_counts = []
        for rows, texts in batches.iter_slices(batch["text"]):
            terms, doc_ids, term_ids = _extract_document_terms(texts)
            toxic_term_ids = term_ids[batch["label"][rows].to_numpy()[doc_ids] == 1]
            counts = [
                np.bincount(ids, minlength=len(terms))
                for ids in (toxic_term_ids, term_ids)
            ]
            partial_counts.append(
                pa.table([terms.cast("binary"), *counts], ["cue", "toxic", "total"])
            )
        grouped = pa.concat_tables(partial_counts).group_by("cue", use_threads=False)
        totals = grouped.aggregate([("toxic", "sum"), ("total", "sum")])
        yield from totals.rename_columns(["cue", "toxic", "total"]).to_batches()


def _emit_term_credits(
    positives: Iterator[pa.RecordBatch], cues: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Yield one row per candidate term in each document, with that document's candidate count."""
    for batch in positives:
        for _, texts in batches.iter_slices(batch["text"]):
            terms, doc_ids, term_ids = _extract_document_terms(texts)
            term_ids = (
                pc.index_in(terms, cues)
                .fill_null(-1)
                .to_numpy()
                .astype(np.int64)[term_ids]
            )
            doc_ids = doc_ids[term_ids >= 0]
            term_ids = term_ids[term_ids >= 0]
            yield pa.record_batch(
                {"cue": term_ids, "rivals": np.bincount(doc_ids)[doc_ids]}
            )
