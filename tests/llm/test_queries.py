"""Tests for corpus queries on sample data against SQL, brute-force results or held-out labels."""

from __future__ import annotations

import re
from hashlib import sha256
from html import unescape

import pytest
from pyspark.sql import functions as F

from casemill.llm import queries
from casemill.llm.equivalent_sql import BENCHMARK_OVERLAP_SQL, EXACT_DUPLICATES_SQL
from casemill.llm.near_duplicates import Similarity
from tests.llm.test_near_duplicates import reference_clusters
from tests.llm.test_repeated_spans import reference_span_removal
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return connect_duckdb(folder).sql("SELECT doc_id, text FROM documents").fetchall()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, EXACT_DUPLICATES_SQL),
        (queries.benchmark_overlap, BENCHMARK_OVERLAP_SQL),
    ],
    ids=["exact_copies", "benchmark_overlap"],
)
def test_query_matches_equivalent_sql(spark, folder, query, sql):
    assert_matches_sql(query(spark, folder), connect_duckdb(folder), sql)


def test_repeated_spans_match_brute_force(spark, folder, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_span_removal(texts, 100)
    ]
    assert_same_rows(collect_rows(queries.repeated_spans(spark, folder)), expected)


def test_near_duplicates_match_brute_force(spark, folder, texts):
    expected = reference_clusters(texts, Similarity(3, 0.85))
    assert_same_rows(collect_rows(queries.near_duplicates(spark, folder)), expected)


def test_page_texts_match_article_element_blocks(spark, folder):
    expected = []
    for page_id, url, html in connect_duckdb(folder).sql("FROM pages").fetchall():
        parts = re.split(
            r"</?(?:h1|p|br)>", re.search(r"(?s)<article>(.*)</article>", html)[1]
        )
        blocks = (" ".join(unescape(part.replace("<b>", "")).split()) for part in parts)
        expected.append(
            (page_id, url, text := "\n".join(filter(None, blocks)), len(text))
        )
    assert_same_rows(collect_rows(queries.page_texts(spark, folder)), expected)


def test_toxicity_precision_and_recall_on_held_out_data(spark, data_root):
    folder = str(data_root / "sf0.1")
    scores = queries.toxicity_scores(spark, folder).where("held_out")
    labelled = scores.join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    ).toPandas()
    assert labelled.toxic[labelled.predicted == 1].mean() > 0.95
    assert labelled.predicted[labelled.toxic == 1].mean() > 0.9


def test_language_id_accuracy_on_held_out_data(spark, folder):
    predictions = queries.document_languages(spark, folder).where("held_out")
    labelled = predictions.join(
        queries.read_table(spark, folder, "documents"), "doc_id"
    )
    assert (
        labelled.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[
            0
        ]
        > 0.98
    )


def test_source_mix_upsamples_to_target_volume(spark, folder):
    total_words, sampled_words = (
        queries.source_mix(spark, folder).agg(F.sum("size"), F.sum("taken")).first()
    )
    assert sampled_words == pytest.approx(1.5 * total_words, abs=10)


def test_shard_sizes_differ_by_at_most_one_row(spark, folder, texts):
    assignments = collect_rows(queries.shard_assignment(spark, folder), "slot", "shard")
    assert assignments == [divmod(index, queries.SHARDS) for index in range(len(texts))]


def test_reputation_blocks_only_spam_hosts(spark, folder):
    verdicts = collect_rows(
        queries.url_verdicts(spark, folder).where("rule IS NULL"), "host", "verdict"
    )
    blocked = {host for host, verdict in verdicts if verdict == "block"}
    assert blocked and all("-" in host for host in blocked)
