"""Tests for each pipeline stage on a synthetic corpus with known bad documents."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pytest

import corpus_pipeline
from casemill.execution import SCRATCH_DIR_CONFIG_KEY
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    prose,
    split_words,
    with_clashing_columns,
)
from tests.support import collect_rows

COLUMNS = "lang string, source string, n_chars bigint"
QUESTION = "what is the airspeed of an unladen swallow in early spring"
TOXIC = set(range(0, 200, 10))
NEAR_COPIES = {201, 202}
LEAKS = {203}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = Random(1)
    path = tmp_path_factory.mktemp("corpus")
    texts = [prose(rng, 150) + " you stupid idiot" * (n in TOXIC) for n in range(201)]
    texts += [
        texts[1].upper(),
        replace_random_words(rng, texts[2], 1),
        f"So, {QUESTION}?",
        None,
        "",
    ]
    texts += [prose(rng, 30_000)]
    rows = [
        (n, text, None, [None, "a", "b"][n % 3], None) for n, text in enumerate(texts)
    ]
    rows += [rows[3], (None, "a text without an id", "en", "a", 20)]
    labels = [(n, int(n in TOXIC)) for n in range(100)]
    tables = {
        "documents": with_clashing_columns(make_documents(spark, rows, COLUMNS)),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION), (2, None)], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_affects_only_expected_documents(spark, folder, tmp_path):
    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], folder).write.parquet(str(tmp_path / name))
        results.append(spark.read.parquet(str(tmp_path / name)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])

    ids = [
        {row.doc_id for row in result.select("doc_id").collect()} for result in results
    ]
    assert [ids[n] - ids[n + 1] for n in range(3)] == [TOXIC, NEAR_COPIES, LEAKS]
    cleaned, mixed, sharded = results[3:]
    assert cleaned.count() == len(ids[3])
    words_before, words_after = (
        sum(len(split_words(r.text)) for r in df.collect()) for df in (cleaned, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    assert mixed.filter("n_chars != length(text)").isEmpty()
    assert collect_rows(sharded, "doc_id", "text") == collect_rows(
        mixed, "doc_id", "text"
    )
    assert collect_rows(sharded, "slot", "shard") == [
        divmod(n, 24) for n in range(mixed.count())
    ]


def test_run_leaves_only_final_output_in_scratch_dir(spark, folder):
    scratch_dir = Path(spark.conf.get(SCRATCH_DIR_CONFIG_KEY))
    existing_files = set(scratch_dir.rglob("*.parquet"))
    sharded = corpus_pipeline.run(spark, folder)
    new_files = {
        path.as_uri() for path in set(scratch_dir.rglob("*.parquet")) - existing_files
    }
    assert new_files == set(sharded.inputFiles()) and not sharded.isEmpty()


def test_empty_corpus_produces_no_shards(spark, folder, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        spark.read.parquet(f"{folder}/{name}").limit(0).write.parquet(
            str(tmp_path / name)
        )
    sharded = corpus_pipeline.run(spark, str(tmp_path))
    assert sharded.isEmpty() and sharded.columns[-2:] == ["shard", "slot"]
