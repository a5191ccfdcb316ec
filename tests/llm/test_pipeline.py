"""End-to-end pipeline tests on a synthetic corpus with known cases. The toxic words are made up."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from playlake import skew
from playlake.session import create_local_df
from playlake.sources.scratch import materialize
from tests.llm.corpus import prose, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def write_tables(spark, data_dir, doc_rows, label_rows) -> str:
    docs = with_clashing_columns(create_local_df(spark, doc_rows, DOCUMENTS_SCHEMA))
    docs.coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(spark, label_rows, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("broadcast_rows", [skew.MAX_BROADCAST_ROWS, 0])
def test_every_stage_takes_effect(spark, tmp_path, monkeypatch, broadcast_rows):
    """A threshold of 0 forces every stage to use its plan for tables too large to broadcast."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)
    texts = [
        prose(rng, 100, 900) + " grob snarfle" * (doc_id < 60) for doc_id in range(240)
    ]
    texts += [texts[100], texts[101] + " near", None, "", prose(rng, 20_000, 900)]
    doc_rows = [
        (doc_id, text, ("a", "b", None)[doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    label_rows = [(doc_id, int(doc_id < 60)) for doc_id in range(10, 200)]
    data_dir = write_tables(
        spark, tmp_path, [*doc_rows, doc_rows[102], (None, "no id", "a")], label_rows
    )

    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
        id_counts[name] = Counter(row.doc_id for row in docs.collect())
    assert id_counts["toxicity"] == Counter([*range(60, 245), 102, None])
    assert id_counts["toxicity"] - id_counts["exact_dedup"] == Counter([100, 102, 242])
    assert id_counts["exact_dedup"] - id_counts["near_dedup"] == Counter([241])
    assert all(id_counts["mixing"][doc_id] == 2 for doc_id in range(60, 241, 3))
    assert set(id_counts["mixing"]) < set(id_counts["near_dedup"])
    word_count = sum(len(row.text.split()) for row in docs.collect())
    assert word_count == pytest.approx(1.5 * 38_002, abs=10_100)

    chunks = corpus_pipeline.pack_sequences(spark, docs, data_dir).collect()
    assert (
        Counter(chunk.doc_id for chunk in chunks if chunk.start == 0)
        == id_counts["mixing"]
    )


def test_training_steps_preserve_mixed_table_order(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "'a few words' AS text")
    sorted_df = materialize(
        docs.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id")
    )
    chunks = corpus_pipeline.pack_sequences(spark, sorted_df, "").collect()
    training_order = sorted(
        chunks, key=lambda chunk: (chunk.segment, chunk.step_id, chunk.doc_id)
    )
    assert [chunk.doc_id for chunk in training_order] == list(range(400))
    assert {chunk.segment for chunk in chunks} == {0, 1, 2, 3}


def test_empty_input_returns_no_chunks(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
