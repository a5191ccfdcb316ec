"""Tests for toxicity scoring, checked by held-out accuracy. The insults are made-up words."""

import random
import zlib
from dataclasses import replace
from math import exp, log2

import pyarrow as pa
import pytest

from playlake.llm import queries
from playlake.llm import zstd_dictionaries as zstd
from playlake.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from playlake.session import create_local_df
from tests.llm.corpus import (
    documents,
    prose,
    make_invalid_utf8_df,
    with_clashing_columns,
)
from tests.support import rows

INSULTS = ("grob", "snarfle", "blorting", "zug")


def labels(spark, label_rows):
    return create_local_df(spark, list(label_rows), "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def training(spark):
    rng, texts = random.Random(1), []
    for doc_id in range(400):
        insults = rng.sample(INSULTS, 2) if doc_id % 4 == 0 else []
        texts.append(" ".join([prose(rng, 40, 800), *insults, prose(rng, 40, 800)]))
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    edge_case_labels = [(None, 1), (0, 0), (1, None), (1, 0), (400, 0), (999, 1)]
    return documents(spark, [*texts, None]), labels(
        spark, label_rows + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*map(with_clashing_columns, training))


def test_query_is_accurate_on_held_out_documents(spark, tables):
    scored = queries.toxicity_scores(spark, tables).toPandas()
    assert len(scored) == queries.read_table(spark, tables, "documents").count()
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % i) % 5 == 0 for i in scored.doc_id
    ]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.5)).all()
    )
    holdout = scored[scored.held_out].merge(
        queries.read_table(spark, tables, "labels").toPandas()
    )
    positive_rate = holdout.groupby("toxic").predicted.mean()
    assert positive_rate[0] < 0.02 and positive_rate[1] > 0.6


def test_handles_edge_case_rows(spark, model):
    long_text = prose(random.Random(2), 300_000, 800)
    records = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} Grob, zug!"),
        (None, "SNARFLE blorting."),
    ]
    docs = with_clashing_columns(
        documents(spark, [*records, (5, "w1 w2"), (5, "w1 w2")])
    )
    scored = score_toxicity(docs, model).collect()
    assert [row.predicted for row in scored] == [0, 0, 0, 1, 1, 0, 0]
    assert 0 <= scored[0].score == scored[1].score < 0.5
    assert rows(drop_toxic(docs, model)) == rows(docs.where("doc_id != 4"))
    assert rows(score_toxicity(make_invalid_utf8_df(spark), model), "predicted") == [
        (0,)
    ]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_detecting_toxic_phrase_of_common_words_requires_both_dictionaries(spark):
    rng = random.Random(3)
    phrase = "w11 w5 w70 w23 w42 w8"

    def make_text(is_toxic: bool, offset: int) -> str:
        return " ".join(
            [
                prose(rng, offset, 100),
                *[phrase] * is_toxic,
                prose(rng, 150 - offset, 100),
            ]
        )

    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    texts = [make_text(is_toxic, rng.randrange(150)) for _, is_toxic in label_rows]
    model = fit_toxicity(documents(spark, texts), labels(spark, label_rows))
    # Insert the phrase at each offset so that it crosses every window boundary.
    toxic, clean = (
        pa.array([make_text(is_toxic, i) for i in range(150)])
        for is_toxic in (True, False)
    )

    def count_errors(classifier) -> int:
        true_positives, false_positives = (
            classifier.scores(texts).to_numpy() >= 0.5 for texts in (toxic, clean)
        )
        return sum(~true_positives) + sum(false_positives)

    assert count_errors(model) <= 3
    for field in ("toxic", "ordinary"):
        assert (
            count_errors(
                replace(model, dictionaries=replace(model.dictionaries, **{field: b""}))
            )
            > 100
        )


def test_scores_match_compressing_each_window_independently(model):
    rng = random.Random(4)
    texts = [
        f"{prose(rng, size)} zug {prose(rng, size)}" for size in (0, 31, 32, 60, 500)
    ]
    expected = []
    for text in texts:
        (codes,), savings, start = zstd.encode_texts(pa.array([text])), [], 0
        while not savings or start - zstd.WINDOW_STRIDE + zstd.WINDOW_WORDS < len(
            codes
        ):
            window = (
                zstd.PRIMING_BYTES + codes[start : start + zstd.WINDOW_WORDS].tobytes()
            )
            dictionaries = model.dictionaries.ordinary, model.dictionaries.toxic
            ordinary_size, toxic_size = (
                len(zstd.build_compressor(d).compress(window)) for d in dictionaries
            )
            savings = sorted([*savings, ordinary_size - toxic_size])
            start = start + zstd.WINDOW_STRIDE
        log_length = round(2 * log2(len(codes) // zstd.WINDOW_WORDS + 1)) / 2
        margin = (
            sum(savings[-zstd.BEST_WINDOWS :])
            - model.threshold
            - model.rise * log_length
        )
        expected.append(1 / (1 + exp(-model.slope * margin)))
    assert model.scores(pa.array(texts)).to_pylist() == pytest.approx(expected)


def test_model_is_independent_of_row_order(training, model):
    assert fit_toxicity(*(df.repartition(3) for df in training)) == model


def test_model_fit_on_small_sample_flags_toxic_documents(spark, training):
    small_model = fit_toxicity(*training, max_documents=60, max_bytes=20_000)
    assert rows(
        score_toxicity(training[0], small_model).where("predicted = 1"), "doc_id"
    ) == [(doc_id,) for doc_id in range(0, 400, 4)]


@pytest.mark.parametrize("marks", [[], [(0, 1)], [(1, 0)], [(400, 1), (1, 0)]])
def test_drops_nothing_when_training_data_lacks_a_class(spark, training, marks):
    docs = training[0]
    assert drop_toxic(docs, fit_toxicity(docs, labels(spark, marks))).count() == 401
