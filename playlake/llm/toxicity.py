"""Toxicity classification based on compression distance.

One zstandard dictionary is trained on non-toxic text and one on toxic text. Every window of a
document is compressed with both. The bytes saved by the toxic dictionary in the top few windows are
compared with a length-dependent threshold. Thresholds are calibrated on out-of-fold measurements
of every labelled document.

Scoring is a single pass with no shuffle, using a model of a few kilobytes.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    make_valid_utf8,
    octet_length,
)

from playlake.llm.text import (
    select_id_and_text,
    text_or_empty,
    iter_text_slices,
    row_as_struct,
)
from playlake.llm.zstd_dictionaries import (
    Dictionaries,
    log2_length_buckets,
    encode_texts,
)
from playlake.skew import broadcast_if_small, spread, union_all
from playlake.sources.scratch import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)

_NUM_FOLDS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A pair of compression dictionaries and a logistic function mapping bytes saved to a score.

    The logistic midpoint is `threshold`, plus `rise` for each doubling of the window count.
    """

    dictionaries: Dictionaries
    threshold: float = 2.0
    rise: float = 0.0
    slope: float = 1.0

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity score of each text. Texts must be non-null."""
        margins = [np.empty(0)]
        for chunk in iter_text_slices([pa.record_batch({"text": texts})]):
            documents = encode_texts(chunk["text"])
            thresholds = self.threshold + self.rise * log2_length_buckets(documents)
            margins.append(self.dictionaries.savings(documents) - thresholds)
        return pa.array((1 + np.tanh(self.slope * np.concatenate(margins) / 2)) / 2)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_documents: int = 3000,
    max_bytes: int = 12 << 20,
) -> ToxicityModel:
    """Fit a model on the documents labelled 1 (toxic) or 0 (non-toxic) in `labels`.

    The dictionaries are trained on a deterministic random sample of whole texts, capped at
    `max_documents` and `max_bytes` per class. Null ids and labels are skipped, an id or text with
    conflicting labels is treated as toxic, and texts are deduplicated. Other columns are ignored.
    If either class has no examples, the model predicts every text as non-toxic.
    """
    doc_labels = labels.groupBy(col(id_column).alias("doc_id")).agg(
        F.max(col(label_column).cast("int")).alias("label")
    )
    doc_labels, metrics = materialize_with_metrics(
        doc_labels.filter("label IN (0, 1)"), ids="count(*)"
    )
    texts = select_id_and_text(docs, id_column, text_column)
    labelled = materialize(
        texts.join(broadcast_if_small(doc_labels, metrics["ids"]), "doc_id").selectExpr(
            "make_valid_utf8(text) AS text",
            "label",
            "xxhash64(text) AS draw",
            f"pmod(draw, {_NUM_FOLDS}) AS fold",
        )
    )
    *fold_dictionaries, final_dictionaries = _train_fold_dictionaries(
        _sample_per_class(labelled, max_documents, max_bytes)
    )
    outcomes = _count_out_of_fold_outcomes(labelled, fold_dictionaries)
    release_materialized(doc_labels, labelled)
    return ToxicityModel(
        final_dictionaries, *_calibrate(*(column.to_numpy() for column in outcomes))
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, a `score` in [0, 1] and `predicted` (1 if score >= 0.5) for every row.

    The score depends only on the text, which is never truncated. Null and empty texts save no bytes
    and are non-toxic. Duplicate rows and null ids are scored normally, and other columns are
    ignored. Empty input produces empty output.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    scored = texts.select("doc_id", _score_column(model, "text"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Filter out the rows that `score_toxicity` predicts as toxic, preserving all columns."""
    scored = docs.select(row_as_struct(), _score_column(model, text_column))
    return scored.filter("score < 0.5").select("row.*")


def _score_column(model: ToxicityModel, text_column: str) -> Column:
    score_udf = arrow_udf(lambda texts: model.scores(texts), "double")
    return score_udf(make_valid_utf8(text_or_empty(text_column))).alias("score")


def _sample_per_class(
    labelled: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample distinct texts per class in hash (`draw`) order, up to the document and byte limits."""
    hash_labels = labelled.groupBy("draw").agg(F.max("label").alias("label"))
    sampled_hashes = union_all(
        hash_labels.filter(col("label") == label).orderBy("draw").limit(max_documents)
        for label in (0, 1)
    )
    text_bytes = octet_length("text")
    return (
        labelled.drop("label")
        .join(broadcast(sampled_hashes), "draw")
        .filter(text_bytes <= max_bytes)
        .distinct()
        .withColumn(
            "bytes", F.sum(text_bytes).over(Window.partitionBy("label").orderBy("draw"))
        )
        .filter(col("bytes") <= max_bytes)
    )


def _train_fold_dictionaries(sample: DataFrame) -> list[Dictionaries]:
    """Train dictionary pairs in parallel: one per held-out fold, the last on the full sample."""

    def train(texts: pa.Table) -> pa.Table:
        class_tables = (
            texts.filter(pc.field("label") == label).sort_by("draw") for label in (1, 0)
        )
        dictionaries = asdict(
            Dictionaries.train(
                *(table["text"].combine_chunks() for table in class_tables)
            )
        )
        return pa.Table.from_pylist(
            [{"without": texts["without"][0].as_py(), **dictionaries}]
        )

    replicated = sample.selectExpr(
        "*", f"explode(sequence(0L, {_NUM_FOLDS})) AS without"
    )
    training_sets = spread(replicated.filter("fold != without"), "without").groupBy(
        "without"
    )
    rows = training_sets.applyInArrow(
        train, "without long, toxic binary, ordinary binary"
    ).collect()
    by_fold = {
        held_out_fold: Dictionaries(*map(bytes, pair)) for held_out_fold, *pair in rows
    }
    return [
        by_fold.get(held_out_fold, Dictionaries())
        for held_out_fold in range(_NUM_FOLDS + 1)
    ]


def _count_out_of_fold_outcomes(
    labelled: DataFrame, fold_dictionaries: list[Dictionaries]
) -> pa.Table:
    """Count distinct texts by out-of-fold bytes saved, length bucket and label.

    Savings over a few windows are bounded, so the result stays small regardless of corpus size.
    """

    def measure_savings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_slices(batches):
            for fold, dictionaries in enumerate(fold_dictionaries):
                held_out = chunk.filter(pc.equal(chunk["fold"], fold))
                if len(held_out):
                    documents = encode_texts(held_out["text"])
                    features = [
                        dictionaries.savings(documents),
                        log2_length_buckets(documents),
                    ]
                    columns = [held_out["draw"], held_out["label"], *features]
                    yield pa.record_batch(
                        columns, ["draw", "label", "saved", "doublings"]
                    )

    measured = labelled.mapInArrow(
        measure_savings, "draw long, label int, saved double, doublings double"
    )
    deduplicated = measured.groupBy("draw", "saved", "doublings").agg(
        expr("max(label) = 1 AS toxic")
    )
    counts = deduplicated.groupBy("saved", "doublings", "toxic").count().toArrow()
    return counts.sort_by([(name, "ascending") for name in counts.column_names])


def _calibrate(
    savings: np.ndarray,
    length_buckets: np.ndarray,
    is_toxic: np.ndarray,
    counts: np.ndarray,
) -> tuple[float, ...]:
    """Grid-search the threshold and smallest rise minimizing errors, then the slope by log loss."""
    if not savings[is_toxic].any():
        return ()
    thresholds = np.arange(max(savings.max(), 0) + 1) + 0.5
    rises = np.arange(0, 2.5, 0.5)
    errors = np.array(
        [
            [
                ((savings - rise * length_buckets >= t) != is_toxic) @ counts
                for t in thresholds
            ]
            for rise in rises
        ]
    )
    rise_index = errors.min(axis=1).argmin()
    best_thresholds = thresholds[errors[rise_index] == errors.min()]
    threshold = best_thresholds[len(best_thresholds) // 2]
    rise = rises[rise_index]
    slopes = np.geomspace(0.02, 2, 30)
    margins = np.where(is_toxic, 1, -1) * (savings - threshold - rise * length_buckets)
    losses = np.logaddexp(0, -slopes[:, None] * margins) @ counts
    return float(threshold), float(rise), float(slopes[losses.argmin()])
