"""Line-level document quality scoring with a linear-chain conditional random field (CRF).

The CRF labels each line as good or bad based on its own features and those of neighbouring lines. A document's
score is the length-weighted mean of its lines' forward-backward marginal probabilities of being good.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64
from pyspark.sql.types import StructType

from loadwarden.functions.names import column
from loadwarden.llm import crf
from loadwarden.llm.batches import (
    to_list_array,
    offsets_to_parent_indices,
    iter_chunks,
    unpack_values,
)
from loadwarden.llm.line_features import FEATURE_NAMES, extract_line_features
from loadwarden.llm.rows import wrap_rows, utf8_bytes, unwrap_rows

MIN_SCORE = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Feature standardization parameters (``centres`` and ``scales``) and CRF ``weights``."""

    centres: list[float]
    scales: list[float]
    weights: list[float]

    def to_json(self) -> str:
        """Serialize the model to JSON so it can be stored alongside a corpus."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "QualityModel":
        """Deserialize a model from the output of ``to_json``."""
        return cls(**json.loads(text))


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 200_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit a model on the documents labelled 1 (good) or 0 (bad) in ``labels_df``, using only text features.

    Whole documents are sampled in id hash order. ``max_documents`` and ``max_lines`` cap the sample, and so the
    data collected to the driver. Each line inherits its document's label. Documents are concatenated in pairs so
    that the training sequences also contain transitions between good and bad lines.

    Other labels, null ids and texts without words are ignored. An id with conflicting labels is treated as bad, and
    duplicate rows count once. With no training data, the model gives every line a probability of 0.5.
    """
    id_labels_df = labels_df.select(
        column(id_column).alias("id"),
        column(label_column).try_cast("int").alias("label"),
    )
    sampled_labels_df = (
        id_labels_df.filter(col("label").isin(0, 1) & col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_documents)
    )
    texts_df = docs_df.select(
        column(id_column).alias("id"), utf8_bytes(text_column).alias("text")
    )
    features_df = (
        texts_df.join(broadcast(sampled_labels_df), "id")
        .select(xxhash64("id", "text").alias("draw"), "label", "text")
        .mapInArrow(
            _featurize_batches, "draw long, label int, lines long, features binary"
        )
        .filter("lines > 0")
        .distinct()
        .orderBy("draw")
        .limit(max_documents)
    )
    within_line_limit = F.sum("lines").over(Window.orderBy("draw")) <= max_lines
    examples = (
        features_df.withColumn("fits", within_line_limit)
        .filter("fits")
        .toArrow()
        .sort_by("draw")
    )
    if not len(examples):
        return QualityModel(
            [0.0] * len(FEATURE_NAMES),
            [1.0] * len(FEATURE_NAMES),
            [0.0] * crf.weight_count(2 * len(FEATURE_NAMES)),
        )

    features, offsets = unpack_values(examples["features"], np.float32)
    features = features.reshape(-1, len(FEATURE_NAMES)).astype(np.float64)
    offsets = offsets // len(FEATURE_NAMES)
    centres = features.mean(axis=0)
    scales = np.maximum(features.std(axis=0), 0.05)
    line_labels = np.repeat(examples["label"].to_numpy(), np.diff(offsets))
    weights = crf.fit(
        _standardize_features(features, centres, scales),
        np.union1d(offsets[::2], offsets[-1:]),
        line_labels,
    )
    return QualityModel(centres.tolist(), scales.tolist(), weights.tolist())


def score_quality(
    docs_df: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add a quality ``score`` (0 to 1) and ``bad_lines`` (zero-based line numbers) to each document, without a shuffle.

    Every row is kept and scored independently on its full text, so ids and duplicates have no effect. Lines without
    words are skipped, and null texts or texts without words score 0. A line with probability exactly 0.5 is good.
    """
    return unwrap_rows(
        _with_quality_scores(docs_df, model, text_column),
        {"score": col("score"), "bad_lines": col("bad_lines")},
    )


def filter_by_quality(
    docs_df: DataFrame,
    model: QualityModel,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Return the documents whose ``score_quality`` score is at least ``min_score``, with their columns unchanged."""
    return unwrap_rows(
        _with_quality_scores(docs_df, model, text_column).filter(
            col("score") >= min_score
        )
    )


def _with_quality_scores(
    docs_df: DataFrame, model: QualityModel, text_column: str
) -> DataFrame:
    wrapped_df = wrap_rows(docs_df)
    schema = StructType(
        [
            *wrapped_df.schema.toNullable(),
            *StructType.fromDDL("score double, bad_lines array<int>"),
        ]
    )
    return wrapped_df.mapInArrow(
        partial(_score_batches, model=model, text=text_column), schema
    )


def _standardize_features(features: np.ndarray, centres, scales) -> np.ndarray:
    """Return clipped z-scores and their shifted absolute values, since either extreme may indicate low quality."""
    z_scores = np.clip((features - np.asarray(centres)) / np.asarray(scales), -5, 5)
    return np.hstack((z_scores, np.abs(z_scores) - 0.7))


def _featurize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        lines = extract_line_features(chunk["text"])
        packed_features = [
            doc_features.tobytes()
            for doc_features in np.split(lines.features, lines.offsets[1:-1])
        ]
        yield pa.record_batch(
            {
                "draw": chunk["draw"],
                "label": chunk["label"],
                "lines": np.diff(lines.offsets),
                "features": packed_features,
            }
        )


def _score_batches(
    batches: Iterable[pa.RecordBatch], model: QualityModel, text: str
) -> Iterator[pa.RecordBatch]:
    batches_with_text = (
        batch.append_column("text", batch["row"].field(text).fill_null(""))
        for batch in batches
    )
    for chunk in iter_chunks(batches_with_text, "text"):
        lines = extract_line_features(chunk["text"])
        features = _standardize_features(lines.features, model.centres, model.scales)
        good_probs = crf.marginals(
            np.asarray(model.weights), features, np.unique(lines.offsets)
        )
        doc_indices, bad_indices = offsets_to_parent_indices(
            lines.offsets
        ), np.flatnonzero(good_probs < 0.5)
        weighted_sums, total_lengths = (
            np.bincount(doc_indices, weights, len(chunk))
            for weights in (good_probs * lines.lengths, lines.lengths)
        )
        yield pa.record_batch(
            {
                "row": chunk["row"],
                "score": weighted_sums / np.maximum(total_lengths, 1),
                "bad_lines": to_list_array(
                    lines.numbers[bad_indices].astype(np.int32),
                    np.searchsorted(bad_indices, lines.offsets),
                ),
            }
        )
