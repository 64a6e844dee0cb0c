"""Quality classifier: kernel ridge regression on document statistics, calibrated to output probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, reducing the fit to a linear problem.
Normal equations are accumulated per partition, so all labelled rows are used and only one small matrix is collected.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    count,
    greatest,
    least,
    lit,
    posexplode,
    stddev_pop,
)

from lapsewise.llm.batches import (
    CHUNK_SCHEMA,
    Fields,
    Texts,
    to_list_array,
    to_matrix,
    to_array_chunks,
    map_texts,
    sum_array_chunks,
)
from lapsewise.llm.documents import binary_labels, require_document_columns
from lapsewise.llm.text_counts import count_bytes, text_counts, word_lengths
from lapsewise.llm.words import TokenizedTexts
from lapsewise.workspace import stage

# Bin width for ridge scores during calibration. Binning bounds the input size of the isotonic regression.
CALIBRATION_STEP = 0.001
# Lower bound on the standard deviation used for scaling, for statistics that are nearly constant in the labelled rows.
MIN_SPREAD = 0.02


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and a `statistics` array computed over each full text, materialised for fitting and scoring.

    The statistics cover length, character classes and repetition, but not vocabulary. Null or empty texts get zeros.
    """
    require_document_columns(docs)
    return stage(
        docs.select(
            "doc_id",
            map_texts(_compute_statistics, "values array<double>")["values"].alias(
                "statistics"
            ),
        )
    )


def _compute_statistics(texts: Texts) -> Fields:
    words = TokenizedTexts.split(texts)
    counts = text_counts(texts, words)
    lengths = word_lengths(words)
    word_freqs = words.window_counts(1)
    n_words = np.maximum(counts["n_words"], 1)
    n_chars = np.maximum(counts["word_chars"], 1)
    n_lines = count_bytes(texts, b"\n") + 1
    statistics = {
        "words": np.log1p(counts["n_words"]),
        "words in a line": np.log1p(counts["n_words"] / n_lines),
        "word length": np.log1p(counts["word_chars"] / n_words),
        "short words": words.per_text(lengths <= 3) / n_words,
        "distinct words": words.per_text(1 / word_freqs) / n_words,
        "concentration of words": np.sqrt(words.per_text(word_freqs - 1)) / n_words,
        "repeated phrases": counts["n_repeat_words"] / n_words,
        "repeated lines": counts["n_dup_lines"] / n_lines,
        "symbols": counts["n_symbols"] / n_chars,
        "capitals": count_bytes(texts, string.ascii_uppercase.encode()) / n_chars,
        "digits": count_bytes(texts, string.digits.encode()) / n_chars,
        "pauses": count_bytes(texts, b".,;:") / n_chars,
        "exclamations": count_bytes(texts, b"!?") / n_chars,
    }
    matrix = np.column_stack(list(statistics.values()))
    return {
        "values": to_list_array(matrix.ravel(), np.full(len(texts), len(statistics)))
    }


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose dot products approximate a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample `n_features` random features for a kernel with one bandwidth per statistic."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(size=(len(bandwidths), n_features)) / bandwidths[:, None],
            rng.uniform(0, 2 * np.pi, n_features),
        )

    def of(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )
        return np.column_stack([cosines, np.ones(len(statistics))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` over `features`, with a monotonic calibration `curve` from ridge scores to probabilities.

    If the model was fitted without labels, all fields are None and every text scores 0.5.
    """

    features: FourierFeatures | None = None
    weights: np.ndarray | None = None
    curve: tuple[np.ndarray, np.ndarray] | None = None

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the probability of label 1, for each row of `document_statistics`."""

        def predict_proba(values: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(
                    self.features.of(to_matrix(values)) @ self.weights, *self.curve
                ).clip(0, 1)
            )

        score = (
            lit(0.5)
            if self.features is None
            else arrow_udf(predict_proba, "double")("statistics")
        )
        return statistics.select("doc_id", score.alias("score"))


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    n_features: int = 512,
    bandwidth: float = 1.0,
    reg_param: float = 0.1,
    seed: int = 42,
) -> QualityModel:
    """Fit on all `document_statistics` rows that have a `label` of 0 or 1 in `labels`; other labels are ignored.

    The kernel `bandwidth` is a multiple of the typical distance between standardised documents. Calibration uses
    leave-one-out scores, which have a closed form for ridge regression, so it needs no holdout set.
    """
    train_df = stage(
        statistics.join(binary_labels(labels), "doc_id").select("statistics", "label")
    )
    stddevs = (
        train_df.select(posexplode("statistics"))
        .groupBy("pos")
        .agg(stddev_pop("col"))
        .collect()
    )
    if not stddevs:
        return QualityModel()
    bandwidths = (
        bandwidth
        * np.sqrt(len(stddevs))
        * np.maximum([stddev for _, stddev in sorted(stddevs)], MIN_SPREAD)
    )
    features = FourierFeatures.draw(bandwidths, n_features, seed)
    normal_equations = _compute_normal_equations(train_df, features)
    # Invert via eigendecomposition: some OpenBLAS builds hang in multithreaded LU after Spark forks at startup.
    eigenvalues, eigenvectors = np.linalg.eigh(normal_equations[:, :-1])
    gram_inverse = eigenvectors / (eigenvalues.clip(0) + reg_param) @ eigenvectors.T
    weights = gram_inverse @ normal_equations[:, -1]
    return QualityModel(
        features,
        weights,
        _fit_isotonic_curve(
            _leave_one_out_scores(train_df, features, weights, gram_inverse)
        ),
    )


def _compute_normal_equations(
    train_df: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the feature Gram matrix (Z^T Z) with the feature-label products (Z^T y) appended as the last column."""
    shape = (len(features.phases) + 1, len(features.phases) + 2)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            z = features.of(to_matrix(batch["statistics"]))
            total += z.T @ np.column_stack([z, batch["label"].to_numpy()])
        yield to_array_chunks(total)

    return sum_array_chunks(train_df.mapInArrow(sum_partition, CHUNK_SCHEMA), shape)


def _leave_one_out_scores(
    train_df: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z = features.of(to_matrix(batch["statistics"]))
            label = batch["label"].to_numpy()
            leverage = np.sum(z @ gram_inverse * z, axis=1)
            yield pa.record_batch(
                {
                    "score": (z @ weights - leverage * label) / (1 - leverage),
                    "label": label,
                }
            )

    return train_df.mapInArrow(score_partition, "score double, label int")


def _fit_isotonic_curve(scored_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    score_bin = (
        F.round(least(greatest("score", lit(-1.0)), lit(2.0)) / CALIBRATION_STEP)
        * CALIBRATION_STEP
    )
    binned_df = scored_df.groupBy(score_bin.alias("step")).agg(
        avg("label").alias("label"), count("*").alias("weight")
    )
    assembled_df = VectorAssembler(inputCols=["step"], outputCol="features").transform(
        stage(binned_df)
    )
    model = IsotonicRegression(weightCol="weight").fit(assembled_df)
    return model.boundaries.toArray(), model.predictions.toArray()
