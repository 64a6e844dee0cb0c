"""Quality filtering by compression ratio: repetitive text compresses better than prose, and noise compresses worse.

Longer texts compress better, so the thresholds depend on length. Fixed-size chunks are also checked, because a
repetitive section and an incompressible one can average out to a normal ratio. Symbol-heavy text is only about 10%
below prose, less than the variation between languages, so the thresholds are fitted to the corpus's own ratios.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    length,
    lit,
    log2,
    octet_length,
    size,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
)

from lapsewise.frames import constant_rows
from lapsewise.llm.batches import Fields, Texts, map_texts, to_utf8_bytes
from lapsewise.llm.documents import require_document_columns
from lapsewise.llm.text_counts import COUNT_COLUMNS, text_counts
from lapsewise.llm.words import TokenizedTexts
from lapsewise.workspace import stage

# Number of length bins, each with its own fitted band, per doubling of text length.
LENGTH_BINS_PER_DOUBLING = 4
# Minimum sample size to fit a band. Sparser bins fall back to neighbouring bands, widened by DRIFT per bin.
MIN_BAND_TEXTS = 30
DRIFT = 0.015
# Minimum standard deviation as a fraction of the median, so a band fitted on very similar texts accepts other prose.
MIN_SPREAD = 0.02
# Texts with the same prefix and suffix of this many characters are treated as duplicates and count once per band.
END_CHARACTERS = 32


class CompressionBand(NamedTuple):
    """Allowed range of the compression ratio (compressed size / raw size) for texts of at least `from_bytes` bytes."""

    from_bytes: int
    lowest: float
    highest: float


# Hard limits that apply regardless of the corpus.
# Tuned for zstandard level 3, where Latin-script prose has a ratio of about 0.7 at 256 bytes, 0.55 at 1 kB and 0.4 at
# 64 kB, and base64 never falls below 0.75. Under 128 bytes the frame overhead exceeds the compression savings.
PROSE_BANDS = (
    CompressionBand(0, 0.40, float("inf")),
    CompressionBand(128, 0.38, 1.05),
    CompressionBand(256, 0.34, 0.90),
    CompressionBand(512, 0.30, 0.77),
    CompressionBand(1024, 0.26, 0.73),
    CompressionBand(4096, 0.21, 0.66),
    CompressionBand(16384, 0.17, 0.62),
    CompressionBand(65536, 0.14, 0.60),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Within the hard limits in `bands`, a ratio may be up to `spreads_below` robust standard deviations below the
    median for its length and up to `spreads_above` above it. The upper tolerance is larger because names, numbers
    and addresses raise the ratio of good prose.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Sequence[CompressionBand] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.25
    spreads_below: float = 4.0
    spreads_above: float = 6.0

    def __post_init__(self) -> None:
        if self.chunk_bytes < 1 or not any(band.from_bytes == 0 for band in self.bands):
            raise ValueError(
                "Chunks need at least one byte, and one band must start at 0 bytes."
            )

    def outer_limits(self, n_bytes: Column) -> tuple[Column, Column]:
        """Return the minimum and maximum ratio that `bands` allow for a text of `n_bytes` bytes."""
        bands = sorted(self.bands, reverse=True)
        return (
            coalesce(
                *(when(n_bytes >= band.from_bytes, band.lowest) for band in bands)
            ),
            coalesce(
                *(when(n_bytes >= band.from_bytes, band.highest) for band in bands)
            ),
        )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `doc_id`, `text_counts`, `base_failed`, `kept`, rejection `reason` and compression metrics.

    The base rules reject texts with too few words or too many repeated words. The remaining texts are rejected as
    `repetitive` or `incompressible` if their `ratio` is outside its band, or as `uneven` if too many chunks are
    outside theirs. Chunks cover the whole text; the last overlaps the previous one so that it has full length. Null
    and empty texts have zero counts, a ratio of 1 and no chunks, and fail the base rules. Bounds are inclusive.

    Bands are fitted unsupervised on all texts that pass the base rules, most of which must be prose. Scripts are
    fitted separately by bytes per character; a group with too few texts uses only the hard limits.
    """
    require_document_columns(docs)
    metrics_schema = (
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
        + ", ratio double, chunks array<double>"
    )
    metrics_df = docs.select(
        "doc_id",
        length(to_utf8_bytes()).alias("size"),
        F.round(try_divide(octet_length("text"), length("text")))
        .cast("int")
        .alias("width"),
        xxhash64(
            *(substring("text", pos, END_CHARACTERS) for pos in (1, -END_CHARACTERS))
        ).alias("ends"),
        map_texts(
            lambda texts: _compute_text_metrics(texts, rules), metrics_schema
        ).alias("figures"),
    )
    metrics_df = stage(
        metrics_df.select("doc_id", "size", "width", "ends", "figures.*")
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    bands_df = _fit_compression_bands(metrics_df.where(~base_failed), rules)
    metrics_df = _with_compression_band(
        metrics_df, "band", col("size"), bands_df, rules
    )
    metrics_df = _with_compression_band(
        metrics_df, "chunk_band", lit(rules.chunk_bytes), bands_df, rules
    )
    outlier_chunks = F.filter(
        "chunks",
        lambda ratio: ~ratio.between(
            col("chunk_band.lowest"), col("chunk_band.highest")
        ),
    )
    chunk_counts = {
        "n_chunks": size("chunks").cast("long"),
        "n_odd_chunks": size(outlier_chunks).cast("long"),
    }
    reason = (
        when(base_failed, "base rules")
        .when(col("ratio") < col("band.lowest"), "repetitive")
        .when(col("ratio") > col("band.highest"), "incompressible")
        .when(
            col("n_odd_chunks") > rules.max_odd_chunk_share * col("n_chunks"), "uneven"
        )
    )
    status_cols = [
        base_failed.alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
    ]
    return metrics_df.withColumns(chunk_counts).select(
        "doc_id", *COUNT_COLUMNS, *status_cols, "ratio", *chunk_counts
    )


def _length_bin(n_bytes: Column) -> Column:
    return F.round(LENGTH_BINS_PER_DOUBLING * log2(n_bytes)).cast("int")


def _fit_compression_bands(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Fit the `lowest` and `highest` ratio per character `width` and length bin (`step`); null means unbounded.

    Only a histogram of ratios rounded to three decimals is collected, so its size is independent of the row count.
    """
    grouped = metrics_df.groupBy(
        "width", _length_bin(col("size")).alias("step"), "ends"
    )
    deduped_df = grouped.agg(F.round(F.max("ratio"), 3).alias("ratio")).dropna()
    histogram = (
        deduped_df.groupBy("width", "step", "ratio").count().toArrow().to_pandas()
    )
    bands_by_width = {}
    for (width, length_bin), group in histogram.groupby(["width", "step"]):
        if group["count"].sum() >= MIN_BAND_TEXTS:
            ratios = group["ratio"].to_numpy()
            counts = group["count"].to_numpy()
            median = _weighted_median(ratios, counts)
            # Small samples can underestimate the scaled median absolute deviation, so add one standard error.
            scaled_mad = (
                1.4826
                * _weighted_median(abs(ratios - median), counts)
                * (1 + 1.17 / int(counts.sum()) ** 0.5)
            )
            stddev = max(scaled_mad, MIN_SPREAD * median)
            fitted_band = (
                int(length_bin),
                median - rules.spreads_below * stddev,
                median + rules.spreads_above * stddev,
            )
            bands_by_width.setdefault(int(width), []).append(fitted_band)

    # Ratios decrease with length, so a lower bound is reused as is from a longer bin but reduced from a shorter one.
    # They rise too steeply for short texts to reuse an upper bound from a longer bin.
    rows = []
    for width, fitted_bands in bands_by_width.items():
        for length_bin in range(31 * LENGTH_BINS_PER_DOUBLING + 1):
            nearest_bin, lower, _ = min(
                fitted_bands, key=lambda band: abs(band[0] - length_bin)
            )
            upper = next(
                (
                    high
                    for fitted_bin, _, high in reversed(fitted_bands)
                    if fitted_bin <= length_bin
                ),
                None,
            )
            rows.append(
                (
                    width,
                    length_bin,
                    lower * (1 - DRIFT) ** max(length_bin - nearest_bin, 0),
                    upper,
                )
            )
    column_types = {
        "width": "int",
        "step": "int",
        "lowest": "double",
        "highest": "double",
    }
    return constant_rows(
        metrics_df.sparkSession, rows or [[None] * len(column_types)], column_types
    )


def _weighted_median(values: np.ndarray, counts: np.ndarray) -> float:
    return float(np.quantile(values, 0.5, weights=counts, method="inverted_cdf"))


def _with_compression_band(
    metrics_df: DataFrame,
    output_col: str,
    n_bytes: Column,
    bands_df: DataFrame,
    rules: QualityRules,
) -> DataFrame:
    """Add the fitted band for a text of `n_bytes` bytes as `output_col`, clamped to the hard limits."""
    lower, upper = rules.outer_limits(n_bytes)
    band = struct(
        greatest("lowest", lower).alias("lowest"),
        least("highest", upper).alias("highest"),
    )
    joined_df = metrics_df.withColumn("step", _length_bin(n_bytes)).join(
        broadcast(bands_df), ["width", "step"], "left"
    )
    return joined_df.select(*metrics_df.columns, band.alias(output_col))


def _compute_text_metrics(texts: Texts, rules: QualityRules) -> Fields:
    compressor = zstandard.ZstdCompressor(level=rules.level, write_content_size=False)
    chunk_size = rules.chunk_bytes

    def compute_ratio(data: bytes) -> float:
        return len(compressor.compress(data)) / len(data) if data else 1.0

    def compute_chunk_ratios(text: bytes) -> list[float]:
        starts = (
            [*range(0, len(text) - chunk_size, chunk_size), len(text) - chunk_size]
            if len(text) > chunk_size
            else []
        )
        return [compute_ratio(text[start : start + chunk_size]) for start in starts]

    chunk_ratios = pa.array(
        list(map(compute_chunk_ratios, texts)), pa.list_(pa.float64())
    )
    return text_counts(texts, TokenizedTexts.split(texts)) | {
        "ratio": np.array(list(map(compute_ratio, texts))),
        "chunks": chunk_ratios,
    }
