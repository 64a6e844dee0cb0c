"""Monotonic recalibration of predicted probabilities, without retraining the classifier or reordering its scores."""

from typing import Self

import pandas as pd
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession

from lapsewise.frames import aggregate, assign, lookup_side
from lapsewise.functions.numbers import clamp
from lapsewise.operators.accuracy import filter_valid_predictions
from lapsewise.schemas import SEGMENT_KEY
from lapsewise.sources.files import FileSystem, read_json, write_json

# Scores are binned on a grid of this many steps, which bounds the fitting cost and model size for any input.
GRID_STEPS = 2**16

_GRID_SCORE_EXPR = f"rint(score * {GRID_STEPS}) / {GRID_STEPS} AS _grid_score"


class IsotonicCalibrator:
    """Isotonic regression of the label on the score. Without a fitted model, scores pass through unchanged."""

    def __init__(self, model: IsotonicRegressionModel | None = None) -> None:
        self._model = model

    @property
    def method(self) -> str:
        return "identity" if self._model is None else "isotonic"

    @classmethod
    def fit(cls, labelled: DataFrame) -> Self:
        bins = aggregate(
            filter_valid_predictions(labelled).selectExpr(_GRID_SCORE_EXPR, "label"),
            ["_grid_score"],
            "avg(label) AS observed",
            "double(count(*)) AS n",
        )
        estimator = IsotonicRegression(
            featuresCol="_grid_score",
            labelCol="observed",
            weightCol="n",
            predictionCol="calibrated_score",
        )
        return cls(estimator.fit(bins))

    def apply(self, scored: DataFrame) -> DataFrame:
        """Add a `calibrated_score` column. Expects `score` to be in [0, 1]."""
        if self._model is None:
            return scored.selectExpr("*", "score AS calibrated_score")
        calibrated_df = self._model.transform(
            scored.selectExpr("*", _GRID_SCORE_EXPR)
        ).drop("_grid_score")
        return assign(
            calibrated_df, {"calibrated_score": clamp("calibrated_score", "0D", "1D")}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        with FileSystem(spark, path).replacing(path) as target:
            if self._model is not None:
                self._model.save(f"{target}/isotonic")
            write_json(spark, f"{target}/meta.json", {"method": self.method})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        is_fitted = read_json(spark, f"{path}/meta.json")["method"] == "isotonic"
        return cls(
            IsotonicRegressionModel.load(f"{path}/isotonic") if is_fitted else None
        )


def fit_segment_calibrators(labelled: DataFrame) -> DataFrame:
    """Fit an isotonic `correction` per segment: an array of steps, each with a `start` score and calibrated `value`.

    Scores are binned on the grid first, so each task's input is bounded even for the largest segment.
    """

    def pool_adjacent_violators(bins: pd.DataFrame) -> pd.DataFrame:
        blocks = []
        for start, churned, n in sorted(
            zip(bins["_grid_score"], bins["churned"], bins["n"])
        ):
            while blocks and blocks[-1][1] * n >= churned * blocks[-1][2]:
                start, prev_churned, prev_n = blocks.pop()
                churned, n = churned + prev_churned, n + prev_n
            blocks.append((start, churned, n))
        correction = [
            {"start": start, "value": churned / n} for start, churned, n in blocks
        ]
        return bins[list(SEGMENT_KEY)].head(1).assign(correction=[correction])

    binned_df = filter_valid_predictions(labelled).selectExpr(
        *SEGMENT_KEY, _GRID_SCORE_EXPR, "label"
    )
    bins = aggregate(
        binned_df,
        [*SEGMENT_KEY, "_grid_score"],
        "sum(label) AS churned",
        "count(*) AS n",
    )
    schema = "partner_id string, state string, correction array<struct<start: double, value: double>>"
    return bins.groupBy(*SEGMENT_KEY).applyInPandas(pool_adjacent_violators, schema)


def apply_segment_calibrators(
    scored: DataFrame, corrections: DataFrame, condition: str = "true"
) -> DataFrame:
    """Add `corrected` and `calibrated_score` to a batch or streaming DataFrame, leaving `score` unchanged.

    A row is calibrated if it satisfies `condition` and has a match in `corrections`. The join keys are all columns
    of `corrections` except `correction`.
    """
    join_keys = [name for name in corrections.columns if name != "correction"]
    step_expr = "correction[greatest(size(filter(correction, step -> step.start <= _grid_score)), 1) - 1]"
    return (
        scored.join(lookup_side(corrections), join_keys, "left")
        .selectExpr(
            "*",
            _GRID_SCORE_EXPR,
            f"(correction IS NOT NULL AND {condition}) IS TRUE AS corrected",
        )
        .selectExpr(
            "* EXCEPT (correction, _grid_score)",
            f"IF(corrected, {step_expr}.value, score) AS calibrated_score",
        )
    )
