"""One-hot encoding as a lookup table, used to name model inputs and encode rows for external systems."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lapsewise.frames import aggregate, lookup_side
from lapsewise.functions.sql import literal, quoted
from lapsewise.operators.ranks import with_row_numbers
from lapsewise.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def feature_list(
    train_df: DataFrame,
    numeric_cols: Sequence[str] = NUMERIC_FEATURES,
    categorical_cols: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Return the model's inputs, indexed from 0, with the training row count of each category.

    Each categorical column expands to its distinct values in ascending order, with null last if present.
    The numeric columns follow.
    """
    inputs = train_df.sparkSession.sql(
        f"""SELECT explode(CAST({literal(numeric_cols)} AS ARRAY<STRING>)) AS source_column,
            CAST(NULL AS STRING) AS category, CAST(NULL AS BIGINT) AS accounts"""
    )
    if categorical_cols:
        stack_args = ", ".join(
            f"{literal(name)}, string({quoted(name)})" for name in categorical_cols
        )
        unpivoted = train_df.selectExpr(
            f"stack({len(categorical_cols)}, {stack_args}) AS (source_column, category)"
        )
        inputs = inputs.union(
            aggregate(unpivoted, unpivoted.columns, "count(*) AS accounts")
        )
    with_sort_keys = inputs.selectExpr(
        "*",
        f"array_position({literal([*categorical_cols, *numeric_cols])}, source_column) AS block",
        "category IS NULL AS is_null",
    )
    return with_row_numbers(
        with_sort_keys, [], ["block", "is_null", "category"]
    ).selectExpr("CAST(row_no - 1 AS INT) AS feature_index", *inputs.columns)


def feature_names(features: DataFrame) -> DataFrame:
    """Return a unique single-line name, such as `brand_id="BR01"`, for each `feature_list` input in index order."""
    category_expr = "coalesce(to_json(CAST(category AS VARIANT)), 'null')"
    name_expr = f"IF(accounts IS NULL, source_column, concat(source_column, '=', {category_expr})) AS name"
    return features.orderBy("feature_index").selectExpr(name_expr)


def encode(
    df: DataFrame,
    features: DataFrame,
    keys: Sequence[str],
    numeric_cols: Sequence[str] = NUMERIC_FEATURES,
    categorical_cols: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Encode to sparse `feature_index` and `value` rows: numeric values as is, and 1 per category seen in training."""
    stack_args = [
        f"{literal(name)}, string({quoted(name)}), 1D" for name in categorical_cols
    ]
    stack_args += [
        f"{literal(name)}, CAST(NULL AS STRING), double({quoted(name)})"
        for name in numeric_cols
    ]
    # Struct equality is null-safe on fields, so a null value joins to the null category.
    join_key = "struct(source_column, category) AS input"
    unpivoted = df.selectExpr(
        *keys,
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (source_column, category, value)",
    ).selectExpr(*keys, join_key, "value")
    index_lookup = lookup_side(features.selectExpr(join_key, "feature_index"))
    return unpivoted.join(index_lookup, "input").select(*keys, "feature_index", "value")
