"""Helpers for building small test inputs. All accounts, partners and amounts in the tests are synthetic."""

import datetime as dt
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NAN, INF = float("nan"), float("inf")

# Simulate large tables: keep small inputs spread over multiple partitions and force shuffle joins.
LARGE_TABLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def month(month_number: int, year: int = 2024) -> dt.date:
    return dt.date(year, month_number, 1)


def make_arrow_table(
    rows: Iterable[Sequence | Mapping], schema: StructType
) -> pa.Table:
    """Build an Arrow table from tuples in column order, or from mappings whose missing columns become null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str | StructType
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def parquet(path: Path, rows: Iterable[Sequence | Mapping], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def activity(
    account_id: int | None, activity_month: dt.date | None, **overrides: object
) -> dict:
    """Build a valid raw activity row for a player who registered, deposited and bet in January 2024."""
    default_date = dt.date(2024, 1, 5)
    return {
        "account_id": account_id,
        "activity_month": activity_month,
        **dict(
            brand_id="A",
            ben_login_id="L",
            player_reg_product="casino",
            partner_id="P",
            state="S",
        ),
        **dict(reg_date=default_date, ftd_date=default_date, qp_date=default_date),
        **dict(total_deposit=10.0, total_handle=20.0, total_ngr=1.0),
        **overrides,
    }


def make_prediction(
    account_id: int,
    timestamp: str,
    score: float | None,
    label: int | None = None,
    **overrides
) -> dict:
    return {
        **dict(
            account_id=account_id,
            score_ts=dt.datetime.fromisoformat(timestamp),
            score=score,
            label=label,
        ),
        **dict(partner_id="P", state="S", feature_total_deposit_log=1.0, run_id=1),
        **overrides,
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, independent of Spark's row order."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=repr
    )


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def auc(labels: Iterable[float], scores: Iterable[float]) -> float:
    """Compute AUC-ROC from average ranks, so that tied pairs count as 0.5."""
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_positive = is_positive.sum()
    return (
        (ranks[is_positive].sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / (len(ranks) - n_positive)
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(function: Callable, arguments: Iterable) -> dict[object, Future]:
    """Apply `function` to each argument on four threads, since small Spark jobs spend most of their time waiting."""
    with ThreadPoolExecutor(4) as pool:
        return {argument: pool.submit(function, argument) for argument in arguments}
