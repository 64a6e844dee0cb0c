"""Helpers for the small JSON reports that jobs write alongside their output tables."""

import json
import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lapsewise.sources.files import write_json

log = logging.getLogger("lapsewise.reports")


def collect_records(summary: DataFrame) -> list[dict[str, Any]]:
    """Collect a summary to the driver as a list of dicts. Its row count must not grow with the input data."""
    return [row.asDict() for row in summary.collect()]


def write_report(spark: SparkSession, output_dir: str, name: str, content: Any) -> None:
    """Log `content` and write it to `<output_dir>/<name>.json`."""
    log.info("%s: %s", name, json.dumps(content, default=str))
    write_json(spark, f"{output_dir}/{name}.json", content)
