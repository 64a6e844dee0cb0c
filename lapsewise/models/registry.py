"""Model registry that stores each model version with its metadata and metrics, keyed by segment and run id."""

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType
from lapsewise.functions.sql import literal
from lapsewise.schemas import BINARY, MODEL_RUNS_SCHEMA, SEGMENT_KEY, STRING
from lapsewise.sources.files import write_json
from lapsewise.sources.keyed_table import KeyedTable

_SCHEMA = StructType(
    [*MODEL_RUNS_SCHEMA, StructField("job", STRING), StructField("booster", BINARY)]
)
