"""Literals of nested types."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, DataType


def literal(value: Any, data_type: DataType | str) -> Column:
    """Build a literal from a list or dict, sent to Spark in one call instead of one per element."""
    return from_json(lit(json.dumps(value)), data_type)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, e.g. one per fitted model. Missing keys become null."""
    array_type = ArrayType(DataType.fromDDL(schema))
    return spark.range(1, numPartitions=1).select(
        inline(literal(list(rows), array_type))
    )
