"""Shared test helpers."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id

from pairlink.operators.skew import ROWS_PER_SLICE_SETTING
from tests.awkward_tables import SCHEMAS

# Force large-input code paths on small tables: hot keys, shuffle joins, multiple range partitions.
LARGE_INPUT_SETTINGS = {
    ROWS_PER_SLICE_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def max_partition_share(df: DataFrame) -> float:
    sizes = (
        df.withColumn("task", spark_partition_id()).groupBy("task").count().toPandas()
    )
    return sizes["count"].max() / sizes["count"].sum()


def colliding_keys(spark: SparkSession, n: int, *salts: int) -> DataFrame:
    """Return about n keys that, with the given salts, hash to the same one of eight partitions."""
    partition = pmod(F.hash("id", *map(lit, salts)), 8)
    return spark.range(8 * n).where(partition == 0).toDF("key")


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_table(result.toArrow(), run_sql(data_dir, sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*table.to_pydict().values()))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows are equal as multisets, comparing floats to nine significant digits."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(map(_values_match, got, wanted)), (
            got,
            wanted,
        )
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    floats = [math.inf if math.isnan(v) else v for v in row if isinstance(v, float)]
    return [repr(0.0 if isinstance(value, float) else value) for value in row], floats


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted
