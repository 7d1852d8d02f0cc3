"""Helpers for reshaping DataFrames from wide to long format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ("os", "gender", "age")
SEGMENT_COLUMNS = ("dimension", "dimension_value")


def unpivot_metrics(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot metric columns into rows of `keys`, `metric` and a double `value`."""
    return _unpivot(df, keys, metrics, "double", ("metric", "value"))


def unpivot_dimensions(
    df: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Unpivot dimension columns into rows of the dimension name and its raw value as a string.

    Null values are preserved and form their own segment.
    """
    id_columns = [name for name in df.columns if name not in dimensions]
    return _unpivot(df, id_columns, dimensions, "string", SEGMENT_COLUMNS)


def explode_values(df: DataFrame, name: str, values: Sequence) -> DataFrame:
    """Repeat every row once per item in `values`, storing the item in a new column `name`."""
    return df.withColumn(name, F.explode(F.lit(list(values))))


def _unpivot(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    dtype: str,
    output_columns: Sequence[str],
) -> DataFrame:
    values = [F.expr(f"CAST(`{name}` AS {dtype}) AS `{name}`") for name in columns]
    return df.unpivot(list(keys), values, *output_columns)
