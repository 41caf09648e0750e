"""Helpers for running Python on executors: Arrow UDFs and per-process model caching."""

from collections.abc import Callable
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

T = TypeVar("T")


def utf8(text: Column | str) -> Column:
    """Cast text to binary so Python need not decode invalid UTF-8. Null becomes empty bytes."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def make_arrow_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each row of a batch.

    Intended for functions that are vectorized within a single text. Return structs as tuples.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        values = (column.to_pylist() for column in columns)
        return pa.array(list(map(func, *values)), arrow_type)

    return F.arrow_udf(apply, spark_type)


def broadcast_cached_factory(
    spark: SparkSession, factory: Callable[..., T], *inputs: Any
) -> Callable[[], T]:
    """Broadcast ``inputs`` and return a getter that builds an object from them once per process.

    The inputs must be bounded in size.
    """
    broadcast = spark.sparkContext.broadcast({"inputs": inputs})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["inputs"])
        return cache["built"]

    return get_or_create
