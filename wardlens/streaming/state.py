"""Spark session configuration tuned to a streaming query's state size.

Every micro-batch commits every state partition, and the partition count is fixed on first start.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from enum import Enum, auto

from pyspark.sql import SparkSession

ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
SMALL_STATE_PARTITIONS = 2

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class StateSize(Enum):
    """The amount of state a streaming query keeps between micro-batches."""

    NONE = auto()
    # Low-cardinality keys, such as month or insurer: a few partitions are enough on any cluster.
    SMALL = auto()
    # State that grows with the data: partitioned across the cluster, on disk instead of the heap.
    LARGE = auto()


@contextmanager
def configured_for(spark: SparkSession, state: StateSize) -> Iterator[None]:
    """Apply the session config for the given state size, restoring the previous values on exit.

    A streaming query copies the session config on start, so the overrides need only last that long.
    """
    overrides = _build_state_config(spark, state)
    previous_config = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_config.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _build_state_config(spark: SparkSession, state: StateSize) -> dict[str, str | int]:
    if state is StateSize.NONE:
        return {}
    if state is StateSize.SMALL:
        return {_SHUFFLE_PARTITIONS_KEY: SMALL_STATE_PARTITIONS}
    num_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    sc = spark.sparkContext
    if sc.master.startswith("local["):
        num_partitions = min(num_partitions, sc.defaultParallelism)
    store_config = {
        key: spark.conf.get(key, default)
        for key, default in ROCKSDB_STATE_STORE_CONFIG.items()
    }
    return {_SHUFFLE_PARTITIONS_KEY: num_partitions, **store_config}
