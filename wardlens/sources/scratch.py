"""Store intermediate results in the shared checkpoint folder so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.sources.filesystem import Location


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A temporary folder stands in only where that is unset and Spark runs on a single machine.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None)
    if shared_dir:
        if not current_dir or not current_dir.startswith(
            f"{Location(spark, shared_dir).qualified()}/"
        ):
            sc.setCheckpointDir(shared_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardlens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize_to_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as a Parquet table and read it back.

    Unlike a checkpoint, it is compressed, supports column pruning and gives Spark size statistics.
    """
    return _write_and_read_parquet(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def stored_meanwhile(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize_to_parquet``, but delete the table when the context exits."""
    folder = Location(rows.sparkSession, new_scratch_path(rows.sparkSession, purpose))
    try:
        yield _write_and_read_parquet(rows, folder.path)
    finally:
        folder.remove()


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so all downstream consumers see the same rows."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute named SQL aggregates over it in the same pass."""
    observation_name = f"measures_{uuid.uuid4().hex}"
    observed_df = rows.observe(observation_name, *map(F.expr, aggregates.values()))
    checkpointed_df = checkpoint_rows(observed_df)
    # An ``Observation`` would wait for a listener event, which a busy application may drop.
    metrics = (
        observed_df._jdf.queryExecution().observedMetrics().apply(observation_name)
    )
    return checkpointed_df, {
        key: metrics.get(index) for index, key in enumerate(aggregates)
    }


def _write_and_read_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
