"""Read the empty and hidden files that Spark's readers silently skip."""

import re
import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from wardlens.sources.filesystem import Location
from wardlens.sources.task_files import open_file, walk

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HIDDEN_FILE_PATTERN = re.compile(r"_[^=]*|\..*", re.DOTALL)
# Non-data files created by tools: markers, temporary files and non-CSV dotfiles.
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_(common_|spark_)?metadata|_temporary|_(started_|committed_|staging-)\w+"
    r"|.*\._COPYING_|\._.*|\.(?!.*\.(?i:csv)$).*"
)
_FILES_PER_BATCH = 10_000


def read_skipped_files(spark: SparkSession, path: str) -> DataFrame:
    """Read empty and hidden files as ``file``, ``modified_ms``, ``length`` and ``text``.

    Marker files are excluded. A single task lists the path recursively, then the files are read in
    parallel across the cluster.
    """
    root = Location(spark, path).qualified()
    listing_schema = "file string, modified_ms bigint, length bigint"
    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(lambda _: _list_skipped_files(root), listing_schema)
        .repartition(spark.sparkContext.defaultParallelism, "file")
        .mapInArrow(_read_file_contents, f"{listing_schema}, content binary")
        .selectExpr("* EXCEPT (content)", "string(content) AS text")
    )


def _list_skipped_files(root: str) -> Iterator[pa.RecordBatch]:
    def is_hidden(file: str) -> bool:
        path_parts = (
            file.removeprefix(root).split("/") if file != root else root.split("/")[-1:]
        )
        return any(map(_HIDDEN_FILE_PATTERN.fullmatch, path_parts))

    skipped_files = (
        {"file": file, "modified_ms": entry.mtime_ns // 10**6, "length": entry.size}
        for file, entry in walk(
            root, enters=lambda name: not _MARKER_FILE_PATTERN.fullmatch(name)
        )
        if (not entry.size or is_hidden(file))
        and not _MARKER_FILE_PATTERN.fullmatch(entry.base_name)
    )
    while batch := list(islice(skipped_files, _FILES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch)


def _read_file_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, path in enumerate(batch["file"].to_pylist()):
            with open_file(path) as file:
                yield batch.slice(index, 1).append_column(
                    "content", pa.array([file.read()])
                )
