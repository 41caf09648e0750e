"""Versioned outputs with atomic publishing.

A job writes its tables to a hidden staging directory and publishes them with a single rename::

    output/v0000000000-20250301T081500Z/counts/part-...
    output/v0000000001-20250302T081500Z/counts/part-...   <- the current output

An interrupted run therefore never exposes partial output, and a failed rerun never corrupts the
last good version. Versions from earlier runs are superseded, not deleted. Like a streaming
checkpoint, an output directory requires a single writer and a file system with atomic renames.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.concurrency import run_concurrently
from wardlens.sources.filesystem import Location

# Label for a full snapshot, which supersedes all earlier versions of an incremental table.
FULL = "full"
VERSION_NAME_PATTERN = re.compile(r"v(\d{10})-(\w+)")
_SUMMARY_FILENAME = "_summary.json"


def create_empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


@dataclass
class Version:
    """A set of named tables written by one run or micro-batch."""

    spark: SparkSession = field(repr=False)
    folder: str
    number: int
    label: str
    _schemas: dict[str, StructType] = field(default_factory=dict, repr=False)

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write one Parquet table."""
        self._schemas[table] = df.schema
        df.write.parquet(self.path(table), partitionBy=list(partition_by) or None)

    def write_all(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        """Write tables concurrently; ``partition_by`` maps table names to partition columns."""
        partition_cols = partition_by or {}
        writes = [
            partial(self.write, name, tables[name], partition_cols.get(name, ()))
            for name in tables
        ]
        run_concurrently(self.spark, writes)

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table using ``schema``, else the schema cached on write, else an inferred one."""
        schema = schema or self._schemas.get(table)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        df = reader.parquet(self.path(table))
        # Restore the column order, since Spark moves partition columns to the end.
        return df.selectExpr(*schema.names) if isinstance(schema, StructType) else df

    def write_summary(self, **metadata: Any) -> None:
        """Write run metadata, such as record counts, to a JSON file alongside the tables."""
        Location(self.spark, self.path(_SUMMARY_FILENAME)).write_text(
            json.dumps(metadata)
        )

    def read_summary(self) -> dict[str, Any]:
        """Return the run metadata, or an empty dict if no summary was written."""
        summary_file = Location(self.spark, self.path(_SUMMARY_FILENAME))
        return json.loads(summary_file.read_text()) if summary_file.exists() else {}


class VersionedFolder:
    """A directory of numbered versions, where the highest number is the current version."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._published: list[Version] = []

    def versions(self) -> list[Version]:
        """List all published versions, oldest first."""
        names = sorted(Location(self.spark, self.folder).children("v[0-9]*"))
        return [
            Version(self.spark, f"{self.folder}/{match[0]}", int(match[1]), match[2])
            for match in map(VERSION_NAME_PATTERN.fullmatch, names)
            if match
        ]

    def latest(self) -> Version | None:
        versions = self.versions()
        return versions[-1] if versions else None

    def current(self) -> Version:
        """Return the latest version, raising ``FileNotFoundError`` if there is none."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"Nothing has been published in {self.folder}")
        return latest

    def next_number(self) -> int:
        latest = self.latest()
        return 0 if latest is None else latest.number + 1

    def since_full(self) -> list[Version]:
        """Return the last ``FULL`` snapshot and later versions, or all versions if none exists."""
        versions = self.versions()
        start = max(
            (i for i, version in enumerate(versions) if version.label == FULL),
            default=0,
        )
        return versions[start:]

    def read(self, table: str, schema: str, versions: Sequence[Version]) -> DataFrame:
        """Read the union of a table's rows across the given versions."""
        if not versions:
            return create_empty_dataframe(self.spark, schema)
        paths = [version.path(table) for version in versions]
        return self.spark.read.schema(schema).parquet(*paths)

    def read_current(self, table: str, schema: str) -> DataFrame:
        """Read a table from the latest version; the result is empty if nothing is published yet."""
        return self.read(table, schema, self.versions()[-1:])

    def holds(self, number: int, label: str) -> bool:
        """Check whether a version exists without listing the directory."""
        return Location(self.spark, self._path(number, label)).exists()

    @contextmanager
    def publish(self, label: str | None = None) -> Iterator[Version]:
        """Stage the next version and publish it if the ``with`` block exits without an error.

        The label defaults to the current UTC timestamp.
        """
        number = self.next_number()
        label = label or datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%SZ")
        with self.publish_as(number, label) as version:
            yield version
            if self.next_number() != number:
                raise FileExistsError(
                    f"Another writer has published in {self.folder} meanwhile"
                )

    @contextmanager
    def publish_as(self, number: int, label: str) -> Iterator[Version]:
        """Like ``publish``, but with a caller-supplied version number."""
        staging_dir = Location(self.spark, f"{self.folder}/_staging-{uuid.uuid4().hex}")
        version = Version(self.spark, staging_dir.path, number, label)
        staging_dir.make_folder()
        try:
            yield version
            staging_dir.rename(self._path(number, label))
        except BaseException:
            staging_dir.remove()
            raise
        version.folder = self._path(number, label)
        self._published.append(version)

    def discard_own(self, is_obsolete: Callable[[int], bool]) -> None:
        """Delete versions published by this instance whose number satisfies ``is_obsolete``."""
        for version in [
            version for version in self._published if is_obsolete(version.number)
        ]:
            Location(self.spark, version.folder).remove()
            self._published.remove(version)

    def _path(self, number: int, label: str) -> str:
        return f"{self.folder}/v{number:010d}-{label}"
