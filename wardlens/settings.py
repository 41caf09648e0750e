"""Session settings that select execution strategies without affecting results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting in the Spark session configuration."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Per-group statistics up to this measured size are broadcast in full.
BROADCAST_BYTES = Setting("spark.wardlens.broadcastBytes", 64 * 1024**2)
# Above that threshold, statistics are broadcast only for this many of the largest groups.
HOT_GROUPS = Setting("spark.wardlens.hotGroups", 10_000)
# Maximum rows per group for a single-task sort; larger groups use a distributed sort.
LOCAL_SORT_ROWS = Setting("spark.wardlens.localSortRows", 250_000)
# Text files up to this size are read whole in one pass; larger files by block in two passes.
WHOLE_FILE_BYTES = Setting("spark.wardlens.wholeFileBytes", 16 * 1024**2)
