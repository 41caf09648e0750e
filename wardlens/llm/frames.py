"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.joins import GroupStats
from wardlens.sources.scratch import checkpoint_rows

RANDOM_KEY_BOUND = 2**63

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(
    df: DataFrame, struct_column: Column, fields: Sequence[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing existing columns with the same names."""
    temp_name = unique_column_name(df, "_record")
    field_columns = {field: F.col(temp_name)[field] for field in fields}
    return (
        df.withColumn(temp_name, struct_column)
        .withColumns(field_columns)
        .drop(temp_name)
    )


def seeded_random_key(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a deterministic pseudorandom key below ``RANDOM_KEY_BOUND``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1)


def document_sort_key(id_column: str, text_column: str) -> Column:
    """Build a non-null key that sorts documents by id, nulls last, breaking ties by text hash."""
    return F.struct(
        F.isnull(id_column).alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(F.col(text_column).cast("string")).alias("text_hash"),
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each query rather than wait for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def salt(df: DataFrame, *columns: Column | str) -> Column:
    """Hash ``columns`` to a salt for skewed keys, with as many buckets as shuffle partitions."""
    return F.pmod(F.xxhash64(*columns), F.lit(get_shuffle_partitions(df)))


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, *salt_by: str
) -> DataFrame:
    """Left-join a lookup table of any size with one row per key, salting to handle key skew.

    The salt is computed from the ``salt_by`` columns. Each lookup row is replicated only for the
    salt values that occur with its key, so rare keys add no needless copies. ``df`` is read twice.
    """
    salt_col = unique_column_name(df, "_share")
    salted = df.withColumn(salt_col, salt(df, *salt_by))
    replicated_lookup = (
        salted.select(join_key, salt_col).distinct().join(lookup_df, join_key)
    )
    return salted.join(replicated_lookup, [join_key, salt_col], "left").drop(salt_col)


def sample_per_group(df: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Return one row for each of the ``size`` smallest random keys (column ``draw``) per group.

    Approximate counts pre-filter each group to about twice ``size`` candidates. Only their random
    keys are sorted to find the cutoff, so a group's rows are never collected into a single task.
    """
    counts = df.groupBy(*keys).agg(F.approx_count_distinct("draw").alias("_draws"))
    with_counts = GroupStats(counts, keys, size="_draws").attach_to(df)
    candidates = with_counts.filter(
        F.col("draw") / float(RANDOM_KEY_BOUND) * F.col("_draws") <= 2 * size + 100
    )
    deduplicated = checkpoint_rows(
        candidates.select(*df.columns).dropDuplicates([*keys, "draw"])
    )
    cutoff = F.array_max(F.slice(F.sort_array(F.collect_list("draw")), 1, size))
    cutoffs = deduplicated.groupBy(*keys).agg(
        cutoff.alias("_last"), F.count("*").alias("_draws")
    )
    with_cutoffs = GroupStats(cutoffs, keys, size="_draws").attach_to(deduplicated)
    return with_cutoffs.filter("draw <= _last").select(*df.columns)
