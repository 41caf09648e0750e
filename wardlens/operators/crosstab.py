"""Dense crosstabs for heat maps. Both axes are derived from the data and can be of any length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.operators.aggregates import count_by
from wardlens.operators.joins import GroupStats, null_safe_join
from wardlens.operators.ranking import with_row_number
from wardlens.settings import LOCAL_SORT_ROWS
from wardlens.sources.scratch import checkpoint_rows, checkpoint_with_metrics


def densify_crosstab(
    counts: DataFrame, row: str, column: str, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return every cell of each group's crosstab, filling cells missing from ``counts`` with 0.

    ``row_no`` and ``col_no`` number the labels from 1 in ascending order, nulls first. If all
    crosstabs are estimated to be small, each is built in one task; otherwise work is distributed.
    """
    # A crosstab's cell count is bounded by its input rows times its distinct column labels.
    max_cells_sql = f"double(count(*)) * approx_count_distinct(xxhash64({column}))"
    if by:
        counts = checkpoint_rows(counts)
        sizes = counts.groupBy(*by).agg(F.expr(f"{max_cells_sql} AS cells"))
        metrics = sizes.selectExpr("coalesce(max(cells), 0) AS cells").first()
    else:
        counts, metrics = checkpoint_with_metrics(counts, cells=max_cells_sql)
    is_small = metrics["cells"] <= LOCAL_SORT_ROWS.get(counts.sparkSession)
    cells = (_densify_small_crosstabs if is_small else _densify_large_crosstabs)(
        counts, row, column, value, by
    )
    return cells.selectExpr(
        *by, row, column, "row_no", "col_no", f"coalesce({value}, 0) AS {value}"
    )


def cells_to_matrix(
    cells: DataFrame, row: str, column: str, value: str, labels: str
) -> DataFrame:
    """Collect dense cells into one row per row label, with column ``labels`` and value arrays."""
    sorted_cells = F.expr(
        f"sort_array(collect_list(struct(col_no, {column}, {value}))) AS cells"
    )
    return (
        cells.groupBy(row, "row_no")
        .agg(sorted_cells)
        .selectExpr(
            row, "row_no", f"cells.{column} AS {labels}", f"cells.{value} AS {value}"
        )
    )


def _densify_small_crosstabs(
    counts: DataFrame, row: str, column: str, value: str, by: Sequence[str]
) -> DataFrame:
    """Explode each count across its group's column labels and sum the values that match."""
    group_window = Window.partitionBy(*by or [F.spark_partition_id()])
    column_labels = F.sort_array(F.collect_set(F.struct(column)).over(group_window))
    return (
        (counts if by else counts.coalesce(1))
        .withColumns(
            {
                "row_no": F.dense_rank().over(group_window.orderBy(row)),
                "axis": column_labels,
            }
        )
        .selectExpr("* EXCEPT (axis)", "posexplode(axis) AS (place, label)")
        .groupBy(*by, row, "row_no", F.expr("place + 1 AS col_no"), "label")
        .agg(
            F.expr(
                f"sum({value}) FILTER (WHERE {column} <=> label.{column}) AS {value}"
            )
        )
        .selectExpr("* EXCEPT (label)", "label.*")
    )


def _densify_large_crosstabs(
    counts: DataFrame, row: str, column: str, value: str, by: Sequence[str]
) -> DataFrame:
    """Join the counts onto a grid of distinct labels, so the cost scales with the output size."""
    labels = counts.selectExpr(
        *by,
        f"stack(2, true, {row}, NULL, false, NULL, {column}) AS (is_row, {row}, {column})",
    )
    labels = count_by(labels, labels.columns, "occurring")
    axes = with_row_number(labels, [row, column], "position", [*by, "is_row"])
    row_labels = axes.filter("is_row").selectExpr(*by, row, "int(position) AS row_no")
    column_labels = axes.filter("NOT is_row").selectExpr(
        *by, column, "int(position) AS col_no", "occurring"
    )

    widths = column_labels.groupBy(*by).agg(F.expr("int(count(*)) AS width"))
    repartitioned = row_labels.repartition(
        counts.sparkSession.sparkContext.defaultParallelism, *by, row
    )
    grid = (
        GroupStats(widths, by, size="width")
        .attach_to(repartitioned)
        .withColumn("col_no", F.expr("explode(sequence(1, width))"))
    )
    cells = GroupStats(column_labels, [*by, "col_no"], size="occurring").attach_to(grid)
    return null_safe_join(cells, counts, [*by, row, column], "left")
