"""Dense crosstabs for the dashboard heat maps."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.operators.aggregates import count_by
from wardlens.operators.columns import with_calendar_columns
from wardlens.operators.crosstab import cells_to_matrix, densify_crosstab
from wardlens.operators.distributions import intensity
from wardlens.sources.tables import ADMISSIONS


@dataclass(frozen=True)
class HeatMap:
    """A heat map's axis columns and whether the axes include null labels."""

    row: str
    column: str
    keeps_unknown: bool

    @property
    def is_shown(self) -> str:
        """SQL predicate selecting the rows included in the heat map."""
        not_null = f"{self.row} IS NOT NULL AND {self.column} IS NOT NULL"
        return "true" if self.keeps_unknown else not_null

    def count(self, admissions: DataFrame, count_column: str) -> DataFrame:
        """Return every heat map cell, with its admission count in ``count_column``."""
        filtered = with_calendar_columns(admissions).filter(self.is_shown)
        counts = count_by(filtered, [self.row, self.column], count_column)
        return densify_crosstab(counts, self.row, self.column, count_column)


# Heat map definition for each count analysis.
HEAT_MAPS = {
    "regional_distribution": HeatMap("region", "area_type", keeps_unknown=True),
    "condition_intensity": HeatMap("medical_condition", "region", keeps_unknown=False),
    "temporal_analysis": HeatMap(
        "admission_month", "admission_year", keeps_unknown=True
    ),
    "emergency_risk": HeatMap("emergency_risk", "region", keeps_unknown=False),
}


def heat_map_cells(aggregates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build every cell of the four heat maps from the ``patients`` counts of each ``analysis``.

    ``row_label`` and ``column_label`` are strings, but years and months are sorted numerically.
    """
    dtypes = dict(aggregates.dtypes)

    def axis_key_sql(column: str) -> str:
        numeric_key = column if dtypes[column] == "int" else "0"
        return f"named_struct('number', {numeric_key}, 'text', string({column}))"

    def analysis_case_sql(build_expr: Callable[[HeatMap], str]) -> str:
        cases = (
            f"WHEN '{name}' THEN {build_expr(heat_map)}"
            for name, heat_map in HEAT_MAPS.items()
        )
        return f"CASE analysis {' '.join(cases)} END"

    group_keys = [*by, "analysis"]
    counts = aggregates.filter(
        analysis_case_sql(lambda heat_map: heat_map.is_shown)
    ).selectExpr(
        *group_keys,
        f"{analysis_case_sql(lambda heat_map: axis_key_sql(heat_map.row))} AS row_key",
        f"{analysis_case_sql(lambda heat_map: axis_key_sql(heat_map.column))} AS column_key",
        "patients",
    )
    labels = ("row_key.text AS row_label", "column_key.text AS column_label")
    cells = densify_crosstab(counts, "row_key", "column_key", "patients", group_keys)
    return cells.selectExpr(*group_keys, *labels, "row_no", "col_no", "patients")


def region_area_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per region with patient counts by area type, including null labels."""
    cells = HEAT_MAPS["regional_distribution"].count(
        ADMISSIONS.read(spark, sf_dir), "patients"
    )
    return cells_to_matrix(
        cells, "region", "area_type", "patients", labels="area_types"
    )


def month_year_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per month with admission counts by year; undated rows count under null."""
    cells = HEAT_MAPS["temporal_analysis"].count(
        ADMISSIONS.read(spark, sf_dir), "patients"
    )
    matrix = cells_to_matrix(
        cells, "admission_month", "admission_year", "patients", labels="years"
    )
    return matrix.drop("row_no")


def condition_region_heatmap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count cases for every combination of non-null medical condition and region."""
    return HEAT_MAPS["condition_intensity"].count(
        ADMISSIONS.read(spark, sf_dir), "cases"
    )


def risk_region_heatmap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count cases for every combination of non-null emergency risk and region."""
    return HEAT_MAPS["emergency_risk"].count(ADMISSIONS.read(spark, sf_dir), "cases")


def hospital_month_intensity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count monthly admissions and min-max scale them within each hospital.

    Aggregating first limits each window partition to one row per month, even for large hospitals.
    """
    admissions = with_calendar_columns(ADMISSIONS.read(spark, sf_dir)).filter(
        "hospital IS NOT NULL"
    )
    dated_count = F.expr("count(admission_year) AS patients")
    monthly_counts = admissions.groupBy(
        "hospital", "admission_year", "admission_month"
    ).agg(dated_count)
    window = Window.partitionBy("hospital")
    min_count = F.min("patients").over(window)
    max_count = F.max("patients").over(window)
    return monthly_counts.filter("patients > 0").withColumn(
        "intensity", intensity(F.col("patients"), min_count, max_count)
    )
