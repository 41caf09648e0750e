"""Table definitions for the landed corpus data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.sources.tables import Table


class CorpusTable(Table):
    """A table cast to its declared schema on read, since column types vary across writers."""

    def scan(self, spark: SparkSession, path: str) -> DataFrame:
        fields = StructType.fromDDL(self.schema)
        return spark.read.parquet(path).select(
            *(F.col(f.name).cast(f.dataType) for f in fields)
        )


DOCUMENTS = CorpusTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    spread_by=("doc_id",),
)
PAGES = CorpusTable("pages", "page_id bigint, url string, html string")
LABELS = CorpusTable("labels", "doc_id bigint, quality double")
BENCHMARK = CorpusTable("benchmark", "item_id string, text string")
