"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.tables import DOCUMENTS, CorpusTable

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "word",
    "1234 !?",
    "nul\x00byte and\x0bvertical\x0ctab\x1fend",
    "ÉCOLE école İstanbul ß 日本語 😀😀 e\u0301\xa0no-break\u2003em",
]
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "_document _copy _kept _lines _record _share _digest _earlier row draw size target "
    "fingerprint component place label host payload digest a.b"
).split()


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame, padding missing trailing columns with nulls."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    return spark.createDataFrame(padded_rows, DOCUMENTS.schema).coalesce(2)


def with_conflicting_columns(df: DataFrame, *extra: str) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra))
    )


def read_table_rows(data_dir: str, table: CorpusTable, *cols: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(table.path(data_dir), columns=list(cols))
            .to_pydict()
            .values()
        )
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
