"""From raw documents to the token shards that a language model is trained on.

Each stage takes a SparkSession, the previous stage's output, and the data folder containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input schema. Every
stage handles nulls, empty or duplicate rows, extra columns and empty tables; see the underlying
operators for how each case is treated.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlens.llm.decontamination import drop_contaminated
from wardlens.llm.mixing import assign_cyclic_weights, mix_sources
from wardlens.llm.quality import drop_low_quality, train_quality_model
from wardlens.llm.simhash import drop_near_duplicates
from wardlens.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from wardlens.llm.token_shards import export_tokens, write_token_shards
from wardlens.sources.filesystem import Location
from wardlens.sources.scratch import new_scratch_path
from wardlens.sources.versions import Version

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and those rejected by a classifier co-trained on the input."""
    return drop_low_quality(docs, train_quality_model(docs, LABELS.read(spark, sf_dir)))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from a benchmark item. Texts without words are kept."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents with source weights 1, 2, 3, 1, ... Upsampled rows keep their id."""
    return mix_sources(docs, assign_cyclic_weights(docs))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write a record of token ids for each row, and return each record's offset and checksum."""
    return export_tokens(docs, new_scratch_path(spark, "tokens"))


STAGES: list[Stage] = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", tokenise),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data folder and return the final stage's output."""
    return _run_stages(spark, STAGES, sf_dir)


def publish(spark: SparkSession, data_folder: str, output_folder: str) -> Version:
    """Like ``run_pipeline``, but write shards to ``output_folder`` without reading them back."""
    return write_token_shards(
        _run_stages(spark, STAGES[:-1], data_folder), output_folder
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Publish token shards using a session configured by ``spark-submit`` or Spark's defaults."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_folder", help="holds the documents, labels and benchmark tables"
    )
    parser.add_argument("output_folder")
    args = vars(parser.parse_args(argv))
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    print(f"published: {publish(spark, **args).folder}")


def _run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_folder: str
) -> DataFrame:
    """Materialize each stage to Parquet, deleting its output once the next stage is written."""
    docs = DOCUMENTS.read(spark, data_folder)
    previous_output = None
    for name, stage in stages:
        output = Location(spark, new_scratch_path(spark, name))
        stage(spark, docs, data_folder).write.parquet(output.path)
        if previous_output:
            previous_output.remove()
        docs = spark.read.parquet(output.path)
        previous_output = output
    return docs


if __name__ == "__main__":
    main()
