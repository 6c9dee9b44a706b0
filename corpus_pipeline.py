"""Five-stage pipeline that builds a training data mix from raw documents.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages preserve their
input columns, regardless of name, and return an empty result for empty input. Text is never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ordersift.llm.corpus import load_table
from ordersift.llm.decontamination import drop_contaminated
from ordersift.llm.language_id import LanguageModel, filter_known_languages
from ordersift.llm.line_dedup import drop_boilerplate
from ordersift.llm.mixing import replicate_documents, plan_mix
from ordersift.llm.simhash import drop_near_duplicates
from ordersift.operators.scratch import create_scratch_folder, scratch_scope
from ordersift.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as one of the languages in the ``lang`` column.

    Documents whose text is null, empty or has no letters are dropped. If there are no labelled rows to train on, all
    rows are dropped. Classification uses only the text, so nulls in other columns and duplicate rows have no effect.
    """
    return filter_known_languages(docs, LanguageModel.fit(docs))


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines whose template recurs across documents, keeping them only in the first document.

    Documents left with no words are dropped, but null and empty texts pass through unchanged. Duplicate rows count
    once and get the same result; null ids sort first.
    """
    return drop_boilerplate(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are linked when their SimHashes over three-word shingles are within Hamming distance 3. Null and empty
    texts form one cluster. Rows with a null id are dropped, and rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or the whole item if it is shorter.

    Null and empty texts are kept. Rows with a null id are dropped; rows that share an id are kept or dropped together.
    """
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source towards its weight, numbering each document's copies in the ``copy`` column.

    Null is treated as a separate source, null and empty texts have zero weight, and duplicate rows are all counted.
    """
    return replicate_documents(plan_mix(docs))


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_boilerplate_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written to the shared scratch folder and read back."""
    docs = load_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        output = create_scratch_folder(spark)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(output.path)
        if previous_output:
            previous_output.remove()
        docs = spark.read.schema(result.schema).parquet(output.path)
        previous_output = output
    return docs


def main() -> None:
    """Run the pipeline on a data directory and write the training mix as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the mix")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
