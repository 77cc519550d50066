"""Convert raw documents to token files: filter by language, deduplicate, decontaminate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages but the
last preserve the columns of ``docs``, regardless of their names. Every stage returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tierfold.llm.decontamination import decontaminate
from tierfold.llm.jaccard_join import drop_near_duplicates
from tierfold.llm.language_id import identify_languages
from tierfold.llm.mixing import mixed_documents
from tierfold.llm.queries import (
    DEFAULT_MIX_CONFIG,
    build_default_dictionaries,
    table,
    token_file_digests,
)
from tierfold.sources.tables import write_table
from tierfold.workspace import new_folder_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no confident language prediction, including ties, null texts and texts without letters.

    The dictionaries are trained on the labelled ``documents`` table. Each row is classified independently
    on its full text.
    """
    nested_df = docs.selectExpr("text", "struct(*) AS document")
    return (
        identify_languages(nested_df, build_default_dictionaries(spark, sf_dir))
        .filter("NOT rejected")
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Null and blank texts are never treated as duplicates and are kept. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows for ids whose text contains a passage from the ``benchmark`` table at any position.

    Null and empty texts are kept. Rows with a null id are dropped.
    """
    return decontaminate(docs, table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source, including null, approximates its target.

    Duplicate rows count as separate documents. Texts without words and rows with a null id are dropped.
    """
    return mixed_documents(docs, DEFAULT_MIX_CONFIG)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files, then read them back and return each row's location, length and checksum.

    Duplicate rows are all written, and a null text is encoded as just the end-of-text token.
    Rows with a null id are dropped.
    """
    return token_file_digests(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written to the shared directory and read by the next stage."""
    docs = table(spark, sf_dir, "documents")
    output_dir = new_folder_path(spark, "corpus-pipeline")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
