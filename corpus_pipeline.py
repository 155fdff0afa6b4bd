"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes a Spark session, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. The first four stages only filter rows and preserve all input
columns, regardless of name. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from pricewatch.llm.decontamination import drop_contaminated
from pricewatch.llm.jobs import DECISION_THRESHOLD, tokenize
from pricewatch.llm.language_id import fit_language_identifier
from pricewatch.llm.simhash import drop_near_duplicates
from pricewatch.llm.toxicity import fit_toxicity_model
from pricewatch.llm.training import in_fold
from pricewatch.sources.tables import table_path
from pricewatch.storage.parquet import save_table
from pricewatch.storage.scratch import output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Documents with null or empty text are kept."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).filter(~in_fold(3, 1))
    return docs.filter(
        fit_toxicity_model(docs, labels).score("text") < DECISION_THRESHOLD
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus.

    Classification uses only the text, so a document with a null ``lang`` may still be kept.
    """
    return docs.filter(
        fit_language_identifier(docs.filter(~in_fold(3, 1))).accepts("text")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and very short texts never match."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, token count and digests. Null text yields no tokens."""
    return tokenize(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the tokens of the remaining documents.

    Each stage's output is written under the stage name and read back by the next stage, so losing
    an executor only requires recomputing its partitions of a single stage.
    """
    output_dir = output_folder(spark, out_dir)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
