"""Jobs that run the corpus operators on the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding). Jobs that train a model exclude one fold of the ids from training and mark it
``held_out``, so that the results can be evaluated on unseen rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, format_string, sha2, size, to_json

from pricewatch.errors import reconcile
from pricewatch.llm.bpe import ByteBpe
from pricewatch.llm.decontamination import find_contamination
from pricewatch.llm.language_id import fit_language_identifier
from pricewatch.llm.language_model import score_texts
from pricewatch.llm.licenses import scan_licenses
from pricewatch.llm.quality import fit_quality_classifier
from pricewatch.llm.simhash import near_duplicate_groups
from pricewatch.llm.top_k import quantize, top_k_join
from pricewatch.llm.toxicity import fit_toxicity_model
from pricewatch.llm.training import in_fold
from pricewatch.llm.warc import read_archives, resolve_revisits, write_archives
from pricewatch.sources.tables import table_path
from pricewatch.storage.scratch import output_folder

DECISION_THRESHOLD = 0.7


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses mentioned in each document, with their positions."""
    scanned = scan_licenses(_read_table(spark, data_dir, "documents"))
    return scanned.withColumn("detections", to_json("detections"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read the records back."""
    pages = _read_table(spark, data_dir, "pages")
    manifest = write_archives(pages, f"{output_folder(spark, out_dir)}/warc")
    archived = resolve_revisits(read_archives(manifest))
    reconcile(
        "archived pages", pages.count(), manifest.agg(F.sum("records")).first()[0] or 0
    )
    return archived


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each document with the benchmark items that it contains."""
    docs = _read_table(spark, data_dir, "documents")
    return find_contamination(docs, _read_table(spark, data_dir, "benchmark"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    return tokenize(_read_table(spark, data_dir, "documents"), rank_file).drop(
        "token_ids"
    )


def tokenize(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``token_ids``."""
    round_trip = ByteBpe.from_rank_file(rank_file).round_trip("text")
    encoded = docs.select("doc_id", round_trip.alias("both")).select("doc_id", "both.*")
    ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and count its monolingual spans."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    identifier = fit_language_identifier(docs.filter(~held_out))
    return docs.select("doc_id", identifier.identify("text").alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        size("found.spans").alias("n_spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model of the corpus."""
    return score_texts(_read_table(spark, data_dir, "documents"), trains=~in_fold(7, 2))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group id."""
    groups = near_duplicate_groups(_read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    labels = _read_table(spark, data_dir, "labels").filter(~held_out)
    return _build_predictions(
        docs, held_out, fit_quality_classifier(docs, labels).score("text")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    labels = _read_table(spark, data_dir, "labels").filter(~held_out)
    return _build_predictions(
        docs, held_out, fit_toxicity_model(docs, labels).score("text")
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    query_every: int = 100,
    scale: int = 1024,
) -> DataFrame:
    """Find the top ``k`` inner products for each vector with an id divisible by ``query_every``."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", scale).alias("vector"))
    return top_k_join(vectors.filter(col("vec_id") % query_every == 0), vectors, k)


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _build_predictions(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
    )
