"""End-to-end tests for the corpus pipeline."""

from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text


def write_corpus(spark, data_dir, docs_df, toxic_ids, items):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    toxic_label = col("doc_id").isin(toxic_ids).cast("int").alias("toxic")
    docs_df.select("doc_id", toxic_label).write.parquet(f"{data_dir}/labels.parquet")
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, documents, tmp_path, out):
    benchmark_text = generate_text("item", 30)
    clean_rows = [
        (100 + i, generate_text(100 + i, 600, lang), lang)
        for i, lang in enumerate(["en", "de"] * 20)
    ]
    # The insults are synthetic test data.
    toxic_rows = [
        (200 + i, f"{generate_text(200 + i)} stupid 1diot moron", "en")
        for i in range(12)
    ]
    injected_rows = [
        (300, clean_rows[0][1].upper(), "en"),
        (301, f"{generate_text(301, 900)} {benchmark_text}", None),
    ]
    edge_cases = [row for row in EDGE_CASE_DOCUMENTS if row[0] not in (4, -9, 11)]
    docs_df = documents(clean_rows + toxic_rows + injected_rows + edge_cases)
    toxic_ids = [row[0] for row in toxic_rows]
    data_dir = write_corpus(
        spark, tmp_path / "in", docs_df, toxic_ids, [(1, benchmark_text)]
    )

    tokens_df = corpus_pipeline.run(spark, data_dir, str(out))

    remaining_ids = {row.doc_id for row in docs_df.collect()}
    removed_by_stage = []
    for stage_name, _ in corpus_pipeline.STAGES:
        stage_df = spark.read.parquet(str(out / stage_name))
        assert stage_df.columns in (docs_df.columns, tokens_df.columns)
        output_ids = {row.doc_id for row in stage_df.select("doc_id").collect()}
        remaining_ids, removed_by_stage = output_ids, [
            *removed_by_stage,
            remaining_ids - output_ids,
        ]
    assert removed_by_stage == [set(toxic_ids), {1, 2, 3, 5}, {7, 300}, {301}, set()]
    assert (
        tokens_df.filter("n_tokens = size(token_ids) AND n_tokens > 0").count()
        == len(clean_rows) + 3
    )


def test_empty_corpus_returns_no_rows(spark, documents, tmp_path):
    data_dir = write_corpus(spark, tmp_path, documents([]), [], [])
    assert corpus_pipeline.run(spark, data_dir).collect() == []
