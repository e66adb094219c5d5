"""The whole pipeline over a table with nulls, repeated rows and every kind of bad document."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from fleetcast.llm import decontaminate, simhash


@pytest.fixture
def store(spark, data_root, scratch):
    """The odd tables, with three documents made up for the test."""
    tables = {t: spark.read.parquet(f"{data_root}/odd/{t}.parquet") for t in ("documents", "labels", "benchmark")}
    docs, passage = tables["documents"], tables["benchmark"].where("text IS NOT NULL").first()["text"]
    fine = docs.where("lang = 'en' AND length(text) > 400").orderBy("doc_id").first()
    made = [(-1, None), (-2, ""), (-3, f"{fine['text']} {passage}")]
    extra = spark.createDataFrame(made, "doc_id long, text string").withColumns(
        {c: F.lit(fine[c]).cast(docs.schema[c].dataType) for c in docs.columns if c not in ("doc_id", "text")})
    tables["documents"] = docs.unionByName(extra)
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_kept_documents_are_distinct_and_unseen(spark, store, rank_file):
    docs = spark.read.parquet(f"{store}/documents.parquet")
    tokens = corpus_pipeline.run(spark, store)
    kept = docs.join(tokens.select("doc_id").distinct(), "doc_id", "left_semi").cache()
    assert docs.count() / 2 < tokens.count() < docs.count()
    benchmark = spark.read.parquet(f"{store}/benchmark.parquet").where("length(text) > 40")
    assert decontaminate.find_leaks(kept, benchmark).count() == 0 and kept.where("doc_id = -3").count() == 0
    assert simhash.keep_one_of_each(kept).count() == tokens.count()


def test_an_empty_table_gives_no_rows(spark, store, rank_file, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(f"{store}/{name}.parquet")
        (table.limit(0) if name == "documents" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
