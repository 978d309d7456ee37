"""The whole pipeline over a small folder of documents."""

import corpus_pipeline
from basketry.llm import contamination, near_duplicates, quality_classifier
from basketry.sources.tables import read_table


def test_pipeline_keeps_what_no_stage_rejects(spark, sf0001):
    batch_rows = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    left = {r.doc_id for r in corpus_pipeline.run(spark, sf0001).collect()}
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == batch_rows
    docs = read_table(spark, sf0001, "documents")
    good = quality_classifier.without_low_quality(docs, read_table(spark, sf0001, "labels"))
    first = near_duplicates.without_near_duplicates(good)
    clean = contamination.without_contaminated(first, read_table(spark, sf0001, "benchmark"))
    clean_ids = {r.doc_id for r in clean.select("doc_id").collect()}
    assert len(clean_ids - left) < 0.05 * len(clean_ids)  # a few hold nothing but repeated passages
    assert left <= {r.doc_id for r in first.select("doc_id").collect()} and left
