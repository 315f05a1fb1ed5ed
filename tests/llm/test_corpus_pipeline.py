"""The stages of the corpus pipeline on the small tables."""

import os

import corpus_pipeline
from tidemark.sources.tables import load_table


def test_stages_keep_columns_and_only_remove(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    docs = load_table(spark, folder, "documents")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept and kept <= ids
        assert docs.columns == columns or name == "mix"
        ids = kept
