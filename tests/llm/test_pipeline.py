"""The corpus pipeline on the small sample and on the odd one."""

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_stage_keeps_columns_and_only_drops(spark, data_root, tmp_path, folder):
    data_dir = os.path.join(data_root, folder)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before, columns = {r[0] for r in docs.select("doc_id").collect()}, docs.columns
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        after = [r[0] for r in docs.select("doc_id").collect()]
        assert set(after) <= before and len(after) == len(set(after)) > len(before) // 2
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
    assert len(after) == len(before)
