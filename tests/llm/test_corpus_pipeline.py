import os

import corpus_pipeline
from apiary.llm.storage import stored


def test_stages_keep_columns_and_packing_ends_it(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    rows = docs
    for name, stage in corpus_pipeline.STAGES:
        before, rows = rows, stored(stage(spark, rows, tables), "pipeline-test")
        if name == "packing":
            assert rows.where("length > 0 and offset + length <= 2048").count() == rows.count() > 0
        else:
            assert rows.columns == docs.columns, name
            assert name == "source mix" or 0 < rows.count() <= before.count(), name
