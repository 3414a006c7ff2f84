"""The whole pipeline over small tables."""

import pytest

from corpus_pipeline import STAGES, run


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_pipeline_keeps_columns_and_encodes(spark, tables, request):
    folder = request.getfixturevalue(tables)
    before = spark.read.parquet(f"{folder}/documents.parquet")
    found = run(spark, folder)
    assert found.columns == [*before.columns, "input_ids"] and len(STAGES) == 5
    rows = found.collect()
    assert rows and all(r.input_ids and r.n_chars == len(r.text) for r in rows)
    assert {r.doc_id for r in rows} <= {r.doc_id for r in before.select("doc_id").collect()}
