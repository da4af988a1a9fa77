"""The stages from raw documents to token ids."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import prose


@pytest.fixture
def folder(spark, tmp_path):
    copy = prose(80, 2)
    near = copy.replace(copy.split()[40], "changed")
    item = prose(30, 5)
    texts = [(1, prose(60, 1)), (2, copy), (3, "\n".join(copy.split(" ", 40))), (4, None), (5, " \n"), (6, prose(50, 6)),
             (6, near), (7, f"{item} {prose(20, 7)}"), (8, copy), (9, prose(200, 9)), (9, prose(200, 9))]
    docs = spark.createDataFrame([(*row, len(row[1] or ""), "x") for row in texts], "doc_id bigint, text string, n_chars bigint, `source url` string") \
        .withColumn("_", F.lit(1))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_near_copies_go_row_by_row(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    # Of document 6, only the row with the near copy goes; all of document 3's words are those of 2.
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 4, 5, 6, 7, 9, 9]


def test_documents_without_lines_of_their_own_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_lines(spark, docs, folder)
    assert sorted(kept.columns) == sorted(docs.columns)
    rows = sorted(kept.collect(), key=lambda r: r["doc_id"])
    assert {r["doc_id"] for r in rows} >= {1, 2, 4, 5, 6, 7, 9} and 8 not in {r["doc_id"] for r in rows}
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in rows)


def test_every_stage_on_odd_rows_and_no_rows(spark, folder):
    tokens = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in tokens.collect()} >= {1, 2, 4, 5, 6, 9} and tokens.filter("not exact").count() == 0
    assert 7 not in {r["doc_id"] for r in tokens.collect()}
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).collect() == []
