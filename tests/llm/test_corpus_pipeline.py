import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_the_columns_and_end_in_ids(spark):
    tables = data_dir("sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns, name
        docs = kept
    assert 0 < docs.count() < before
    result = corpus_pipeline.run(spark, tables)
    assert result.columns == ["doc_id", "ids"] and result.count() > 0
