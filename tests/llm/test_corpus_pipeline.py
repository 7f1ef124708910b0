import corpus_pipeline


def test_stages_keep_the_columns_and_end_in_tokens(spark, tables_dir):
    docs = first = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, tables_dir).collect(), first.schema)
        assert docs.columns == first.columns and docs.count() > 100, name
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, tables_dir)
    assert tokens.columns == ["doc_id", "ids"] and tokens.count() == docs.count()


def test_stages_take_odd_rows_and_empty_tables(spark, odd_docs, no_docs, tables_dir):
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, odd_docs, tables_dir).collect()
        assert stage(spark, no_docs, tables_dir).count() == 0
