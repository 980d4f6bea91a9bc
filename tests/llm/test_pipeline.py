"""The corpus pipeline end to end, and each stage on odd rows."""

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    path = f"{data_root}/odd"
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, before = docs.dtypes, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path).checkpoint()
        assert docs.dtypes == columns, name
        assert before * 0.7 < docs.count() <= before, name
        before = docs.count()
    pieces = corpus_pipeline.pack_sequences(spark, docs, path)
    assert pieces.select("doc_id").distinct().count() == before


def test_odd_rows(spark, data_root):
    """Rows made up for the test: nulls in every column, repeated rows, and columns named as the operators' own."""
    schema = "doc_id long, text string, lang string, source string, n_chars long, row string, score double, items array<string>"
    rows = [(None,) * 8, (1, None, None, None, None, "a", 1.0, None), (2, "", "en", "s", 0, None, None, []), (3, "one two", None, None, 7, "b", 0.0, ["x"])]
    docs = spark.createDataFrame([*rows, rows[-1]], schema)
    for part in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            result = stage(spark, part, f"{data_root}/sf0.001")
            assert result.dtypes == docs.dtypes
            assert result.count() <= part.count()
        assert corpus_pipeline.pack_sequences(spark, part, "").count() == part.count()


def test_run(spark, data_root):
    assert corpus_pipeline.run(spark, f"{data_root}/sf0.001").count() > 0
