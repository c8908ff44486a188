"""The pipeline on a small folder of tables with made-up odd rows."""

import corpus_pipeline


def test_stages_leave_one_clean_copy(spark, scratch):
    body = " ".join(f"word{i}" for i in range(200))
    rows = [(1, body), (2, body), (3, body + " end"), (4, "call +1 (743) 555-3824 now please"), (4, "call +1 (743) 555-3824 now please"), (5, None), (6, ""), (None, "no id here")]
    spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    got = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in got} - {5, 6} == {None, 2, 4}
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang"]
        docs.write.parquet(path := f"{scratch}/{stage.__name__}")
        docs = spark.read.parquet(path)
    assert all("555-3824" not in (r.text or "") for r in docs.collect())
