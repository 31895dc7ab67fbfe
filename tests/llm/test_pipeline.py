import corpus_pipeline


def test_rows_without_doc_id_are_removed_like_others(spark, tmp_path):
    # Made-up texts: the third is a copy, the fourth a benchmark item.
    one, two, item = (" ".join(f"{c}{k}" for k in range(20)) for c in "abc")
    docs = spark.createDataFrame([(1, one), (None, two), (None, one), (None, item)], "doc_id long, text string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert sorted(r.text for r in left.collect()) == sorted([one, two, item])
    left = corpus_pipeline.drop_contaminated(spark, left, str(tmp_path))
    assert {tuple(r) for r in left.collect()} == {(1, one), (None, two)}


def test_all_stages_on_odd_rows_and_on_none(spark, tmp_path):
    # Made-up texts: clean ones (one without a doc_id), a copy, a benchmark item, no text; two columns are named like results of stages.
    one, two, three, item = (" ".join(f"{c}{k}" for k in range(20)) for c in "abcd")
    texts = [(1, one), (2, two), (None, three), (3, one), (4, item), (5, None), (6, ""), (7, "12 34")]
    docs = spark.createDataFrame([(i, t, "en", "x", "y") for i, t in texts], "doc_id long, text string, lang string, language string, lines string")
    for name, table in (("some", docs), ("none", docs.limit(0))):
        table.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, f"{tmp_path}/some").collect()} == {1, 2, None}
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
