import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, scratch):
    item = "Which colour has the made up bird of the far north? It is a deep and shining green."
    own = lambda i, n=40: " ".join(f"w{i}x{j}" for j in range(n))
    docs = [(i, own(i), "en") for i in range(30)] + [(40, own(3), "en"), (41, f"{own(41)} {item}", "en"), (42, None, None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, 0) for i in range(30)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == ["doc_id", "text", "lang"]
    assert {r.doc_id for r in kept.collect()} == {*range(30), 42}
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == {*range(30), 42}


def test_all_documents_stay_without_usable_labels(spark, scratch):
    docs = spark.createDataFrame([(1, "one clean text"), (2, "another clean text")], "doc_id long, text string")
    for name, labels in {"empty": [], "others": [(7, 1, 0)]}.items():
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/{name}/labels.parquet")
        assert {r.doc_id for r in corpus_pipeline.keep_good(spark, docs, f"{scratch}/{name}").collect()} == {1, 2}


def test_stages_take_empty_tables(spark, scratch):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([], "doc_id long, text string, n_chars long, _done int")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, scratch).collect() == []
