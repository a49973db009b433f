"""The pipeline's decisions on a small corpus with planted cases."""
from corpora import prose

import corpus_pipeline


def test_stages(spark, tmp_path):
    item = prose(70, 60)
    key = "0123456789abcdef" * 2  # made up for the test
    near = prose(71, 500)
    texts = {1: prose(72, 300), 2: near, 3: near, 4: near + " one", 5: f"{prose(73, 100)} {item}", 6: "spam spam " * 50,
             7: f"{prose(74, 80)} token = {key}", 8: None, 9: ""}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([*rows, rows[0]], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[1, 1, 2, 3, 4, 5, 7], [1, 2, 5, 7], [1, 2, 7], [1, 2, 7]]
    assert key not in docs.filter("doc_id = 7").first().text
    assert sorted({r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}) == [1, 2, 7]


def test_near_duplicates_with_shared_and_missing_ids(spark):
    a, b, c = prose(80, 400), prose(81, 400), prose(82, 400)
    rows = [(1, a), (2, b), (2, a), (None, c), (None, c + " one"), (None, c), (None, b)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert len(kept) == 3 and {(1, a), (2, b)} < set(kept)
    assert [text[:len(c)] for i, text in kept if i is None] == [c]
