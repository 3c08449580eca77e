import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, n_chars long, lang string"


def through_stages(spark, rows, folder):
    """Rows that are left before packing."""
    spark.createDataFrame([(1, "no such words stand in any of these documents")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([(i, t, len(t), "en") for i, t in rows], DOCS)
    for _, stage in pipeline.STAGES[:-1]:
        docs = pipeline.cut_lineage(stage(spark, docs, folder))
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_rows_without_or_with_repeated_ids(spark, prose, tmp_out):
    """Made-up addresses."""
    a, b, c, d = (prose(60, n) for n in range(4))
    rows = [(None, f"{a} x@y.org"), (None, b), (5, c), (5, c), (5, f"x@y.org {d}"), (7, c), (None, c)]
    assert through_stages(spark, rows, tmp_out) == sorted([(None, f"{a} <email>"), (None, b), (5, c), (5, f"<email> {d}")], key=str)


def test_copies_with_four_fifths_in_common_leave_one(spark, prose, tmp_out):
    text = prose(200, 11)
    words = text.split()
    for place in (30, 70, 110, 150):
        words[place] = "balo-mishan"
    rows = [(4, " ".join(words)), (3, text), (9, prose(200, 12))]
    assert [i for i, _ in through_stages(spark, rows, tmp_out)] == [3, 9]
