"""The corpus pipeline keeps one copy of each text, whatever the ids are."""

import corpus_pipeline as pipeline


def test_one_copy_stays_with_repeated_and_missing_ids(spark, prose, tmp_path):
    """Made-up documents: copies share an id, lack one, or both."""
    named, unnamed, mixed, *single = (prose(i, 120, 5000) for i in range(6))
    rows = [(1, named), (1, named), (None, named), (2, named), (None, unnamed), (None, unnamed), (None, mixed), (7, mixed + " tail")]
    rows += [(1, single[0]), (3, single[1]), (None, single[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for number, stage in enumerate([pipeline.drop_near_duplicates, pipeline.cut_repeated_passages]):
        path = str(tmp_path / str(number))
        docs.write.parquet(path)
        docs = stage(spark, spark.read.parquet(path), str(tmp_path))
        want = [(1, named), (None, unnamed), (7, mixed + " tail"), (1, single[0]), (3, single[1]), (None, single[2])]
        assert sorted(map(tuple, docs.collect()), key=str) == sorted(want, key=str)
