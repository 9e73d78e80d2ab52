"""Row positions over many partitions."""

from ebbtide.operators.ordering import in_order, positions


def test_positions_follow_the_order(spark, tmp_path):
    rows = [(i * 7919 % 1000, i % 3) for i in range(1000)]
    frame = spark.createDataFrame(rows, "a long, b long").repartition(5)
    path = str(tmp_path / "sorted")
    in_order(frame, "b", frame.a.desc()).write.parquet(path)
    got = [(r.b, r.a, r.place) for r in positions(spark.read.parquet(path)).orderBy("place").collect()]
    want = sorted(((b, a) for a, b in rows), key=lambda r: (r[0], -r[1]))
    assert got == [(b, a, i) for i, (b, a) in enumerate(want, 1)]


def test_no_rows(spark, tmp_path):
    path = str(tmp_path / "sorted")
    in_order(spark.range(0), "id").write.parquet(path)
    assert positions(spark.read.parquet(path)).count() == 0
