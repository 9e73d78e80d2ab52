"""The corpus pipeline: what each stage keeps of the rows before."""

import corpus_pipeline
from ebbtide.llm import secrets


def test_stages(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").cache()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    columns = docs.columns
    before = {r.doc_id for r in docs.collect()}
    sizes = []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, sf01))
        rows = docs.collect()
        after = {r.doc_id for r in rows}
        assert after and after <= before
        sizes.append(len(rows))
        if name == "quality":
            assert all(i in after for i in before if labels.get(i) == 1)
            bad = [i for i in before if labels.get(i) == 0]
            assert sum(i in after for i in bad) < 0.1 * len(bad)
        if name == "secrets":
            assert after == before
            assert not any(k in secrets.PLAIN_KINDS for r in rows for k, _, _ in secrets.find_spans(r.text))
        if name == "tokens":
            assert docs.columns == [*columns, "ids", "decoded"] and all(r.ids for r in rows if r.text.split())
        else:
            assert docs.columns == columns
        before = after
    assert corpus_pipeline.run(spark, sf01).count() == sizes[-1]


def test_odd_and_empty_rows(spark, sf01, odd_documents):
    """All stages on odd rows, with columns that the stages' own steps could use."""
    docs = odd_documents.withColumn("n_chars", odd_documents.doc_id)
    for name in ("label", "labelled", "component_id", "kept_id", "text_key", "first", "id", "values", "copy"):
        docs = docs.withColumn(name, odd_documents.source)
    for frame, ids in ((docs, {r.doc_id for r in docs.collect()}), (docs.limit(0), set())):
        for name, stage in corpus_pipeline.STAGES:
            frame = corpus_pipeline.written(stage(spark, frame, sf01))
            assert frame.columns[:len(docs.columns)] == docs.columns
            assert {r.doc_id for r in frame.collect()} <= ids
        assert (frame.count() > 0) == bool(ids)
