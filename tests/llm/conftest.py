import pytest

from ebbtide.session import get_session

DOCS = "doc_id long, text string, source string"


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def documents(spark, sf01):
    """The snapshot's documents."""
    return spark.read.parquet(f"{sf01}/documents.parquet")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Rows made up for the tests: nulls, empty, repeated and very long texts,
    and columns whose names the operators use themselves."""
    passage = " ".join(f"w{i}" for i in range(40))
    rows = [
        (1, passage, "a"), (2, "x y " + passage + " z", "b"), (3, None, None), (4, "", "a"),
        (5, " \t\n", "a"), (5, " \t\n", "a"), (None, passage, "a"), (7, "word " * 30000, "b"),
        (8, passage, None), (8, passage, None), (9, "éß 中文 \U0001f600", "a"),
        (None, None, None), (-3, "tail " + passage[:90], "c"),
    ]
    frame = spark.createDataFrame(rows, DOCS)
    for name in ("block", "score", "kept", "n_words", "size", "range"):
        frame = frame.withColumn(name, frame.source)
    return frame
