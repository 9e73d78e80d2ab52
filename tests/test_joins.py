"""Tables of community-weeks are joined where they are."""

from ebbtide.operators import scaling, splits
from ebbtide.schema import FEATURES_28


def test_split_is_not_gathered_to_scale_features(spark, tmp_path):
    """The stored split looks small to Spark at any number of rows."""
    rows = [(f"c{i % 5}", i, i % 2, *[i * k for k in range(28)]) for i in range(50)]
    model = spark.createDataFrame(rows, ["community", "week", "is_collapsed", *FEATURES_28]).selectExpr(
        "community", "date_add(date'2020-01-06', int(7 * week)) as year_week", "is_collapsed", *FEATURES_28)
    model.write.parquet(f"{tmp_path}/model")
    model = spark.read.parquet(f"{tmp_path}/model")
    splits.split_by_rows(model).write.parquet(f"{tmp_path}/split")
    scaled = scaling.standardized_features(model, spark.read.parquet(f"{tmp_path}/split"))
    assert scaled.where("split = 'train'").count() == 40
    assert "Broadcast" not in scaled._jdf.queryExecution().executedPlan().toString()
