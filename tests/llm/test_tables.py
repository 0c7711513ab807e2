"""Stored intermediate tables leave no shuffle files behind, and joins can be spared rows without partner."""

import time

from pyspark.sql import functions as F

from pricewake.llm.tables import materialize, mostly_among


def test_shuffles_of_a_stored_table_are_freed(spark):
    env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()

    def shuffles():
        files = env.blockManager().diskBlockManager().getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}

    before = shuffles()
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count()
    assert {r["count"] for r in materialize(counts, "test").collect()} == {142, 143}
    # Spark deletes them in the background.
    for _ in range(50):
        if not shuffles() - before:
            break
        time.sleep(0.2)
    assert not shuffles() - before


def test_the_bitmap_keeps_all_wanted_rows_and_few_others(spark):
    rows = spark.range(-50_000, 50_000).selectExpr("id AS doc_id", "string(id) AS text").unionAll(spark.sql("SELECT null, 'no id'"))
    wanted = spark.range(-50_000, 50_000, 50).selectExpr("id AS doc_id")
    found = mostly_among(rows, wanted, "doc_id")
    assert found.columns == ["doc_id", "text"]
    assert found.join(wanted, "doc_id").count() == 2000
    assert found.count() < 2000 + 98_000 * 0.05
    assert mostly_among(rows, wanted.limit(0), "doc_id").count() == 0
