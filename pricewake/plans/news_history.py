"""Every version of an article's text, with the time it was current.

The stored history has one row per version, with the fetch times at which it was
seen. So a batch that arrives late can still split or join versions: the history
of the articles it touches is worked out again from those times. History is
partitioned by the date of publication, and a batch rewrites only the dates it has
articles of. Merging the same batch again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewake.operators.dedup import keep_smallest
from pricewake.plans.silver import news_candidates
from pricewake.session import run_dir, use_utc
from pricewake.sources.files import optional_parquet, store, write_partitions
from pricewake.sources.landed import read_landed

ARTICLE = ["url", "publishedAt"]
TEXT = ["title", "description", "author", "source"]
HISTORY_COLUMNS = [*ARTICLE, "version", "valid_from", "valid_to", *TEXT]
HISTORY_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ARTICLE]
    + [T.StructField("version", T.LongType()), T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType())]
    + [T.StructField(name, T.StringType()) for name in TEXT]
    + [T.StructField("seen_at", T.ArrayType(T.TimestampType())), T.StructField("date", T.DateType())]
)


def versions(sightings: DataFrame) -> DataFrame:
    """Runs of equal texts per article, in order of ``fetched_at``.

    ``sightings`` has the article, ``date``, ``fetched_at`` and the text. Of several texts
    with one fetch time, the smallest counts. So a group holds an article's distinct
    fetch times, however often it was landed.
    """
    single = keep_smallest(sightings, [*ARTICLE, "date", "fetched_at"], TEXT, TEXT)
    by_time = Window.partitionBy(*ARTICLE).orderBy("fetched_at")
    text = F.struct(*TEXT)
    starts = single.withColumn("_new", (~text.eqNullSafe(F.lag(text).over(by_time))).cast("long"))
    runs = starts.withColumn("version", F.sum("_new").over(by_time)).groupBy(*ARTICLE, "date", "version").agg(
        F.min("fetched_at").alias("valid_from"), *[F.first(name).alias(name) for name in TEXT],
        F.array_sort(F.collect_list("fetched_at")).alias("seen_at"))
    following = F.lead("valid_from").over(Window.partitionBy(*ARTICLE).orderBy("version"))
    return runs.withColumn("valid_to", following).select(HISTORY_SCHEMA.names)


def add_to_history(spark: SparkSession, landed_news: DataFrame, path: str) -> None:
    """Merge newly landed articles into the history stored at ``path``."""
    columns = [*ARTICLE, "date", "fetched_at", *TEXT]
    fresh = store(news_candidates(landed_news).withColumn("date", F.to_date("event_time")).select(columns), "news-history")
    stored = optional_parquet(spark, path, HISTORY_SCHEMA).join(fresh.select("date").distinct(), "date", "left_semi")
    known = stored.withColumn("fetched_at", F.explode("seen_at")).select(columns)
    write_partitions(store(versions(known.unionByName(fresh)), "news-history"), path, ["date"])


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return optional_parquet(spark, path, HISTORY_SCHEMA).select(HISTORY_COLUMNS)


def run_news_history(spark: SparkSession, root: str) -> DataFrame:
    """The history of all landed articles, built from two loads with the later fetches first."""
    use_utc(spark)
    news, path = read_landed(spark, root, "news_articles"), run_dir(spark, "news-history")
    middle = news.agg(F.timestamp_micros(F.avg(F.unix_micros("fetched_at")).cast("long"))).first()[0]
    late = F.col("fetched_at") >= F.lit(middle)
    for part in (news.filter(late), news.filter(F.coalesce(~late, F.lit(True)))):
        add_to_history(spark, part, path)
    return read_history(spark, path)


# Runs of equal texts straight from all landed rows, after the statement for cleaned rows.
NEWS_HISTORY_SQL = r"""
, single AS (
  SELECT url, publishedAt, fetched_at, min((title, description, author, source)) AS text
  FROM news_rows GROUP BY url, publishedAt, fetched_at
),
marked AS (SELECT *, text IS DISTINCT FROM lag(text) OVER (PARTITION BY url, publishedAt ORDER BY fetched_at) AS starts FROM single)
SELECT url, publishedAt, row_number() OVER article AS version, fetched_at AS valid_from, lead(fetched_at) OVER article AS valid_to,
  text[1] AS title, text[2] AS description, text[3] AS author, text[4] AS source
FROM marked WHERE starts WINDOW article AS (PARTITION BY url, publishedAt ORDER BY fetched_at)
"""
