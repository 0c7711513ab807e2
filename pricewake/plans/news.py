"""News-side jobs: topic tagging, paging, bursts and hourly volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewake.operators.sequence import fill_forward, with_previous
from pricewake.plans.dimensions import article_survivors, dim_news
from pricewake.plans.silver import silver_news
from pricewake.session import use_utc
from pricewake.sources.landed import read_landed

# Market topic groups and their Arabic search terms, as the news feed queries
# them: crypto, gold, oil, Middle East, monetary policy, leaders and China,
# conflict.
TOPIC_TERMS = {
    "crypto": ["بيتكوين", "العملات الرقمية", "سوق العملات الرقمية"],
    "gold": ["الذهب", "أسعار الذهب", "المعادن الثمينة"],
    "oil": ["النفط", "أسعار النفط", "الطاقة"],
    "middle_east": ["الشرق الأوسط", "حرب غزة", "صراع إيران إسرائيل", "توترات جيوسياسية"],
    "monetary": ["التضخم", "أسعار الفائدة", "البنك المركزي", "الاحتياطي الفيدرالي"],
    "leaders_china": ["نتنياهو", "ترامب", "بايدن", "بوتين", "اقتصاد الصين"],
    "conflict": ["عقوبات", "نزاع عسكري", "تصعيد الحرب", "أزمة عالمية"],
}


def topic_groups(silver: DataFrame, terms: dict[str, list[str]] = TOPIC_TERMS, language: str = "ar") -> DataFrame:
    """One row per (url, publishedAt, group) whose title or description holds a term.

    Matching is a case-insensitive substring test without Unicode
    normalization. Terms are a parameter; every test is a narrow expression,
    so tagging needs no join or shuffle.
    """
    arts = silver.filter(F.col("language") == language)
    text_cols = [F.lower(F.coalesce(F.col(c), F.lit(""))) for c in ("title", "description")]

    def mentions(term: str):
        t = F.lit(term.lower())
        return text_cols[0].contains(t) | text_cols[1].contains(t)

    flags = []
    for group, group_terms in terms.items():
        hit = mentions(group_terms[0])
        for term in group_terms[1:]:
            hit = hit | mentions(term)
        flags.append(F.when(hit, F.lit(group)))
    tagged = arts.select("url", "publishedAt", "event_time", F.explode(F.array_compact(F.array(*flags))).alias("topic_group"))
    return tagged


def latest_articles(articles: DataFrame, page: int = 1, page_size: int = 100) -> DataFrame:
    """One page of articles, newest first, then by url.

    Only the first ``page * page_size`` rows are ever ordered: a distributed
    top-k keeps that many per partition and merges them, so the page size,
    not the table, bounds the final ordering step.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size must be positive")
    order = [F.col("published_time").desc(), F.col("url").asc()]
    top = articles.select("url", "published_time", "title").orderBy(*order).limit(page * page_size)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    first = (page - 1) * page_size + 1
    return numbered.filter(F.col("position") >= first).select("position", "url", "published_time", "title")


def news_bursts(articles: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Bursts of each outlet's articles separated by quiet gaps over ``gap_minutes``."""
    base = articles.filter(F.col("source").isNotNull()).select(
        "source", "published_time", F.unix_micros("published_time").alias("_t")
    )
    linked = with_previous(base, ["source"], "_t", [])
    starts = linked.withColumn(
        "_start",
        F.when(F.col("prev__t").isNull() | (F.col("_t") - F.col("prev__t") > F.lit(gap_minutes * 60_000_000)), F.col("published_time")),
    ).drop("prev__t")
    filled = fill_forward(starts, ["source"], "_t", "_start", "burst_start")
    return filled.groupBy("source", "burst_start").agg(
        F.max("published_time").alias("burst_end"), F.count("*").alias("articles")
    )


def news_volume_hourly(silver: DataFrame) -> DataFrame:
    """Articles per language and UTC hour (language of the article's survivor)."""
    s = article_survivors(silver)
    return s.groupBy("language", F.date_trunc("hour", "event_time").alias("hour")).agg(F.count("*").alias("articles"))


# ------------------------------------------------------------------ jobs
def _silver(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return silver_news(read_landed(spark, root, "news_articles"))


def run_topic_filter(spark: SparkSession, root: str) -> DataFrame:
    return topic_groups(_silver(spark, root))


def run_latest_articles(spark: SparkSession, root: str) -> DataFrame:
    return latest_articles(dim_news(_silver(spark, root)))


def run_news_bursts(spark: SparkSession, root: str) -> DataFrame:
    return news_bursts(dim_news(_silver(spark, root)))


def run_news_volume_hourly(spark: SparkSession, root: str) -> DataFrame:
    return news_volume_hourly(_silver(spark, root))


# Independent DuckDB statements of these queries (continue CLEANED_ROWS_SQL +
# SILVER_TABLES_CTE_SQL).
TOPICS_CTE_SQL = r"""
, terms(topic_group, term) AS (VALUES
  ('crypto', 'بيتكوين'), ('crypto', 'العملات الرقمية'), ('crypto', 'سوق العملات الرقمية'),
  ('gold', 'الذهب'), ('gold', 'أسعار الذهب'), ('gold', 'المعادن الثمينة'),
  ('oil', 'النفط'), ('oil', 'أسعار النفط'), ('oil', 'الطاقة'),
  ('middle_east', 'الشرق الأوسط'), ('middle_east', 'حرب غزة'), ('middle_east', 'صراع إيران إسرائيل'), ('middle_east', 'توترات جيوسياسية'),
  ('monetary', 'التضخم'), ('monetary', 'أسعار الفائدة'), ('monetary', 'البنك المركزي'), ('monetary', 'الاحتياطي الفيدرالي'),
  ('leaders_china', 'نتنياهو'), ('leaders_china', 'ترامب'), ('leaders_china', 'بايدن'), ('leaders_china', 'بوتين'), ('leaders_china', 'اقتصاد الصين'),
  ('conflict', 'عقوبات'), ('conflict', 'نزاع عسكري'), ('conflict', 'تصعيد الحرب'), ('conflict', 'أزمة عالمية')),
tagged AS (
  SELECT DISTINCT s.url, s.publishedAt, s.event_time, t.topic_group
  FROM silver_news s JOIN terms t
    ON contains(lower(coalesce(s.title, '')), lower(t.term)) OR contains(lower(coalesce(s.description, '')), lower(t.term))
  WHERE s.language = 'ar'
)
"""

TOPIC_FILTER_SQL = TOPICS_CTE_SQL + "SELECT * FROM tagged"

LATEST_ARTICLES_SQL = r"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY event_time DESC, url) AS position, url, event_time AS published_time, title
  FROM articles_dim) WHERE position <= 100
"""

NEWS_BURSTS_SQL = r"""
, ordered AS (
  SELECT source, event_time,
    CASE WHEN lag(event_time) OVER w IS NULL OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000
      THEN 1 ELSE 0 END AS starts
  FROM articles_dim WHERE source IS NOT NULL WINDOW w AS (PARTITION BY source ORDER BY event_time)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY source ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS burst FROM ordered)
SELECT source, min(event_time) AS burst_start, max(event_time) AS burst_end, count(*) AS articles
FROM numbered GROUP BY source, burst
"""

NEWS_VOLUME_HOURLY_SQL = r"""
SELECT language, date_trunc('hour', event_time) AS hour, count(*) AS articles FROM articles_dim GROUP BY ALL
"""
