"""Whether prices spike more often after news of a topic than they do anyway."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewake.plans.bars import landed_bar_candidates, latest_bars
from pricewake.plans.impact import SPIKE_THRESHOLD, event_impact
from pricewake.plans.news import topic_groups
from pricewake.plans.silver import silver_news
from pricewake.sources.landed import read_landed


def usual_spikes(latest: DataFrame, threshold: float = SPIKE_THRESHOLD) -> DataFrame:
    """Per symbol, the share of bars whose price spikes within exactly one hour.

    Each bar is counted for its own time and for the time an hour earlier, so
    both ends of an hour meet in one grouping, without joining the bars to
    themselves. Bars without a positive close or a bar one hour later don't count.
    """
    none = F.lit(None).cast("double")
    ends = F.array(
        F.struct(F.col("bar_time").alias("start"), F.col("close").alias("before"), none.alias("after")),
        F.struct((F.col("bar_time") - F.expr("INTERVAL 1 HOUR")).alias("start"), none.alias("before"), F.col("close").alias("after")),
    )
    hours = latest.select("symbol", F.inline(ends)).groupBy("symbol", "start").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    whole = (F.col("before") > 0) & F.col("after").isNotNull()
    spiked = F.abs(F.col("after") - F.col("before")) / F.when(whole, F.col("before")) > threshold
    return hours.groupBy("symbol").agg(F.count_if(whole).alias("usual_bars"), F.avg(spiked.cast("int")).alias("usual_spike_share"))


def news_lift(topics: DataFrame, facts: DataFrame, usual: DataFrame) -> DataFrame:
    """Spike shares per topic group and symbol, after such news and in general.

    ``topics`` has url, event_time and topic_group; an article counts once per
    group. Facts without a spike flag don't count. ``lift`` is the ratio of both
    shares, null when the symbol has no usual spikes.
    """
    tagged = topics.select("url", "event_time", "topic_group").distinct()
    news = facts.filter(F.col("spike_flag").isNotNull()).join(tagged, ["url", "event_time"]).groupBy("topic_group", "symbol").agg(
        F.count("*").alias("articles"), F.avg(F.col("spike_flag").cast("int")).alias("news_spike_share"),
    )
    lifted = news.join(usual, "symbol", "left").withColumn("lift", F.try_divide("news_spike_share", "usual_spike_share"))
    return lifted.select("topic_group", "symbol", "articles", "news_spike_share", "usual_bars", "usual_spike_share", "lift")


def run_news_lift(spark: SparkSession, root: str) -> DataFrame:
    """News lift of the landed tables; reactions are worked out for tagged articles only."""
    candidates = landed_bar_candidates(spark, root)
    topics = topic_groups(silver_news(read_landed(spark, root, "news_articles")))
    facts = event_impact(topics.select("url", "event_time").distinct(), candidates.select("symbol", "bar_time", "close"))
    return news_lift(topics, facts, usual_spikes(latest_bars(candidates)))


# DuckDB statement over the tables ``tagged``, ``facts`` and ``latest``.
NEWS_LIFT_SQL = r"""
, usual AS (
  SELECT a.symbol, count(b.symbol) AS usual_bars, avg((abs(b.close - a.close) / a.close > 0.005)::INT) FILTER (b.symbol IS NOT NULL) AS usual_spike_share
  FROM latest a LEFT JOIN latest b ON a.symbol = b.symbol AND b.bar_time = a.bar_time + INTERVAL 1 HOUR AND a.close > 0
  GROUP BY a.symbol
),
news AS (
  SELECT topic_group, symbol, count(*) AS articles, avg(spike_flag::INT) AS news_spike_share
  FROM facts JOIN (SELECT DISTINCT url, event_time, topic_group FROM tagged) USING (url, event_time)
  WHERE spike_flag IS NOT NULL GROUP BY ALL
)
SELECT topic_group, symbol, articles, news_spike_share, usual_bars, usual_spike_share, news_spike_share / NULLIF(usual_spike_share, 0) AS lift
FROM news LEFT JOIN usual USING (symbol)
"""
