"""Event impact ignores input order and partitioning, and covers every pair."""

from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir
from pricewake.plans.impact import IMPACT_COLUMNS, event_impact, impact_bars
from pricewake.plans.silver import article_keys, commodity_candidates, crypto_candidates
from pricewake.sources.landed import read_landed


def test_order_and_partitioning_do_not_matter(spark):
    root = data_dir("odd")
    arts = article_keys(read_landed(spark, root, "news_articles"))
    bars = impact_bars(crypto_candidates(read_landed(spark, root, "crypto_klines")), commodity_candidates(read_landed(spark, root, "commodity_bars")))
    base = event_impact(arts, bars).toPandas()
    shuffled = event_impact(
        arts.repartition(3).orderBy(F.desc("event_time")),
        bars.repartition(7, "close").orderBy(F.rand(11)),
        block_seconds=500_000,
    ).toPandas()
    assert_same_rows(shuffled, base, IMPACT_COLUMNS)


def test_one_fact_per_article_and_symbol_with_bars(spark):
    root = data_dir("sf0.01")
    arts = article_keys(read_landed(spark, root, "news_articles"))
    bars = impact_bars(crypto_candidates(read_landed(spark, root, "crypto_klines")), commodity_candidates(read_landed(spark, root, "commodity_bars")))
    facts = event_impact(arts, bars)
    n_articles, n_symbols = arts.count(), bars.select("symbol").distinct().count()
    assert facts.count() == n_articles * n_symbols
    assert facts.select("url", "event_time", "symbol").distinct().count() == n_articles * n_symbols
