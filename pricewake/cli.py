"""Run one batch job over a folder of landed tables and store its result.

    spark-submit --py-files pricewake.zip -m pricewake.cli event_impact s3a://bucket/landed s3a://bucket/out/event_impact

The session comes from ``spark-submit`` (cluster, memory, checkpoint folder);
the job pins the session zone to UTC. The result is written as Parquet,
replacing what was there.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from pricewake.plans import (
    analytics, audits, backfill, bars, dimensions, event_study, impact, ingestion, ledger, models, news, news_history, news_lift, refresh, reports, silver,
    trades, warehouse,
)

JOBS = {
    "silver_crypto_bars": silver.run_silver_crypto_bars,
    "silver_commodity_bars": silver.run_silver_commodity_bars,
    "silver_news": silver.run_silver_news,
    "silver_trades": silver.run_silver_trades,
    "latest_bars": bars.run_latest_bars,
    "bar_revisions": bars.run_bar_revisions,
    "bar_gap_report": bars.run_bar_gap_report,
    "ohlc_hourly": bars.run_ohlc_hourly,
    "rolling_volatility": bars.run_rolling_volatility,
    "event_impact": impact.run_event_impact,
    "dim_news": dimensions.run_dim_news,
    "dim_asset": dimensions.run_dim_asset,
    "market_feed": reports.run_market_feed,
    "market_summary": reports.run_market_summary,
    "strongest_reaction": reports.run_strongest_reaction,
    "source_reaction": reports.run_source_reaction,
    "abnormal_moves": analytics.run_abnormal_moves,
    "before_after_prices": analytics.run_before_after_prices,
    "news_price_correlation": analytics.run_news_price_correlation,
    "ewma_volatility": analytics.run_ewma_volatility,
    "trade_vwap_hourly": trades.run_trade_vwap_hourly,
    "trade_bars_1m": trades.run_trade_bars_1m,
    "market_alerts": trades.run_market_alerts,
    "topic_filter": news.run_topic_filter,
    "news_bursts": news.run_news_bursts,
    "news_history": news_history.run_news_history,
    "news_lift": news_lift.run_news_lift,
    "backfilled_bars": backfill.run_backfilled_bars,
    "event_study": event_study.run_event_study,
    "daily_refresh": refresh.run_daily_refresh,
    "dashboard_refresh": refresh.run_dashboard_refresh,
    "run_ledger": ledger.run_run_ledger,
    "source_health": ledger.run_source_health,
    "error_digest": ledger.run_error_digest,
    "batch_counts": audits.run_batch_counts,
    "feed_freshness": audits.run_feed_freshness,
    "validate_bronze": audits.run_validate_bronze,
    "incremental_scan": ingestion.run_incremental_scan,
    "advance_cursor": ingestion.run_advance_cursor,
    "warehouse_load": warehouse.run_warehouse_load,
    "partitioned_lake": warehouse.run_partitioned_lake,
    "spike_predictor": models.run_spike_predictor,
    "price_anomaly_isolation": models.run_price_anomaly_isolation,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("landed", help="folder holding <table>.parquet landed tables")
    parser.add_argument("out", help="where to write the result as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"pricewake-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.landed).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
