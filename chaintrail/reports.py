"""The reports that the command line offers. Each takes a session and a data folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chaintrail.analytics import (
    chain,
    correlation,
    difficulty,
    feeds,
    hash_rate,
    history,
    listings,
    market,
    regimes,
    sketches,
    thinning,
)
from chaintrail.models import anomalies, clusters, delisting, forecast, imputation
from chaintrail.plans import backfill, inspection, next_run, payloads

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    report.__name__: report
    for report in (
        payloads.payload_explode,
        payloads.currency_project,
        payloads.status_project,
        backfill.status_backfill,
        backfill.latest_backfill,
        backfill.history_backfill,
        backfill.currency_backfill,
        next_run.currency_merge_preview,
        next_run.currency_changed,
        next_run.currency_new,
        next_run.currency_upsert,
        next_run.currency_history_new,
        next_run.status_changed,
        inspection.symbol_lookup,
        inspection.table_counts,
        inspection.symbol_counts,
        inspection.status_most_recent,
        inspection.store_audit,
        inspection.constraint_check,
        history.status_validity_ranges,
        history.status_daily_fill,
        history.status_currency_as_of,
        history.currency_version_ranges,
        history.metric_change_events,
        listings.snapshot_diff_counts,
        listings.listing_spells,
        listings.latest_board,
        listings.algo_census,
        listings.currency_identity_groups,
        feeds.scrape_gaps,
        feeds.frozen_feed_spells,
        feeds.payload_schema_drift,
        market.market_quote_extract,
        market.mining_switch_backtest,
        difficulty.difficulty_daily_bars,
        difficulty.top_difficulty_movers,
        difficulty.feed_consensus_daily,
        difficulty.difficulty_trend_fit,
        chain.block_production_daily,
        chain.reward_halvings,
        chain.chain_rollbacks,
        chain.stalled_chains,
        hash_rate.hash_rate_time_weighted,
        hash_rate.algo_hash_share,
        hash_rate.hash_rate_spikes,
        hash_rate.hash_rate_smoothing,
        thinning.hash_rate_thinning,
        regimes.hash_rate_regimes,
        correlation.hash_rate_correlation,
        sketches.approx_active_symbols,
        sketches.approx_difficulty_quantiles,
        sketches.approx_busiest_symbols,
        imputation.hash_rate_impute,
        forecast.difficulty_forecast,
        delisting.delisting_risk,
        clusters.series_clusters,
        anomalies.status_anomaly_scores,
    )
}
