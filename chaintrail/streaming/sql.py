"""Independent DuckDB reference queries that tests compare with each stream's final output."""

from chaintrail.plans.sql import (
    METRIC_LIST,
    PARSED_PAYLOADS,
    TABLES_IN_LANDING_ORDER,
    change_log_sql,
)

INGEST_STREAM = TABLES_IN_LANDING_ORDER

STREAM_STATUS_LOG = f"""
WITH {PARSED_PAYLOADS}, runs AS (
    SELECT feed_id, scrape_time, min(payload_id) AS payload_id
    FROM verdicts WHERE status_ok AND scrape_time IS NOT NULL GROUP BY ALL),
readings AS (FROM records SEMI JOIN runs USING (payload_id))
{change_log_sql()}
"""

STREAM_LATEST_SNAPSHOT = f"""
WITH {PARSED_PAYLOADS}, newest AS (
    FROM verdicts WHERE status_ok AND scrape_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY scrape_time DESC, payload_id) = 1)
SELECT feed_id, symbol, payload_id, scrape_time, {METRIC_LIST}
FROM records SEMI JOIN newest USING (payload_id)
"""

STREAM_FEED_HEALTH = f"""
WITH {PARSED_PAYLOADS},
delayed AS (SELECT *, (epoch_us(landed_at) - epoch_us(scrape_time)) / 1e6 AS delay FROM documents)
SELECT feed_id, time_bucket(INTERVAL 6 HOURS, landed_at) AS window_start, count(*) AS payload_count,
       count(*) FILTER (readable IS NOT TRUE) AS unreadable_count,
       count(*) FILTER (readable AND json_array_length(document) = 0) AS empty_count,
       count(*) FILTER (delay > 3600) AS late_count, max(delay) AS max_delay_seconds
FROM delayed GROUP BY ALL
"""

STREAM_UPTIME_SESSIONS = """
WITH starts AS (
    SELECT feed_id, scrape_time AS first_time FROM scrape_runs
    QUALIFY (lag(scrape_time) OVER (PARTITION BY feed_id ORDER BY scrape_time) + INTERVAL 25 HOURS
             >= scrape_time) IS NOT TRUE)
SELECT s.*, max(scrape_time) AS last_time, count(*) AS run_count
FROM scrape_runs r ASOF JOIN starts s ON r.feed_id = s.feed_id AND scrape_time >= first_time
GROUP BY ALL
"""

STREAM_PAYLOAD_DEDUPE = """
SELECT first(payload_id ORDER BY p.landed_at, payload_id) AS payload_id, feed_id, scrape_time,
       min(p.landed_at) AS landed_at, count(*) AS delivery_count,
       count(*) OVER (PARTITION BY feed_id, scrape_time) > 1 AS conflicting
FROM payloads p WHERE scrape_time IS NOT NULL GROUP BY feed_id, scrape_time, body
"""

STREAM_NEW_VERSIONS = """
SELECT feed_id, symbol, name, algo, min(scrape_time) AS first_seen,
       if(known, 'new_version', 'new_symbol') AS kind
FROM currency_staging ANTI JOIN currency_historical USING (feed_id, symbol, name, algo)
LEFT JOIN (SELECT feed_id, symbol, true AS known FROM currency_historical) USING (feed_id, symbol)
WHERE length(symbol) <= 10 AND length(name) <= 255 AND length(algo) <= 255 GROUP BY ALL
"""

STREAM_STATUS_ENRICH = """
SELECT s.*, name, algo, c.symbol IS NOT NULL AS matched
FROM (SELECT DISTINCT * FROM status_staging WHERE symbol IS NOT NULL) s
LEFT JOIN (SELECT DISTINCT * FROM currency_staging) c USING (feed_id, scrape_time, symbol)
"""

STREAM_ALGO_ACTIVITY = """
SELECT window_start, algo, count(*) AS reading_count,
       count(*) FILTER (coalesce(hash_rate, 0) = 0) AS unreported_count,
       max(hash_rate) AS max_hash_rate
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOURS, scrape_time) - to_hours(unnest([0, 6, 12, 18]))
        AS window_start
    FROM (SELECT DISTINCT * FROM status_staging WHERE symbol IS NOT NULL))
LEFT JOIN currency USING (feed_id, symbol) GROUP BY ALL
"""
