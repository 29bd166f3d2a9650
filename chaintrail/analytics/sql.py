"""The results of the reports, stated independently in DuckDB SQL. The tests compare both."""

from chaintrail.plans.sql import (
    ACCEPTED_CURRENCIES,
    ACCEPTED_STATUS,
    METRIC_LIST,
    PARSED_PAYLOADS,
)

_SERIES_WINDOW = "PARTITION BY feed_id, symbol ORDER BY scrape_time"
_PRECEDING_ROWS_WINDOW = (
    f"{_SERIES_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


def _build_daily_close_ctes(metric: str) -> str:
    return f"""
closes AS (
    SELECT feed_id, symbol, CAST(scrape_time AS DATE) AS scrape_date,
           arg_max({metric}, scrape_time) AS close
    FROM network_status WHERE {metric} > 0 GROUP BY ALL),
changes AS (
    SELECT t.*, CAST(t.close AS DOUBLE) / CAST(y.close AS DOUBLE) AS factor
    FROM closes t JOIN closes y
    ON (t.feed_id, t.symbol, t.scrape_date) = (y.feed_id, y.symbol, y.scrape_date + 1))"""


STATUS_VALIDITY_RANGES = f"""
SELECT feed_id, symbol, scrape_time AS valid_from, lead(scrape_time) OVER ({_SERIES_WINDOW}) AS valid_to,
       {METRIC_LIST}, valid_to IS NULL AND listed IS NOT NULL AS is_current
FROM network_status
LEFT JOIN (SELECT feed_id, symbol, 1 AS listed FROM network_status_latest) USING (feed_id, symbol)
"""

STATUS_DAILY_FILL = f"""
WITH midnights AS (
    SELECT feed_id, symbol, unnest(generate_series(
        date_trunc('day', min(scrape_time)), max(scrape_time), INTERVAL 1 DAY)) AS as_of
    FROM (FROM network_status UNION ALL FROM network_status_latest) GROUP BY feed_id, symbol)
SELECT m.*, scrape_time, {METRIC_LIST} FROM midnights m ASOF JOIN network_status s
ON m.feed_id = s.feed_id AND m.symbol = s.symbol AND m.as_of >= s.scrape_time
"""

STATUS_CURRENCY_AS_OF = """
SELECT s.* EXCLUDE (db_update_time), name, algo, h.db_update_time AS version_time
FROM network_status s LEFT JOIN currency_historical h
ON h.feed_id = s.feed_id AND h.symbol = s.symbol AND h.db_update_time <= s.db_update_time
QUALIFY row_number() OVER (
    PARTITION BY s.feed_id, s.symbol, scrape_time
    ORDER BY version_time DESC, name DESC, algo DESC) = 1
"""

CURRENCY_VERSION_RANGES = f"""
WITH {ACCEPTED_CURRENCIES}
SELECT feed_id, symbol, CAST(row_number() OVER ({_SERIES_WINDOW}) AS INT) AS version_no, name, algo,
       scrape_time AS valid_from, lead(scrape_time) OVER ({_SERIES_WINDOW}) AS valid_to
FROM (FROM sightings QUALIFY (name, algo) IS DISTINCT FROM lag((name, algo)) OVER ({_SERIES_WINDOW}))
"""

METRIC_CHANGE_EVENTS = " UNION ALL ".join(rf"""
SELECT feed_id, scrape_time, symbol, '{metric}' AS metric,
       regexp_replace(CAST(was AS VARCHAR), '\.0*$|(\.\d*[1-9])0*$', '\1') AS old_value,
       regexp_replace(CAST({metric} AS VARCHAR), '\.0*$|(\.\d*[1-9])0*$', '\1') AS new_value,
       CASE WHEN {metric} > was THEN 'up' WHEN {metric} < was THEN 'down'
            WHEN was IS NULL THEN 'from_null' ELSE 'to_null' END AS direction
FROM (SELECT *, lag({metric}) OVER ({_SERIES_WINDOW}) AS was FROM network_status
      QUALIFY row_number() OVER ({_SERIES_WINDOW}) > 1)
WHERE {metric} IS DISTINCT FROM was""" for metric in METRIC_LIST.split(", "))

SNAPSHOT_DIFF_COUNTS = f"""
WITH {ACCEPTED_STATUS}, sized AS (
    SELECT feed_id, scrape_time, count(symbol) AS size,
           lag(scrape_time) OVER feed AS earlier, lag(count(symbol), 1, 0) OVER feed AS earlier_size
    FROM runs LEFT JOIN readings USING (feed_id, scrape_time) GROUP BY feed_id, scrape_time
    WINDOW feed AS (PARTITION BY feed_id ORDER BY scrape_time)),
shifted AS (
    SELECT r.* REPLACE (s.scrape_time AS scrape_time)
    FROM sized s JOIN readings r ON r.feed_id = s.feed_id AND r.scrape_time = s.earlier),
kept AS (
    SELECT feed_id, scrape_time, count(*) AS n
    FROM readings JOIN shifted USING (feed_id, scrape_time, symbol) GROUP BY ALL),
same AS (SELECT feed_id, scrape_time, count(*) AS n FROM readings NATURAL JOIN shifted GROUP BY ALL)
SELECT feed_id, scrape_time, size - coalesce(kept.n, 0) AS added,
       earlier_size - coalesce(kept.n, 0) AS dropped,
       coalesce(kept.n, 0) - coalesce(same.n, 0) AS changed, coalesce(same.n, 0) AS unchanged
FROM sized LEFT JOIN kept USING (feed_id, scrape_time) LEFT JOIN same USING (feed_id, scrape_time)
"""

LISTING_SPELLS = f"""
WITH {ACCEPTED_STATUS}, grid AS (
    SELECT feed_id, symbol, scrape_time, readings.symbol IS NOT NULL AS listed,
           min(if(readings.symbol IS NULL, scrape_time, NULL)) OVER ({_SERIES_WINDOW} DESC) AS dropped_at
    FROM runs JOIN (SELECT DISTINCT feed_id, symbol FROM readings) USING (feed_id)
    LEFT JOIN readings USING (feed_id, scrape_time, symbol))
SELECT feed_id, symbol, min(scrape_time) AS first_seen, max(scrape_time) AS last_seen,
       count(*) AS run_count, dropped_at
FROM grid WHERE listed GROUP BY ALL
"""

LATEST_BOARD = f"""
SELECT feed_id, symbol, name, algo, scrape_time, {METRIC_LIST},
       CAST(if(hash_rate > 0, rank() OVER (
           PARTITION BY feed_id, algo ORDER BY hash_rate DESC NULLS LAST),
               NULL) AS INT) AS hash_rank
FROM network_status_latest LEFT JOIN currency USING (feed_id, symbol)
"""

ALGO_CENSUS = """
SELECT ['feed_algo', 'feed', 'algo', 'all'][1 + grouping(feed_id, algo)] AS grain, feed_id, algo,
       count(*) AS known_count, count(scrape_time) AS listed_count,
       count(DISTINCT symbol) AS symbol_count
FROM currency LEFT JOIN network_status_latest USING (feed_id, symbol)
GROUP BY CUBE (feed_id, algo) HAVING count(*) > 0
"""

CURRENCY_IDENTITY_GROUPS = """
WITH RECURSIVE names AS (
    SELECT DISTINCT symbol,
           translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
           'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM currency_historical),
reached AS (
    SELECT symbol, symbol AS other FROM names
    UNION
    SELECT r.symbol, b.symbol
    FROM reached r JOIN names a ON a.symbol = r.other JOIN names b ON b.plain = a.plain
    WHERE a.plain <> '')
SELECT symbol, min(other) AS group_symbol, count(DISTINCT other) AS group_size
FROM reached GROUP BY ALL
"""

SCRAPE_GAPS = """
WITH intervals AS (
    SELECT feed_id, lag(scrape_time) OVER (PARTITION BY feed_id ORDER BY scrape_time) AS gap_start,
           scrape_time AS gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS micros
    FROM scrape_runs),
usual AS (
    SELECT feed_id, list(micros ORDER BY micros)[(count(*) + 1) // 2] AS middle
    FROM intervals WHERE micros IS NOT NULL GROUP BY ALL HAVING count(*) >= 2)
SELECT feed_id, gap_start, gap_end, micros / 1e6 AS gap_seconds, middle / 1e6 AS usual_seconds
FROM intervals JOIN usual USING (feed_id) WHERE micros > 1.5 * middle
"""

FROZEN_FEED_SPELLS = """
WITH used AS (
    FROM payloads WHERE scrape_time IS NOT NULL
    QUALIFY payload_id = min(payload_id) OVER (PARTITION BY feed_id, scrape_time)),
islands AS (
    SELECT *, scrape_time = max(scrape_time) OVER (PARTITION BY feed_id) AS is_last,
           row_number() OVER (PARTITION BY feed_id ORDER BY scrape_time)
           - row_number() OVER (PARTITION BY feed_id, body ORDER BY scrape_time) AS island
    FROM used)
SELECT feed_id, min(scrape_time) AS first_time, max(scrape_time) AS last_time,
       count(*) AS payload_count, bool_or(is_last) AS ongoing
FROM islands WHERE body IS NOT NULL GROUP BY feed_id, body, island HAVING count(*) >= 3
"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH {PARSED_PAYLOADS}, objects AS (
    SELECT *, count(*) OVER (PARTITION BY scrape_date) AS total FROM (
        SELECT feed_id, CAST(scrape_time AS DATE) AS scrape_date,
        unnest(document -> '$[*]') AS element
        FROM documents WHERE readable AND scrape_time IS NOT NULL)
    WHERE json_type(element) = 'OBJECT'),
members AS (
    SELECT feed_id, scrape_date, total, unnest(json_keys(element)) AS json_key,
           lower(unnest(json_type(element, '$.*'))) AS kind
    FROM objects)
SELECT scrape_date, json_key,
       CASE WHEN kind = 'varchar' THEN 'string'
            WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number' ELSE kind END AS json_type,
       count(*) AS record_count, count(DISTINCT feed_id) AS feed_count,
       count(*) / max(total) AS share
FROM members GROUP BY ALL
"""


def _build_numeric_field_sql(key: str) -> str:
    text = f"(element ->> '{key}')"
    pattern = r"-?\d+(\.\d+)?([eE][+-]?\d+)?"
    value = f"TRY_CAST({text} AS DOUBLE)"
    return f"if(regexp_full_match({text}, '{pattern}') AND isfinite({value}), {value}, NULL)"


MARKET_QUOTE_EXTRACT = f"""
WITH {PARSED_PAYLOADS}, used AS (
    SELECT min(payload_id) AS payload_id FROM verdicts
    WHERE currency_ok AND scrape_time IS NOT NULL GROUP BY feed_id, scrape_time),
quotes AS (
    SELECT feed_id, scrape_time, symbol,
           if(json_type(element, 'exchange') = 'VARCHAR', nullif(element ->> 'exchange', ''), NULL)
               AS exchange,
           {_build_numeric_field_sql("price")} AS price, {_build_numeric_field_sql("ratio")} AS ratio,
           {_build_numeric_field_sql("adjustedratio")} AS adjusted_ratio, {_build_numeric_field_sql("avgProfit")} AS avg_profit,
           {_build_numeric_field_sql("minBlockTime")} AS min_block_time
    FROM records SEMI JOIN used USING (payload_id))
SELECT *, CAST(if(adjusted_ratio IS NULL, NULL, rank() OVER (
    PARTITION BY feed_id, scrape_time ORDER BY adjusted_ratio DESC NULLS LAST)) AS INT)
        AS profit_rank
FROM quotes
"""

MINING_SWITCH_BACKTEST = f"""
WITH {PARSED_PAYLOADS}, used AS (
    SELECT min(payload_id) AS payload_id FROM verdicts
    WHERE currency_ok AND scrape_time IS NOT NULL GROUP BY feed_id, scrape_time),
coins AS (
    SELECT feed_id, algo, scrape_time, symbol, {_build_numeric_field_sql("adjustedratio")} AS profit
    FROM records SEMI JOIN used USING (payload_id)),
boards AS (
    SELECT feed_id, algo, scrape_time, first(symbol ORDER BY profit DESC, symbol) AS pick,
           map_from_entries(list((symbol, profit))) AS board
    FROM coins WHERE profit > 0 GROUP BY ALL),
periods AS (
    SELECT *, epoch_us(lead(scrape_time) OVER market) - epoch_us(scrape_time) AS micros,
           lead(board) OVER market AS next, pick <> lag(pick) OVER market AS switched
    FROM boards WINDOW market AS (PARTITION BY feed_id, algo ORDER BY scrape_time))
SELECT feed_id, algo, count(*) AS period_count, count(*) FILTER (switched) AS switch_count,
       sum(micros * board[pick]) / sum(micros) AS quoted_profit,
       sum(micros * coalesce(next[pick], 0)) / sum(micros) AS earned_profit,
       sum(micros * list_avg([coalesce(next[s], 0) FOR s IN map_keys(board)])) / sum(micros)
           AS spread_profit
FROM periods WHERE micros IS NOT NULL GROUP BY feed_id, algo
"""

DIFFICULTY_DAILY_BARS = """
SELECT feed_id, symbol, CAST(scrape_time AS DATE) AS scrape_date,
       first(difficulty ORDER BY scrape_time) AS open_difficulty,
       max(difficulty) AS high_difficulty,
       min(difficulty) AS low_difficulty, last(difficulty ORDER BY scrape_time) AS close_difficulty,
       count(*) AS row_count
FROM network_status WHERE difficulty IS NOT NULL GROUP BY ALL
"""

TOP_DIFFICULTY_MOVERS = f"""
WITH {_build_daily_close_ctes("difficulty")}
SELECT feed_id, scrape_date, if(factor > 1, 'up', 'down') AS direction,
       CAST(row_number() OVER (PARTITION BY feed_id, scrape_date, factor > 1
                               ORDER BY sign(1 - factor) * round(factor, 9), symbol) AS INT)
                                   AS place,
       symbol, factor
FROM changes WHERE round(factor, 9) <> 1 QUALIFY place <= 3
"""

FEED_CONSENSUS_DAILY = f"""
WITH {_build_daily_close_ctes("difficulty")}, days AS (
    SELECT symbol, scrape_date, count(*) AS feed_count, list(close ORDER BY close) AS sorted,
           sorted[(feed_count + 1) // 2] AS middle
    FROM closes GROUP BY symbol, scrape_date)
SELECT symbol, scrape_date, feed_count, middle AS median_difficulty, sorted[1] AS low_difficulty,
       sorted[-1] AS high_difficulty,
       len([c FOR c IN sorted IF abs(c - middle) * 10 > middle]) AS stray_count
FROM days WHERE feed_count >= 3
"""

DIFFICULTY_TREND_FIT = """
WITH points AS (
    SELECT *, ln(CAST(difficulty AS DOUBLE)) AS y,
           (epoch_us(scrape_time) - min(epoch_us(scrape_time)) OVER (PARTITION BY feed_id, symbol))
           / 864e8 AS x
    FROM network_status WHERE difficulty > 0)
SELECT feed_id, symbol, count(*) AS row_count, regr_slope(y, x) AS daily_growth,
       exp(regr_intercept(y, x)) AS start_difficulty, corr(y, x) ** 2 AS r_squared
FROM points GROUP BY ALL
HAVING count(*) >= 3 AND (max(difficulty) - min(difficulty)) * 10000 > min(difficulty)
"""

BLOCK_PRODUCTION_DAILY = f"""
WITH steps AS (
    SELECT feed_id, symbol, CAST(scrape_time AS DATE) AS scrape_date,
           greatest(current_blocks - max(current_blocks) OVER ({_PRECEDING_ROWS_WINDOW}), 0) AS gain,
           CAST(coalesce(last_value(reward IGNORE NULLS) OVER ({_SERIES_WINDOW}), 0) AS DOUBLE) AS rate
    FROM network_status WHERE current_blocks >= 0)
SELECT feed_id, symbol, scrape_date, CAST(sum(gain) AS BIGINT) AS blocks_mined,
       sum(gain * rate) AS coins_issued,
       sum(sum(gain * rate)) OVER (
           PARTITION BY feed_id, symbol ORDER BY scrape_date) AS coins_to_date
FROM steps GROUP BY feed_id, symbol, scrape_date
"""

REWARD_HALVINGS = f"""
SELECT feed_id, symbol, scrape_time, lag(scrape_time) OVER series AS previous_time,
       lag(reward) OVER series AS old_reward, reward AS new_reward,
       lag(current_blocks) OVER series AS old_blocks, current_blocks AS new_blocks,
       reward = old_reward - reward AS exact_half
FROM network_status WHERE reward > 0 WINDOW series AS ({_SERIES_WINDOW})
QUALIFY reward <= old_reward - reward
"""

CHAIN_ROLLBACKS = f"""
WITH heights AS (
    SELECT *, max(current_blocks) OVER ({_PRECEDING_ROWS_WINDOW}) AS peak_blocks
    FROM network_status WHERE current_blocks IS NOT NULL),
behind AS (
    SELECT *, min(if(current_blocks < peak_blocks, NULL, scrape_time)) OVER ({_SERIES_WINDOW} DESC)
        AS recovered_at
    FROM heights QUALIFY current_blocks < peak_blocks)
SELECT feed_id, symbol, min(scrape_time) AS start_time, count(*) AS row_count, peak_blocks,
       min(current_blocks) AS low_blocks, recovered_at
FROM behind GROUP BY ALL
"""

STALLED_CHAINS = f"""
WITH starts AS (
    SELECT *, max(scrape_time) OVER (PARTITION BY feed_id, symbol) AS last_time
    FROM network_status WHERE current_blocks IS NOT NULL
    QUALIFY current_blocks IS DISTINCT FROM lag(current_blocks) OVER ({_SERIES_WINDOW})),
stretches AS (SELECT *, lead(scrape_time) OVER ({_SERIES_WINDOW}) AS next_time FROM starts)
SELECT feed_id, symbol, s.scrape_time AS start_time,
       coalesce(next_time, greatest(last_time, l.scrape_time)) AS end_time,
       current_blocks, next_time IS NOT NULL AS resumed
FROM stretches s LEFT JOIN network_status_latest l USING (feed_id, symbol, current_blocks)
WHERE end_time >= start_time + INTERVAL 72 HOURS
"""

HASH_RATE_TIME_WEIGHTED = f"""
WITH days AS (
    SELECT *, unnest(range(date_trunc('day', scrape_time), next_time, INTERVAL 1 DAY)) AS midnight
    FROM (SELECT *, lead(scrape_time) OVER ({_SERIES_WINDOW}) AS next_time FROM network_status)
    WHERE hash_rate > 0),
pieces AS (
    SELECT *, epoch_us(least(next_time, midnight + INTERVAL 1 DAY))
              - epoch_us(greatest(scrape_time, midnight)) AS micros
    FROM days)
SELECT feed_id, symbol, CAST(midnight AS DATE) AS scrape_date, sum(micros) / 1e6 AS covered_seconds,
       sum(CAST(hash_rate AS DOUBLE) * micros) / sum(micros) AS mean_hash_rate
FROM pieces GROUP BY ALL
"""

ALGO_HASH_SHARE = f"""
WITH {_build_daily_close_ctes("hash_rate")}, shares AS (
    SELECT *, close / sum(CAST(close AS DOUBLE)) OVER (
        PARTITION BY feed_id, algo, scrape_date) AS share
    FROM closes JOIN currency USING (feed_id, symbol) WHERE algo IS NOT NULL)
SELECT feed_id, algo, scrape_date, count(*) AS coin_count,
       sum(CAST(close AS DOUBLE)) AS total_hash_rate,
       first(symbol ORDER BY close DESC, symbol) AS top_symbol, max(share) AS top_share,
       sum(share * share) AS concentration
FROM shares GROUP BY ALL
"""

HASH_RATE_SPIKES = f"""
SELECT feed_id, symbol, scrape_time, hash_rate, list_sort(recent)[6] AS baseline,
       if(hash_rate > baseline, 'surge', 'collapse') AS kind
FROM (SELECT *, list(hash_rate) OVER (
    {_SERIES_WINDOW} ROWS BETWEEN 11 PRECEDING AND 1 PRECEDING) AS recent
      FROM network_status WHERE hash_rate > 0)
WHERE len(recent) = 11 AND (hash_rate >= 3 * baseline OR baseline >= 3 * hash_rate)
"""

HASH_RATE_CORRELATION = f"""
WITH {_build_daily_close_ctes("hash_rate")},
moves AS (SELECT *, ln(factor) AS move FROM changes JOIN currency USING (feed_id, symbol))
SELECT feed_id, a.symbol AS symbol_a, b.symbol AS symbol_b, algo, count(*) AS day_count,
       corr(a.move, b.move) AS correlation
FROM moves a JOIN moves b USING (feed_id, algo, scrape_date) WHERE a.symbol < b.symbol GROUP BY ALL
HAVING count(*) >= 10 AND stddev_pop(a.move) >= 1e-6 AND stddev_pop(b.move) >= 1e-6
"""
