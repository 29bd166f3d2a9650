"""Independent DuckDB SQL reference queries that the tests compare with the batch job results.

The queries expect each table as a view of the same name and a UTC session time zone. Payload
queries rely on DuckDB's JSON reader, which handles duplicate keys and trailing commas differently
from the loaders; those cases are tested against a sequential model instead.
"""

METRIC_LIST = "current_blocks, difficulty, reward, hash_rate, avg_hash_rate"
_METRIC_KEYS = "currentBlocks|difficulty|reward|networkhashrate|avgHash"

# CTEs for the status runs that pass validation (`runs`) and their rows (`readings`).
ACCEPTED_STATUS = """
runs AS (
    FROM scrape_runs ANTI JOIN (
        SELECT feed_id, scrape_time FROM status_staging GROUP BY ALL
        HAVING count(*) <> count(DISTINCT symbol) OR max(length(symbol)) > 10
    ) USING (feed_id, scrape_time)),
readings AS (FROM status_staging SEMI JOIN runs USING (feed_id, scrape_time))
"""

# CTE for the rows of the currency runs that pass validation (`sightings`).
ACCEPTED_CURRENCIES = """
sightings AS (
    FROM currency_staging ANTI JOIN (
        SELECT feed_id, scrape_time FROM currency_staging GROUP BY ALL
        HAVING count(*) > least(count(DISTINCT symbol), count(name), count(algo))
            OR max(length(symbol)) > 10 OR max(length(name)) > 255 OR max(length(algo)) > 255
    ) USING (feed_id, scrape_time))
"""


def _json_number_sql(key: str, sql_type: str, whole: bool = False) -> str:
    pattern = r"-?\d+" if whole else r"-?\d+(\.\d+)?([eE][+-]?\d+)?"
    text = f"(element ->> '{key}')"
    return f"if(regexp_full_match({text}, '{pattern}'), TRY_CAST({text} AS {sql_type}), NULL)"


def _json_text_sql(key: str) -> str:
    return f"if(json_type(element -> '{key}') = 'VARCHAR', element ->> '{key}', NULL)"


# CTEs for parsed payloads (`documents`), their `records`, validation errors (`problems`) and
# per-payload validation results (`verdicts`).
PARSED_PAYLOADS = rf"""
documents AS (
    SELECT *, TRY_CAST(body AS JSON) AS document, json_type(document) = 'ARRAY' AS readable,
           TRY_CAST(regexp_replace(body,
               '("({_METRIC_KEYS})"\s*:\s*)([-\d][-+.\deE]*)', '\1"\3"', 'g') AS JSON) AS quoted
    FROM payloads),
elements AS (
    SELECT payload_id, feed_id, scrape_time,
           CAST(generate_subscripts(quoted -> '$[*]', 1) - 1 AS INT) AS pos,
           unnest(quoted -> '$[*]') AS element
    FROM documents WHERE readable),
records AS (
    SELECT *, {_json_text_sql("symbol")} AS symbol, {_json_text_sql("name")} AS name, {_json_text_sql("algo")} AS algo,
           {_json_number_sql("currentBlocks", "BIGINT", whole=True)} AS current_blocks,
           {_json_number_sql("difficulty", "DECIMAL(38,18)")} AS difficulty,
           {_json_number_sql("reward", "DECIMAL(38,18)")} AS reward,
           {_json_number_sql("networkhashrate", "DECIMAL(38,0)", whole=True)} AS hash_rate,
           {_json_number_sql("avgHash", "DECIMAL(38,8)")} AS avg_hash_rate
    FROM elements),
fields AS (
    SELECT *, unnest([
        {{field: 'symbol', unread: symbol IS NULL, excess: length(symbol) - 10, stops: 'both'}},
        ('name', name IS NULL, length(name) - 255, 'both'),
        ('algo', algo IS NULL, length(algo) - 255, 'both'),
        ('currentBlocks', current_blocks IS NULL, 0, 'status'),
        ('difficulty', difficulty IS NULL, 0, 'status'),
        ('reward', reward IS NULL, 0, 'status'),
        ('networkhashrate', hash_rate IS NULL, 0, 'status'),
        ('avgHash', avg_hash_rate IS NULL, 0, 'status')], recursive := true)
    FROM (SELECT *, pos > min(pos) OVER (PARTITION BY payload_id, symbol) AS again FROM records)
    WHERE json_type(element) = 'OBJECT'),
problems AS (
    SELECT payload_id, feed_id, pos, field,
           CASE WHEN NOT json_exists(element, field) THEN 'missing_key'
                WHEN json_type(element, field) = 'NULL' THEN if(stops = 'both', 'null_value', NULL)
                WHEN unread THEN if(stops = 'both', 'not_text', 'bad_number')
                WHEN excess > 0 THEN 'too_long'
                WHEN field = 'symbol' AND again THEN 'repeated' END AS problem,
           stops
    FROM fields WHERE problem IS NOT NULL
    UNION ALL
    SELECT payload_id, feed_id, pos, 'record', 'not_object', 'both'
    FROM elements WHERE json_type(element) IS DISTINCT FROM 'OBJECT'
    UNION ALL
    SELECT payload_id, feed_id, -1, 'body', if(document IS NULL, 'malformed', 'not_array'), 'both'
    FROM documents WHERE readable IS NOT TRUE),
verdicts AS (
    SELECT payload_id, feed_id, scrape_time, landed_at,
           payload_id NOT IN (SELECT payload_id FROM problems WHERE stops = 'both') AS currency_ok,
           payload_id NOT IN (SELECT payload_id FROM problems) AS status_ok
    FROM payloads)
"""


def change_log_sql(runs: str = "runs", readings: str = "readings") -> str:
    """Build a query for readings that differ from the same symbol's row in the feed's prior run."""
    unchanged = " AND ".join(
        f"{m} = lag({m}) OVER series" for m in METRIC_LIST.split(", ")
    )
    return f"""
    SELECT feed_id, scrape_time, symbol, {METRIC_LIST}
    FROM {readings} JOIN (
        SELECT feed_id, scrape_time, rank() OVER (PARTITION BY feed_id ORDER BY scrape_time) AS n
        FROM {runs}) USING (feed_id, scrape_time)
    WINDOW series AS (PARTITION BY feed_id, symbol ORDER BY n)
    QUALIFY (lag(n) OVER series = n - 1 AND {unchanged}) IS NOT TRUE"""


_UPDATE_TIME_EXPR = "CAST(scrape_time AS TIMESTAMPTZ) AS db_update_time"

_LATEST_SNAPSHOTS = f"""
    SELECT feed_id, scrape_time, symbol, {METRIC_LIST}, {_UPDATE_TIME_EXPR}
    FROM readings SEMI JOIN (SELECT feed_id, max(scrape_time) AS scrape_time FROM runs GROUP BY ALL)
    USING (feed_id, scrape_time)"""

_FIRST_SEEN_VERSIONS = """
    SELECT feed_id, symbol, name, algo, CAST(min(scrape_time) AS TIMESTAMPTZ) AS db_update_time
    FROM sightings GROUP BY ALL"""

_LATEST_VERSIONS = f"""
    SELECT feed_id, symbol, name, algo, {_UPDATE_TIME_EXPR} FROM (
        FROM sightings
        QUALIFY (name, algo) IS DISTINCT FROM
            lag((name, algo)) OVER (PARTITION BY feed_id, symbol ORDER BY scrape_time))
    QUALIFY scrape_time = max(scrape_time) OVER (PARTITION BY feed_id, symbol)"""

_MERGED_CURRENCIES = f"""
    WITH untouched AS (
        FROM currency c WHERE NOT EXISTS (
            FROM sightings s WHERE s.feed_id = c.feed_id AND s.symbol = c.symbol
                AND (s.name <> c.name OR s.algo <> c.algo)))
    SELECT 'currency' AS table_name, * FROM untouched
    UNION ALL
    SELECT 'currency', * FROM ({_LATEST_VERSIONS}) ANTI JOIN untouched USING (feed_id, symbol)
    UNION ALL
    SELECT 'currency_historical', * FROM currency_historical
    UNION ALL
    SELECT 'currency_historical', *
    FROM ({_FIRST_SEEN_VERSIONS}) ANTI JOIN currency_historical USING (feed_id, symbol, name, algo)"""

_HIGH_WATERMARKS = """
stored_until AS (
    SELECT feed_id, max(scrape_time) AS newest
    FROM (FROM network_status UNION ALL FROM network_status_latest) GROUP BY ALL)
"""

# Seed change detection with the stored latest rows, treated as a run at timestamp -infinity.
_MERGED_STATUS = f"""
    WITH seed AS (
        SELECT * REPLACE (TIMESTAMP '-infinity' AS scrape_time) FROM network_status_latest),
    seeded_runs AS (
        SELECT feed_id, scrape_time FROM runs UNION SELECT feed_id, scrape_time FROM seed),
    seeded_readings AS (FROM readings UNION ALL BY NAME FROM seed)
    SELECT 'network_status' AS table_name, * FROM network_status
    UNION ALL
    SELECT 'network_status', *, {_UPDATE_TIME_EXPR}
    FROM ({change_log_sql("seeded_runs", "seeded_readings")}) WHERE isfinite(scrape_time)
    UNION ALL
    SELECT 'network_status_latest', * FROM network_status_latest ANTI JOIN runs USING (feed_id)
    UNION ALL
    SELECT 'network_status_latest', * FROM ({_LATEST_SNAPSHOTS})"""

_ALL_COLUMNS = f"table_name, feed_id, symbol, name, algo, scrape_time, {METRIC_LIST}, db_update_time"

_INITIAL_LOAD_TABLES = f"""
SELECT {_ALL_COLUMNS} FROM (
    SELECT 'currency' AS table_name, * FROM ({_LATEST_VERSIONS})
    UNION ALL BY NAME SELECT 'currency_historical' AS table_name, * FROM ({_FIRST_SEEN_VERSIONS})
    UNION ALL BY NAME SELECT 'network_status' AS table_name, *, {_UPDATE_TIME_EXPR} FROM ({change_log_sql()})
    UNION ALL BY NAME SELECT 'network_status_latest' AS table_name, * FROM ({_LATEST_SNAPSHOTS}))
"""


def _applied_payloads_sql(order_by: str, source: str = "verdicts") -> str:
    return f"""
applied AS (
    FROM {source} WHERE currency_ok
    QUALIFY scrape_time > coalesce(max(scrape_time) OVER (
        PARTITION BY feed_id ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), TIMESTAMP '-infinity')),
runs AS (FROM applied WHERE status_ok),
sightings AS (FROM records SEMI JOIN applied USING (payload_id)),
readings AS (FROM records SEMI JOIN runs USING (payload_id))"""


INGEST_BATCH = f"""
WITH {PARSED_PAYLOADS}, {_HIGH_WATERMARKS},
newer AS (
    FROM verdicts LEFT JOIN stored_until USING (feed_id) WHERE (scrape_time <= newest) IS NOT TRUE),
{_applied_payloads_sql("scrape_time, payload_id", "newer")}
SELECT {_ALL_COLUMNS} FROM (({_MERGED_CURRENCIES}) UNION ALL BY NAME ({_MERGED_STATUS}))
"""

INGEST_INCREMENTAL = f"""
WITH {PARSED_PAYLOADS}, {_applied_payloads_sql("CAST(landed_at AS DATE), scrape_time, payload_id")},
logged AS (
    SELECT payload_id, count(*) AS n
    FROM ({change_log_sql()}) JOIN runs USING (feed_id, scrape_time) GROUP BY ALL)
SELECT payload_id, feed_id, scrape_time, CAST(landed_at AS DATE) AS batch_date,
       CASE WHEN scrape_time IS NULL THEN 'no_time'
            WHEN NOT currency_ok THEN 'rejected'
            WHEN payload_id NOT IN (SELECT payload_id FROM applied) THEN 'stale'
            WHEN NOT status_ok THEN 'currencies_only'
            ELSE 'loaded' END AS outcome,
       coalesce(n, 0) AS rows_logged
FROM verdicts LEFT JOIN logged USING (payload_id)
"""

ARCHIVE_REBUILD = f"""
WITH {PARSED_PAYLOADS}, {_applied_payloads_sql("scrape_time, payload_id")} {_INITIAL_LOAD_TABLES}
"""

TABLES_IN_LANDING_ORDER = f"""
WITH {PARSED_PAYLOADS}, {_applied_payloads_sql("landed_at, payload_id")} {_INITIAL_LOAD_TABLES}
"""

CURRENCY_LOAD = f"WITH {ACCEPTED_CURRENCIES} FROM ({_MERGED_CURRENCIES})"

CURRENCY_LOAD_NO_HISTORY = f"""
WITH RECURSIVE sightings AS (
    SELECT *, {_UPDATE_TIME_EXPR} FROM currency_staging ANTI JOIN (
        SELECT feed_id, scrape_time FROM currency_staging GROUP BY ALL
        HAVING count(*) <> count(DISTINCT symbol)
            OR max(length(symbol)) > 10 OR max(length(name)) > 255 OR max(length(algo)) > 255
    ) USING (feed_id, scrape_time)
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '-infinity' AS scrape_time FROM currency),
writes AS (
    (FROM sightings QUALIFY scrape_time = min(scrape_time) OVER (PARTITION BY feed_id, symbol))
    UNION ALL
    SELECT s.* FROM writes w JOIN sightings s ON s.feed_id = w.feed_id AND s.symbol = w.symbol
    WHERE s.scrape_time > w.scrape_time AND (s.name <> w.name OR s.algo <> w.algo)
    QUALIFY s.scrape_time = min(s.scrape_time) OVER (PARTITION BY s.feed_id, s.symbol))
SELECT feed_id, symbol, name, algo, db_update_time FROM writes
QUALIFY scrape_time = max(scrape_time) OVER (PARTITION BY feed_id, symbol)
"""

STATUS_LOAD = f"""
WITH {_HIGH_WATERMARKS}, runs AS (
    FROM (WITH {ACCEPTED_STATUS} FROM runs) LEFT JOIN stored_until USING (feed_id)
    WHERE (scrape_time <= newest) IS NOT TRUE),
readings AS (FROM status_staging)
FROM ({_MERGED_STATUS})
"""

STATUS_BACKFILL = (
    f"WITH {ACCEPTED_STATUS} SELECT *, {_UPDATE_TIME_EXPR} FROM ({change_log_sql()})"
)
LATEST_BACKFILL = f"WITH {ACCEPTED_STATUS} {_LATEST_SNAPSHOTS}"
HISTORY_BACKFILL = f"WITH {ACCEPTED_CURRENCIES} {_FIRST_SEEN_VERSIONS}"
CURRENCY_BACKFILL = f"WITH {ACCEPTED_CURRENCIES} {_LATEST_VERSIONS}"

_NEXT_CURRENCIES = f"""
WITH {ACCEPTED_CURRENCIES}, incoming AS (
    SELECT feed_id, symbol, name, algo, {_UPDATE_TIME_EXPR} FROM sightings
    QUALIFY scrape_time = min(scrape_time) OVER (PARTITION BY feed_id)),
inserts AS (FROM incoming ANTI JOIN currency USING (feed_id, symbol)),
updates AS (
    SELECT i.* FROM incoming i JOIN currency c USING (feed_id, symbol)
    WHERE i.name <> c.name OR i.algo <> c.algo),
unseen AS (FROM incoming ANTI JOIN currency_historical USING (feed_id, symbol, name, algo))
"""

CURRENCY_CHANGED = f"{_NEXT_CURRENCIES} FROM updates"
CURRENCY_NEW = f"{_NEXT_CURRENCIES} FROM inserts"
CURRENCY_HISTORY_NEW = f"{_NEXT_CURRENCIES} FROM unseen"

CURRENCY_UPSERT = f"""{_NEXT_CURRENCIES}
FROM currency ANTI JOIN updates USING (feed_id, symbol) UNION ALL FROM updates UNION ALL
FROM inserts
"""

CURRENCY_MERGE_PREVIEW = f"""{_NEXT_CURRENCIES}
SELECT feed_id, symbol,
       CASE WHEN c.symbol IS NULL THEN 'insert' WHEN i.symbol IS NULL THEN 'absent'
            WHEN i.name <> c.name OR i.algo <> c.algo THEN 'update' ELSE 'keep' END AS action,
       c.name AS old_name, c.algo AS old_algo,
       if(action IN ('insert', 'update'), i.name, c.name) AS name,
       if(action IN ('insert', 'update'), i.algo, c.algo) AS algo,
       u.name IS NOT NULL AS new_version
FROM incoming i FULL JOIN (
    FROM currency SEMI JOIN incoming USING (feed_id)) c USING (feed_id, symbol)
LEFT JOIN unseen u USING (feed_id, symbol)
"""


def _next_status_sql(watermark_source: str) -> str:
    unchanged = " AND ".join(
        f"r.{metric} = l.{metric}" for metric in METRIC_LIST.split(", ")
    )
    return f"""
WITH {ACCEPTED_STATUS}, next_runs AS (
    SELECT feed_id, min(scrape_time) AS scrape_time FROM runs
    LEFT JOIN (SELECT feed_id, max(scrape_time) AS newest FROM {watermark_source} GROUP BY ALL)
    USING (feed_id)
    WHERE (scrape_time <= newest) IS NOT TRUE GROUP BY ALL),
incoming AS (FROM readings SEMI JOIN next_runs USING (feed_id, scrape_time)),
changes AS (
    SELECT r.*, CASE WHEN l.symbol IS NULL THEN 'new' WHEN NOT ({unchanged}) THEN 'changed'
                     ELSE 'null_metric' END AS reason
    FROM incoming r LEFT JOIN network_status_latest l USING (feed_id, symbol)
    WHERE ({unchanged}) IS NOT TRUE)"""


STATUS_CHANGED = f"{_next_status_sql('network_status_latest')} FROM changes"

_NEXT_STATUS_LOAD = _next_status_sql(
    "(FROM network_status UNION ALL FROM network_status_latest)"
)

TABLE_APPEND = f"""{_NEXT_STATUS_LOAD}
FROM network_status UNION ALL SELECT * EXCLUDE (reason), {_UPDATE_TIME_EXPR} FROM changes
"""

STATUS_LATEST_REPLACE = f"""{_NEXT_STATUS_LOAD}
FROM network_status_latest ANTI JOIN next_runs USING (feed_id)
UNION ALL SELECT *, {_UPDATE_TIME_EXPR} FROM incoming
"""

LATE_RUN_REPAIR = f"""
WITH {ACCEPTED_STATUS}, on_time AS (
    FROM runs QUALIFY landed_at = min(landed_at) OVER (
        PARTITION BY feed_id ORDER BY scrape_time DESC)),
complete AS ({change_log_sql()}), incomplete AS ({change_log_sql("on_time")})
SELECT *, 'insert' AS action FROM (FROM complete EXCEPT FROM incomplete)
UNION ALL SELECT *, 'delete' FROM (FROM incomplete EXCEPT FROM complete)
"""

LOG_COMPACTION = f"""
WITH flagged AS (
    SELECT *, ({METRIC_LIST}) IS DISTINCT FROM lag(({METRIC_LIST})) OVER (
        PARTITION BY feed_id, symbol ORDER BY scrape_time) AS starts
    FROM network_status),
numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY feed_id, symbol ORDER BY scrape_time) AS n
    FROM flagged)
SELECT * EXCLUDE (starts, n), count(*) OVER stretch AS row_count,
       max(scrape_time) OVER stretch AS last_time
FROM numbered WINDOW stretch AS (PARTITION BY feed_id, symbol, n) QUALIFY starts
"""

_STORED_ROWS = """
    SELECT 'currency' AS table_name, * FROM currency
    UNION ALL BY NAME SELECT 'currency_historical' AS table_name, * FROM currency_historical
    UNION ALL BY NAME SELECT 'network_status' AS table_name, * FROM network_status
    UNION ALL BY NAME SELECT 'network_status_latest' AS table_name, * FROM network_status_latest"""

SYMBOL_LOOKUP = f"SELECT {_ALL_COLUMNS} FROM ({_STORED_ROWS}) WHERE symbol = 'QZVL'"

DATABASE_EXPORT = f"""
SELECT table_name, feed_id, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count,
       max(db_update_time) AS last_update, max(difficulty) AS max_difficulty,
       max(hash_rate) AS max_hash_rate
FROM ({_STORED_ROWS}) GROUP BY ALL
"""

TABLE_COUNTS = """
SELECT 'currency' AS table_name, count(*) AS cnt FROM currency
UNION ALL SELECT 'currency_historical', count(*) FROM currency_historical
UNION ALL SELECT 'network_status', count(*) FROM network_status
UNION ALL SELECT 'network_status_latest', count(*) FROM network_status_latest
"""

SYMBOL_COUNTS = (
    "SELECT feed_id, symbol, count(*) AS cnt FROM network_status GROUP BY ALL"
)

STATUS_MOST_RECENT = """
SELECT * FROM network_status
QUALIFY scrape_time = max(scrape_time) OVER (PARTITION BY feed_id, symbol)
"""

STORE_AUDIT = f"""
WITH newest AS ({STATUS_MOST_RECENT})
SELECT DISTINCT feed_id, symbol, 'no_currency' AS finding
FROM ({_STORED_ROWS}) ANTI JOIN currency USING (feed_id, symbol)
UNION ALL
SELECT feed_id, symbol, if(name IS NULL OR algo IS NULL, 'null_attribute', 'version_missing')
FROM currency ANTI JOIN currency_historical USING (feed_id, symbol, name, algo)
UNION ALL
SELECT feed_id, symbol, 'never_logged' FROM network_status_latest ANTI JOIN newest
USING (feed_id, symbol)
UNION ALL
SELECT feed_id, symbol, 'latest_differs' FROM (
    SELECT feed_id, symbol, {METRIC_LIST} FROM network_status_latest
    EXCEPT SELECT feed_id, symbol, {METRIC_LIST} FROM newest
) SEMI JOIN newest USING (feed_id, symbol)
UNION ALL
SELECT feed_id, symbol, 'log_ahead' FROM newest n
WHERE scrape_time > (SELECT max(scrape_time) FROM network_status_latest WHERE feed_id = n.feed_id)
"""

CONSTRAINT_CHECK = """
WITH staged AS (
    SELECT *, count(symbol) OVER (PARTITION BY table_name, feed_id, scrape_time, symbol) AS copies
    FROM (SELECT 'currency_staging' AS table_name, * FROM currency_staging
          UNION ALL SELECT 'status_staging', feed_id, scrape_time, symbol, '', ''
          FROM status_staging)),
problems AS (
    SELECT *, unnest([
        if(symbol IS NULL, 'null_symbol', NULL), if(length(symbol) > 10, 'long_symbol', NULL),
        if(name IS NULL, 'null_name', NULL), if(length(name) > 255, 'long_name', NULL),
        if(algo IS NULL, 'null_algo', NULL), if(length(algo) > 255, 'long_algo', NULL),
        if(copies > 1, 'repeated_symbol', NULL)]) AS problem
    FROM staged)
SELECT table_name, feed_id, scrape_time, symbol, problem, count(*) AS row_count
FROM problems WHERE problem IS NOT NULL GROUP BY ALL
"""

PAYLOAD_ARCHIVE = """
SELECT payload_id, feed_id, scrape_time, CAST(scrape_time AS DATE) AS scrape_date,
       'api_' || (epoch_us(scrape_time) // 1000000) || '.json' AS archive_name,
       strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM payloads
"""

CURRENCY_PROJECT = f"""
WITH {PARSED_PAYLOADS}
SELECT payload_id, feed_id, scrape_time, pos, symbol, name, algo FROM records
ANTI JOIN (
    FROM problems WHERE stops = 'both' AND problem NOT IN ('null_value', 'too_long', 'repeated'))
USING (payload_id)
"""

STATUS_PROJECT = f"""
WITH {PARSED_PAYLOADS}
SELECT payload_id, feed_id, scrape_time, pos, symbol, {METRIC_LIST} FROM records
ANTI JOIN (
    FROM problems
    WHERE field NOT IN ('name', 'algo') AND problem NOT IN ('null_value', 'too_long', 'repeated')
) USING (payload_id)
"""

PAYLOAD_VALIDATE = f"""
WITH {PARSED_PAYLOADS}
FROM problems UNION ALL
SELECT payload_id, feed_id, -1, 'scrape_time', 'no_time', 'both'
FROM payloads WHERE scrape_time IS NULL
"""
