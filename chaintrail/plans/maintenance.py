"""Change log maintenance: late-arriving run repair and compaction."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintrail.operators.admission import with_late_flag
from chaintrail.operators.joins import splittable_join
from chaintrail.operators.periods import Period
from chaintrail.operators.sequences import find_streaks
from chaintrail.operators.status import (
    build_change_log,
    link_runs,
    links_affected_by,
    log_corrections,
)
from chaintrail.operators.timeline import Timeline
from chaintrail.plans.backfill import read_status_queue
from chaintrail.plans.loaders import STALE, STATUS_RUNS
from chaintrail.plans.writers import with_update_time
from chaintrail.sources.catalog import read_table
from chaintrail.sources.scratch import materialize
from chaintrail.sources.store import TableStore, new_store
from chaintrail.tables import (
    FEED_KEY,
    LOG,
    METRIC_COLUMNS,
    READING_KEY,
    RUN_KEY,
    SERIES_KEY,
    Table,
    build_column_types,
)

logger = logging.getLogger(__name__)

REPAIRS = Table(
    "log_repairs", build_column_types(*READING_KEY, *METRIC_COLUMNS, action="string")
)
COMPACT_LOG = Table(
    "network_status_compact",
    build_column_types(*LOG.columns, row_count="bigint", last_time="timestamp_ntz"),
    key=LOG.key,
)


def repair_log(
    store: TableStore, runs: DataFrame, readings: DataFrame, late_runs: DataFrame
) -> DataFrame:
    """Correct the stored log to account for `late_runs`, the subset of `runs` that it skipped.

    Reads of `readings` and the log are pruned to the dates of the late runs and their adjacent
    runs. Returns the inserts and deletes, which are also appended to `log_repairs`. They are
    computed by diffing against the stored log, so an already repaired log yields none.
    """
    with store.transaction() as transaction:
        affected_links = transaction.scratch.save(
            links_affected_by(link_runs(runs), late_runs)
        )
        scrape_times = affected_links.selectExpr(
            "explode(array(scrape_time, previous_time)) AS scrape_time"
        )
        period = Period.of(scrape_times.dropna())
        logged = store.read_period(LOG, period)
        staged = readings.filter(period.times())
        corrections = log_corrections(logged, staged, affected_links)
        corrections = transaction.append(REPAIRS, corrections).result()
        transaction.append(
            LOG, with_update_time(corrections.filter("action = 'insert'"))
        )
        transaction.delete(
            LOG, corrections.filter("action = 'delete'").select(*LOG.key)
        )
    return corrections


def repair_skipped_runs(store: TableStore, staged: DataFrame) -> DataFrame:
    """Run `repair_log` for the runs that the status loader skipped as stale.

    A run can only be repaired if it falls between two applied runs, since snapshots from before
    the store was created are unknown. `staged` must still contain the rows of all three runs. The
    remaining stale runs are counted in a warning and can be listed with `unplaceable_runs`.
    """
    if unplaceable_count := unplaceable_runs(store).count():
        logger.warning(
            "%d stale runs lie outside the applied ones; see unplaceable_runs",
            unplaceable_count,
        )
    late_runs = _read_stale_runs(store).filter("placeable").select(*RUN_KEY)
    return repair_log(
        store, _read_applied_runs(store).union(late_runs), staged, late_runs
    )


def unplaceable_runs(store: TableStore) -> DataFrame:
    """Return the stale runs that cannot be repaired because an adjacent snapshot is unknown."""
    return _read_stale_runs(store).filter("NOT placeable").select(*RUN_KEY)


def _read_applied_runs(store: TableStore) -> DataFrame:
    return store.read(STATUS_RUNS).filter("reason IS NULL").select(*RUN_KEY)


def _read_stale_runs(store: TableStore) -> DataFrame:
    bound_exprs = F.expr("min(scrape_time) AS first"), F.expr(
        "max(scrape_time) AS last"
    )
    applied_ranges = _read_applied_runs(store).groupBy(*FEED_KEY).agg(*bound_exprs)
    stale_runs = store.read(STATUS_RUNS).filter(F.col("reason") == STALE)
    placeable_expr = "(scrape_time BETWEEN first AND last) IS TRUE AS placeable"
    return splittable_join(stale_runs, applied_ranges, FEED_KEY, "left").selectExpr(
        *RUN_KEY, placeable_expr
    )


def compact_log(store: TableStore, log: DataFrame) -> None:
    """Write a compacted log, collapsing consecutive rows with equal metrics (null-safe)."""
    with store.transaction() as transaction:
        transaction.replace(
            COMPACT_LOG, find_streaks(Timeline.of(log, SERIES_KEY), log, METRIC_COLUMNS)
        )


def late_run_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a log from on-time runs only, repair it, and return the inserts and deletes."""
    runs, readings = read_status_queue(spark, data_dir)
    runs = materialize(with_late_flag(runs))
    store = new_store(spark, "repair")
    with store.transaction() as transaction:
        transaction.replace(
            LOG,
            with_update_time(
                build_change_log(readings, link_runs(runs.filter("NOT late")))
            ),
        )
    return repair_log(store, runs, readings, runs.filter("late"))


def log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log without consecutive duplicates caused by null metrics and relisted coins."""
    store = new_store(spark, "compaction")
    compact_log(store, read_table(spark, data_dir, LOG))
    return store.read(COMPACT_LOG)
