"""Reports on a few rows at the edges of their rules, with results worked out by hand."""

import math
from decimal import Decimal

import pytest

from chaintrail.analytics import chain, difficulty, feeds, hash_rate, history, listings
from chaintrail.analytics.correlation import hash_rate_correlation
from chaintrail.analytics.market import mining_switch_backtest
from chaintrail.plans import inspection, next_run
from chaintrail.tables import (
    CURRENCY,
    CURRENCY_STAGING,
    HISTORY,
    LATEST,
    LOG,
    METRIC_COLUMNS,
    PAYLOADS,
    SCRAPE_RUNS,
    STATUS_STAGING,
)
from tests.support import (
    assert_same_rows,
    time_at,
    make_coin_record,
    instant,
    payload,
    write_tables,
)

DAYS = [time_at(24 * n).date() for n in range(4)]
with_slicing_variants = pytest.mark.usefixtures("any_slicing")


def row(symbol="A", hour=0, feed_id=1, micros=0, **values):
    """A row for any table. Unless given, its metrics are 1, its name 'n' and its algorithm 'x'."""
    time = time_at(hour, micros)
    keys = {
        "feed_id": feed_id,
        "symbol": symbol,
        "scrape_time": time,
        "landed_at": time,
    }
    defaults = dict.fromkeys(METRIC_COLUMNS, 1) | {"name": "n", "algo": "x"}
    return keys | defaults | {"db_update_time": instant(time)} | values


def make_series_rows(column, values, symbol="A"):
    """Rows from the values of one column by hour."""
    return [row(symbol, hour, **{column: value}) for hour, value in values.items()]


def runs(*hours):
    return [row(hour=hour) for hour in hours]


@pytest.fixture
def check(spark, tmp_path):
    def compare(query, tables, columns, expected):
        columns = columns.split()
        found = query(spark, write_tables(tmp_path / query.__name__, tables)).select(
            columns
        )
        assert_same_rows(
            found, [dict(zip(columns, values, strict=True)) for values in expected]
        )

    return compare


def test_append_and_replace_apply_the_same_run_when_the_latest_rows_lag_the_log(check):
    tables = {
        LOG: [row("A", 0), row("B", 0), row("A", 2, reward=2)],
        LATEST: [row("A", 0), row("B", 0)],
        SCRAPE_RUNS: runs(2, 3, 4, 5),
        STATUS_STAGING: [
            row("A", 2, reward=2),
            *(row("A", 3), row("A", 3)),
            *(row("A", 4, reward=4), row("B", 4)),
            row("A", 5, reward=5),
        ],
    }
    columns = "symbol scrape_time reward"
    logged = [("A", time_at(0), 1), ("B", time_at(0), 1), ("A", time_at(2), 2)]
    check(next_run.table_append, tables, columns, [*logged, ("A", time_at(4), 4)])
    check(
        next_run.status_latest_replace,
        tables,
        columns,
        [("A", time_at(4), 4), ("B", time_at(4), 1)],
    )


def test_reasons_for_logging(check):
    tables = {
        LATEST: [
            row("same"),
            row("digit"),
            row("null", reward=None),
            row("both", reward=None),
        ],
        SCRAPE_RUNS: runs(0, 1),
        STATUS_STAGING: [
            row("replay", 0),
            row("same", 1, reward="1.000"),
            row("digit", 1, reward="1.000000000000000001"),
            row("null", 1, reward=None),
            row("both", 1, reward=None, hash_rate=2),
            row("SAME", 1),
        ],
    }
    expected = [
        ("digit", "changed"),
        ("null", "null_metric"),
        ("both", "changed"),
        ("SAME", "new"),
    ]
    check(next_run.status_changed, tables, "symbol reason", expected)


def test_the_next_currency_load(check):
    tables = {
        CURRENCY: [
            row("same"),
            row("back", name="old"),
            row("null", name=None),
            row("gone"),
        ],
        HISTORY: [row("same"), row("back"), row("back", name="old")],
        CURRENCY_STAGING: [
            row("bad", 0, algo=None),
            *(row(symbol, 1) for symbol in ("same", "back", "null", "same ")),
            row("later", 2),
        ],
    }
    expected = [
        ("same", "keep", "n", "n", False),
        ("back", "update", "old", "n", False),
        ("null", "keep", None, None, True),
        ("gone", "absent", "n", "n", False),
        ("same ", "insert", None, "n", True),
    ]
    columns = "symbol action old_name name new_version"
    check(next_run.currency_merge_preview, tables, columns, expected)
    check(
        next_run.currency_new,
        tables,
        "symbol db_update_time",
        [("same ", instant(time_at(1)))],
    )


def test_the_preview_passes_over_any_number_of_rejected_runs(check):
    tables = {
        CURRENCY: [row("A", feed_id=feed_id) for feed_id in (1, 2, 3, 4)],
        CURRENCY_STAGING: [
            *(row("A", 0), row("A", 0), row(None, 1), row("A", 2, name=None)),
            *(row("A", 3, name="next"), row("A", 4)),
            *(row("A", 1, 2), row(None, 2, 2), row("B", 3, 2)),
            *(row("A", 0, 3, algo=None), row("A" * 11, 1, 3)),
        ],
    }
    expected = [(1, "A", "update", "next"), (2, "A", "keep", "n")]
    check(
        next_run.currency_merge_preview, tables, "feed_id symbol action name", expected
    )


def test_the_preview_with_null_keys_repeated_stored_rows_or_nothing_staged(check):
    untimed = {"scrape_time": None}
    tables = {
        CURRENCY: [row("A"), row("A"), row(None), row("A", feed_id=None)],
        HISTORY: [row("A"), row("A")],
        CURRENCY_STAGING: [
            *(row("A", 1), row("B", **untimed)),
            *(row(None, 0, 2), row("C", feed_id=2, **untimed)),
            row("D", feed_id=3, name=None, **untimed),
            *(row("A", 0, None, algo=None), row("E", 1, None)),
        ],
    }
    expected = [
        *[(1, "A", "keep", False)] * 4,
        (1, None, "absent", False),
        (2, "C", "insert", True),
        (3, "D", "insert", True),
        (None, "A", "absent", False),
        (None, "A", "insert", True),
    ]
    columns = "feed_id symbol action new_version"
    check(next_run.currency_merge_preview, tables, columns, expected)
    check(next_run.currency_merge_preview, tables | {CURRENCY_STAGING: []}, columns, [])


def test_constraints_at_their_widths(check):
    tables = {
        CURRENCY_STAGING: [
            row("\U0001f600" * 10, name="n" * 255, algo=""),
            row("A", name="n" * 256),
            row("A", algo=None),
        ],
        STATUS_STAGING: [
            row(None),
            row(None),
            row("A" + " " * 10),
            row("A", reward=None),
        ],
    }
    expected = [
        ("currency_staging", "A", "repeated_symbol", 2),
        ("currency_staging", "A", "long_name", 1),
        ("currency_staging", "A", "null_algo", 1),
        ("status_staging", None, "null_symbol", 2),
        ("status_staging", "A" + " " * 10, "long_symbol", 1),
    ]
    check(
        inspection.constraint_check,
        tables,
        "table_name symbol problem row_count",
        expected,
    )


def test_each_finding_of_the_audit(check):
    known = ("fine", "unlogged", "differs", "ahead")
    tables = {
        CURRENCY: [*map(row, known), row("null", algo=None), row("lost")],
        HISTORY: [*map(row, known), row("lost", name="N"), row("orphan")],
        LOG: [
            row("fine", 1, reward=None),
            row("differs", reward=None),
            row("ahead", 1, micros=1),
        ],
        LATEST: [row("fine", 1, reward=None), row("differs", 1), row("unlogged", 1)],
    }
    expected = [
        ("orphan", "no_currency"),
        ("null", "null_attribute"),
        ("lost", "version_missing"),
        ("unlogged", "never_logged"),
        ("differs", "latest_differs"),
        ("ahead", "log_ahead"),
    ]
    check(inspection.store_audit, tables, "symbol finding", expected)


def test_the_most_recent_row_goes_by_scrape_time_and_keeps_its_nulls(check):
    log = [
        row("A", 0, db_update_time=instant(time_at(9))),
        row("A", 0, micros=1, reward=None),
        row("a"),
    ]
    expected = [("A", time_at(0, 1), None), ("a", time_at(0), 1)]
    check(
        inspection.status_most_recent, {LOG: log}, "symbol scrape_time reward", expected
    )


@with_slicing_variants
def test_validity_ranges_keep_equal_neighbours_and_end_with_a_delisting(check):
    tables = {LOG: [*runs(0, 1, 5, 6), row("B")], LATEST: [row("A", 9)]}
    expected = [
        ("A", time_at(0), time_at(1), False),
        ("A", time_at(1), time_at(5), False),
        ("A", time_at(5), time_at(6), False),
        ("A", time_at(6), None, True),
        ("B", time_at(0), None, False),
    ]
    check(
        history.status_validity_ranges,
        tables,
        "symbol valid_from valid_to is_current",
        expected,
    )


@with_slicing_variants
def test_a_row_at_midnight_fills_that_midnight(check):
    log = [
        *make_series_rows("reward", {0: 1, 5: 2, 24: 3}),
        row("A", 48, micros=1, reward=None),
        row("B", 1),
    ]
    tables = {LOG: log, LATEST: [row("A", 72), row("C", 72)]}
    expected = [
        (time_at(0), time_at(0), 1),
        (time_at(24), time_at(24), 3),
        (time_at(48), time_at(24), 3),
        (time_at(72), time_at(48, 1), None),
    ]
    check(history.status_daily_fill, tables, "as_of scrape_time reward", expected)


@with_slicing_variants
def test_a_version_counts_from_the_moment_it_was_seen(check):
    tables = {
        LOG: runs(0, 1, 2, 3, 4),
        HISTORY: [
            row("A", 1, name="first"),
            row("A", 3, name="B"),
            row("A", 3, name="a"),
        ],
    }
    expected = [
        (time_at(0), None),
        (time_at(1), "first"),
        (time_at(2), "first"),
        (time_at(3), "a"),
        (time_at(4), "a"),
    ]
    check(history.status_currency_as_of, tables, "scrape_time name", expected)


@with_slicing_variants
def test_a_returning_name_is_a_third_version(check):
    staged = [
        *make_series_rows("name", {0: "A", 2: "A", 3: "B", 4: "bad", 5: "A"}),
        row(None, 4),
    ]
    expected = [
        (1, "A", time_at(0), time_at(3)),
        (2, "B", time_at(3), time_at(5)),
        (3, "A", time_at(5), None),
    ]
    columns = "version_no name valid_from valid_to"
    check(
        history.currency_version_ranges, {CURRENCY_STAGING: staged}, columns, expected
    )


@with_slicing_variants
def test_change_events_in_all_four_directions(check):
    log = make_series_rows(
        "reward", {0: "0.50", 1: "1200", 2: None, 3: None, 4: "0", 5: "-3"}
    )
    expected = [
        (time_at(1), "reward", "0.5", "1200", "up"),
        (time_at(2), "reward", "1200", None, "to_null"),
        (time_at(4), "reward", None, "0", "from_null"),
        (time_at(5), "reward", "0", "-3", "down"),
    ]
    columns = "scrape_time metric old_value new_value direction"
    check(history.metric_change_events, {LOG: log}, columns, expected)


@with_slicing_variants
def test_an_empty_run_ends_listings_and_a_faulty_one_does_not(check):
    tables = {
        SCRAPE_RUNS: runs(0, 1, 2, 3, 4),
        STATUS_STAGING: [
            *(row("A", 0), row("B", 0, reward=None)),
            row(None, 1),
            *(row("A", 2), row("B", 2, reward=None)),
            row("A", 4),
        ],
    }
    spells = [(symbol, time_at(0), time_at(2), 2, time_at(3)) for symbol in "AB"] + [
        ("A", time_at(4), time_at(4), 1, None)
    ]
    columns = "symbol first_seen last_seen run_count dropped_at"
    check(listings.listing_spells, tables, columns, spells)
    counts = [
        (time_at(0), 2, 0, 0, 0),
        (time_at(2), 0, 0, 1, 1),
        (time_at(3), 0, 2, 0, 0),
        (time_at(4), 1, 0, 0, 0),
    ]
    columns = "scrape_time added dropped changed unchanged"
    check(listings.snapshot_diff_counts, tables, columns, counts)


def test_the_board_ranks_to_the_last_digit(check):
    rates = {"A": 10**30 + 1, "B": 10**30, "C": 10**30, "D": 5, "E": 0, "F": 1}
    tables = {
        LATEST: [row(symbol, hash_rate=rate) for symbol, rate in rates.items()],
        CURRENCY: map(row, "ABCDE"),
    }
    expected = [*zip("ABCDE", "xxxxx", (1, 2, 2, 4, None)), ("F", None, 1)]
    check(listings.latest_board, tables, "symbol algo hash_rank", expected)


def test_the_census_tells_a_null_algorithm_from_a_subtotal(check):
    tables = {
        CURRENCY: [row("A"), row("B", algo=None), row("A", feed_id=2)],
        LATEST: [row("A")],
    }
    expected = [
        ("feed_algo", 1, "x", 1, 1, 1),
        ("feed_algo", 1, None, 1, 0, 1),
        ("feed_algo", 2, "x", 1, 0, 1),
        ("feed", 1, None, 2, 1, 2),
        ("feed", 2, None, 1, 0, 1),
        ("algo", None, "x", 2, 1, 1),
        ("algo", None, None, 1, 0, 1),
        ("all", None, None, 3, 1, 2),
    ]
    columns = "grain feed_id algo known_count listed_count symbol_count"
    check(listings.algo_census, tables, columns, expected)


def test_names_link_symbols_in_chains(check):
    names = [("C", "one"), ("B", " ONE "), ("B", "two"), ("A", "Two")]
    names += [("D", " "), ("E", ""), ("F", "é"), ("G", "É")]
    tables = {HISTORY: [row(symbol, name=name) for symbol, name in names]}
    expected = [(symbol, "A", 3) for symbol in "ABC"] + [
        (symbol, symbol, 1) for symbol in "DEFG"
    ]
    check(
        listings.currency_identity_groups,
        tables,
        "symbol group_symbol group_size",
        expected,
    )


@with_slicing_variants
def test_midnight_opens_the_next_bar(check):
    log = make_series_rows(
        "difficulty", {0: None, 1: 5, 2: -1, 3: 9, 23: 0, 24: 7, 48: None}
    )
    bar = "open_difficulty high_difficulty low_difficulty close_difficulty"
    columns = f"scrape_date {bar} row_count"
    expected = [(DAYS[0], 5, 9, -1, 0, 4), (DAYS[1], 7, 7, 7, 7, 1)]
    check(difficulty.difficulty_daily_bars, {LOG: log}, columns, expected)


def test_a_trend_needs_three_rows_and_more_than_the_least_change(check):
    log = [
        *make_series_rows("difficulty", {0: 0, 6: 3, 18: 6, 42: 24}),
        *make_series_rows("difficulty", {0: 1, 1: 1, 2: "1.0001"}, "flat"),
        *make_series_rows("difficulty", {0: 1, 1: 2}, "short"),
    ]
    columns = "symbol row_count daily_growth start_difficulty r_squared"
    check(
        difficulty.difficulty_trend_fit,
        {LOG: log},
        columns,
        [("A", 3, math.log(4), 3.0, 1.0)],
    )


@with_slicing_variants
def test_exactly_a_tenth_off_the_lower_median_is_no_stray(check):
    closes = [
        "89.999999999999999999",
        "90",
        "100",
        "105",
        "110",
        "110.000000000000000001",
    ]
    log = [
        row("A", 1, feed_id, difficulty=close) for feed_id, close in enumerate(closes)
    ]
    log += [
        row("A", 0, difficulty=7),
        row("A", 2, difficulty=0),
        row("B"),
        row("B", feed_id=2),
    ]
    columns = "symbol feed_count median_difficulty high_difficulty stray_count"
    expected = [("A", 6, 100, Decimal(closes[-1]), 2)]
    check(difficulty.feed_consensus_daily, {LOG: log}, columns, expected)


def test_movers_tie_at_nine_decimals_and_need_the_day_before(check):
    closes = {"A": "2", "B": "2.0000000001", "C": "3", "D": "1.5", "E": "1", "F": "0.5"}
    log = [
        r
        for s, close in closes.items()
        for r in make_series_rows("difficulty", {0: 1, 24: close}, s)
    ]
    log += make_series_rows("difficulty", {0: 1, 48: 9}, "gap")
    expected = [("up", 1, "C", 3.0), ("up", 2, "A", 2.0), ("up", 3, "B", 2.0000000001)]
    expected += [("down", 1, "F", 0.5)]
    check(
        difficulty.top_difficulty_movers,
        {LOG: log},
        "direction place symbol factor",
        expected,
    )


@with_slicing_variants
def test_movers_with_null_keys_repeated_rows_or_an_empty_log(check):
    log = [
        *make_series_rows("difficulty", {0: 1, 24: 2, 25: None, 26: 0, 27: -1}) * 2,
        *make_series_rows("difficulty", {0: 2, 24: 4}, None),
        *(
            row("A", 0, None, difficulty=4),
            row("A", 24, None),
            row("A", scrape_time=None),
        ),
    ]
    expected = [
        (1, "up", 1, None, 2.0),
        (1, "up", 2, "A", 2.0),
        (None, "down", 1, "A", 0.25),
    ]
    columns = "feed_id direction place symbol factor"
    check(difficulty.top_difficulty_movers, {LOG: log}, columns, expected)
    check(difficulty.top_difficulty_movers, {LOG: []}, columns, [])


@with_slicing_variants
def test_exactly_one_and_a_half_intervals_are_no_gap(check):
    polls = [
        *runs(0, 2, 4, 7),
        row(hour=10, micros=1),
        row(feed_id=2),
        row(hour=99, feed_id=2),
    ]
    expected = [(time_at(7), time_at(10, 1), 10_800.000001, 7_200.0)]
    columns = "gap_start gap_end gap_seconds usual_seconds"
    check(feeds.scrape_gaps, {SCRAPE_RUNS: polls}, columns, expected)


@with_slicing_variants
def test_a_frozen_spell_needs_three_equal_bodies_in_a_row(check):
    bodies = ["a", "a", None, "a", "", "", "", "b", "b", "b"]
    payloads = [payload(n, n, body) for n, body in enumerate(bodies)] + [
        payload(99, 5, "other")
    ]
    expected = [(time_at(4), time_at(6), 3, False), (time_at(7), time_at(9), 3, True)]
    columns = "first_time last_time payload_count ongoing"
    check(feeds.frozen_feed_spells, {PAYLOADS: payloads}, columns, expected)


@with_slicing_variants
def test_blocks_count_once_after_a_rollback_at_the_last_known_reward(check):
    steps = {
        0: (10, None),
        1: (12, None),
        2: (15, 50),
        3: (11, 25),
        4: (-1, 9),
        24: (17, None),
    }
    log = [row("A", hour, current_blocks=b, reward=r) for hour, (b, r) in steps.items()]
    expected = [(DAYS[0], 5, 150.0, 150.0), (DAYS[1], 2, 50.0, 200.0)]
    columns = "scrape_date blocks_mined coins_issued coins_to_date"
    check(chain.block_production_daily, {LOG: log}, columns, expected)


@with_slicing_variants
def test_reaching_the_peak_ends_a_rollback(check):
    log = make_series_rows(
        "current_blocks", {0: 10, 1: 7, 2: None, 3: 9, 4: 10, 5: 12, 6: 11}
    )
    expected = [(time_at(1), 2, 10, 7, time_at(4)), (time_at(6), 1, 12, 11, None)]
    columns = "start_time row_count peak_blocks low_blocks recovered_at"
    check(chain.chain_rollbacks, {LOG: log}, columns, expected)


@with_slicing_variants
def test_exactly_72_hours_are_a_stall(check):
    log = make_series_rows("current_blocks", {0: 1, 9: 1, 72: 2})
    tables = {
        LOG: [*log, row("A", 144, micros=-1, current_blocks=3), row("B")],
        LATEST: [row("A", 216, current_blocks=3), row("B", 216, current_blocks=2)],
    }
    expected = [
        ("A", time_at(0), time_at(72), 1, True),
        ("A", time_at(144, -1), time_at(216), 3, False),
    ]
    columns = "symbol start_time end_time current_blocks resumed"
    check(chain.stalled_chains, tables, columns, expected)


@with_slicing_variants
def test_held_time_is_divided_at_midnight(check):
    log = make_series_rows("hash_rate", {0: 10, 6: 0, 12: 40, 48: 99})
    expected = [(DAYS[0], 64_800.0, 30.0), (DAYS[1], 86_400.0, 40.0)]
    columns = "scrape_date covered_seconds mean_hash_rate"
    check(hash_rate.hash_rate_time_weighted, {LOG: log}, columns, expected)


def test_shares_take_each_days_last_reported_rate(check):
    log = [
        *make_series_rows("hash_rate", {0: 9, 1: 4, 2: 0}, "B"),
        row("A", hash_rate=4),
    ]
    log += [row("C", hash_rate=2), row("D", hash_rate=50)]
    tables = {LOG: log, CURRENCY: [*map(row, "ABC"), row("D", algo=None)]}
    columns = "algo coin_count total_hash_rate top_symbol top_share concentration"
    check(hash_rate.algo_hash_share, tables, columns, [("x", 3, 10.0, "A", 0.4, 0.36)])


def test_a_correlation_needs_ten_shared_moves_that_vary(check):
    def swinging(symbol, first, second, days=11):
        return make_series_rows(
            "hash_rate", {24 * n: (first, second)[n % 2] for n in range(days)}, symbol
        )

    log = [*swinging("A", 1, 2), *swinging("B", 5, 50), *swinging("C", 9, 3)]
    log += [*swinging("D", 1, 2, days=10), *swinging("E", 4, 4), *swinging("F", 1, 2)]
    tables = {LOG: log, CURRENCY: [*map(row, "ABCDE"), row("F", algo="X")]}
    expected = [("A", "B", 10, 1.0), ("A", "C", 10, -1.0), ("B", "C", 10, -1.0)]
    check(
        hash_rate_correlation,
        tables,
        "symbol_a symbol_b day_count correlation",
        expected,
    )


@with_slicing_variants
def test_switching_earns_the_next_boards_profit_or_nothing(check):
    boards = {
        0: {"B": 4, "A": "4e0"},
        1: {"A": 2, "B": 6},
        2: {"A": 0},
        4: {"A": 8},
        8: {"A": 1},
    }
    payloads = [
        payload(
            hour,
            hour,
            [
                make_coin_record(symbol, adjustedratio=ratio)
                for symbol, ratio in board.items()
            ],
        )
        for hour, board in boards.items()
    ]
    # The picks are A for one hour, B for three and A for four.
    expected = [(3, 2, (4 + 18 + 32) / 8, (2 + 0 + 4) / 8, (4 + 12 + 4) / 8)]
    columns = "period_count switch_count quoted_profit earned_profit spread_profit"
    check(mining_switch_backtest, {PAYLOADS: payloads}, columns, expected)
