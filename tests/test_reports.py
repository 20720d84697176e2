"""Test reports and analyses against small inputs with hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from tests.support import assert_rows, table
from watchmart.jobs import JOBS
from watchmart.operators.concurrency import daily_peaks
from watchmart.sources.schemas import TABLES
from watchmart.workspace import run_in_parallel

APRIL, MAY, JUNE, JULY, AUGUST = (datetime(2022, month, 1) for month in range(4, 9))


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given rows, leaving all other tables empty."""

    def run_job(job_name, **table_rows):
        def write_table(name):
            table(spark, name, *table_rows.get(name, ())).coalesce(1).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )

        run_in_parallel(spark, write_table, TABLES)
        return JOBS[job_name](spark, str(tmp_path))

    return run_job


def make_contract_row(contract, plan, exported_at, user_id="u"):
    return contract, user_id, None, plan, None, exported_at


def make_viewing_row(record_id, contract, day, seconds=1, app="SPORT"):
    return record_id, (contract, None, app, seconds), f"{day}.json"


def test_plan_movements(run):
    april = [
        make_contract_row(*state, APRIL)
        for state in [("a", "basic"), ("b", "basic"), ("c", None), ("d", "gold")]
    ]
    may = [
        make_contract_row(*state, MAY)
        for state in [
            ("a", "basic"),
            ("a", "basic"),
            ("b", "gold"),
            ("c", None),
            ("e", None),
        ]
    ]
    assert_rows(
        run("plan_movements", contract_exports=april + may),
        (MAY, "stayed", "basic", "basic", 1),
        (MAY, "switched", "basic", "gold", 1),
        (MAY, "stayed", None, None, 1),
        (MAY, "left", "gold", None, 1),
        (MAY, "joined", None, None, 1),
    )


def test_watch_time_by_plan(run):
    exports = [
        make_contract_row("a", "basic", APRIL),
        make_contract_row("b", "basic", APRIL),
        *[make_contract_row("a", "gold", MAY)] * 2,
    ]
    days = [
        ("a", 20220401),
        ("a", 20220430),
        ("b", 20220430),
        ("a", 20220501),
        ("b", 20220501),
        ("a", 20220331),
    ]
    viewing_rows = [
        make_viewing_row(str(i), *contract_day, 2**i)
        for i, contract_day in enumerate([*days, ("a", "undated")])
    ]
    assert_rows(
        run("watch_time_by_plan", contract_exports=exports, log_content=viewing_rows),
        (True, "basic", "The Thao", 2, 3, 1 + 2 + 4),
        (True, "gold", "The Thao", 1, 1, 8),
        (False, None, "The Thao", 2, 3, 16 + 32 + 64),
    )


def test_peak_concurrent_sessions(run):
    def at_hour(hours):
        return JUNE + timedelta(hours=hours)

    intervals = [
        (1, 3),
        (2, 4),
        (3, 5),
        (23, 73),
        (72.5, 96),
        (6, 6),
        (9, 8),
        (130, 131),
    ]
    sessions = [
        (i, "u", "web", at_hour(start), at_hour(end))
        for i, (start, end) in enumerate(intervals)
    ]
    assert_rows(
        run("peak_concurrent_sessions", app_sessions=sessions + sessions[:1]).drop(
            "platform"
        ),
        (date(2022, 6, 1), 2, at_hour(2)),
        (date(2022, 6, 2), 1, at_hour(24)),
        (date(2022, 6, 3), 1, at_hour(48)),
        (date(2022, 6, 4), 2, at_hour(72.5)),
        (date(2022, 6, 6), 1, at_hour(130)),
    )


def test_daily_peaks_aggregates_long_overlapping_intervals_to_one_row_per_day(spark):
    df = spark.range(100_000).selectExpr(
        "timestamp(id) AS opens", "timestamp(86400L * 90000) AS ends"
    )
    assert_rows(
        daily_peaks(df, "opens", "ends").groupBy("peak").count(),
        (86_400, 1),
        (100_000, 89_999),
    )


def test_cleaning_losses(run):
    records = [
        ("a", "c", 1),
        ("a", "c", 1),
        ("b", "c", 1),
        ("b", "0", 2),
        (None, "c", 1),
    ]
    viewing_rows = [
        make_viewing_row(record_id, contract, 20220400 + day)
        for record_id, contract, day in records
    ]
    searches = [
        ("a", "2022-06-01", "u"),
        ("b", "2022-06-01", "u"),
        ("b", "later", None),
        ("c", "2022-06-01", " NULL"),
    ]
    assert_rows(
        run("cleaning_losses", log_content=viewing_rows, log_search=searches),
        *(
            ("log_content", *outcome)
            for outcome in [
                ("kept", 1),
                ("superseded", 2),
                ("no_contract", 1),
                ("no_id", 1),
            ]
        ),
        *(
            ("log_search", outcome, 1)
            for outcome in ("kept", "superseded", "invalid_time", "no_user")
        ),
    )


def test_cohort_retention(run):
    registrations = [
        (0, "a", "2021-03-01"),
        (1, "b", "2021-03-31"),
        (2, "b", "2022-01-01"),
        (3, "c", "31/03/2021"),
    ]
    retention_df = run(
        "cohort_retention",
        user_registrations=registrations,
        user_contracts=[("contract", "a")],
        log_content=[make_viewing_row("1", "contract", 20220430)],
        views_june=[("a", "Film"), ("c", "Film")],
        log_search=[
            ("1", "2022-06-02", "a"),
            ("2", "2022-06-30 23:59:59", "b"),
            ("3", "2022-07-01", "stranger"),
        ],
    )
    active_users = {4: 1, 5: 0, 6: 2, 7: 0}
    assert_rows(
        retention_df,
        *(
            (date(2021, 3, 1), date(2022, month, 1), 2, n, n / 2)
            for month, n in active_users.items()
        ),
    )


def test_segment_history(run):
    history_df = run(
        "segment_history",
        user_contracts=[("contract", "payer")],
        log_content=[make_viewing_row("1", "contract", 20220424)],
        log_search=[("1", "2022-07-01", "payer"), ("2", "2022-06-24", "guest")],
    )
    may, june, july, august = (
        month_start.date() for month_start in (MAY, JUNE, JULY, AUGUST)
    )
    assert_rows(
        history_df,
        ("payer", "VVIP - Active", may, june),
        ("payer", "Subscriber - At Risk", june, None),
        ("guest", "Casual Guest", may, july),
        ("guest", "Active Guest", july, august),
        ("guest", "Casual Guest", august, None),
    )


def test_subscription_lapses_after_more_than_45_days(run):
    second_ts = APRIL + timedelta(45)
    third_ts = APRIL + timedelta(90, 1)
    exports = [
        make_contract_row("a", "basic", APRIL),
        make_contract_row("a", None, second_ts, None),
        *[make_contract_row("a", "gold", third_ts)] * 2,
    ]
    periods_df = run("load_subscription_periods", contract_exports=exports)
    assert_rows(
        periods_df,
        ("a", APRIL, second_ts, None, "basic", None),
        ("a", third_ts, third_ts, "u", "gold", "gold"),
    )


def test_session_continues_after_gap_of_exactly_30_minutes(run):
    searches = [
        ("1", "2022-06-01 23:45:00", "u", None),
        ("3", "2022-06-02 00:15:00", "u", "a", "cancel"),
        ("2", "2022-06-02 00:15:00", "u", "b"),
        ("4", "2022-06-02 00:45:00.001", "u", None),
    ]
    sessions_df = run("sessionize_searches", log_search=searches).drop(
        "started_at", "ended_at"
    )
    assert_rows(
        sessions_df, ("u", 1, 3, 2, "b", "a", True), ("u", 2, 1, 0, None, None, False)
    )


def test_search_conversion_requires_view_in_same_month(run):
    searches = [
        ("a", " ĐÊM"),
        ("a", "đêm"),
        ("b", "đêm"),
        ("c", "đêm"),
        ("a", "dem"),
        ("a", " "),
    ]
    conversion_df = run(
        "search_to_view_conversion",
        log_search=[
            (str(i), "2022-06-05", *search) for i, search in enumerate(searches)
        ],
        views_june=[
            ("a", "Đêm ", None, 1),
            ("a", "Đêm", None, 2),
            ("b", "Đêm", None, 0),
        ],
        views_may=[("c", "Đêm", None, 1)],
    )
    assert_rows(
        conversion_df, (6, "đêm", 4, 3, True, 1, 1 / 3), (6, "dem", 1, 1, False, 0, 0.0)
    )
