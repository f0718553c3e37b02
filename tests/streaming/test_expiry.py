"""Jobs with a bounded lookback window evict expired state."""

from casetide.streaming.alerts import SevereToDeathMatcher
from casetide.streaming.traffic import ReportingSessions
from tests.builders import messages, minute, payload
from tests.streaming.harness import run_batch
from tests.support import assert_rows

MINUTES_PER_WEEK = 7 * 24 * 60


def get_state_row_count(progress):
    return progress[0].stateOperators[0].numRowsTotal


def test_expired_reports_are_evicted_from_join_state(spark, tmp_path):
    input_messages = messages(
        (minute(minutes), payload(estado=severity))
        for minutes in (0, MINUTES_PER_WEEK)
        for severity in ("Grave", "Fallecido")
    )
    job = SevereToDeathMatcher(spark, str(tmp_path))
    initial_state_count = get_state_row_count(run_batch(job, input_messages[:2]))
    assert (
        get_state_row_count(run_batch(job, input_messages[2:]))
        == initial_state_count
        > 0
    )
    assert_rows(job.result().select("death_offset", "warning_offset"), [(1, 0), (3, 2)])


def test_pairs_match_exactly_once_across_periods_and_salts(spark, tmp_path):
    reports = [
        (hour, severity)
        for hour in range(0, 130, 8)
        for severity in ("Grave", "Fallecido")
    ]
    job = SevereToDeathMatcher(spark, str(tmp_path), salts=2, period_hours=7)
    run_batch(
        job,
        messages(
            (minute(60 * hour), payload(estado=severity)) for hour, severity in reports
        ),
    )
    expected = [
        (death_offset, warning_offset)
        for death_offset in range(1, len(reports), 2)
        for warning_offset in range(0, len(reports), 2)
        if 0 <= reports[death_offset][0] - reports[warning_offset][0] <= 48
    ]
    assert_rows(job.result().select("death_offset", "warning_offset"), expected)


def test_closed_session_is_evicted_from_state_but_retained_in_result(spark, tmp_path):
    input_messages = messages(
        (minute(minutes), payload()) for minutes in (0, 10, MINUTES_PER_WEEK)
    )
    job = ReportingSessions(spark, str(tmp_path))
    run_batch(job, input_messages[:1])
    assert get_state_row_count(run_batch(job, input_messages[1:])) == 1
    assert_rows(
        job.result().select("first_arrival", "messages"),
        [(minute(0), 2), (minute(MINUTES_PER_WEEK), 1)],
    )
