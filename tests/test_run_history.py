"""Run trend and regressions against plain Python over the stored records."""

from cinesql.plans import benchmark_logs as logs


def test_trend_positions_and_changes(spark, sf001):
    rows = sorted(logs.run_trend(spark, sf001).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda r: (r.started_at, r.run_id))
    assert rows[0].accuracy_change is None and rows[0].mean_seconds_change is None
    for a, b in zip(rows, rows[1:]):
        assert b.accuracy_change == round(b.accuracy_pct - a.accuracy_pct, 6)


def test_regressions_compare_with_the_last_run_that_has_the_case(spark, sf001):
    place = {r.run_id: r.position for r in logs.run_trend(spark, sf001).collect()}
    history, want = {}, set()
    for r in sorted(logs.upsert_run_records(spark, sf001).collect(), key=lambda r: place[r.run_id]):
        last = history.get(r.case_id)
        if last and last.is_correct != r.is_correct:
            want.add((r.run_id, r.case_id, last.run_id, "broken" if last.is_correct else "fixed"))
        history[r.case_id] = r
    got = {(r.run_id, r.case_id, r.previous_run_id, r.change) for r in logs.run_regressions(spark, sf001).collect()}
    assert got == want and got
