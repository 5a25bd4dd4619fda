import math

import pytest

from coursegrid.plans import logs
from tests.conftest import table_dir
from tests.oracle import assert_same, duck, rows_of_spark

CASES = [
    "daily_active_users", "hourly_load_by_service", "slowest_paths", "request_metrics",
    "late_arrival_report", "idle_sessions", "idle_sessions_wrapped", "visit_length_stats",
    "peak_concurrent_visits", "session_states",
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, data, name):
    path = table_dir(data)
    sql = getattr(logs, name.upper() + "_SQL")
    assert_same(getattr(logs, name)(spark, path), duck(path), sql)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_approx_distinct_users_within_error(spark, data):
    path = table_dir(data)
    got = {(r.day, r.service): r.approx_users for r in logs.approx_daily_distinct_users(spark, path).collect()}
    con = duck(path)
    exact = dict(
        ((d, s), n)
        for d, s, n in con.execute(
            "SELECT CAST(ts AS DATE), service, count(DISTINCT user_id) FROM access_log WHERE user_id IS NOT NULL "
            "GROUP BY GROUPING SETS ((1, 2), (2))"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for k, n in exact.items():
        tol = 5 if n < 100 else 0.05 * n
        assert abs(got[k] - n) <= tol, (k, got[k], n)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_latency_quantile_ranks(spark, data):
    path = table_dir(data)
    con = duck(path)
    values = {}
    for s, p, x in con.execute(
        "SELECT service, split_part(path, '?', 1), seconds FROM "
        "(SELECT DISTINCT ON (event_id) * FROM access_log)"
    ).fetchall():
        values.setdefault((s, p), []).append(x)
    got = logs.approx_latency_quantiles(spark, path).collect()
    assert len(got) == len(values)
    for r in got:
        xs = sorted(values[(r.service, r.path_base)])
        n = len(xs)
        assert r.n == n
        for q, v in ((50, r.p50), (90, r.p90), (99, r.p99)):
            target = math.ceil(q / 100 * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, (r, q)
            slack = 0 if n < 100 else 0.01 * n
            assert min(abs(k - target) for k in ranks) <= slack, (r, q, target)
