import pytest

from coursegrid.plans import integrity, loads
from tests.conftest import table_dir
from tests.oracle import assert_same, duck

CASES = [
    (loads, "enrolment_load"), (loads, "enrol_request_outcomes_daily"), (loads, "requests_after_course_end"),
    (loads, "enrolment_funnel_daily"), (loads, "assign_ids"), (loads, "conform_course_forms"),
    (loads, "upsert_sessions"), (loads, "remove_sessions"), (loads, "session_refresh"), (loads, "stale_session_sweep"),
    (integrity, "load_tables"), (integrity, "orphan_rows"), (integrity, "username_clashes"),
    (integrity, "course_name_clashes"), (integrity, "write_messages_by_date"),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, data, module, name):
    path = table_dir(data)
    assert_same(getattr(module, name)(spark, path), duck(path), getattr(module, name.upper() + "_SQL"))
