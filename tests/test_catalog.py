import pytest

from coursegrid.plans import catalog
from tests.conftest import table_dir
from tests.oracle import assert_same, duck

CASES = [
    ("course_occupancy", catalog.COURSE_OCCUPANCY_SQL),
    ("student_courses", catalog.STUDENT_COURSES_SQL),
    ("owned_courses", catalog.OWNED_COURSES_SQL),
    ("user_courses", catalog.USER_COURSES_SQL),
    ("catalog_refresh_for_browsers", catalog.CATALOG_REFRESH_FOR_BROWSERS_SQL),
    ("catalog_full_at_least", catalog.CATALOG_FULL_AT_LEAST_SQL),
    ("course_fill_report", catalog.COURSE_FILL_REPORT_SQL),
    ("over_capacity_courses", catalog.OVER_CAPACITY_COURSES_SQL),
    ("professor_teaching_load", catalog.PROFESSOR_TEACHING_LOAD_SQL),
    ("student_course_load", catalog.STUDENT_COURSE_LOAD_SQL),
    ("silent_enrolled_students", catalog.SILENT_ENROLLED_STUDENTS_SQL),
    ("course_engagement", catalog.COURSE_ENGAGEMENT_SQL),
    ("unlinked_channels", catalog.UNLINKED_CHANNELS_SQL),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data, name, sql):
    path = table_dir(data)
    assert_same(getattr(catalog, name)(spark, path), duck(path), sql)


def test_catalog_rules_on_small_rows(spark):
    """Fullness: equal reads NO, over-full reads YES under the platform rule;
    NULL capacity never fills; an enrolled user reads NO."""
    from coursegrid.operators import catalog as ops

    # Made-up courses, accounts and enrolments for the test.
    courses = spark.createDataFrame(
        [(1, "a", 10, 1, None, 1), (2, "b", 10, 2, None, 2), (3, "c", 10, None, None, 3), (4, "d", None, 1, None, 4)],
        "course_id long, course_name string, course_owner long, max_number_of_students int, duration timestamp_ntz, channel_id long",
    )
    users = spark.createDataFrame(
        [(10, "p", "x", "Prof", False), (20, "s", "x", "S1", True), (21, "t", "x", "S2", True), (22, "u", "x", "S3", True)],
        "user_id long, username string, password string, name string, is_student boolean",
    )
    enrol = spark.createDataFrame([(20, 1), (20, 1), (20, 2), (21, 2), (22, 2), (20, 3)], "user_id long, course_id long")
    who = spark.createDataFrame([(21,), (99,)], "user_id long")
    got = {
        (r.user_id, r.course_id): r.eligible
        for r in ops.course_catalog(who, courses, enrol, users, buckets=3).collect()
    }
    # course 4 has no owner and is not listed
    assert set(got) == {(u, c) for u in (21, 99) for c in (1, 2, 3)}
    assert got[(99, 1)] == "NO"  # 1 of 1 seat taken
    assert got[(99, 2)] == "YES"  # 3 of 2 seats: over-full reads YES
    assert got[(21, 2)] == "NO"  # enrolled
    assert got[(99, 3)] == "YES"  # NULL capacity
    strict = {
        (r.user_id, r.course_id): r.eligible
        for r in ops.course_catalog(who, courses, enrol, users, full_when="at_least").collect()
    }
    assert strict[(99, 2)] == "NO"


def test_catalog_keeps_the_rows_of_a_course_together(spark):
    from coursegrid.operators import catalog as ops

    # Made-up accounts and courses: 200 users meet 30 courses.
    courses = spark.range(30).selectExpr("id AS course_id", "'c' AS course_name", "0L AS course_owner", "5 AS max_number_of_students", "CAST(NULL AS TIMESTAMP_NTZ) AS duration")
    users = spark.range(200).selectExpr("id AS user_id", "'u' AS name")
    enrol = spark.createDataFrame([(3, 4)], "user_id long, course_id long")
    rows = [r.course_id for r in ops.course_catalog(users, courses, enrol, users, buckets=1).select("course_id").collect()]
    assert len(rows) == 200 * 30
    assert sum(a != b for a, b in zip(rows, rows[1:])) < 30 * ops.USER_GROUPS
