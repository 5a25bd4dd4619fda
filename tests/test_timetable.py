import pytest

from coursegrid.operators import timetable
from coursegrid.sources.tables import Tables
from tests.conftest import table_dir
from tests.oracle import duck

CLASHES = """
SELECT DISTINCT a.course_id, b.course_id FROM enrolments a JOIN enrolments b ON a.user_id = b.user_id AND a.course_id <> b.course_id
WHERE a.course_id IN (SELECT course_id FROM courses) AND b.course_id IN (SELECT course_id FROM courses)
"""
SIZES = "SELECT course_id, count(DISTINCT user_id) FROM enrolments WHERE course_id IN (SELECT course_id FROM courses) GROUP BY 1"


def check_laws(slots, clashing):
    """No clash within a slot, and all lower slots taken by clashing courses."""
    beside = {course: set() for course in slots}
    for a, b in clashing:
        beside[a].add(slots[b])
    for course, slot in slots.items():
        assert slot not in beside[course] and set(range(1, slot)) <= beside[course]


@pytest.mark.parametrize(("data", "at_once"), [("sf0.001", 5), ("odd", 2_000), ("sf0.01", 2_000)])
def test_slots_keep_both_laws(spark, data, at_once):
    path = table_dir(data)
    t, con = Tables(spark, path), duck(path)
    rows = timetable.exam_timetable(t.enrolments, t.courses, at_once).collect()
    assert {(r.course_id, r.n_students) for r in rows} == set(con.execute(SIZES).fetchall()) and len(rows) == len({r.course_id for r in rows})
    check_laws({r.course_id: r.slot for r in rows}, con.execute(CLASHES).fetchall())


def test_courses_of_one_student_settle_at_once(spark):
    """Courses that all clash wait for one another, but need no batch each."""
    # Made-up enrolments: one student in 40 courses.
    members = spark.range(40).selectExpr("1L AS user_id", "id AS course_id")
    assert timetable.ranked_courses(members, 10_000).select("batch").distinct().count() == 1
    assert timetable.ranked_courses(members, 400).groupBy("batch").count().agg({"count": "max"}).first()[0] <= 11
    assert {r.slot for r in timetable.exam_timetable(members, members, 400).collect()} == set(range(1, 41))
