"""Catalog jobs: seat counts, eligibility and course lists over the tables.

Each job takes the session and the folder holding the tables.  The SQL
constants state the same results for DuckDB over the same tables and are used
by the tests as an independent check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from coursegrid.operators import catalog as ops
from coursegrid.sources.tables import Tables

DEFAULT_BROWSE_DAY = dt.date(2026, 7, 4)


def course_occupancy(spark: SparkSession, path: str) -> DataFrame:
    """Enrolled students per course next to its capacity (0 for empty courses)."""
    t = Tables(spark, path)
    return ops.course_occupancy(t.courses, t.enrolments)


def student_courses(spark: SparkSession, path: str) -> DataFrame:
    """Courses each student is enrolled in, with the owner's name."""
    t = Tables(spark, path)
    return ops.student_courses(t.users, t.enrolments, t.courses)


def owned_courses(spark: SparkSession, path: str) -> DataFrame:
    """Courses each user owns."""
    t = Tables(spark, path)
    return ops.owned_courses(t.users, t.courses)


def user_courses(spark: SparkSession, path: str) -> DataFrame:
    """The 'my courses' list of every user."""
    t = Tables(spark, path)
    return ops.user_courses(t.users, t.enrolments, t.courses)


def catalog_refresh_for_browsers(spark: SparkSession, path: str, day=DEFAULT_BROWSE_DAY) -> DataFrame:
    """The course catalog, with the platform's fullness rule, for every user
    who opened the catalog on ``day``."""
    t = Tables(spark, path)
    who = ops.browsers_on(t.access_log, day)
    return ops.course_catalog(who, t.courses, t.enrolments, t.users, full_when="equal").select(
        "user_id",
        "course_id",
        "course_name",
        "owner_name",
        "end_date",
        "n_students",
        "max_number_of_students",
        "eligible",
    )


def catalog_full_at_least(spark: SparkSession, path: str, day=DEFAULT_BROWSE_DAY) -> DataFrame:
    """The catalog for a day's browsers with the stricter rule: full once the
    count reaches capacity."""
    t = Tables(spark, path)
    who = ops.browsers_on(t.access_log, day)
    return ops.course_catalog(who, t.courses, t.enrolments, t.users, full_when="at_least").select(
        "user_id", "course_id", "n_students", "max_number_of_students", "eligible"
    )


def course_fill_report(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ops.course_fill_report(t.courses, t.enrolments)


def over_capacity_courses(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ops.over_capacity_courses(t.courses, t.enrolments, t.users)


def professor_teaching_load(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ops.professor_teaching_load(t.courses, t.enrolments, t.users)


def student_course_load(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ops.student_course_load(t.users, t.enrolments, t.courses)


def silent_enrolled_students(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ops.silent_enrolled_students(t.enrolments, t.courses, t.messages, t.users)


def course_engagement(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ops.course_engagement(t.courses, t.enrolments, t.messages)


def unlinked_channels(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ops.unlinked_channels(t.channels, t.courses, t.messages)


COURSE_OCCUPANCY_SQL = """
SELECT c.course_id, coalesce(e.n, 0)::BIGINT AS n_students, c.max_number_of_students
FROM courses c
LEFT JOIN (SELECT course_id, count(DISTINCT user_id) AS n FROM enrolments GROUP BY course_id) e
  ON e.course_id = c.course_id
"""

STUDENT_COURSES_SQL = """
SELECT DISTINCT e.user_id, c.course_id, c.course_name, o.name AS owner_name,
       c.duration AS end_date, c.channel_id
FROM enrolments e
JOIN users s ON s.user_id = e.user_id AND s.is_student
JOIN courses c ON c.course_id = e.course_id
JOIN users o ON o.user_id = c.course_owner
"""

OWNED_COURSES_SQL = """
SELECT u.user_id, c.course_id, c.course_name, u.name AS owner_name,
       c.duration AS end_date, c.channel_id
FROM users u JOIN courses c ON c.course_owner = u.user_id
"""

USER_COURSES_SQL = f"""
{STUDENT_COURSES_SQL}
UNION ALL
SELECT u.user_id, c.course_id, c.course_name, u.name AS owner_name,
       c.duration AS end_date, c.channel_id
FROM users u JOIN courses c ON c.course_owner = u.user_id
WHERE NOT coalesce(u.is_student, false)
"""

_CATALOG_SQL = """
WITH who AS (
  SELECT DISTINCT user_id FROM access_log
  WHERE path = '/browse' AND CAST(ts AS DATE) = DATE '2026-07-04' AND user_id IS NOT NULL),
occ AS (SELECT course_id, count(DISTINCT user_id) AS n FROM enrolments GROUP BY course_id),
per_course AS (
  SELECT c.course_id, c.course_name, o.name AS owner_name, c.duration AS end_date,
         coalesce(occ.n, 0)::BIGINT AS n_students, c.max_number_of_students
  FROM courses c JOIN users o ON o.user_id = c.course_owner
  LEFT JOIN occ ON occ.course_id = c.course_id),
mine AS (SELECT DISTINCT user_id, course_id FROM enrolments)
SELECT w.user_id, p.course_id, {extra} p.n_students, p.max_number_of_students,
       CASE WHEN (p.max_number_of_students IS NOT NULL AND p.n_students {op} p.max_number_of_students)
                 OR m.user_id IS NOT NULL THEN 'NO' ELSE 'YES' END AS eligible
FROM who w CROSS JOIN per_course p
LEFT JOIN mine m ON m.user_id = w.user_id AND m.course_id = p.course_id
"""

CATALOG_REFRESH_FOR_BROWSERS_SQL = _CATALOG_SQL.format(
    extra="p.course_name, p.owner_name, p.end_date,", op="="
)
CATALOG_FULL_AT_LEAST_SQL = _CATALOG_SQL.format(extra="", op=">=")

COURSE_FILL_REPORT_SQL = f"""
WITH occ AS ({COURSE_OCCUPANCY_SQL})
SELECT CASE WHEN max_number_of_students IS NULL THEN 'no_capacity'
            WHEN n_students = 0 THEN 'empty'
            WHEN n_students < max_number_of_students THEN 'below'
            WHEN n_students = max_number_of_students THEN 'at' ELSE 'over' END AS fill,
       count(*) AS n_courses, sum(n_students)::BIGINT AS n_enrolled
FROM occ GROUP BY 1
"""

OVER_CAPACITY_COURSES_SQL = f"""
WITH occ AS ({COURSE_OCCUPANCY_SQL})
SELECT c.course_id, c.course_name, c.course_owner, u.name AS owner_name, occ.n_students,
       occ.max_number_of_students, (occ.n_students - occ.max_number_of_students)::BIGINT AS excess
FROM courses c JOIN occ ON occ.course_id = c.course_id
LEFT JOIN users u ON u.user_id = c.course_owner
WHERE occ.max_number_of_students IS NOT NULL AND occ.n_students > occ.max_number_of_students
"""

PROFESSOR_TEACHING_LOAD_SQL = """
WITH owned AS (SELECT * FROM courses WHERE course_owner IS NOT NULL),
pairs AS (SELECT DISTINCT e.user_id, e.course_id, o.course_owner
          FROM enrolments e JOIN owned o ON o.course_id = e.course_id),
per_owner AS (SELECT course_owner, count(*) AS n_courses,
                     coalesce(sum(max_number_of_students), 0)::BIGINT AS n_seats
              FROM owned GROUP BY course_owner),
st AS (SELECT course_owner, count(DISTINCT user_id) AS n_students, count(*) AS n_enrolments
       FROM pairs GROUP BY course_owner)
SELECT p.course_owner, u.name, p.n_courses, coalesce(st.n_students, 0)::BIGINT AS n_students,
       p.n_seats, coalesce(st.n_enrolments, 0)::BIGINT AS n_enrolments
FROM per_owner p LEFT JOIN st ON st.course_owner = p.course_owner
LEFT JOIN users u ON u.user_id = p.course_owner
"""

STUDENT_COURSE_LOAD_SQL = """
WITH k AS (
  SELECT s.user_id, count(DISTINCT c.course_id) AS k
  FROM (SELECT DISTINCT user_id FROM users WHERE is_student) s
  LEFT JOIN enrolments e ON e.user_id = s.user_id
  LEFT JOIN courses c ON c.course_id = e.course_id
  GROUP BY s.user_id)
SELECT k::BIGINT AS n_courses, count(*) AS n_students FROM k GROUP BY k
"""

SILENT_ENROLLED_STUDENTS_SQL = """
WITH pairs AS (
  SELECT DISTINCT e.user_id, e.course_id, c.channel_id
  FROM enrolments e JOIN users u ON u.user_id = e.user_id AND u.is_student
  JOIN courses c ON c.course_id = e.course_id AND c.channel_id IS NOT NULL),
flag AS (
  SELECT p.*, EXISTS (SELECT 1 FROM messages m WHERE m.user_id = p.user_id
                      AND m.channel_id = p.channel_id) AS posted FROM pairs p)
SELECT course_id, count(*) AS n_enrolled, count(*) FILTER (WHERE NOT posted) AS n_silent,
       count(*) FILTER (WHERE NOT posted) / count(*) AS silent_share
FROM flag GROUP BY course_id
"""

COURSE_ENGAGEMENT_SQL = """
WITH st AS (SELECT course_id, count(DISTINCT user_id) AS n FROM enrolments GROUP BY course_id),
m AS (SELECT channel_id, count(*) AS n_messages, count(DISTINCT user_id) AS n_posters
      FROM (SELECT DISTINCT * FROM messages) GROUP BY channel_id)
SELECT c.course_id, c.channel_id, coalesce(st.n, 0)::BIGINT AS n_students,
       coalesce(m.n_messages, 0)::BIGINT AS n_messages, coalesce(m.n_posters, 0)::BIGINT AS n_posters,
       CASE WHEN coalesce(st.n, 0) > 0 THEN coalesce(m.n_messages, 0) / st.n END AS per_student
FROM courses c LEFT JOIN st ON st.course_id = c.course_id
LEFT JOIN m ON m.channel_id = c.channel_id
WHERE c.channel_id IS NOT NULL
"""

UNLINKED_CHANNELS_SQL = """
SELECT ch.channel_id, ch.channel_name,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM messages) m
        WHERE m.channel_id = ch.channel_id)::BIGINT AS n_messages
FROM channels ch
WHERE ch.channel_id NOT IN (SELECT channel_id FROM courses WHERE channel_id IS NOT NULL)
"""
