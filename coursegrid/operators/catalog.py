"""Course catalog: occupancy, eligibility and the per-user course lists.

These re-express the platform's course listing procedures over whole tables:
the user a procedure was called for becomes a column, and correlated counts
become one aggregation joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIST_COLUMNS = ["user_id", "course_id", "course_name", "owner_name", "end_date", "channel_id"]
#: Groups in which users meet the courses of the catalog.
USER_GROUPS = 16


def enrolled_pairs(enrolments: DataFrame) -> DataFrame:
    """Distinct (user_id, course_id) pairs; exact repeats count once."""
    return enrolments.select("user_id", "course_id").dropDuplicates()


def course_occupancy(courses: DataFrame, enrolments: DataFrame) -> DataFrame:
    """One row per course: distinct enrolled users (0 when none) and capacity."""
    counts = enrolments.groupBy("course_id").agg(F.countDistinct("user_id").alias("n_students"))
    return courses.select("course_id", "max_number_of_students").join(
        counts, "course_id", "left"
    ).select(
        "course_id",
        F.coalesce("n_students", F.lit(0)).cast("long").alias("n_students"),
        "max_number_of_students",
    )


def _owner_names(users: DataFrame) -> DataFrame:
    return users.select(F.col("user_id").alias("course_owner"), F.col("name").alias("owner_name"))


def listed_courses(courses: DataFrame, users: DataFrame) -> DataFrame:
    """Courses whose owner is a known user, with the owner's name.

    Courses with a NULL or unknown owner never appear in listings."""
    return courses.join(_owner_names(users), "course_owner", "inner")


def student_courses(users: DataFrame, enrolments: DataFrame, courses: DataFrame) -> DataFrame:
    """Each student's enrolled courses with the owner's name, end date and channel."""
    students = users.filter(F.col("is_student")).select("user_id")
    pairs = enrolled_pairs(enrolments).join(students, "user_id", "left_semi")
    return pairs.join(listed_courses(courses, users), "course_id").select(
        "user_id",
        "course_id",
        "course_name",
        "owner_name",
        F.col("duration").alias("end_date"),
        "channel_id",
    )


def owned_courses(users: DataFrame, courses: DataFrame, who: DataFrame | None = None) -> DataFrame:
    """Each user's owned courses; the role is not checked."""
    owners = users.select(F.col("user_id").alias("course_owner"), F.col("name").alias("owner_name"))
    if who is not None:
        owners = owners.join(who.select(F.col("user_id").alias("course_owner")), "course_owner", "left_semi")
    return courses.join(owners, "course_owner").select(
        F.col("course_owner").alias("user_id"),
        "course_id",
        "course_name",
        "owner_name",
        F.col("duration").alias("end_date"),
        "channel_id",
    )


def user_courses(users: DataFrame, enrolments: DataFrame, courses: DataFrame) -> DataFrame:
    """'My courses': enrolled courses for students, owned courses for everyone
    else (role false or NULL, whose enrolments are ignored)."""
    others = users.filter(~F.coalesce(F.col("is_student"), F.lit(False))).select("user_id")
    return student_courses(users, enrolments, courses).unionByName(
        owned_courses(users, courses, who=others)
    )


def course_catalog(
    who: DataFrame,
    courses: DataFrame,
    enrolments: DataFrame,
    users: DataFrame,
    full_when: str = "equal",
    buckets: int | None = None,
) -> DataFrame:
    """Every listed course for every user in ``who``, with seats and eligibility.

    ``eligible`` is 'NO' when the course is full or the user is enrolled, else
    'YES'.  ``full_when='equal'`` is the platform's rule (full only when the
    count equals capacity, so an over-full course reads 'YES');
    ``full_when='at_least'`` is the stricter rule.  NULL capacity never fills.

    The result is by definition every (user, course) pair.  The per-course
    part (owner, seat count) is computed once; the pairing is an equi-join on a
    course bucket: each course lands in one bucket and each user is repeated
    once per bucket, so neither side is broadcast.  A user's copy for a bucket
    brings the user's own courses of that bucket, so the pairs are complete
    where they are made and are never shuffled.

    Users come in groups, and a course's rows for a whole group follow each other.
    Column formats store such repeats in little space, which matters as there are
    far more pairs than rows read.
    """
    spark = courses.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(1, int(buckets))
    bucket = F.pmod(F.xxhash64("course_id"), F.lit(buckets))
    per_course = listed_courses(courses, users).join(
        course_occupancy(courses, enrolments).drop("max_number_of_students"), "course_id"
    ).select(
        "course_id",
        "course_name",
        "owner_name",
        F.col("duration").alias("end_date"),
        "n_students",
        "max_number_of_students",
        bucket.alias("_bucket"),
    ).repartition(buckets, "_bucket")
    users_in = who.select("user_id").dropDuplicates()
    replicated = users_in.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)).cast("array<long>")))
    mine = enrolled_pairs(enrolments).join(users_in, "user_id", "left_semi").groupBy("user_id", bucket.alias("_bucket")).agg(
        F.collect_list("course_id").alias("_mine")
    )
    group = F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)).alias("_group")
    grouped = replicated.join(mine, ["user_id", "_bucket"], "left").groupBy("_bucket", group).agg(
        F.collect_list(F.struct("user_id", "_mine")).alias("_users")
    )
    met = grouped.repartition(buckets, "_bucket").join(per_course.hint("shuffle_hash"), "_bucket")
    pairs = met.select(F.inline("_users"), *(c for c in per_course.columns if c != "_bucket"))
    cap = F.col("max_number_of_students")
    if full_when == "equal":
        full = cap.isNotNull() & (F.col("n_students") == cap)
    elif full_when == "at_least":
        full = cap.isNotNull() & (F.col("n_students") >= cap)
    else:
        raise ValueError("full_when must be 'equal' or 'at_least'")
    return pairs.withColumn("eligible", F.when(full | F.array_contains("_mine", F.col("course_id")), "NO").otherwise("YES")).drop("_mine")


def browsers_on(access_log: DataFrame, day) -> DataFrame:
    """Distinct signed-in users who opened the course catalog ('/browse') on a day."""
    return (
        access_log.filter((F.col("path") == "/browse") & (F.to_date("ts") == F.lit(str(day)).cast("date")))
        .filter(F.col("user_id").isNotNull())
        .select("user_id")
        .dropDuplicates()
    )


def course_fill(courses: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Each course with its seat count and fill class."""
    occ = course_occupancy(courses, enrolments)
    cap = F.col("max_number_of_students")
    n = F.col("n_students")
    return occ.withColumn(
        "fill",
        F.when(cap.isNull(), "no_capacity")
        .when(n == 0, "empty")
        .when(n < cap, "below")
        .when(n == cap, "at")
        .otherwise("over"),
    )


def course_fill_report(courses: DataFrame, enrolments: DataFrame) -> DataFrame:
    return course_fill(courses, enrolments).groupBy("fill").agg(
        F.count("*").alias("n_courses"), F.sum("n_students").cast("long").alias("n_enrolled")
    )


def over_capacity_courses(courses: DataFrame, enrolments: DataFrame, users: DataFrame) -> DataFrame:
    occ = course_occupancy(courses, enrolments).filter(
        F.col("max_number_of_students").isNotNull()
        & (F.col("n_students") > F.col("max_number_of_students"))
    )
    return (
        courses.select("course_id", "course_name", "course_owner")
        .join(occ, "course_id")
        .join(_owner_names(users), "course_owner", "left")
        .select(
            "course_id",
            "course_name",
            "course_owner",
            "owner_name",
            "n_students",
            "max_number_of_students",
            (F.col("n_students") - F.col("max_number_of_students")).cast("long").alias("excess"),
        )
    )


def professor_teaching_load(courses: DataFrame, enrolments: DataFrame, users: DataFrame) -> DataFrame:
    """Per course owner: courses, distinct students, seats and enrolment pairs."""
    owned = courses.filter(F.col("course_owner").isNotNull()).select(
        "course_id", "course_owner", "max_number_of_students"
    )
    per_owner = owned.groupBy("course_owner").agg(
        F.count("*").alias("n_courses"),
        F.sum("max_number_of_students").cast("long").alias("n_seats"),
    )
    pairs = enrolled_pairs(enrolments).join(owned.select("course_id", "course_owner"), "course_id")
    students = pairs.groupBy("course_owner").agg(
        F.countDistinct("user_id").alias("n_students"), F.count("*").alias("n_enrolments")
    )
    return (
        per_owner.join(students, "course_owner", "left")
        .join(users.select(F.col("user_id").alias("course_owner"), "name"), "course_owner", "left")
        .select(
            "course_owner",
            "name",
            "n_courses",
            F.coalesce("n_students", F.lit(0)).cast("long").alias("n_students"),
            F.coalesce("n_seats", F.lit(0)).cast("long").alias("n_seats"),
            F.coalesce("n_enrolments", F.lit(0)).cast("long").alias("n_enrolments"),
        )
    )


def student_course_load(users: DataFrame, enrolments: DataFrame, courses: DataFrame) -> DataFrame:
    """Distribution of enrolled-course counts over students (0 included)."""
    students = users.filter(F.col("is_student")).select("user_id").dropDuplicates()
    per_student = (
        enrolled_pairs(enrolments)
        .join(courses.select("course_id"), "course_id", "left_semi")
        .groupBy("user_id")
        .agg(F.count("*").alias("k"))
    )
    return (
        students.join(per_student, "user_id", "left")
        .groupBy(F.coalesce("k", F.lit(0)).cast("long").alias("n_courses"))
        .agg(F.count("*").alias("n_students"))
    )


def silent_enrolled_students(
    enrolments: DataFrame, courses: DataFrame, messages: DataFrame, users: DataFrame
) -> DataFrame:
    """Per course: enrolled students and how many never posted in its channel."""
    students = users.filter(F.col("is_student")).select("user_id")
    pairs = (
        enrolled_pairs(enrolments)
        .join(students, "user_id", "left_semi")
        .join(courses.filter(F.col("channel_id").isNotNull()).select("course_id", "channel_id"), "course_id")
    )
    posted = messages.select("user_id", "channel_id").dropDuplicates().withColumn("_posted", F.lit(1))
    return (
        pairs.join(posted, ["user_id", "channel_id"], "left")
        .groupBy("course_id")
        .agg(
            F.count("*").alias("n_enrolled"),
            F.count(F.when(F.col("_posted").isNull(), 1)).alias("n_silent"),
        )
        .withColumn("silent_share", F.col("n_silent") / F.col("n_enrolled"))
    )


def course_engagement(courses: DataFrame, enrolments: DataFrame, messages: DataFrame) -> DataFrame:
    """Per course with a channel: students, messages, posters, messages per student."""
    linked = courses.filter(F.col("channel_id").isNotNull()).select("course_id", "channel_id")
    students = enrolments.groupBy("course_id").agg(F.countDistinct("user_id").alias("n_students"))
    chat = (
        messages.dropDuplicates()
        .groupBy("channel_id")
        .agg(F.count("*").alias("n_messages"), F.countDistinct("user_id").alias("n_posters"))
    )
    return (
        linked.join(students, "course_id", "left")
        .join(chat, "channel_id", "left")
        .select(
            "course_id",
            "channel_id",
            F.coalesce("n_students", F.lit(0)).cast("long").alias("n_students"),
            F.coalesce("n_messages", F.lit(0)).cast("long").alias("n_messages"),
            F.coalesce("n_posters", F.lit(0)).cast("long").alias("n_posters"),
        )
        .withColumn(
            "per_student",
            F.when(F.col("n_students") > 0, F.col("n_messages") / F.col("n_students")),
        )
    )


def unlinked_channels(channels: DataFrame, courses: DataFrame, messages: DataFrame) -> DataFrame:
    """Channels no course points at, with their distinct message counts."""
    linked = courses.filter(F.col("channel_id").isNotNull()).select("channel_id")
    counts = messages.dropDuplicates().groupBy("channel_id").agg(F.count("*").alias("n_messages"))
    return (
        channels.join(linked, "channel_id", "left_anti")
        .join(counts, "channel_id", "left")
        .select(
            "channel_id",
            "channel_name",
            F.coalesce("n_messages", F.lit(0)).cast("long").alias("n_messages"),
        )
    )
