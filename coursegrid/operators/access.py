"""Login and chat access: credentials, session tokens and channel membership.

Every lookup the services did one request at a time becomes an equi-join of a
table of requests against a de-duplicated side table, so each request keeps
exactly one output row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursegrid.functions.text import fold
from coursegrid.functions.tokens import token_bytes, token_hex
from coursegrid.functions.timefmt import epoch_micros
from coursegrid.operators.ordered import running_total


def login_attempts(auth_requests: DataFrame) -> DataFrame:
    """Login form posts with the folded username, password hash and role asked for."""
    return auth_requests.filter(F.col("kind") == "login").select(
        "request_id",
        "ts",
        "service",
        "username",
        fold("username").alias("folded"),
        F.sha2(F.col("password"), 256).alias("pw_hash"),
        (F.col("service") == "student").alias("role"),
    )


def account_keys(users: DataFrame) -> DataFrame:
    """Accounts keyed by folded username, stored hash and role."""
    return users.select(
        "user_id", "name", fold("username").alias("folded"), F.col("password").alias("pw_hash"), F.col("is_student").alias("role")
    )


def verify_credentials(auth_requests: DataFrame, users: DataFrame) -> DataFrame:
    """One row per login attempt: the matching account with the lowest id, or NULLs.

    NULL usernames, passwords or roles never match (equi-join semantics)."""
    best = (
        account_keys(users)
        .filter(F.col("folded").isNotNull() & F.col("pw_hash").isNotNull() & F.col("role").isNotNull())
        .groupBy("folded", "pw_hash", "role")
        .agg(F.min(F.struct("user_id", "name")).alias("_m"))
    )
    return login_attempts(auth_requests).join(best, ["folded", "pw_hash", "role"], "left").select(
        "request_id", F.col("_m.user_id").alias("user_id"), F.col("_m.name").alias("name")
    )


def login_outcomes(auth_requests: DataFrame, users: DataFrame) -> DataFrame:
    """Every login attempt's outcome: ok, missing, unknown_user, wrong_role or wrong_password."""
    accounts = account_keys(users).filter(F.col("folded").isNotNull())
    names = accounts.select("folded").dropDuplicates().withColumn("_known", F.lit(True))
    by_password = accounts.groupBy("folded", "pw_hash").agg(
        F.max(F.coalesce(F.col("role"), F.lit(False))).alias("_has_student"),
        F.max(F.coalesce(~F.col("role"), F.lit(False))).alias("_has_prof"),
    )
    a = login_attempts(auth_requests).join(names, "folded", "left").join(by_password, ["folded", "pw_hash"], "left")
    role_ok = F.when(F.col("role"), F.col("_has_student")).otherwise(F.col("_has_prof"))
    outcome = (
        F.when(F.col("username").isNull() | F.col("pw_hash").isNull(), "missing")
        .when(F.col("_known").isNull(), "unknown_user")
        .when(F.coalesce(role_ok, F.lit(False)), "ok")
        .when(F.col("_has_student").isNotNull(), "wrong_role")
        .otherwise("wrong_password")
    )
    return a.select("request_id", "ts", "service", outcome.alias("outcome"))


def failed_login_bursts(
    auth_requests: DataFrame, users: DataFrame, window_seconds: int = 600, min_failures: int = 5
) -> DataFrame:
    """Folded usernames whose failed logins reach ``min_failures`` within
    ``window_seconds``.

    The count for a failed attempt at t is C(t + window) - C(t-), where C is the
    running count of the username's failures.  Both are running totals over one
    ordered stream of attempt rows and probe rows, sliced by hour so that a
    username under attack does not land in a single task.
    """
    matched = verify_credentials(auth_requests, users)
    failed = (
        login_attempts(auth_requests)
        .filter(F.col("username").isNotNull())
        .join(matched.filter(F.col("user_id").isNotNull()).select("request_id"), "request_id", "left_anti")
        .select("request_id", "folded", "ts", epoch_micros("ts").alias("t"))
    )
    w = int(window_seconds) * 1_000_000
    # kind 0: probe before the attempts at the same instant (counts ts < t)
    # kind 1: the attempt itself; kind 2: probe after attempts at t + window
    points = (
        failed.select("folded", "t", F.lit(1).alias("kind"), "request_id", F.lit(1).alias("v"))
        .unionByName(failed.select("folded", "t", F.lit(0).alias("kind"), "request_id", F.lit(0).alias("v")))
        .unionByName(
            failed.select("folded", (F.col("t") + F.lit(w)).alias("t"), F.lit(2).alias("kind"), "request_id", F.lit(0).alias("v"))
        )
    )
    hour = F.floor(F.col("t") / F.lit(3_600_000_000)).cast("long")
    counted = running_total(points, ["folded"], ["t", "kind", "request_id"], hour, F.col("v").cast("long"), "c")
    per_attempt = counted.filter(F.col("kind") != 1).groupBy("request_id").agg(
        (F.max(F.when(F.col("kind") == 2, F.col("c"))) - F.max(F.when(F.col("kind") == 0, F.col("c")))).alias("n_in_window")
    )
    scored = failed.join(per_attempt, "request_id")
    return (
        scored.groupBy("folded")
        .agg(
            F.max("n_in_window").alias("max_failures"),
            F.min_by("ts", F.struct((-F.col("n_in_window")).alias("a"), F.col("ts").alias("b"))).alias("first_ts"),
            F.count("*").alias("n_failed_total"),
        )
        .filter(F.col("max_failures") >= F.lit(min_failures))
    )


def session_lookup(sessions: DataFrame) -> DataFrame:
    """Sessions keyed by token bytes; a token shared by two sessions resolves to
    the lower user id so that every request keeps one row."""
    return sessions.filter(F.col("uuid").isNotNull()).groupBy("uuid").agg(F.min("user_id").alias("user_id"))


def chat_joins(chat_events: DataFrame) -> DataFrame:
    """Chat join events, each event_id once."""
    return chat_events.filter(F.col("kind") == "join").dropDuplicates(["event_id"])


def resolve_tokens(joins: DataFrame, sessions: DataFrame) -> DataFrame:
    """Adds token_hex (NULL when malformed) and the user_id owning that session."""
    return joins.drop("user_id").withColumn("token_hex", token_hex("token")).withColumn("uuid", token_bytes("token")).join(
        session_lookup(sessions), "uuid", "left"
    ).drop("uuid")


def membership_flags(resolved: DataFrame, enrolments: DataFrame, courses: DataFrame) -> DataFrame:
    """Adds ``enrolled`` (user enrolled in course_id), ``course_channel`` (the
    course has that channel) and ``owner`` (the user owns it)."""
    pairs = enrolments.select("user_id", "course_id").dropDuplicates().withColumn("enrolled", F.lit(True))
    course_channel = courses.select("course_id", "channel_id", F.col("course_owner").alias("_owner")).dropDuplicates(
        ["course_id", "channel_id"]
    ).withColumn("course_channel", F.lit(True))
    return (
        resolved.join(pairs, ["user_id", "course_id"], "left")
        .join(course_channel, ["course_id", "channel_id"], "left")
        .withColumn("enrolled", F.coalesce("enrolled", F.lit(False)))
        .withColumn("course_channel", F.coalesce("course_channel", F.lit(False)))
        .withColumn("owner", F.coalesce(F.col("_owner") == F.col("user_id"), F.lit(False)))
        .drop("_owner")
    )


def course_membership(chat_events: DataFrame, sessions: DataFrame, enrolments: DataFrame, courses: DataFrame) -> DataFrame:
    """1 when the join's user is enrolled in the course and the channel is the
    course's, else 0; exactly one row per join."""
    flags = membership_flags(resolve_tokens(chat_joins(chat_events), sessions), enrolments, courses)
    n = F.when(F.col("user_id").isNotNull() & F.col("enrolled") & F.col("course_channel"), 1).otherwise(0)
    return flags.select("event_id", "user_id", n.cast("int").alias("n"))


def chat_admission_audit(
    chat_events: DataFrame, sessions: DataFrame, enrolments: DataFrame, courses: DataFrame, users: DataFrame
) -> DataFrame:
    """Every chat join: token owner, admitted (token known: the service's
    membership check never refuses), entitled (member or owner of the course
    whose channel it is) and the reason when not entitled."""
    flags = membership_flags(resolve_tokens(chat_joins(chat_events), sessions), enrolments, courses)
    admitted = F.col("user_id").isNotNull()
    entitled = admitted & F.col("course_channel") & (F.col("enrolled") | F.col("owner"))
    reason = (
        F.when(F.col("token_hex").isNull(), "bad_token")
        .when(~admitted, "unknown_token")
        .when(~entitled, "not_member")
    )
    return flags.join(users.select("user_id", "name"), "user_id", "left").select(
        "event_id", "user_id", "course_id", "channel_id", "name",
        admitted.alias("admitted"), entitled.alias("entitled"), reason.alias("reason"),
    )


def unentitled_admissions_by_course(audit: DataFrame) -> DataFrame:
    return audit.groupBy("course_id").agg(
        F.count("*").alias("n_joins"),
        F.count(F.when(F.col("admitted"), 1)).alias("n_admitted"),
        F.count(F.when(F.col("admitted") & ~F.col("entitled"), 1)).alias("n_unentitled"),
    )


def token_format_audit(chat_events: DataFrame, sessions: DataFrame) -> DataFrame:
    from coursegrid.functions.tokens import token_form

    resolved = resolve_tokens(chat_joins(chat_events), sessions)
    return resolved.groupBy(token_form("token").alias("form"), F.col("user_id").isNotNull().alias("resolved")).agg(
        F.count("*").alias("n")
    )


def display_names(chat_events: DataFrame, users: DataFrame) -> DataFrame:
    posts = chat_events.filter(F.col("kind") == "post").dropDuplicates(["event_id"])
    return posts.join(users.select("user_id", "name"), "user_id", "left").select(
        "event_id", "user_id", "channel_id", "name"
    )


def login_success_rate_daily(auth_requests: DataFrame, users: DataFrame) -> DataFrame:
    matched = verify_credentials(auth_requests, users)
    attempts = auth_requests.filter(F.col("kind") == "login").select("request_id", "ts", "service")
    return (
        attempts.join(matched, "request_id")
        .groupBy(F.to_date("ts").alias("day"), "service")
        .agg(F.count("*").alias("n_attempts"), F.count("user_id").alias("n_success"))
        .withColumn("success_rate", F.col("n_success") / F.col("n_attempts"))
    )


def duplicate_form_submits(auth_requests: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Posts repeating an earlier identical form (NULLs equal) within the window.

    For each post, the smallest request_id among identical forms whose ts lies
    within the window is found with a range window; the post is a repeat when
    that id is smaller than its own.  Rows are sliced by window-sized time
    buckets (each slice also sees copies of its neighbours' rows), so identical
    forms sent many times do not meet in one task and no pairs are built.
    """
    form = ["service", "kind", "username", "password", "name"]
    w = int(window_seconds) * 1_000_000
    base = auth_requests.select("request_id", *form, epoch_micros("ts").alias("t")).withColumn(
        "_b", F.floor(F.col("t") / F.lit(max(w, 1))).cast("long")
    )
    copies = base.withColumn("_shift", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))).select(
        "request_id", *form, "t", (F.col("_b") + F.col("_shift")).alias("_slice"), (F.col("_shift") == 0).alias("_own")
    )
    frame = Window.partitionBy(*form, "_slice").orderBy("t").rangeBetween(-w, w)
    first = copies.withColumn("_first", F.min("request_id").over(frame)).filter(F.col("_own"))
    return first.filter(F.col("_first") < F.col("request_id")).select(
        "request_id", F.col("_first").alias("first_request_id"), "kind"
    )
