"""Fixed schemas of the platform's tables and logs.

Timestamps are TIMESTAMP_NTZ (wall-clock time, no zone) and ids are 64-bit.
"""

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
I = T.IntegerType()
B = T.BooleanType()
NTZ = T.TimestampNTZType()
D = T.DoubleType()
BIN = T.BinaryType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Exported database tables.
USERS = _struct(("user_id", L), ("username", S), ("password", S), ("name", S), ("is_student", B))
CHANNELS = _struct(("channel_id", L), ("channel_name", S))
COURSES = _struct(
    ("course_id", L),
    ("course_name", S),
    ("course_owner", L),
    ("max_number_of_students", I),
    ("duration", NTZ),
    ("channel_id", L),
)
ENROLMENTS = _struct(("user_id", L), ("course_id", L))
MESSAGES = _struct(("channel_id", L), ("user_id", L), ("ts", NTZ), ("content", S))
SESSIONS = _struct(("user_id", L), ("uuid", BIN), ("ts", NTZ))

# Raw logs received by the services.
ACCESS_LOG = _struct(
    ("event_id", L),
    ("ts", NTZ),
    ("service", S),
    ("method", S),
    ("path", S),
    ("status", I),
    ("seconds", D),
    ("user_id", L),
    ("action", S),
    ("token", S),
)
AUTH_REQUESTS = _struct(
    ("request_id", L),
    ("ts", NTZ),
    ("service", S),
    ("kind", S),
    ("username", S),
    ("password", S),
    ("name", S),
)
COURSE_FORMS = _struct(
    ("request_id", L),
    ("ts", NTZ),
    ("course_owner", L),
    ("course_name", S),
    ("date", S),
    ("max_students", S),
    ("channel_name", S),
)
ENROL_REQUESTS = _struct(("request_id", L), ("ts", NTZ), ("user_id", L), ("course_id", L))
CHAT_EVENTS = _struct(
    ("event_id", L),
    ("ts", NTZ),
    ("kind", S),
    ("token", S),
    ("user_id", L),
    ("course_id", L),
    ("channel_id", L),
    ("payload", S),
)

EXPORTED = {
    "users": USERS,
    "channels": CHANNELS,
    "courses": COURSES,
    "enrolments": ENROLMENTS,
    "messages": MESSAGES,
    "sessions": SESSIONS,
}
LOGS = {
    "access_log": ACCESS_LOG,
    "auth_requests": AUTH_REQUESTS,
    "course_forms": COURSE_FORMS,
    "enrol_requests": ENROL_REQUESTS,
    "chat_events": CHAT_EVENTS,
}
ALL = {**EXPORTED, **LOGS}

# Primary keys, in key-text order.
PRIMARY_KEYS = {
    "users": ["user_id"],
    "channels": ["channel_id"],
    "courses": ["course_id"],
    "enrolments": ["user_id", "course_id"],
    "messages": ["user_id", "channel_id", "ts"],
    "sessions": ["user_id"],
}
# Columns that may never be NULL: the key columns and the session token.
REQUIRED = {**PRIMARY_KEYS, "sessions": ["user_id", "uuid"]}
# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("courses", "course_owner", "users", "user_id"),
    ("courses", "channel_id", "channels", "channel_id"),
    ("enrolments", "user_id", "users", "user_id"),
    ("enrolments", "course_id", "courses", "course_id"),
    ("sessions", "user_id", "users", "user_id"),
    ("messages", "user_id", "users", "user_id"),
    ("messages", "channel_id", "channels", "channel_id"),
]
