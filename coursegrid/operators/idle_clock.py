"""Logins that the services end at once, because logging in leaves the idle clock of
the visit before.

The services keep a clock, the time of the last request made while logged in.  A
request made while logged in ends the login if the clock, read modulo one day, is
over the limit, and sets the clock.  Whether a user is logged in thus depends on the
clock, and the clock on when they were logged in.  So a user's requests are cut into
hours, and each hour is first replayed for every state in which it may begin.  That
takes few states: an hour looks at the clock it begins with once at most, and from
then on there are two ways to go on.  The hours' results are then chained, and at
last every hour is replayed alone from the state in which it truly began."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegrid.functions.timefmt import epoch_micros, to_hour
from coursegrid.sources.sinks import ensure_checkpoint_dir

DAY = 86_400
KEY = ["service", "user_id"]
SLICE = [*KEY, "hour"]
#: What a request does besides keeping a login alive.
NOTHING, LOGIN, LOGOUT = 0, 1, 2


class State(NamedTuple):
    inside: int = 0
    clock: int | None = None  # microseconds
    opened: int | None = None  # when the login was opened, if by the request before


def expires(clock: int | None, ts: int, limit: int) -> bool:
    return clock is not None and (ts - clock) // 1_000_000 % DAY > limit


def act(inside: bool, clock: int | None, ts: int, mark: int) -> State:
    """The state after a request, once expiry is settled."""
    if mark == LOGIN and not inside:
        return State(1, clock, ts)
    return State(int(inside and mark != LOGOUT), clock)


def step(state: State, ts: int, mark: int, limit: int) -> State:
    if state.inside:
        return act(not expires(state.clock, ts, limit), ts, ts, mark)
    return act(False, state.clock, ts, mark)


class Course:
    """An hour's result for a user who begins it logged in, or out.

    Until a request looks at the clock there is one state; then `read` is that
    request's time, and there are two, after an expired and after a live login."""

    def __init__(self, inside: int):
        self.state, self.read, self.ways = State(inside), None, None

    def step(self, ts: int, mark: int, limit: int) -> None:
        if self.read is not None:
            self.ways = [step(way, ts, mark, limit) for way in self.ways]
        elif self.state.inside:
            self.read, self.ways = ts, [act(False, ts, ts, mark), act(True, ts, ts, mark)]
        else:
            self.state = act(False, None, ts, mark)

    def pack(self) -> list[int | None]:
        ways = self.ways or [self.state, self.state]
        return [self.read, *ways[0], *ways[1]]


def finish(course: list[int | None], state: State, limit: int) -> State:
    """The state after an hour that began in `state`, from its packed course."""
    read, expired, live = course[0], State(*course[1:4]), State(*course[4:7])
    if read is None:
        return live._replace(clock=state.clock)
    return expired if expires(state.clock, read, limit) else live


def _rows(batches: Iterable[pa.RecordBatch], columns: list[str]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    part = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


_HOUR = [("service", pa.string()), ("user_id", pa.int64()), ("hour", pa.int64())]


def hour_courses(events: DataFrame, limit: int) -> DataFrame:
    """Each hour's course for users who begin it logged out and logged in."""

    def replay(batches):
        def hours():
            at, out, inside = None, None, None
            for *key, ts, mark in _rows(batches, [*SLICE, "us", "mark"]):
                if key != at:
                    if at:
                        yield (*at, out.pack(), inside.pack())
                    at, out, inside = key, Course(0), Course(1)
                out.step(ts, mark, limit)
                inside.step(ts, mark, limit)
            if at:
                yield (*at, out.pack(), inside.pack())

        yield from _batches(hours(), pa.schema([*_HOUR, ("out", pa.list_(pa.int64())), ("inside", pa.list_(pa.int64()))]))

    in_order = events.sortWithinPartitions(*SLICE, "us", "event_id")
    return in_order.mapInArrow(replay, "service string, user_id long, hour long, out array<long>, inside array<long>")


def hour_starts(courses: DataFrame, limit: int) -> DataFrame:
    """The state in which each user truly began each hour."""

    def chain(batches):
        def hours():
            at, state = None, State()
            for service, user_id, hour, out, inside in _rows(batches, [*SLICE, "out", "inside"]):
                if (service, user_id) != at:
                    at, state = (service, user_id), State()
                yield service, user_id, hour, list(state)
                state = finish(inside if state.inside else out, state, limit)

        yield from _batches(hours(), pa.schema([*_HOUR, ("start", pa.list_(pa.int64()))]))

    by_user = courses.repartition(*KEY).sortWithinPartitions(*SLICE)
    return by_user.mapInArrow(chain, "service string, user_id long, hour long, start array<long>")


def opened_and_cut(events: DataFrame, starts: DataFrame, limit: int) -> DataFrame:
    """A row for every opened login and a further one (`cut`) if it was cut: service,
    user_id and the login's time."""

    def replay(batches):
        def logins():
            at, state = None, State()
            for service, user_id, hour, ts, mark, start in _rows(batches, [*SLICE, "us", "mark", "start"]):
                if (service, user_id, hour) != at:
                    at, state = (service, user_id, hour), State(*start)
                login = state.opened
                if login is not None and expires(state.clock, ts, limit) and (ts - login) // 1_000_000 <= limit:
                    yield service, user_id, login, True
                state = step(state, ts, mark, limit)
                if state.opened is not None:
                    yield service, user_id, ts, False

        yield from _batches(logins(), pa.schema([*_HOUR[:2], ("us", pa.int64()), ("cut", pa.bool_())]))

    in_order = events.join(starts, SLICE).sortWithinPartitions(*SLICE, "us", "event_id")
    return in_order.mapInArrow(replay, "service string, user_id long, us long, cut boolean")


def logins_cut_by_idle_clock(log: DataFrame, limit: int = 300) -> DataFrame:
    """Per service and day of the login: opened logins, those cut by the next request
    though ``limit`` seconds had not passed, and the users that this befell."""
    ensure_checkpoint_dir(log.sparkSession)
    leaves = (F.col("action") == "logout") | F.col("path").isin("/login", "/register")
    mark = F.when(F.col("action") == "login", LOGIN).when(leaves, LOGOUT).otherwise(NOTHING)
    used = log.filter(F.col("service").isin("student", "professor") & F.col("user_id").isNotNull())
    events = used.select(*KEY, F.floor(epoch_micros(to_hour("ts")) / 3_600_000_000).cast("long").alias("hour"), epoch_micros("ts").alias("us"), "event_id", mark.alias("mark"))
    events = events.repartition(*SLICE).dropDuplicates([*SLICE, "event_id"]).checkpoint()
    logins = opened_and_cut(events, hour_starts(hour_courses(events, limit), limit), limit)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("us") / (DAY * 1_000_000)).cast("int"))
    by_user = logins.groupBy("service", day.alias("day"), "user_id").agg(F.count_if(~F.col("cut")).alias("opened"), F.count_if("cut").alias("cut"))
    return by_user.groupBy("service", "day").agg(
        F.sum("opened").alias("n_logins"), F.sum("cut").alias("n_cut"), F.count_if(F.col("cut") > 0).alias("n_users_cut")
    )
