"""Tokens over time, the database restored from an export, and the export of personal data."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from coursegrid.functions.text import fold_text
from coursegrid.operators import restore, token_history
from coursegrid.plans import access, integrity
from coursegrid.sources import schemas
from coursegrid.sources.tables import Tables
from tests.conftest import table_dir
from tests.oracle import assert_same, duck

PARENTS = {(child, column): parent for child, column, parent, _ in schemas.FOREIGN_KEYS}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_token_joins_match_sql(spark, data):
    path = table_dir(data)
    assert_same(access.past_token_joins(spark, path), duck(path), access.PAST_TOKEN_JOINS_SQL)


def test_each_way_a_token_ends(spark):
    """Users, tokens and times are made up for the test."""
    at = lambda seconds: dt.datetime(2026, 3, 1, 12) + dt.timedelta(seconds=seconds)
    text = lambda n: f"{n:08x}-0000-0000-0000-000000000000"
    log = [(1, 0, 5, "login", text(1)), (2, 100, 5, "login", text(2)), (3, 400, 5, "request", None), (4, 701, 5, "request", None),
           (5, 800, 5, "login", text(3)), (6, 900, 5, "logout", None), (7, 301, 6, "request", None), (8, 1000, 5, "login", "no token")]
    joins = [(1, 99, text(1)), (2, 100, text(1)), (3, 700, text(2)), (4, 701, text(2)), (5, 950, text(3)), (6, 5, text(9)), (7, 301, text(9)), (8, 5, text(8)), (9, 5, "junk"), (10, 5, None)]
    entries = spark.createDataFrame([(e, at(s), u, a, t) for e, s, u, a, t in log], "event_id long, ts timestamp_ntz, user_id long, action string, token string")
    events = spark.createDataFrame([(e, at(s), "join", t, None) for e, s, t in joins], "event_id long, ts timestamp_ntz, kind string, token string, user_id long")
    stored = spark.createDataFrame([(6, bytes.fromhex(text(9).replace("-", "")), at(0))], schemas.SESSIONS)
    rows = token_history.past_token_joins(events, stored, entries).collect()
    assert {r.event_id: tuple(r[1:]) for r in rows} == {
        1: (5, "current", None), 2: (5, "replaced", at(100)), 3: (5, "current", None), 4: (5, "expired", at(701)), 5: (5, "logged_out", at(900)),
        6: (6, "current", None), 7: (6, "expired", at(301)), 8: (None, "unknown", None), 9: (None, "malformed", None), 10: (None, "malformed", None),
    }


def restored_one_by_one(path):
    """(table, old id) -> (new id, reason), from a plain loop over the rows in order of id."""
    con, accepted, found = duck(path), {}, {}
    for name, key in restore.NUMBERED.items():
        rows = con.execute(f"SELECT DISTINCT * FROM {name} ORDER BY {key}").df().astype(object)
        accepted[name], names = {}, set()
        for row in rows.where(rows.notna(), None).to_dict("records"):
            label = fold_text(row.get({"users": "username", "courses": "course_name"}.get(name)))
            reason = None
            if any(isinstance(v, str) and len(v) > 255 for v in row.values()):
                reason = "too_long"
            elif any(row[c] is not None and row[c] not in accepted[p] for (t, c), p in PARENTS.items() if t == name):
                reason = "no_parent"
            elif label is not None and label in names:
                reason = "taken"
            else:
                names.add(label)
                accepted[name][row[key]] = len(accepted[name]) + 1
            found[name, row[key]] = (accepted[name].get(row[key]), reason)
    return found


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_restored_tables_hold_together(spark, tmp_path, data):
    path = table_dir(data)
    rows = integrity.database_restore(spark, path, out_dir=str(tmp_path)).collect()
    expected = restored_one_by_one(path)
    assert {(r.table_name, r.old_id): (r.new_id, r.reason) for r in rows} == expected and len(rows) == len(expected)
    kept = {name: spark.read.parquet(str(tmp_path / "accepted" / f"{name}.parquet")) for name in schemas.EXPORTED}
    for name, table in kept.items():
        refused = spark.read.parquet(str(tmp_path / "refused" / f"{name}.parquet"))
        assert table.count() + refused.count() == Tables(spark, path)[name].distinct().count() and not refused.filter("reason IS NULL").count()
        assert table.select(schemas.PRIMARY_KEYS[name]).distinct().count() == table.count()
    for child, column, parent, key in schemas.FOREIGN_KEYS:
        assert not kept[child].filter(F.col(column).isNotNull()).join(kept[parent].select(F.col(key).alias(column)), column, "left_anti").count()


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_every_record_goes_to_its_account_alone(spark, tmp_path, data):
    path, con = table_dir(data), duck(table_dir(data))
    assert_same(integrity.personal_data_export(spark, path, out_dir=str(tmp_path)), con, integrity.PERSONAL_DATA_EXPORT_SQL)
    for name in schemas.ALL:
        if name != "channels":
            columns = spark.read.parquet(str(tmp_path / f"{name}.parquet")).columns
            assert set(columns) == {"account", *schemas.ALL[name].names} - {"password"}
