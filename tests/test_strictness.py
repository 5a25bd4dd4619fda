"""Payloads that are not JSON, and table files with another schema."""

import pytest

from coursegrid.functions.payloads import parse_payload
from coursegrid.sources import schemas
from coursegrid.sources.tables import SchemaMismatch, load_tables


@pytest.mark.parametrize(
    ("payload", "expected"),
    [
        ('{"message": "a"}', (True, "a")),
        ('{"message": "a"} junk', (False, None)),
        ('{"message": "a"}}', (False, None)),
        ('{"message": "a", "x": 1, "x": 2}', (True, "a")),
        ('{"message": NaN}', (False, None)),
        ('{"message": 5}', (True, None)),
        ('{"message": null}', (True, None)),
        ('{"message": ""}', (True, "")),
        ('["message"]', (True, None)),
        ("", (False, None)),
        (None, (False, None)),
    ],
)
def test_payloads(payload, expected):
    assert parse_payload(payload) == expected


@pytest.mark.parametrize("columns", ["cast(channel_id AS int) AS channel_id, channel_name", "channel_id"])
def test_each_file_is_checked(spark, tmp_path, columns):
    folder = str(tmp_path / "channels.parquet")
    rows = spark.createDataFrame([(1, "a")], schemas.ALL["channels"])
    rows.write.parquet(folder)
    assert load_tables(spark, str(tmp_path), ["channels"])["channels"].count() == 1
    rows.selectExpr(*columns.split(", ")).write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch):
        load_tables(spark, str(tmp_path), ["channels"])
