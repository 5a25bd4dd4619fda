"""Large tables must not pile up in single tasks."""

from coursegrid.operators import visits
from coursegrid.operators.integrity import orphan_rows
from coursegrid.plans import catalog
from coursegrid.sources.tables import load_tables
from tests.conftest import table_dir


def test_events_are_not_merged_into_few_partitions(spark):
    # Made-up events: one request of each user.
    events = spark.range(200).selectExpr("id AS event_id", "id AS user_id", "TIMESTAMP_NTZ'2026-01-05 10:00:00' AS ts", "'request' AS action")
    assert visits.by_user_hour(events).rdd.getNumPartitions() >= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_rows_with_references_are_not_sorted(spark, capsys):
    orphan_rows(load_tables(spark, table_dir("sf0.001"))).explain()
    assert "Sort" not in capsys.readouterr().out


def test_catalog_pairs_are_not_shuffled(spark, capsys):
    catalog.catalog_refresh_for_browsers(spark, table_dir("sf0.001")).explain()
    above, joined = capsys.readouterr().out.split("Join", 1)
    assert "Exchange" not in above and "_bucket" in joined.split("\n")[0]
