"""Stored tables that change: known answers on small rows, all made up for the test."""

import os
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from platewise.operators.dimension import upsert_versions
from platewise.operators.keyed_table import KeyedTable
from platewise.operators.table_layout import ValuesLost, append_in_layout
from platewise.plans import stored_changes
from platewise.sources.feeds import read_feed
from platewise.streaming.rescue import ingest_user_events


def day(number):
    return datetime(2024, 5, number, tzinfo=timezone.utc)


def plain(frame):
    return sorted(map(repr, frame.collect()))


def files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


@pytest.fixture
def orders(spark, tmp_path):
    rows = spark.createDataFrame([(f"u{n % 40}" if n % 7 else None, n) for n in range(400)] + [("hot", n) for n in range(300)],
                                 "user_key string, n int")
    return KeyedTable(spark, f"{tmp_path}/orders", rows.schema, "user_key", folders=16).write(rows), rows


def test_lookups_find_all_rows_in_few_files(orders):
    table, rows = orders
    assert plain(table.rows()) == plain(rows)
    for keys in (["u3"], ["hot", "u1", "u1", None], ["nobody"], []):
        assert plain(table.find(keys)) == plain(rows.where(F.col("user_key").isin([key for key in keys if key])))
    found = table.find(["u3"])
    found.collect()
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 1 <= scan.metrics().apply("numFiles").value() <= len(files(table.path)) // 4


def test_updates_and_deletes_rewrite_only_their_folders(spark, orders):
    table, rows = orders
    before = files(table.path)
    keys = spark.createDataFrame([("u3",), ("u3",), ("nobody",), (None,)], "k string")
    assert table.update(keys, {"user_key": F.lit(None)}) == 1
    assert len(files(table.path) & before) >= len(before) * 3 // 4
    cleared = rows.withColumn("user_key", F.when(~F.col("user_key").eqNullSafe("u3"), F.col("user_key")))
    assert plain(table.rows()) == plain(cleared)
    assert table.update(keys, {"user_key": F.lit(None)}) == 0
    everyone = rows.select("user_key").distinct()
    table.delete(everyone)
    assert plain(table.rows()) == plain(cleared.where("user_key IS NULL"))
    assert table.delete(everyone) == 0


SNAPSHOTS = [(1, "A", 4.0, day(1)), (1, "A", 4.0, day(2)), (1, "a", 4.0, day(3)), (1, "a", None, day(4)), (1, "a", None, day(5)),
             (1, "A", 4.0, day(6)), (2, None, None, day(2)), (2, None, None, day(7)), (None, "x", 1.0, day(1))]
VERSIONS = {(1, "A", 4.0, False, day(1), day(3)), (1, "a", 4.0, False, day(3), day(4)), (1, "a", None, False, day(4), day(6)),
            (1, "A", 4.0, True, day(6), None), (2, None, None, True, day(2), None)}


@pytest.mark.parametrize("batches", [[(1, 9)], [(1, 4), (4, 9)], [(1, 3), (1, 3), (3, 5), (5, 9), (3, 5)]], ids=["one", "two", "repeated"])
def test_versions_do_not_depend_on_batches(spark, tmp_path, batches):
    rows = spark.createDataFrame(SNAPSHOTS, "id int, name string, rating double, valid_from timestamp")
    for first, end in batches:
        part = rows.where((F.col("valid_from") >= F.lit(day(first))) & (F.col("valid_from") < F.lit(day(end))))
        found = upsert_versions(f"{tmp_path}/dimension", part, ["id"], ["name", "rating"])
    found = found.select("id", "name", "rating", "is_current", *(F.unix_seconds(name) for name in ("valid_from", "valid_to")))
    seconds = {(*row[:4], *(time and int(time.timestamp()) for time in row[4:])) for row in VERSIONS}
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, seconds))


def test_deleted_users_leave_all_tables(spark, base, tmp_path):
    left = stored_changes.erase_deleted_users_job(spark, base, str(tmp_path))
    app, profile = (read_feed(spark, base, name) for name in ("app_user_changes", "profile_user_changes"))
    gone = {row[0] for row in stored_changes.deleted_users(app, profile).collect()}
    assert gone
    feed = read_feed(spark, base, "order_feed")
    assert plain(left) == plain(feed.withColumn("user_key", F.when(~F.col("user_key").isin(list(gone)), F.col("user_key"))))
    for name, raw, key in (("app_user_changes", app, stored_changes.USER_OF_CHANGE), ("profile_user_changes", profile, "cpf")):
        kept = KeyedTable(spark, f"{tmp_path}/{name}", raw.schema, key).rows()
        assert plain(kept) == plain(raw.where(~F.coalesce(F.expr(key).isin(list(gone)), F.lit(False))))


def test_layouts_merge_by_name(spark, tmp_path):
    layout = spark.createDataFrame([], "id int, kind string, price decimal(10,2), minutes int, green boolean").schema
    old = spark.createDataFrame([(2.675, "soup", 1, "x"), (None, None, 2, "y")], "price double, category string, id int, made string")
    new = spark.createDataFrame([(3, True, 5, "cake", Decimal("1.50")), (4, None, None, "tea", None)],
                                "id int, green boolean, minutes int, kind string, price decimal(10,2)")
    change = {"renamed": {"category": "kind"}, "defaults": {"green": F.lit(False)}}
    found = append_in_layout(old, new, f"{tmp_path}/table", layout, **change)
    assert sorted(map(tuple, found.collect())) == [
        (1, "soup", Decimal("2.68"), None, False), (2, None, None, None, False), (3, "cake", Decimal("1.50"), 5, True),
        (4, "tea", None, None, False)]
    with pytest.raises(ValuesLost):
        append_in_layout(old.withColumn("price", F.lit(1e12)), new, f"{tmp_path}/other", layout, **change)


def test_unexpected_fields_are_rescued(spark, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    (feed / "1.json").write_text('{"user_id":1,"cpf":"a","sequenceNum":5,"dt_current_timestamp":"2024-05-01T10:00:00.123456Z"}\n'
                                 '{"user_identifier":"b","User_id":7,"user_id":"seven","email":null}\n')
    ingest_user_events(spark, str(feed), f"{tmp_path}/out")
    (feed / "2.json").write_text('no object\n{"zip":{"b":1,"a":[2,null]},"city":"Olinda","area":1.5}\n{"user_id":1,"cpf":"a"}\n')
    found = ingest_user_events(spark, str(feed), f"{tmp_path}/out")
    rows = found.select("user_id", "cpf", "city", F.unix_micros("dt_current_timestamp"), "_rescued_data").collect()
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, [
        (1, "a", None, 1714557600123456, None), (None, None, None, None, '{"User_id":7,"user_id":"seven","user_identifier":"b"}'),
        (None, None, None, None, "no object"), (None, None, "Olinda", None, '{"area":1.5,"zip":{"a":[2,null],"b":1}}'),
        (1, "a", None, None, None)]))
    assert found.where("source_file LIKE '%/1.json'").count() == 2
