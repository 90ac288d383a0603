"""Order facts, timelines, order lines, linked accounts and predicted delivery times, on the tables and on made-up rows."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.ml import PipelineModel

from platewise.operators.as_of import join_changes, join_snapshots
from platewise.operators.components import linked_groups
from platewise.operators.partition_change import MOVED, RegroupedTable
from platewise.plans import delivery_model, linked_accounts, order_facts, order_lines
from platewise.plans import order_facts_sql as f
from platewise.plans import order_lines_sql as q
from platewise.session import work_path
from tests.oracle import compare, duck

CASES = [
    (order_facts.fact_orders_job, f.FACT_ORDERS_SQL, ["order_id"]),
    (order_facts.order_timeline_job, f.ORDER_TIMELINE_SQL, ["order_id"]),
    (order_lines.products_ordered_together_job, q.PRODUCTS_ORDERED_TOGETHER_SQL, order_lines.PRODUCT),
    (order_lines.stock_runout_job, q.STOCK_RUNOUT_SQL, order_lines.PRODUCT),
    (linked_accounts.linked_accounts_job, linked_accounts.LINKED_ACCOUNTS_SQL, ["cpf"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[case[0].__name__ for case in CASES])
def test_matches_sql(spark, base, job, sql, key):
    found = job(spark, base)
    assert found.count() == found.select(*key).distinct().count() > 0
    compare(found, duck(base), sql, key=key, tol=1e-6)


def at(minute):
    return datetime(2024, 5, 1, tzinfo=timezone.utc) + timedelta(minutes=minute)


def test_as_of_joins_equal_a_search_of_all_rows(spark):
    """Most rows have one key, so it spans many ranges."""
    draw = random.Random(5)
    keys = ["hot"] * 8 + ["a", "b", None]
    rows = [(i, draw.choice(keys), at(draw.randrange(300))) for i in range(400)]
    changes = [(draw.choice(keys), at(draw.randrange(300)), draw.randrange(50), draw.choice(["x", "y", None])) for _ in range(120)]
    left = spark.createDataFrame(rows, "id long, k string, t timestamp")
    right = spark.createDataFrame(changes, "c string, since timestamp, rank long, v string")

    def order(change, *first):
        return *first, change[1], change[2], change[3] is not None, change[3] or ""

    by_rank, by_time = {}, {}
    for i, key, time in rows:
        known = [c for c in changes if key is not None and c[0] == key and c[1] <= time]
        by_rank[i] = max(known, key=lambda c: order(c, c[2]))[1:] if known else None
        by_time[i] = max(known, key=order)[2:] if known else (None, None)
    ranked = join_changes(left, "k", "t", right, "c", "since", ["rank"], "change").select("id", "change.since", "change.rank", "change.v").collect()
    assert len(ranked) == len(rows)
    found = {r.id: (r.since.astimezone(timezone.utc), r.rank, r.v) if r.since else None for r in ranked}
    assert found == by_rank
    latest = join_snapshots(left, "k", "t", right, "c", "since", {"rank": "rank", "v": "v"}).collect()
    assert len(latest) == len(rows) and {r.id: (r.rank, r.v) for r in latest} == by_time


def test_linked_groups_of_chains_hubs_and_rings(spark):
    names = [f"{i:03}" for i in range(260)]
    random.Random(3).shuffle(names)
    chain, hub, ring = names[:120], names[120:200], names[200:250]
    links = list(zip(chain, chain[1:])) + [(hub[0], other) for other in hub[1:]] + list(zip(ring, ring[1:] + ring[:1])) + [("z", "z")]
    found = dict(map(tuple, linked_groups(spark.createDataFrame(links + links[:9], "a string, b string")).collect()))
    assert found == {name: min(group) for group in (chain, hub, ring) for name in group}
    assert linked_groups(spark.createDataFrame([], "a string, b string")).count() == 0


def test_accounts_linked_through_old_contacts(spark):
    """The accounts are made up for this test."""
    app = [("c1", None, " Ana@X.com ", "11 5"), ("c1", None, "new@x.com", None), (None, "c2", "ana@x.com", "(22)"), ("c3", "c9", "", "+22"),
           (None, None, "ana@x.com", "1"), ("c4", None, None, "--"), ("c5", None, "115", "")]
    profile = [("c6", "1-15"), ("c7", None), (None, "22"), ("c4", "x")]
    found = linked_accounts.linked_accounts(spark.createDataFrame(app, "cpf string, user_identifier string, email string, phone_number string"),
                                            spark.createDataFrame(profile, "cpf string, phone_number string"))
    assert sorted(map(tuple, found.collect())) == [("c1", "c1", 4), ("c2", "c1", 4), ("c3", "c1", 4), ("c4", "c4", 1), ("c5", "c5", 1),
                                                  ("c6", "c1", 4), ("c7", "c7", 1)]


def test_joins_of_feeds_stored_by_order_move_no_rows(spark, base):
    plan = order_facts.order_timeline_job(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_products_of_struck_lines_and_large_orders(spark):
    menu = [f"p{i:03}" for i in range(150)]
    lines = [("big", 1, product, 1) for product in menu] + [("o1", 1, "p001", 2), ("o1", 1, "p001", None), ("o1", 1, "p099", None), ("o2", 1, "p099", 0),
             ("o2", 1, "p001", 1), ("o3", 2, "p001", 1), ("o3", 1, "p002", 1), ("o4", 2, "p005", -1)]
    found = {row[:2]: tuple(row[2:]) for row in order_lines.products_ordered_together(
        spark.createDataFrame(lines, "order_id string, restaurant_id long, product_id string, quantity long")).collect()}
    assert found[1, "p001"] == (3, ["p099", "p000", "p002"], [2, 1, 1])
    assert found[1, "p002"] == (2, ["p000", "p001", "p003"], [1, 1, 1])
    assert found[2, "p001"] == (1, [], []) and len(found) == 151


def test_stock_runs_out(spark):
    stock = [("s1", 1, "a", 100, at(0)), ("s2", 1, "a", 50, at(10)), ("s3", 1, "a", 60, at(10)), ("s4", 1, "b", None, at(0)),
             ("s5", 1, "c", 5, at(0)), ("s6", 1, "d", 3, at(0))]
    lines = [(1, 1, "a", 7, at(5)), (2, 1, "a", 4, at(11)), (2, 1, "a", 4, at(11)), (3, 1, "b", 14, at(1)), (4, 1, "d", 4, at(20)), (5, 1, "a", 9, at(21)),
             (6, 1, "a", None, at(12)), (7, 1, "c", 2, at(-28 * 1440))]
    found = order_lines.stock_runout(spark.createDataFrame(stock, "stock_id string, restaurant_id long, product_id string, quantity_available long, last_updated timestamp"),
                                     spark.createDataFrame(lines, "line_id long, restaurant_id long, product_id string, quantity long, dt_current_timestamp timestamp"),
                                     as_of=at(20))
    assert sorted(tuple(row)[1:] for row in found.collect()) == [("a", 56, 11 / 28, 56 / (11 / 28)), ("b", None, 0.5, None), ("c", 5, 0.0, None), ("d", -1, 4 / 28, 0.0)]


def test_delivery_times_beat_the_estimate_and_bear_odd_routes(spark, data_root):
    root = work_path(spark, "delivery_time_test")
    predicted = delivery_model.delivery_time_job(spark, f"{data_root}/sf0.1", root)
    errors = spark.read.parquet(f"{root}/errors").first()
    assert errors.routes > 1000 and errors.model_error < 0.9 * errors.estimate_error
    assert predicted.where("predicted_minutes IS NULL OR NOT predicted_minutes > 0").count() == 0
    nan = float("nan")
    odd = [("r1", at(0), at(9), None, None, None, None, None, None), ("r2", at(9), at(0), 0.0, 0.0, 500.0, nan, -4.0, -9), ("r3", at(0), None, 1.0, 1.0, 1.0, 1.0, nan, 0)]
    routes = spark.createDataFrame(odd, "route_id string, start_time timestamp, end_time timestamp, start_lat double, start_lon double, "
                                        "end_lat double, end_lon double, distance_km double, estimated_duration_min long")
    rows = delivery_model.predict_delivery_time(PipelineModel.load(f"{root}/model"), routes).collect()
    assert [row.actual_minutes for row in rows] == [9.0, None, None] and all(0 < row.predicted_minutes < 500 for row in rows)


def test_table_stays_whole_while_its_partitioning_changes(spark):
    orders = [(i, f"r{i % 7}" if i % 5 else None, "" if i % 3 else None, 202401 + i % 4) for i in range(200)]
    rows = spark.createDataFrame(orders, "id long, place string, note string, yyyymm long")
    table = RegroupedTable(spark, work_path(spark, "regrouped_test"), rows.schema, "month", "CAST(yyyymm AS INT)", "place_group", "place")
    table.write_old(rows.where("id < 150"))

    def check(expected):
        def same(found, keep):
            assert sorted(map(repr, found.select("id", "place", "note", "yyyymm").collect())) == sorted(
                f"Row(id={r[0]}, place={r[1]!r}, note={r[2]!r}, yyyymm={r[3]})" for r in expected if keep(r))
        same(table.rows(), lambda r: True)
        same(table.rows().where("month = 202402"), lambda r: r[3] == 202402)
        same(table.rows(["r3", None]).where("month = 202402"), lambda r: r[3] == 202402 and r[1] == "r3")

    check(orders[:150])
    table.append(rows.where("id >= 150"))
    check(orders)
    assert table.parts_to_move() == [202401, 202402, 202403, 202404]
    # A move that stopped before it was listed: its rows are there but not counted.
    table._save(table._laid_out(rows.where("id < 150 AND yyyymm = 202402")), MOVED, ["month", "place_group"])
    check(orders)
    for month in (202402, 202401, 202402):
        table.move(month)
        check(orders)
    assert table.parts_to_move() == [202403, 202404]
    plan = table.rows(["r3"]).where("month = 202402")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "place_group" in plan.split("PartitionFilters", 2)[2]
