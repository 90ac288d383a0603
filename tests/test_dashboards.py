"""Stacked reports, idle time and jobs on stored tables against their SQL statements, and idle time on made-up shifts."""

from datetime import datetime, timedelta, timezone

import pytest

from platewise.plans import idle_time
from platewise.plans import stored_changes_sql as s
from tests.oracle import compare


def test_overlapping_orders_count_once(spark):
    def at(minute):
        return datetime(2024, 5, 1, 23, 0, tzinfo=timezone.utc) + timedelta(minutes=minute)

    spans = {"a": (0, 10), "b": (5, 30), "c": (20, 25), "d": (40, 41), "e": (41, 90), "f": (100, 110), "g": (130, 140)}
    events = [(1, order, name, at(minute)) for order, span in spans.items()
              for name, minute in zip((" assigned", "Delivered_"), span, strict=True)]
    events += [(1, "d", "CANCELLED", at(39)), (1, "a", "Assigned", at(3)), (1, "h", "Assigned", at(60)), (1, "i", "Delivered", at(60)),
               (2, "a", "Assigned", at(50)), (1, None, "Assigned", at(70)), (1, "a", None, at(1)), (1, "g", "Delivered", None)]
    shifts = [("s1", 1, at(0), at(120)), ("s1", 1, at(0), at(120)), ("s2", 1, at(120), at(200)), ("s3", 2, at(0), at(99)),
              ("s4", None, at(0), at(9)), ("s5", 1, at(9), None)]
    found = idle_time.idle_time(
        spark.createDataFrame(shifts, "shift_id string, driver_id long, start_time timestamp, end_time timestamp"),
        spark.createDataFrame(events + events, "driver_id long, order_id string, status_name string, event_time timestamp"))
    assert sorted(map(tuple, found.drop("driver_id").collect())) == [
        ("s1", 6, 2, 20.0, 10.0), ("s1", 6, 2, 20.0, 10.0), ("s2", 1, 0, 0.0, 0.0), ("s3", 0, 0, 0.0, 0.0),
        ("s4", 0, 0, 0.0, 0.0), ("s5", 0, 0, 0.0, 0.0)]
