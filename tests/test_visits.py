"""Visits found in a stream of events.  All events here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from conftest import canon, duck_for, table_folder

from kirana.streaming import visits

SCHEMA = "user_id bigint, ts timestamp_ntz, event_type string"
DAY = dt.datetime(2024, 3, 31)


def at(minutes, seconds=0):
    return DAY + dt.timedelta(minutes=minutes, seconds=seconds)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_visits_equal_the_sql(spark, name):
    folder = table_folder(name)
    assert canon(visits.stream_user_visits(spark, folder).collect()) == canon(duck_for(folder).sql(visits.USER_VISITS_SQL).fetchall())


def test_visits_across_restarts(spark, scratch):
    """A visit that spans three files stays whole; a pause of exactly 30 minutes ends one; an event that comes
    after its time was closed is set aside."""
    files = [
        [(1, at(0), "view"), (1, at(29, 59), "purchase"), (2, at(5), None), (None, at(6), "view"), (2, None, "view")],
        [(1, at(50), "Purchase"), (2, at(35), "purchase"), (2, at(35), "purchase")],
        [(1, at(79), "view"), (3, at(300), "view"), (2, at(10), "view")],
        [(3, at(301), "view")],
    ]
    source = f"{scratch}/in"
    os.mkdir(source)
    for number, rows in enumerate(files):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{scratch}/part-{number}")
        part = next(f for f in os.listdir(f"{scratch}/part-{number}") if f.endswith(".parquet"))
        os.rename(f"{scratch}/part-{number}/{part}", f"{source}/{number}.parquet")
        os.utime(f"{source}/{number}.parquet", (time.time() - 60 + number,) * 2)
        visits.VisitStream(spark, f"{scratch}/out").start(scratch, "in/*.parquet", max_files=1).awaitTermination()
    stream = visits.VisitStream(spark, f"{scratch}/out")
    closed = [(1, at(0), at(79), 4, 1), (2, at(5), at(5), 1, 0), (2, at(35), at(35), 2, 2)]
    assert canon(stream.visits().collect()) == canon(closed)
    for _ in range(2):  # finishing again changes nothing
        stream.finish()
        assert canon(stream.visits().collect()) == canon([*closed, (3, at(300), at(301), 2, 0)])
    assert [tuple(r) for r in stream.late().collect()] == [(2, at(10), "view")]
