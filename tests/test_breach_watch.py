from __future__ import annotations

import datetime as dt
import json
import time

import pytest

from tributo.sources.schemas import TABLE_DDL
from tributo.sources.versioned import VersionedTable
from tributo.streaming.breaches import reported_breaches, start_breach_watch, watch_batch
from tributo.streaming.jobs import landed_stream

UTC = dt.timezone.utc
CLOCK = dt.datetime(2026, 1, 10, tzinfo=UTC)


def alert(created, hours=24, resolved=None, **more):
    return json.dumps({"alert_id": "x", "creation_date": created.isoformat(), "sla_hours": hours, "resolution_date": resolved and resolved.isoformat(), **more})


def land(spark, folder, *rows):
    """(alert_id, attempt, status, body)."""
    landed = [(i, a, s, b, CLOCK) for i, a, s, b in rows]
    spark.createDataFrame(landed, TABLE_DDL["alert_responses"]).coalesce(1).write.mode("append").parquet(folder)


def test_breaches_are_reported_when_due_and_never_twice(spark, tmp_path):
    landing, out, checkpoint = (f"{tmp_path}/{n}" for n in ("landing", "out", "checkpoint"))
    day = dt.timedelta(days=1)
    land(spark, landing,
         ("late", 1, 200, alert(CLOCK - 2 * day, impact_level="high")), ("met", 1, 200, alert(CLOCK - 3 * day, resolved=CLOCK - 2 * day)),
         ("missed", 1, 200, alert(CLOCK - 3 * day, resolved=CLOCK - day)), ("gone", 1, 404, ""), ("gone", 2, 200, alert(CLOCK - 2 * day)),
         ("open", 1, 200, alert(CLOCK, hours=48)), ("retried", 2, 200, alert(CLOCK - 2 * day)), ("undated", 1, 200, '{"sla_hours": 1}'),
         ("soon", 1, 200, alert(CLOCK - day + dt.timedelta(seconds=45))))

    def run(clock, **how):
        return start_breach_watch(landed_stream(spark, landing, "alert_responses"), out, checkpoint, clock, **how)

    assert run(CLOCK).awaitTermination(120)
    told = lambda: {r.alert_id for r in reported_breaches(spark, out).collect()}
    assert told() == {"late", "missed", "retried"}
    # No new row: the alert falls due 45 seconds after the clock's start, while the watch runs.
    watch = run(CLOCK + dt.timedelta(seconds=43), available_now=False, every="1 second")
    until = time.time() + 90
    while "soon" not in told() and time.time() < until:
        time.sleep(1)
    watch.stop()
    assert told() == {"late", "missed", "retried", "soon"}
    # An earlier attempt lands late and decides: it withdraws one breach and corrects another.
    land(spark, landing, ("retried", 1, 404, ""), ("late", 0, 200, alert(CLOCK - 2 * day, impact_level="low")), ("missed", 3, 200, "{}"))
    assert run(CLOCK + dt.timedelta(minutes=5)).awaitTermination(120)
    got = {r.alert_id: (r.due_at, r.impact_level) for r in reported_breaches(spark, out).collect()}
    assert got.keys() == {"late", "missed", "soon"} and got["late"] == (dt.datetime(2026, 1, 9), "low")
    events = spark.read.parquet(out).groupBy("response_id").count().collect()
    assert {r[0]: r[1] for r in events} == {"late": 2, "missed": 1, "retried": 2, "soon": 1}


def test_a_repeated_micro_batch_neither_loses_nor_repeats_events(spark, tmp_path, monkeypatch):
    out, day = f"{tmp_path}/out", dt.timedelta(days=1)
    rows = [("late", 1, 200, alert(CLOCK - 2 * day), CLOCK), ("soon", 1, 200, alert(CLOCK - day + dt.timedelta(hours=1)), CLOCK)]
    landed = spark.createDataFrame(rows, TABLE_DDL["alert_responses"])
    at = lambda hours: int((CLOCK + dt.timedelta(hours=hours)).timestamp() * 1e6)
    told = lambda: sorted(r.response_id for r in spark.read.parquet(out).collect())

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as stopped:
        stopped.setattr(VersionedTable, "commit", stop)
        with pytest.raises(InterruptedError):
            watch_batch(spark, out, landed, 1, at(0))
    for _ in range(2):
        watch_batch(spark, out, landed, 1, at(0))
        assert told() == ["late"]
    for turn, hours in ((2, 0.5), (3, 2), (4, 3)):
        watch_batch(spark, out, landed.limit(0), turn, at(hours))
    assert told() == ["late", "soon"]
