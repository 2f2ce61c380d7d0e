from __future__ import annotations

import datetime as dt

from tributo.sources.schemas import TABLE_DDL
from tributo.streaming.jobs import alert_flow, alert_store, ingested_alerts, merge_alert_batch

T0 = dt.datetime(2026, 1, 1)


def responses(spark, *rows):
    """(alert_id, attempt, status, value of the payload's ``status``)."""
    body = '{{"alert_id": "{}", "status": "{}", "creation_date": "2026-01-0{}"}}'
    return spark.createDataFrame([(i, a, s, body.format(i, v, a) if s == 200 else "", T0) for i, a, s, v in rows], TABLE_DDL["alert_responses"])


def test_a_batch_reads_and_writes_only_the_blocks_of_its_alerts(spark, tmp_path):
    root = str(tmp_path)
    merge_alert_batch(spark, root, responses(spark, *[(f"A{k}", 2, 200, "OPEN") for k in range(30)]), "first")
    late = responses(spark, ("A3", 1, 200, "DONE"), ("A4", 1, 404, ""), ("A5", 3, 200, "IGNORED"))
    for _ in range(2):
        merge_alert_batch(spark, root, late, "second")
    parts = {r.batch_id: r.parts for r in alert_store(spark, root).log().collect()}
    assert len(parts["first"]) > 10 and len(parts["second"]) == 3 and set(parts["second"]) < set(parts["first"])
    got = {r.alert_id: r.status for r in ingested_alerts(spark, root).collect()}
    assert got == {f"A{k}": "DONE" if k == 3 else "OPEN" for k in range(30) if k != 4}
    assert [(r.day.day, r.created_cnt) for r in alert_flow(spark, root).orderBy("day").collect()] == [(1, 1), (2, 28)]

    # Responses of other blocks are not read: spoiling them leaves a further batch unharmed.
    for folder in (tmp_path / "raw" / "alert_responses" / "batch_id=first").glob("block=*"):
        if folder.name.removeprefix("block=") not in parts["second"]:
            for file in folder.glob("*.parquet"):
                file.write_bytes(b"not a table")
                (folder / f".{file.name}.crc").unlink(missing_ok=True)
    merge_alert_batch(spark, root, responses(spark, ("A3", 0, 404, "")), "third")
    assert "A3" not in {r.alert_id for r in ingested_alerts(spark, root).collect()}
