"""Which fields and JSON types occur in alert payloads, to notice when the API's schema drifts."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributo.sources.alert_landing import body_outcome, deciding_responses

_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def fields_of(body: str) -> set[tuple[str, str]]:
    """Every (path, type) below the top of a JSON object, at any depth.

    Keys are joined by a dot; ``[]`` stands for the elements of an array.
    """
    found, open_values = set(), [("", json.loads(body))]
    while open_values:
        path, value = open_values.pop()
        if path:
            found.add((path[1:], _TYPES[type(value)]))
        if isinstance(value, dict):
            # An escaped half of a character pair has no text form.
            open_values += [(f"{path}.{key.encode(errors='replace').decode()}", v) for key, v in value.items()]
        elif isinstance(value, list):
            open_values += [(f"{path}[]", v) for v in value]
    return found


def alert_payload_profile(ids: DataFrame, alert_responses: DataFrame) -> DataFrame:
    """Per path and type: how many listed alerts have it, and when it was first and last fetched.

    Only payloads that decide an alert and are JSON objects without repeated keys count.
    """
    def fields(batches):
        for b in batches:
            at, path, kind = [], [], []
            for k, body in enumerate(b.column("body").to_pylist()):
                for p, t in fields_of(body):
                    at.append(k), path.append(p), kind.append(t)
            yield pa.RecordBatch.from_arrays([pa.array(path, pa.string()), pa.array(kind, pa.string()), b.column("fetched_at").take(pa.array(at, pa.int32()))], ["path", "json_type", "fetched_at"])

    decided = deciding_responses(alert_responses.join(ids.select("alert_id").distinct(), "alert_id", "left_semi"))
    bodies = decided.where((F.col("http_status") == 200) & (body_outcome("body") == "ok")).select("body", "fetched_at")
    return bodies.mapInArrow(fields, "path string, json_type string, fetched_at timestamp").groupBy("path", "json_type").agg(
        F.count(F.lit(1)).alias("alerts"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")
    )
