"""Daily offset ranges and declared payload types, against plain Python versions on the test tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

from conftest import assert_same_rows
from visitflow.plans import inputs
from visitflow.plans.logs import envelope_schema_check


def plain_daily_ranges(rows) -> list[tuple]:
    latest = defaultdict(dict)
    for topic, partition, offset, time in rows:
        seen = latest[topic, partition]
        seen[offset] = max(time, seen.get(offset, time))
    runs = defaultdict(lambda: defaultdict(list))
    for place, offsets in latest.items():
        newest = dt.datetime.min
        for offset in sorted(offsets):
            newest = max(newest, offsets[offset])
            runs[place][newest.date()].append(offset)
    days = [day for found in runs.values() for day in found]
    out = []
    for place, found in runs.items():
        until, day = min(latest[place]), min(days)
        while day <= max(days):
            begin, until = until, max(found[day], default=until - 1) + 1
            out.append((day, *place, begin, until, len(found[day])))
            day += dt.timedelta(days=1)
    return out


def plain_break(text: str | None) -> tuple | None:
    try:
        found = json.loads(text or "", parse_constant=lambda c: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return None
    if not isinstance(found, dict):
        return None
    kind = lambda v: {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}[type(v)]
    schema = found.get("schema") if isinstance(found.get("schema"), dict) else {}
    declared = schema.get("type") if isinstance(schema.get("type"), str) else None
    numbers = ["int8", "int16", "int32", "int64", "float", "double"]
    allowed = {"string": ["string"], "bytes": ["string"], "boolean": ["boolean"], "array": ["array"], "struct": ["object"], "map": ["object", "array"]}
    allowed |= {n: ["number"] for n in numbers}
    payload = kind(found.get("payload"))
    if declared not in allowed:
        return declared, payload, "undeclared"
    if payload == "null":
        return None if schema.get("optional") is True else (declared, payload, "null")
    return None if payload in allowed[declared] else (declared, payload, "type")


# Made-up envelopes, one for each way to keep or break a schema.
ENVELOPES = [
    None, "", "12", "[]", '{"payload":"a"', '{"payload":"a"} x', '{"payload":"a"},{"b":1}', "{}",
    *[
        json.dumps({"payload": payload, "schema": schema})
        for payload in ("12", "", 12, 1.5, True, None, {"a": 1}, [], [1])
        for schema in (None, "string", {}, {"type": None}, {"type": 5}, {"type": "String"}, {"type": "string"}, {"type": "bytes", "optional": True},
                       {"type": "int32", "optional": False}, {"type": "double", "optional": "true"}, {"type": "boolean"}, {"type": "map"}, {"type": "struct"}, {"type": "array"})
    ],
    '{"schema":{"type":"string","optional":true}}', '{"schema":{"type":"string"}}',
]


def test_schema_check_on_the_tables(spark, sf):
    lines = inputs.broker(spark, sf).where("topic = 'connect-lines'").selectExpr("topic", "partition", "offset", "cast(value as string) v").distinct()
    want = [(r.topic, r.partition, r.offset, *plain_break(r.v)) for r in lines.collect() if plain_break(r.v)]
    assert_same_rows(envelope_schema_check(spark, sf), want)
