"""A plain-Python model of the wire decoding rules, used to check the Spark
decoders message by message."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

from aerolith.schemas import WIRE_FIELDS

_WS = " \t\n\r"
_RFC = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.(\d+))?(Z|([+-])(\d{2}):(\d{2}))\Z")


def _reject_constant(name):
    raise ValueError(name)


def parse_object(text: str):
    """The pairs of one JSON object at the start of ``text``, or None."""
    s = text.lstrip(_WS)
    dec = json.JSONDecoder(object_pairs_hook=lambda pairs: ("obj", pairs), parse_constant=_reject_constant)
    try:
        value, _ = dec.raw_decode(s)
    except (ValueError, RecursionError):
        return None
    if not (isinstance(value, tuple) and value[0] == "obj"):
        return None
    return value[1]


def _type_ok(v, jtype: str) -> bool:
    if jtype == "string":
        return isinstance(v, str)
    if jtype == "boolean":
        return isinstance(v, bool)
    if jtype == "number":
        if isinstance(v, bool) or not isinstance(v, (int, float)):
            return False
        try:
            return math.isfinite(float(v))
        except OverflowError:
            return False
    if jtype == "object":
        return isinstance(v, tuple) and v[0] == "obj"
    raise ValueError(jtype)


def parse_rfc3339(text: str):
    m = _RFC.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = int((m.group(8) or "")[:6].ljust(6, "0"))
    if m.group(9) == "Z":
        off = 0
    else:
        oh, om = int(m.group(11)), int(m.group(12))
        if om > 59 or oh * 60 + om > 18 * 60:
            return None
        off = (oh * 60 + om) * (-1 if m.group(10) == "-" else 1)
    if h > 23 or mi > 59 or s > 59:
        return None
    try:
        base = dt.datetime(y, mo, d, h, mi, s, frac)
    except ValueError:
        return None
    return base - dt.timedelta(minutes=off)


def canonical(v):
    if isinstance(v, tuple) and v[0] == "obj":
        last = {}
        for k, x in v[1]:
            last[k] = x
        return {k: canonical(last[k]) for k in sorted(last)}
    if isinstance(v, list):
        return [canonical(x) for x in v]
    return v


def decode(topic: str, text: str):
    """(outcome, fields) for one message, fields as stored (time naive UTC)."""
    pairs = parse_object(text)
    if pairs is None:
        return "bad_json", None
    fields = WIRE_FIELDS[topic]
    values = {}
    for name, jtype in fields:
        found = [v for k, v in pairs if k.lower() == name and v is not None]
        if not all(_type_ok(v, jtype) for v in found):
            return "bad_type", None
        values[name] = found[-1] if found else None
    ts = values["timestamp"]
    t = parse_rfc3339(ts) if ts is not None else None
    if t is None:
        return "bad_timestamp", None
    out = {"time": t}
    for name, jtype in fields:
        if name == "timestamp":
            continue
        v = values[name]
        if jtype == "string":
            out[name] = "" if v is None else v
        elif jtype == "number":
            out[name] = 0.0 if v is None else float(v)
        elif jtype == "boolean":
            out[name] = False if v is None else v
        else:
            out[name] = None if v is None else canonical(v)
    return "ok", out
