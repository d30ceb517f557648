"""A plain-Python statement of the message and record rules, row by row.

Slow and single-process on purpose: it is the yardstick the Spark plans are
checked against on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

from hitlake.schema import FIELD_NAMES, FIELD_TYPES, STRING_FIELDS

WS = " \t\n\r\f\v"
INT_RE = re.compile(r"[+-]?[0-9]+")
DEC_RE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPECIAL_RE = re.compile(r"[+-]?(nan|infinity)", re.I)
TIME_RE = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]+))?Z?")
LIMITS = {"int": 2**31, "bigint": 2**63}


def _not_json(name: str):
    raise ValueError(f"{name} is not JSON")


def decode(value: bytes | None) -> tuple[bool, dict]:
    """(is_corrupt, field texts) for one payload."""
    empty = {n: None for n in FIELD_NAMES}
    if value is None or len(value) == 0:
        return True, empty
    try:
        obj = json.loads(bytes(value).decode("utf-8", errors="replace"), parse_constant=_not_json)
    except ValueError:
        return True, empty
    if not isinstance(obj, dict):
        return True, empty
    out = {}
    for n in FIELD_NAMES:
        v = obj.get(n)
        if v is None or isinstance(v, str):
            out[n] = v
        elif isinstance(v, bool):
            out[n] = "true" if v else "false"
        elif isinstance(v, (int, float)):
            out[n] = repr(v) if isinstance(v, float) else str(v)
        else:
            out[n] = json.dumps(v)
    return False, out


def parse(text: str | None, kind: str):
    if text is None:
        return None
    t = text.strip(WS)
    if kind == "string":
        return text
    if kind in LIMITS:
        if not INT_RE.fullmatch(t):
            return None
        v = int(t)
        return v if -LIMITS[kind] <= v < LIMITS[kind] else None
    if kind == "double":
        if DEC_RE.fullmatch(t) or SPECIAL_RE.fullmatch(t):
            return float(t)
        return None
    if kind == "date":
        for pat, fmt in ((r"[0-9]{8}", "%Y%m%d"), (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d")):
            if re.fullmatch(pat, t):
                try:
                    return dt.datetime.strptime(t, fmt).date()
                except ValueError:
                    return None
        return None
    if kind == "timestamp":
        m = TIME_RE.fullmatch(t)
        if not m:
            return None
        try:
            base = dt.datetime.strptime(f"{m.group(1)} {m.group(2)}", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
        micros = int((m.group(4) or "0")[:6].ljust(6, "0"))
        return base + dt.timedelta(microseconds=micros)
    raise ValueError(kind)


KINDS = {n: FIELD_TYPES[n].simpleString() for n in FIELD_NAMES}


def conform(fields: dict) -> dict:
    return {n: parse(fields[n], KINDS[n]) for n in FIELD_NAMES}


def is_placeholder(typed: dict) -> bool:
    return all(v is None or (n in STRING_FIELDS and v in ("", "None")) for n, v in typed.items())


def clean(fields: dict, remap: dict[str, str]) -> dict | None:
    """A lake row for one record of text fields, or None when it is dropped."""
    blanked = {n: (None if v == "" else v) for n, v in fields.items()}
    typed = conform(blanked)
    if is_placeholder(typed):
        return None
    if typed["country"] in remap:
        typed["country"] = remap[typed["country"]]
    tos = typed["timeOnSite"]
    typed["timeOnSiteMinute"] = None if tos is None else tos / 60.0
    return typed


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    return v
