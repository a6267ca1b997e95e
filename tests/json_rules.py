"""A plain-Python statement of the line-reading rules, used as a brute-force check."""

from __future__ import annotations

import json
import re

import numpy as np

BLANK = re.compile(r"[ \t\n\x0b\f\r]*")
INTEGER_TEXT = re.compile(r"-?[0-9]+")
DECIMAL_TEXT = re.compile(r"-?[0-9]+(\.[0-9]+)?")
RANGES = {"bigint": (-(2**63), 2**63 - 1), "int": (-(2**31), 2**31 - 1)}


class Whole(int):
    """An integer that remembers how it was written."""

    def __new__(cls, text: str):
        self = super().__new__(cls, text)
        self.text = text
        return self


class Fraction(float):
    """A number with a fraction or exponent that remembers how it was written."""

    def __new__(cls, text: str):
        self = super().__new__(cls, text)
        self.text = text
        return self


class Bad(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Bad("repeated key")
    return dict(pairs)


def _constant(name):
    raise Bad(name)


def parse(value: str):
    """The object of a line, or None when it is not exactly one JSON object."""
    try:
        obj = json.loads(value, object_pairs_hook=_pairs, parse_constant=_constant, parse_int=Whole, parse_float=Fraction)
    except (ValueError, Bad):
        return None
    return obj if isinstance(obj, dict) else None


def json_type(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "bigint"
    if isinstance(v, float):
        return "double"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    return "array"


def _fit(v, declared: str, lenient: bool):
    """(fits, value) of one JSON value against a declared type."""
    if v is None:
        return True, None
    t = json_type(v)
    if declared in RANGES:
        lo, hi = RANGES[declared]
        if t == "bigint" and lo <= v <= hi:
            return True, v
        if not lenient and t == "string" and INTEGER_TEXT.fullmatch(v) and lo <= int(v) <= hi:
            return True, int(v)
        return False, None
    if declared == "float":
        if t in ("bigint", "double"):
            return True, float(np.float32(v))
        if not lenient and t == "string" and DECIMAL_TEXT.fullmatch(v):
            return True, float(np.float32(float(v)))
        return False, None
    if t == "string":
        return True, v
    if not lenient and t in ("bigint", "double"):
        return True, v.text
    return False, None


def read_line(value: str, columns: list[tuple[str, str]], mode: str):
    """('blank' | 'malformed' | 'good', values) under the normalized or lenient rules."""
    if BLANK.fullmatch(value):
        return "blank", None
    obj = parse(value)
    if obj is None:
        return "malformed", None
    if mode == "normalized":
        normal = {}
        for k, v in obj.items():
            nk = k.lower().replace(".", "_")
            if nk in normal:
                return "malformed", None
            normal[nk] = v
        lookup = {name: normal.get(name.lower()) for name, _ in columns}
    else:
        lookup = {name: obj.get(name) for name, _ in columns}
    values = []
    for name, declared in columns:
        ok, val = _fit(lookup[name], declared, mode == "lenient")
        if not ok:
            return "malformed", None
        values.append(val)
    return "good", tuple(values)
