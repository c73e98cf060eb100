"""Submitted event bodies: one typed reading of the JSON text.

Python's own ``json`` reads the bodies, as the receiving service does: of a
repeated key the last value counts, and bare NaN and Infinity are numbers.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from typing import Any

import pyarrow as pa

from netvigil.functions.contract import FEATURES
from netvigil.functions.numbers import DECIMAL_PATTERN
from netvigil.functions.text import WS_CHARS

# The submitted event schema: field -> kind.
EVENT_FIELDS: dict[str, str] = {
    "event_time": "datetime",
    "sensor_name": "string",
    "flow_id": "integer",
    "src_ip": "string",
    "src_port": "integer",
    "dst_ip": "string",
    "dst_port": "integer",
    "proto": "string",
    "features_json": "object",
    "mlp_score": "number",
    "mlp_anom": "boolean",
    "iso_score": "number",
    "iso_anom": "boolean",
    "is_anomaly": "boolean",
    "verdict": "string",
}
REQUIRED_FIELDS = ("event_time", "src_ip", "dst_ip")
MAX_LENGTHS = {"src_ip": 45, "dst_ip": 45, "sensor_name": 64, "proto": 16, "verdict": 16}

ISO_DATETIME = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|z|[+-]\d{2}(:?\d{2})?)?", re.ASCII)
NUMBER_TEXT = re.compile(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)
INTEGER_TEXT = re.compile(r"\s*[+-]?\d+\s*", re.ASCII)
DECIMAL_TEXT = re.compile(DECIMAL_PATTERN, re.ASCII)

COLUMNS = {
    "datetime": ("string", pa.string()),
    "string": ("string", pa.string()),
    "integer": ("long", pa.int64()),
    "number": ("double", pa.float64()),
    "boolean": ("boolean", pa.bool_()),
    "object": ("array<double>", pa.list_(pa.float64())),
}
EVENT_TYPE = "struct<reason:string," + ",".join(f"{name}:{COLUMNS[kind][0]}" for name, kind in EVENT_FIELDS.items()) + ">"
EVENT_ARROW = pa.struct([("reason", pa.string()), *[(name, COLUMNS[kind][1]) for name, kind in EVENT_FIELDS.items()]])


def typed(value: Any, kind: str) -> Any:
    """``value`` as its field's type; raises ValueError where the schema does not allow it."""
    number = isinstance(value, (int, float)) and not isinstance(value, bool)
    text = value if isinstance(value, str) else None
    if kind == "string" and text is not None:
        return text
    if kind == "datetime" and text is not None and ISO_DATETIME.fullmatch(text.strip(WS_CHARS)):
        return text
    if kind == "integer" and ((number and math.isfinite(value) and value == int(value)) or (text and INTEGER_TEXT.fullmatch(text))):
        return int(value)
    if kind == "number" and (number or (text and NUMBER_TEXT.fullmatch(text))):
        return float(value)
    if kind == "boolean":
        if isinstance(value, bool) or (number and value in (0, 1)):
            return bool(value)
        if text and text.lower() in ("true", "false"):
            return text.lower() == "true"
    if kind == "object" and isinstance(value, dict):
        return [finite(value.get(name)) for name in FEATURES]
    raise ValueError(kind)


def finite(value: Any) -> float:
    """A feature value as a finite number: true as 1, anything unreadable as 0."""
    if isinstance(value, str):
        text = value.strip(WS_CHARS)
        value = {"true": 1.0, "false": 0.0}.get(value, float(text.replace("_", "")) if DECIMAL_TEXT.fullmatch(text) else 0.0)
    return float(value) if isinstance(value, (int, float)) and math.isfinite(value) else 0.0


def _whole(text: str) -> int | float:
    return int(text) if len(text) < 300 else float(text)


def read_event(body: str | None) -> dict[str, Any]:
    """The fields of one body and ``reason``: the first failing check, or None.

    Fields of the wrong type, and integers beyond 64 bits, are left out.
    """
    try:
        sent = json.loads(body or "", parse_int=_whole)
    except (ValueError, RecursionError):
        sent = None
    if not isinstance(sent, dict):
        return {"reason": "not_object"}
    event, failed = {}, set()
    for name, kind in EVENT_FIELDS.items():
        value = sent.get(name)
        if value is None:
            failed |= {"missing_field"} if name in REQUIRED_FIELDS else set()
            continue
        try:
            event[name] = typed(value, kind)
        except ValueError:
            failed.add("bad_type")
            continue
        if kind == "string" and len(event[name]) > MAX_LENGTHS[name]:
            failed.add("too_long")
        if kind == "integer" and not -(2**63) <= event[name] < 2**63:
            del event[name]
    failed |= {"unknown_field"} if sent.keys() - EVENT_FIELDS.keys() else set()
    order = ("unknown_field", "missing_field", "bad_type", "too_long")
    return event | {"reason": next((reason for reason in order if reason in failed), None)}


def read_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``event`` to batches that have a ``body``."""
    for batch in batches:
        events = pa.array([read_event(body) for body in batch.column("body").to_pylist()], EVENT_ARROW)
        yield pa.RecordBatch.from_arrays([*batch.columns, events], [*batch.schema.names, "event"])
