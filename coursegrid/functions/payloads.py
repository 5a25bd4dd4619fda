"""Chat post payloads: JSON text with a "message" field."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_TEXT = 255  # longest text a varchar(255) column holds


def _not_json(name: str):
    raise ValueError(f"{name} is not JSON")


def parse_payload(payload: str | None) -> tuple[bool, str | None]:
    """Whether the whole text is one valid JSON value, and its "message" if that
    is a string.  Of repeated keys the last counts."""
    try:
        value = json.loads(payload, parse_constant=_not_json, parse_int=float)
    except (TypeError, ValueError, RecursionError):
        return False, None
    message = value.get("message") if isinstance(value, dict) else None
    return True, message.encode("utf-8", "replace").decode() if isinstance(message, str) else None


@F.pandas_udf(T.StructType([T.StructField("valid", T.BooleanType()), T.StructField("message", T.StringType())]))
def _parse_series(payloads: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([parse_payload(p) for p in payloads], columns=["valid", "message"])


def parsed(col) -> Column:
    """Struct of ``valid`` and ``message`` (see :func:`parse_payload`)."""
    return _parse_series(F.col(col) if isinstance(col, str) else col)


def post_problem(valid: Column, message: Column) -> Column:
    """First failing payload check: bad_json, no_message or too_long (else NULL)."""
    return (
        F.when(~valid, "bad_json")
        .when(message.isNull(), "no_message")
        .when(F.char_length(message) > MAX_TEXT, "too_long")
    )
