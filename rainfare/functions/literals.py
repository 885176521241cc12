"""Literals that are too large to build element by element."""

from __future__ import annotations

import base64
import datetime
import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def array_literal(values: list, array_type: ArrayType | str) -> Column:
    """Build an array literal, such as split keys or model weights. Dicts become structs.

    ``F.lit`` creates one expression per element. This uses a single JSON string that Spark parses
    once at planning time, so the generated code does not depend on the values.
    """
    return F.from_json(F.lit(json.dumps(values, default=_json_default)), array_type)


def _json_default(value: object) -> str:
    if isinstance(value, bytes):
        return base64.b64encode(value).decode("ascii")
    return value.isoformat() if isinstance(value, datetime.date) else str(value)
