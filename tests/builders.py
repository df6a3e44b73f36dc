"""Small invented claim tables for tests. Every identifier and value is made up."""

from __future__ import annotations

import json
from datetime import datetime

from claimsieve.schemas import MESSAGE_SCHEMA

HISTORY_COLUMNS = ["d504_01", "d504_02", "d504_11", "d504_12", "d504_13", "d504_14", "d504_20", "d504_21"]
SETTLEMENT_COLUMNS = ["d506_01", "d506_02", "e506_01", "d506_13", "d506_24", "d506_25"]


def envelope(header: dict, lines: list[dict] | None) -> str:
    body = {"d504Bean": header}
    if lines is not None:
        body["d505BeanList"] = lines
    return json.dumps(body, ensure_ascii=False)


def messages_df(spark, values: list[str], start: datetime = datetime(2020, 4, 1, 8, 0, 0)):
    rows = []
    for i, v in enumerate(values):
        rows.append((i + 1, str(i + 1), v, start.replace(minute=i % 60, second=(i * 7) % 60)))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def history_df(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(c) for c in HISTORY_COLUMNS) for r in rows],
                                 ", ".join(f"{c} string" for c in HISTORY_COLUMNS))


def settlements_df(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(c) for c in SETTLEMENT_COLUMNS) for r in rows],
                                 ", ".join(f"{c} string" for c in SETTLEMENT_COLUMNS))
