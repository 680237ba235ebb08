"""Write small made-up table files one at a time, as they would arrive."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

RECOMMENDATION_ARROW = pa.schema([
    ("poc_code", pa.int64()), ("HIGH_pid", pa.int64()), ("rating", pa.float64()), ("quantity", pa.int64()),
    ("recommendation_id_type", pa.string()), ("type", pa.string()), ("recommendation_ts", pa.timestamp("us")),
    ("model_type", pa.string()), ("supplemental", pa.string()), ("pid", pa.int64()), ("group_name", pa.string()),
    ("group_description", pa.string()), ("LAST_UPDATE", pa.date32()), ("CREATED_DATE", pa.date32()),
])
SLIM_ARROW = pa.schema([
    ("pid", pa.int64()), ("sku_name", pa.string()), ("brand", pa.string()), ("container", pa.string()),
    ("volume_ml", pa.int64()), ("is_active", pa.bool_()), ("loaded_at", pa.timestamp("us")),
])
POCS_ARROW = pa.schema([
    ("poc_code", pa.int64()), ("poc_name", pa.string()), ("channel", pa.string()), ("segment", pa.string()),
    ("zone", pa.string()), ("latitude", pa.float64()), ("longitude", pa.float64()), ("is_active", pa.bool_()),
    ("opened_on", pa.date32()), ("updated_at", pa.timestamp("us")),
])


def rec(poc, hpid, rating, day, hour=5, pid=7, model="m1 ", created=None, rtype="UPSELL"):
    """One made-up recommendation row."""
    d = dt.date(2024, 3, day)
    return (poc, hpid, rating, 1, "SKU", rtype, dt.datetime(2024, 3, day, hour), model, "{}", pid, "g", "G",
            d, created or d)


def write_file(folder: str, name: str, rows, schema: pa.Schema) -> str:
    os.makedirs(folder, exist_ok=True)
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    table = pa.Table.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(columns, schema)], schema=schema)
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    return path
