"""Shared fixtures: one local Spark session and helpers to compare results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest

from visaledger.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="visaledger-tests", shuffle_partitions=8, driver_memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="visaledger-tests-"))
    yield session
    session.stop()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 4)
    if isinstance(value, int):
        return value
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()[:10] if isinstance(value, dt.date) and not isinstance(value, dt.datetime) \
            else value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def normalized_rows(rows, columns):
    """Rows as sorted tuples with floats rounded to 4 places, dates as ISO text."""
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))


def duckdb_rows(sql: str, folder: str):
    import duckdb

    con = duckdb.connect()
    names = sorted(f[: -len(".parquet")] for f in os.listdir(folder) if f.endswith(".parquet"))
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [dict(zip(cols, r)) for r in cur.fetchall()]
    con.close()
    return cols, rows
