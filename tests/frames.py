"""Comparing query results regardless of row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, decimal.Decimal):
        return (2, f"{v:.2f}")
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, f"{decimal.Decimal(repr(v)):.2f}")
    if isinstance(v, int):
        return (2, f"{decimal.Decimal(v):.2f}")
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    return (4, str(v))


def normalise(rows, columns):
    return sorted(tuple(_norm(r[c]) for c in columns) for r in rows)


def spark_rows(df):
    return [r.asDict() for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()], names


def assert_same(left, right, columns, label=""):
    a, b = normalise(left, columns), normalise(right, columns)
    if a != b:
        extra = [r for r in a if r not in set(b)][:5]
        missing = [r for r in b if r not in set(a)][:5]
        raise AssertionError(f"{label}: {len(a)} vs {len(b)} rows; only left {extra}; only right {missing}")
