"""Row-set comparison and DuckDB views used by the tests."""

from __future__ import annotations

import datetime
import glob
import math
import os


def duck_views(con, data_dir: str):
    """One view for each Parquet table in the folder."""
    for path in sorted(glob.glob(f"{data_dir}/*.parquet")):
        con.sql(f"""CREATE OR REPLACE VIEW "{os.path.basename(path).removesuffix('.parquet')}" AS SELECT * FROM '{path}'""")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        import pandas as pd

        if v is pd.NaT:
            return None
        if isinstance(v, pd.Timestamp):
            return v.to_pydatetime()
    except ImportError:
        pass
    if hasattr(v, "tolist"):
        return v.tolist()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    key = []
    for x in row:
        if x is None:
            key.append((1, ""))
        elif isinstance(x, float):
            key.append((0, round(x, 6)))
        elif isinstance(x, (int, bool)):
            key.append((0, x))
        else:
            key.append((0, str(x)))
    return tuple(key)


def rows_equal(got_rows, exp_rows, rel=1e-9, abs_tol=1e-9):
    """Compare two multisets of rows, treating floats with a tolerance."""
    got = sorted((tuple(_norm(x) for x in r) for r in got_rows), key=_sort_key)
    exp = sorted((tuple(_norm(x) for x in r) for r in exp_rows), key=_sort_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert len(g) == len(e), (g, e)
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (g, e)
                else:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), (g, e)
            else:
                assert a == b, (g, e)
