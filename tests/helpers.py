import math

import pandas as pd


def _plain(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "__len__") and not isinstance(v, (str, bytes)):
        return list(v)
    return v


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if str(out[c].dtype).startswith("datetime"):
            s = pd.to_datetime(out[c])
            out[c] = s.dt.tz_localize(None) if s.dt.tz is not None else s
        out[c] = out[c].map(_plain).astype(str)
    return out


def _close(x: str, y: str) -> bool:
    try:
        a, b = float(x), float(y)
    except ValueError:
        return False
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def assert_same(spark_df, duck_df: pd.DataFrame, key: list[str]) -> None:
    """Same rows in both frames, matched by ``key``; floating-point values may differ in the
    last bits (sums in another order)."""
    a = spark_df.toPandas() if hasattr(spark_df, "toPandas") else spark_df
    b = duck_df[list(a.columns)]
    floats = [c for c in a.columns if str(a[c].dtype).startswith("float")]
    a = _norm(a).sort_values(key).reset_index(drop=True)
    b = _norm(b).sort_values(key).reset_index(drop=True)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for c in a.columns:
        bad = a[c] != b[c]
        if c in floats:
            bad = bad & ~pd.Series([_close(x, y) for x, y in zip(a[c], b[c])])
        assert not bad.any(), f"column {c} differs: {list(zip(a[c][bad].head(5), b[c][bad].head(5)))}"
