"""Report jobs checked against plain pandas over the same small tables."""

import re

import pandas as pd

from skuforge.operators.reports import SIZE_KINDS
from skuforge.plans import report_jobs as R


def test_vector_coverage_matches_pandas(spark, small_dir):
    got = R.vector_coverage_job(spark, small_dir).toPandas().set_index("attribute").sort_index()
    d = pd.read_parquet(f"{small_dir}/attribute_dictionary.parquet")
    n = d["embedding"].map(lambda e: None if e is None else len(e))
    exp = pd.DataFrame({"attribute": d["attribute"], "ok": n == 384, "none": n.isna(), "bad": n.notna() & (n != 384)})
    exp = exp.groupby("attribute").agg(values=("ok", "size"), with_vector=("ok", "sum"), without_vector=("none", "sum"), wrong_length=("bad", "sum"))
    assert (got[["values", "with_vector", "without_vector", "wrong_length"]].astype(int).values == exp.sort_index().astype(int).values).all()


def _kind(token):
    for name, pattern in SIZE_KINDS:
        flags = 0
        if pattern.startswith("^(?i)"):
            pattern, flags = "^" + pattern[5:], re.IGNORECASE
        if re.match(pattern, token, flags):
            return name
    return "other"


def test_size_token_kinds_match_pandas(spark, small_dir):
    from skuforge.config import NULL_TOKENS, SIZE_COLUMNS
    from skuforge.functions.text import WHITESPACE

    got = {(r[0], r[1]): (r[2], r[3]) for r in R.size_token_kinds_job(spark, small_dir).collect()}
    rows = pd.read_parquet(f"{small_dir}/catalogue_rows.parquet")
    seen = {}
    for c in SIZE_COLUMNS:
        for cell in rows[c]:
            if cell is None or cell in NULL_TOKENS:
                continue
            for piece in cell.split(";"):
                t = piece.strip(WHITESPACE)
                if t in ("", "nan"):
                    continue
                seen.setdefault((c, _kind(t)), []).append(t)
    assert got == {k: (len(v), len(set(v))) for k, v in seen.items()}
