"""Shared SQL fragments for the DuckDB statements that tests compare the jobs with.

They state, in plain SQL, what the Spark jobs compute on small data: null tokens, stripping,
delimiter rewriting and source-order row ids.
"""

from __future__ import annotations

from skuforge.config import ATTRIBUTES, KEY, NULL_TOKENS, SIZE_COLUMNS
from skuforge.functions.text import WS_CLASS_RE2

# Text columns of the catalogue table, in table order.
CATALOGUE_TEXT = (KEY,) + ATTRIBUTES + SIZE_COLUMNS + (
    "price__eur_",
    "col_3d_view",
    "stock",
    "article_description",
)

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def sql_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{WS_CLASS_RE2}]+|[{WS_CLASS_RE2}]+$', '', 'g')"


def sql_normalize(expr: str, delim: str) -> str:
    d = "\\|" if delim == "|" else delim
    return (
        f"nullif(regexp_replace({sql_strip(expr)}, '[{WS_CLASS_RE2}]*{d}[{WS_CLASS_RE2}]*', ' | ', 'g'), 'nan')"
    )


# The catalogue after missing-value tokens are nulled.
NULLED_CATALOGUE_SQL = (
    "SELECT delivery_id, line_no, "
    + ", ".join(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in CATALOGUE_TEXT)
    + ", exported_at FROM catalogue_rows"
)

# The nulled catalogue with source-order row ids.
CATALOGUE_WITH_IDS_SQL = (
    "SELECT row_number() OVER (ORDER BY delivery_id, line_no) AS id, * FROM ("
    + NULLED_CATALOGUE_SQL
    + ")"
)
