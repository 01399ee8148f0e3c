"""Scalar column functions. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of the fat label and the label each maps to; matching
# is exact (case, spaces and Unicode form matter).
FAT_LABELS = {
    "Low Fat": "Low Fat",
    "low fat": "Low Fat",
    "LF": "Low Fat",
    "Regular": "Regular",
    "reg": "Regular",
}

NON_EDIBLE = "Non-Edible"
# Item categories are the first two characters of the item id; NC marks
# non-consumable items.
NON_CONSUMABLE = "NC"
REFERENCE_YEAR = 2013
NEW_OUTLET_YEARS = 10
GROCERY = "Grocery Store"
# Right-closed price bands (0,50], (50,100], ... (250,300], labelled 0-5.
PRICE_BAND_EDGES = [0, 50, 100, 150, 200, 250, 300]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_values(col: str | Column, mapping: Mapping[str, str]) -> Column:
    """Exact recode through a literal map; unmapped and NULL give NULL."""
    pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
    return F.try_element_at(F.create_map(*pairs), _col(col))


def prefix(col: str | Column, n: int = 2) -> Column:
    """The first ``n`` characters."""
    return F.substring(_col(col), 1, n)


def years_since(col: str | Column, as_of: int = REFERENCE_YEAR) -> Column:
    return F.lit(as_of) - _col(col)


def indicator(cond: Column) -> Column:
    """1 where ``cond`` holds, else 0 (NULL counts as false)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def log_scale(col: str | Column, inverse: bool = False) -> Column:
    """ln(1 + x), NULL when x <= -1; or e^x - 1 with ``inverse``."""
    c = _col(col)
    if inverse:
        return F.expm1(c)
    return F.when(c > -1, F.log1p(c))


def ratio(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when either side is NULL or b is 0."""
    return F.try_divide(_col(a), _col(b))


def bin_values(col: str | Column, edges: Sequence[float] = PRICE_BAND_EDGES) -> Column:
    """Right-closed bins: label i (as double) when edges[i] < x <= edges[i+1];
    values outside all bins give NULL."""
    c = _col(col)
    expr = None
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(float(i))) if expr is None else expr.when(cond, F.lit(float(i)))
    return expr


def cross_key(a: str | Column, b: str | Column, missing: str = "nan") -> Column:
    """``a_b`` with a missing part written as ``missing``."""
    return F.concat(F.coalesce(_col(a).cast("string"), F.lit(missing)), F.lit("_"),
                    F.coalesce(_col(b).cast("string"), F.lit(missing)))


def clip(col: str | Column, lo: float | Column | None, hi: float | Column | None) -> Column:
    """Bound a value; NULL stays NULL."""
    c = _col(col)
    out = c
    if hi is not None:
        hi_c = hi if isinstance(hi, Column) else F.lit(hi)
        out = F.when(c > hi_c, hi_c).otherwise(out)
    if lo is not None:
        lo_c = lo if isinstance(lo, Column) else F.lit(lo)
        out = F.when(c < lo_c, lo_c).otherwise(out)
    return out


def recode_fat(fat: str | Column = "Item_Fat_Content",
               category: str | Column = "Item_Category") -> Column:
    """Two fat labels, then ``Non-Edible`` for every non-consumable item."""
    return F.when(_col(category) == F.lit(NON_CONSUMABLE), F.lit(NON_EDIBLE)).otherwise(
        map_values(fat, FAT_LABELS))
