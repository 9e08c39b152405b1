"""Equi-joins on shared key names, with an option to let null keys match each other."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RIGHT = "_right_"


def equi_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", null_safe: bool = False) -> DataFrame:
    """Join on equal ``keys``, output like a join ``USING (keys)``.

    With ``null_safe`` a null key equals another null (``<=>``). Spark still
    plans it as a hash or sort-merge equi-join: it rewrites each null-safe key
    into a (value, is-null) pair, so no row pairs are tested one by one.
    """
    keys = list(keys)
    if not null_safe:
        return left.join(right, keys, how)
    r = right.select(*[F.col(c).alias(_RIGHT + c) if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[_RIGHT + k]) for k in keys])
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    if how in ("right", "right_outer", "full", "outer", "full_outer"):
        key_cols = [F.coalesce(left[k], r[_RIGHT + k]).alias(k) for k in keys]
    else:
        key_cols = [left[k] for k in keys]
    rest_left = [left[c] for c in left.columns if c not in keys]
    rest_right = [r[c] for c in r.columns if not c.startswith(_RIGHT)]
    return out.select(*key_cols, *rest_left, *rest_right)
