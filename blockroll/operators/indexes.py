"""Relative growth indexes of an area against its parent areas, and national percentiles.

One plan per level: the parents (CBSA, county, state, nation) are bounded by US
geography, checked for size and broadcast, then chained onto the child so every index
is projected in one pass. The national percentiles come first, from the child's own stored
table (see :mod:`blockroll.operators.ranking`), so ranking doesn't repeat those joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockroll.functions.growth import index_expressions
from blockroll.operators.ranking import national_percentiles
from blockroll.specs import INDEX_INPUTS, NO_CBSA_LABEL, PERCENTILE_METRICS

METRICS = tuple(m for _, m in INDEX_INPUTS)


@dataclass(frozen=True)
class Parent:
    """A parent area table and how the child finds its row.

    Parent tables should already be marked for broadcast after a size check
    (:func:`blockroll.operators.joins.broadcast_if_small`).

    ``child_key`` is an expression on the child; ``parent_key`` the parent's key column
    (None for the single national row). ``null_safe`` lets a null child key match the
    parent's null-key row (the pooled CBSA remainder).
    """

    suffix: str
    table: DataFrame
    child_key: Column | None = None
    parent_key: str | None = None
    null_safe: bool = False


def attach_parent(child: DataFrame, parent: Parent) -> DataFrame:
    """Left joins the parent's growth metrics beside the child's and adds the three
    idx_*_<suffix> columns (null when the parent row is missing)."""
    prefix = f"_p_{parent.suffix}_"
    cols = [F.col(m).alias(prefix + m) for m in METRICS]
    if parent.parent_key is None:
        p = F.broadcast(parent.table.select(*cols))
        joined = child.crossJoin(p)
    else:
        kname = f"{prefix}key"
        p = parent.table.select(F.col(parent.parent_key).alias(kname), *cols)
        ck = f"_ck_{parent.suffix}"
        c = child.withColumn(ck, parent.child_key)
        cond = c[ck].eqNullSafe(p[kname]) if parent.null_safe else (c[ck] == p[kname])
        joined = c.join(p, cond, "left").drop(ck, kname)
    idx = index_expressions("", prefix, parent.suffix)
    return joined.withColumns(idx).drop(*[prefix + m for m in METRICS])


def area_indexes(child: DataFrame, parents: list[Parent], key_columns: list[str], output: list[str],
                 drop_null_keys_first: bool = False, cbsa_column: str | None = None,
                 no_cbsa_label: str = NO_CBSA_LABEL) -> DataFrame:
    """Indexes of every child row against each parent, plus national percentiles.

    Rows with a null key are ranked and counted, then dropped, unless
    ``drop_null_keys_first``. A null ``cbsa_column`` is labelled ``no_cbsa_label``
    after the indexes are computed.
    """
    keys_present = F.lit(True)
    for k in key_columns:
        keys_present = keys_present & F.col(k).isNotNull()
    if drop_null_keys_first:
        child = child.where(keys_present)
    out = national_percentiles(child, PERCENTILE_METRICS)
    for parent in parents:
        out = attach_parent(out, parent)
    out = out.where(keys_present)
    if cbsa_column is not None:
        out = out.withColumn(cbsa_column, F.coalesce(F.col(cbsa_column), F.lit(no_cbsa_label)))
    return out.select(*output)


def index_columns(suffix: str) -> list[str]:
    return [f"idx_{p}_{suffix}" for p, _ in INDEX_INPUTS]


PCTL_COLUMNS = [name for name, _ in PERCENTILE_METRICS]
