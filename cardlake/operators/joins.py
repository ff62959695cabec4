"""Joins that stay balanced when one key carries a large share of the rows.

Card transactions are skewed: a house account or a head-office branch can
carry a sizeable fraction of all rows, and NULL references form one more
large group. A plain sort-merge join sends every row of one key to one task.
:func:`salted_join` finds the heavy keys first (a partial aggregate over the
key columns only) and spreads their fact rows over several salt values,
replicating only the matching dimension rows. NULL keys are spread the same
way, since they never match.

Small dimensions need no hint: Catalyst broadcasts a join side whose
estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and AQE
re-checks the measured size at run time, so the broadcast is always behind
a size check and falls back to a shuffle join beyond it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.sql import q
from cardlake.session import ensure_checkpoint_dir

# Keys carrying at least this share of the rows are candidates for salting;
# there can be at most 1 / DEFAULT_MIN_SHARE of them, so the set of heavy keys
# is small enough to broadcast whatever the data size.
DEFAULT_MIN_SHARE = 1e-3
# Target number of rows of one key handled by one task.
DEFAULT_ROWS_PER_TASK = 1 << 20
# Number of buckets NULL keys are spread over.
NULL_SPREAD = 256


def _keys(k) -> list[str]:
    return [k] if isinstance(k, str) else list(k)


def heavy_keys(df: DataFrame, keys, min_share: float = DEFAULT_MIN_SHARE,
               rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Values of ``keys`` (a column name or a list) carrying at least
    ``min_share`` of the rows whose keys are all non-NULL, or more than one
    task should hold (``rows_per_task``), with their row
    count ``_n``.

    At most ``1 / min_share`` rows, or one for each ``rows_per_task`` rows. Only the key columns are
    read; the count is a partial (map-side) aggregate."""
    ks = _keys(keys)
    not_null = " AND ".join(f"{q(k)} IS NOT NULL" for k in ks)
    keyed = df.select(*ks).where(not_null)
    total = keyed.selectExpr("count(1)").scalar()
    counts = keyed.groupBy(*ks).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where((F.col("_n") >= total * F.lit(min_share)) | (F.col("_n") > rows_per_task))


def salted_join(fact: DataFrame, dim: DataFrame, fact_keys, dim_keys,
                how: str = "inner", *, rows_per_task: int = DEFAULT_ROWS_PER_TASK,
                min_share: float = DEFAULT_MIN_SHARE,
                salt_cols: Sequence[str] | None = None,
                heavy: DataFrame | None = None) -> DataFrame:
    """Equi-join ``fact.fact_keys = dim.dim_keys`` with heavy fact keys salted.

    Keys are a column name or a list of names. ``how`` is one of inner,
    left, left_semi, left_anti. A heavy key with n fact rows is split over
    ``ceil(n / rows_per_task)`` salt values and its dimension rows are
    replicated that many times; other keys keep salt 0, so for ordinary data
    the plan is a plain sort-merge join (which AQE may still turn into a
    broadcast join when the dimension proves small). Fact rows with a NULL
    key never match and are spread over ``NULL_SPREAD`` salts. The salt is a
    hash of ``salt_cols`` (default: every fact column), so retried tasks
    reproduce it. The result has the fact columns followed by the dimension
    columns other than its keys (fact columns only for semi and anti joins).

    ``heavy`` may supply the heavy keys (key columns in order, then the row
    count ``_n``) from a cheaper source that contains the fact's keys, for
    example the raw column a loaded table was derived from; any list gives a
    correct join, a closer one a better balance."""
    fks, dks = _keys(fact_keys), _keys(dim_keys)
    fact_cols, dim_cols = fact.columns, dim.columns
    hot_names = [f"_hot{i}" for i in range(len(fks))]
    source = heavy if heavy is not None else heavy_keys(fact, fks, min_share, rows_per_task)
    source_keys = [c for c in source.columns if c != "_n"]
    hot = (source.selectExpr(*[f"{q(k)} AS {h}" for k, h in zip(source_keys, hot_names)],
                             f"CAST(ceil(_n / {int(rows_per_task)}) AS INT) AS _salts")
           .where("_salts > 1"))
    # Materialise the (small, bounded) heavy-key list once in the shared
    # checkpoint folder, so both join sides read it instead of each
    # re-aggregating the fact table's key column.
    ensure_checkpoint_dir(fact.sparkSession)
    hot = F.broadcast(hot.checkpoint(eager=True))

    def on_hot(cols):
        return " AND ".join(f"{q(c)} = {h}" for c, h in zip(cols, hot_names))

    any_null = " OR ".join(f"{q(k)} IS NULL" for k in fks)
    salt_src = "xxhash64(" + ", ".join(q(c) for c in (salt_cols or fact_cols)) + ")"
    f = fact.join(hot, F.expr(on_hot(fks)), "left").selectExpr(
        *[q(c) for c in fact_cols],
        f"CAST(CASE WHEN _salts IS NOT NULL THEN pmod({salt_src}, _salts) "
        f"WHEN {any_null} THEN pmod({salt_src}, {NULL_SPREAD}) ELSE 0 END AS INT) AS _fsalt")
    d = dim.join(hot, F.expr(on_hot(dks)), "left").selectExpr(
        *[q(c) for c in dim_cols],
        "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _dsalt")
    f = f.alias("_f")
    d = d.alias("_d")
    cond = " AND ".join(["_f._fsalt = _d._dsalt"] +
                        [f"_f.{q(fk)} = _d.{q(dk)}" for fk, dk in zip(fks, dks)])
    joined = f.join(d, F.expr(cond), how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined.selectExpr(*[f"_f.{q(c)}" for c in fact_cols])
    rest = [c for c in dim_cols if c not in dks]
    return joined.selectExpr(*[f"_f.{q(c)}" for c in fact_cols], *[f"_d.{q(c)}" for c in rest])

