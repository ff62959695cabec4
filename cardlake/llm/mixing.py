"""Mixing text sources to target weights.

Temperature mixing: a source's weight is its share of all words raised to an
exponent between 0 (all sources alike) and 1 (shares as they are). The
exponent is found by bisection, so that the mixture reaches a given entropy,
or so that no source is repeated more often than a limit allows.

The weights are realised as budgeted block permutations. Each source is dealt
into blocks; it is repeated as often as its part of the budget needs, in
another order of its blocks each time, and the last round ends after the block
at which the part is used up. By default the budget is the smallest with which
no source loses a document.

All steps are DataFrame operations, and only sums over sources reach the
driver. A null source is a source of its own. Each document counts as one word
at least, so empty and null texts are kept as well. Repeated rows are
documents of their own. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.staging import stage

# Most often that a document of a small source is repeated.
MAX_REPEATS = 2.0
# Blocks of each source: the last round ends within half a block of its budget.
BLOCKS = 256
SEED = 17
# Exponents tried by one pass over the sources, and passes: 4 bisections each.
TRIED, PASSES = 15, 6


def words(text: Column | str) -> Column:
    """The number of words of a text, at least one."""
    return F.greatest(F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)), F.lit(1)).cast("bigint")


@dataclass(frozen=True)
class Mixture:
    """Weight of a source: its share of all words to the power of
    ``exponent``, divided by ``norm``. ``budget``: words of the whole mixture."""

    exponent: float
    norm: float
    budget: float


def _tried(shares: DataFrame, exponents: list[float]) -> list[dict[str, float]]:
    """Norm, entropy in bits, and the largest and smallest ratio of weight to
    share, before division by the norm, for each exponent."""
    p = F.col("share")
    found = shares.agg(*[f(F.pow(p, F.lit(e)) * w).alias(f"{name}{i}") for i, e in enumerate(exponents)
                         for name, f, w in (("norm", F.sum, F.lit(1.0)), ("logs", F.sum, F.log2(p)),
                                            ("most", F.max, 1 / p), ("least", F.min, 1 / p))]).first()
    return [{"exponent": e, "norm": (norm := found[f"norm{i}"]), "entropy": math.log2(norm) - e * found[f"logs{i}"] / norm,
             "most": found[f"most{i}"], "least": found[f"least{i}"]} for i, e in enumerate(exponents)]


def find_mixture(totals: DataFrame, *, max_repeats: float = MAX_REPEATS, entropy: float | None = None,
                 budget: float | None = None) -> Mixture:
    """The flattest mixture of ``totals`` (a row with its ``words`` for each
    source) that keeps to ``max_repeats``; with ``entropy`` (bits), the one
    that comes closest to it instead."""
    total = totals.agg(F.sum("words")).first()[0]
    if not total:
        return Mixture(1.0, 1.0, 0.0)
    shares = totals.select((F.col("words") / F.lit(total)).alias("share"))

    def words_of(x: dict[str, float]) -> float:
        return budget or total * x["norm"] / x["least"]

    def too_flat(x: dict[str, float]) -> bool:
        if entropy is not None:
            return x["entropy"] > entropy
        return x["most"] / x["norm"] * words_of(x) / total > max_repeats

    low, high = _tried(shares, [0.0, 1.0])
    if not too_flat(low):
        high = low
    else:
        for _ in range(PASSES):
            step = (high["exponent"] - low["exponent"]) / (TRIED + 1)
            for x in _tried(shares, [low["exponent"] + step * (i + 1) for i in range(TRIED)]):
                if not too_flat(x):
                    high = x
                    break
                low = x
    return Mixture(high["exponent"], high["norm"], words_of(high))


def mix_sources(docs: DataFrame, *, id_col: str = "doc_id", source_col: str = "source", size: Column | None = None,
                max_repeats: float = MAX_REPEATS, entropy: float | None = None, budget: float | None = None,
                blocks: int = BLOCKS, seed: int = SEED) -> DataFrame:
    """``docs`` as the column ``row``, once for each time it occurs in the
    mixture, with ``repeat`` (from 0) and ``position`` (0 to 1: sorted by it,
    the sources run evenly beside each other in blocks). ``size`` gives the
    words of a document (default: those of ``text``)."""
    size = words("text") if size is None else size
    dealt = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(source_col).alias("source"),
                        F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(blocks)).alias("block"), size.alias("words"))
    per_block = stage(dealt.groupBy("source", "block").agg(F.sum("words").alias("words")))
    totals = per_block.groupBy("source").agg(F.sum("words").alias("words"))
    mixture = find_mixture(totals, max_repeats=max_repeats, entropy=entropy, budget=budget)
    everything = totals.agg(F.sum("words")).first()[0] or 1
    of_source = Window.partitionBy("source")
    total = F.sum("words").over(of_source)
    rounds = F.pow(total / F.lit(everything), F.lit(mixture.exponent)) / F.lit(mixture.norm) * F.lit(mixture.budget) / total
    whole = F.floor(F.col("rounds") + 1e-9)
    # In the last round a block is in where its middle lies before the end.
    order = of_source.orderBy(F.xxhash64("block", F.lit(seed), whole), "block")
    middle = F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words") / 2
    plan = (per_block.withColumn("total", total).withColumn("rounds", rounds)
            .withColumn("repeats", whole + (middle < (F.col("rounds") - whole) * F.col("total")).cast("int"))
            .where("repeats > 0").select(F.col("source").alias("of"), F.col("block").alias("part"), "repeats", "rounds"))
    place = F.pmod(F.xxhash64("block", F.lit(seed), F.col("repeat").cast("bigint")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (dealt.drop("words").join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("part")))
            .select("row", "block", "rounds", F.explode(F.sequence(F.lit(0), F.col("repeats").cast("int") - 1)).alias("repeat"))
            .select("row", "repeat", ((F.col("repeat") + place) / F.greatest(F.ceil("rounds"), F.lit(1))).alias("position")))
