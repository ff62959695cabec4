"""How the sources of each language differ in their words.

Terms are runs of letters (all characters beyond ASCII count as letters), with
A-Z lower-cased. A language's vocabulary holds the terms that occur in at least
``min_docs`` of its documents. The vocabulary is built into a minimal acyclic
transducer, and the texts are read through it once more to count each term in
each source. The transducer gives a term's place in sorted order, which stands
for the term from then on and settles ties.

A transducer holds a bounded number of terms; a larger vocabulary is divided
into ranges, and the texts are read once for each. Shares of terms are whole
billionths, so all results are exact.

Null texts, languages and sources are taken as empty. Repeated rows are
documents of their own. Without documents there are no rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.staging import stage
from cardlake.llm.transducer import Transducer, build

# Terms in one transducer; a task needs about 100 MB for as many.
RANGE_TERMS = 1_000_000
# Distinct terms that a task counts before it hands them on.
HELD_TERMS = 400_000
# Terms whose shares are compared together, for all sources of a language.
BLOCK_TERMS = 1024
# Bytes of a text that are divided into terms at once.
SLICE_BYTES = 1 << 20

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, slice by slice."""
    letters, at = text.translate(_LETTERS), 0
    while at < len(letters):
        end = letters.find(b" ", at + SLICE_BYTES)
        end = len(letters) if end < 0 else end
        yield letters[at:end].split()
        at = end


def _handed_on(counts: dict[tuple, Counter], names: list[str], transducer: Transducer | None = None) -> pa.RecordBatch:
    """The keys, terms (or their ordinals) and counts gathered by a task."""
    keys, terms, numbers = [], [], []
    for key, counter in counts.items():
        found, n = list(counter), np.fromiter(counter.values(), np.int64, len(counter))
        if transducer:
            found = transducer.ordinals(found)
            found, n = found[found >= 0], n[found >= 0]
        keys += [key] * len(found)
        terms.append(pa.array(found, pa.int64() if transducer else pa.binary()))
        numbers.append(n)
    columns = [pa.array(c, pa.string()) for c in zip(*keys)] or [pa.array([], pa.string())] * (len(names) - 2)
    terms = pa.concat_arrays(terms) if terms else pa.array([], pa.int64() if transducer else pa.binary())
    return pa.RecordBatch.from_arrays([*columns, terms, pa.array(np.concatenate([np.empty(0, np.int64), *numbers]))], names=names)


def document_counts(docs: DataFrame) -> DataFrame:
    """(lang, term, docs): in how many documents of a language a term occurs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts[lang,].update(set().union(*terms_of(text.as_py())))
                if sum(map(len, counts.values())) > HELD_TERMS:
                    yield _handed_on(counts, ["lang", "term", "docs"])
                    counts.clear()
        yield _handed_on(counts, ["lang", "term", "docs"])

    return (docs.select("lang", "text").mapInArrow(counted, "lang string, term binary, docs bigint")
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs")))


def _numbered(terms: DataFrame) -> DataFrame:
    """Each of the distinct ``terms`` with its place in sorted order."""
    placed = stage(terms.orderBy("term").withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).count().orderBy("part").collect()
    first = np.cumsum([0, *[r["count"] for r in sizes]])
    starts = terms.sparkSession.createDataFrame([(r["part"], int(at)) for r, at in zip(sizes, first)], "part bigint, first bigint")
    return placed.join(starts, part == F.col("part")).select("term", (F.col("first") + F.col("place").bitwiseAND((1 << 33) - 1)).alias("ordinal"))


def recount(docs: DataFrame, transducer: Transducer, first: int = 0) -> DataFrame:
    """(lang, source, ordinal, n) of the transducer's terms; ordinals start at ``first``."""
    names = ["lang", "source", "ordinal", "n"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                counter = counts[lang, source]
                for terms in terms_of(text.as_py()):
                    counter.update(terms)
                # Equal terms of a task pass through the transducer together.
                if sum(map(len, counts.values())) > HELD_TERMS:
                    yield _handed_on(counts, names, transducer)
                    counts.clear()
        yield _handed_on(counts, names, transducer)

    return (docs.mapInArrow(counted, "lang string, source string, ordinal bigint, n bigint")
            .groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")).withColumn("ordinal", F.col("ordinal") + first))


def _share(n: str) -> str:
    """A smoothed share in whole billionths, of ``total`` occurrences of ``kept`` terms."""
    return f"1 + (1000000000 * CAST({n} + 5 AS DECIMAL(20,0))) DIV (total + 5 * kept)"


def _pair_distances(shares: DataFrame, groups: DataFrame, block_terms: int) -> DataFrame:
    """(lang, source, item, value): the summed differences of two sources' shares."""

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        of_source = rows[rows["ordinal"] < 0].sort_values("source")
        sources = of_source["source"].to_numpy(object)
        seen = rows[rows["ordinal"] >= 0]
        ordinals, column = np.unique(seen["ordinal"], return_inverse=True)
        # Terms that a source lacks have the share it gives to no occurrence.
        table = np.repeat(of_source["share"].to_numpy(np.int64)[:, None], len(ordinals), axis=1)
        table[np.searchsorted(sources, seen["source"].to_numpy(object)), column] = seen["share"]
        sums = np.stack([np.abs(table - own).sum(axis=1) for own in table])
        one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "source": sources[one], "item": sources[other], "value": sums[one, other]})

    seen = shares.selectExpr("lang", "source", f"ordinal DIV {block_terms} AS block", "ordinal", "share")
    # Each block holds all sources of the language, also those without its terms.
    everywhere = (groups.join(seen.select("lang", "block").distinct(), "lang", "left")
                  .selectExpr("lang", "source", "coalesce(block, 0L) AS block", "-1L AS ordinal",
                              f"CASE WHEN kept > 0 THEN {_share('0')} ELSE 0L END AS share"))
    return (everywhere.unionByName(seen).groupBy("lang", "block")
            .applyInPandas(compared, "lang string, source string, item string, value bigint")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def _ranked(values: DataFrame, part: str, tie: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), tie)
    return values.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def audit(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
          min_docs: int = 30, top_terms: int = 50, range_terms: int = RANGE_TERMS, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """For each source of a language: every other source by the difference of
    their vocabularies (part 'pair'), and the ``top_terms`` terms that it uses
    more than the language as a whole (part 'term'), ranked by value."""
    known = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(""))
    docs = docs.select(known(lang_col).alias("lang"), known(source_col).alias("source"), known(text_col).cast("binary").alias("text"))
    vocabulary = stage(document_counts(docs).where(F.col("docs") >= min_docs).select("lang", "term"))
    terms = stage(_numbered(vocabulary.select("term").distinct()))

    own = vocabulary.join(terms, "term")

    counts = docs.sparkSession.createDataFrame([], "lang string, source string, ordinal bigint, n bigint")
    for first in range(0, terms.count(), range_terms):
        in_range = terms.where(F.col("ordinal").between(first, first + range_terms - 1)).orderBy("ordinal").select("term")
        counts = counts.unionByName(recount(docs, build(in_range.toArrow()["term"].to_pylist()), first))
    counts = stage(counts.join(own, ["lang", "ordinal"]))

    groups = stage(docs.select("lang", "source").distinct()
                   .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                   .join(own.groupBy("lang").agg(F.count(F.lit(1)).alias("kept")), "lang", "left").na.fill(0))
    overall = (counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("n"))
               .join(groups.groupBy("lang").agg(F.sum("total").alias("total"), F.first("kept").alias("kept")), "lang")
               .selectExpr("lang", "ordinal", f"{_share('n')} AS overall"))
    shares = counts.join(groups, ["lang", "source"]).selectExpr("lang", "source", "ordinal", "term", f"{_share('n')} AS share")

    pairs = _ranked(_pair_distances(shares, groups, block_terms), "pair", "item")
    above = (shares.join(overall, ["lang", "ordinal"]).where("share > overall")
             .selectExpr("lang", "source", "ordinal", "CAST(term AS STRING) AS item", "share - overall AS value"))
    return pairs.unionByName(_ranked(above, "term", "ordinal").where(F.col("rank") <= top_terms))
