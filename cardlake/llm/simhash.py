"""Near-duplicate texts by SimHash fingerprints.

A fingerprint bit is set where it is set in over half of the text's shingle
hashes. Fingerprints are linked when they differ in few bits, and linked
documents form a component.

The search uses the general pigeonhole principle. Correlated bits are grouped
into partitions, and each partition gets its own threshold so that the
thresholds plus one add up to one more than the allowed distance: two
fingerprints within it then lie within the threshold of at least one
partition. Dynamic programming picks the thresholds with the fewest expected
candidates. Each fingerprint probes the values within the threshold, and the
fingerprints that meet are verified.

Equal fingerprints count once, and a bucket that is too large for one task is
divided by its remaining bits, by the same principle, until every part fits.
Only links that connect a bucket's fingerprints leave it, never all pairs.

Null texts and texts without words have the fingerprint zero and are linked
like any other. Rows with a null id are left out; rows of one id count as one
document with several texts. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.staging import stage
from cardlake.operators.graph import connected_components

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Hashes whose bits are summed at once, so that long texts take little memory.
SUMMED_HASHES = 1 << 16
# Fingerprints of a bucket that one task compares with each other.
BUCKET_ROWS = 2048


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as an unsigned 64-bit number. A-Z are
    lower-cased and words are divided by ASCII white space; a text with fewer
    words is one shingle."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends)]
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[shingle_words - 1:] or ends[-1:])), "<u8")
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), SUMMED_HASHES):
        cells = hashes[at:at + SUMMED_HASHES].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(cells, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = 2 * set_bits > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a signed long) of every text."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.where(F.col(id_col).isNotNull()).select(F.col(id_col), F.col(text_col)).mapInArrow(
        hashed, f"doc_id {docs.schema[id_col].dataType.simpleString()}, fingerprint bigint")


def bit_moments(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and, for each two bits, in how many both are set."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            cells = batch.column(0).to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(cells, axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
            n += len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS + 1)), pa.array([*both.reshape(-1), float(n)])],
                                         names=["cell", "n"])

    cells = prints.select("fingerprint").mapInArrow(counted, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    sums = cells.toPandas().set_index("cell")["n"].reindex(range(BITS * BITS + 1), fill_value=0.0).to_numpy()
    return int(sums[-1]), sums[:-1].reshape(BITS, BITS)


def correlated_parts(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of nearly equal size; each group begins
    with the lowest bit left and takes the bits most correlated with it."""
    share = both / max(1, n)
    ones = np.diag(share)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-12))
    related = np.abs(share - np.outer(ones, ones)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for part in range(parts):
        group = [left.pop(0)]
        while len(group) < (BITS + part) // parts:
            group.append(left.pop(int(np.argmax(related[np.ix_(left, group)].mean(axis=1)))))
        groups.append(sorted(group))
    return groups


def part_thresholds(n: int, both: np.ndarray, parts: list[list[int]], max_bits: int) -> list[int]:
    """A threshold for each part (-1: the part is not probed), adding up to
    ``max_bits`` - len(parts) + 1, with the least expected work: candidates by
    the bits' frequencies, and the values to probe."""
    ones = np.diag(both) / max(1, n)
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in parts:
        apart = np.array([1.0])  # probability of each distance within the part
        for bit in part:
            p = 2 * ones[bit] * (1 - ones[bit])
            apart = np.convolve(apart, [1 - p, p])
        probes = np.cumsum([1.0, *(np.prod([(len(part) - i) / (i + 1) for i in range(k)]) for k in range(1, max_bits + 1))])
        cost = [0.0] + [n * n / 2 * apart[:k + 1].sum() + n * probes[k] for k in range(max_bits + 1)]
        following: dict[int, tuple[float, list[int]]] = {}
        for used, (so_far, chosen) in best.items():
            for units in range(max_bits + 2 - used):
                total = so_far + cost[units]
                if used + units not in following or total < following[used + units][0]:
                    following[used + units] = (total, [*chosen, units - 1])
        best = following
    return best[max_bits + 1][1]


def _mask(bits) -> int:
    """A number with ``bits`` set, as a signed 64-bit value."""
    mask = sum(1 << b for b in bits)
    return mask - (1 << BITS) if mask >> BITS - 1 else mask


def _slices(rest: int, n: int) -> list[list[int]]:
    """The bits set in ``rest``, dealt into ``n`` slices."""
    bits = [b for b in range(BITS) if rest >> b & 1]
    return [bits[i::n] for i in range(n)]


def _verified(max_bits: int):
    """Compares the fingerprints of every bucket; each that has a partner is
    linked to the smallest id it is connected with there."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, links = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for members in batch.column(0):
                prints, nodes = (members.values.field(f).to_numpy() for f in ("fingerprint", "node"))
                near = np.bitwise_count(prints[:, None] ^ prints) <= max_bits
                label = nodes
                while True:
                    lower = np.where(near, label, np.iinfo(np.int64).max).min(axis=1)
                    if (lower == label).all():
                        break
                    label = lower
                ids.append(nodes[label < nodes])
                links.append(label[label < nodes])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(links))], names=["src", "dst"])

    return verify


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (src, dst) that connect all of ``prints`` (distinct fingerprint,
    node) that lie within ``max_bits`` of each other, directly or in steps."""
    n, both = bit_moments(prints)
    parts = correlated_parts(n, both, max_bits + 1)
    probes = []
    for number, (part, threshold) in enumerate(zip(parts, part_thresholds(n, both, parts, max_bits))):
        own = F.col("fingerprint").bitwiseAND(F.lit(_mask(part)))
        # Bits in which the members of a bucket may still differ.
        rest = _mask(b for b in range(BITS) if threshold or b not in part)
        probes += [F.struct(F.lit(number).cast("bigint").alias("part"), own.bitwiseXOR(F.lit(_mask(flipped))).alias("value"),
                            F.lit(rest).cast("bigint").alias("rest"))
                   for k in range(threshold + 1) for flipped in combinations(part, k)]
    keyed = prints.select("fingerprint", "node", F.explode(F.array(*probes)).alias("k")).select("fingerprint", "node", "k.*")
    links = None
    while True:
        sizes = keyed.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        met = keyed.join(sizes, ["part", "value"])
        found = stage(met.where(F.col("n") <= bucket_rows).groupBy("part", "value")
                      .agg(F.collect_list(F.struct("fingerprint", "node")).alias("members")).select("members")
                      .mapInArrow(_verified(max_bits), "src bigint, dst bigint").distinct())
        links = found if links is None else links.unionByName(found)
        large = stage(met.where(F.col("n") > bucket_rows).drop("n"))
        if large.isEmpty():
            return links
        # Members of a large bucket within the distance agree on at least one
        # of max_bits + 1 slices of the bits in which they may still differ.
        divided = [F.when(F.col("rest") == rest, F.array(*[
            F.struct(F.xxhash64("part", "value", F.lit(i)).alias("part"),
                     F.col("fingerprint").bitwiseAND(F.lit(_mask(fixed))).alias("value"),
                     F.lit(rest & ~_mask(fixed)).cast("bigint").alias("rest"))
            for i, fixed in enumerate(_slices(rest, max_bits + 1))]))
            for (rest,) in large.select("rest").distinct().collect()]
        keyed = (large.select("fingerprint", "node", F.explode(F.coalesce(*divided)).alias("k"))
                 .select("fingerprint", "node", "k.*"))


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id (a whole number), fingerprint (16 hexadecimal digits) and
    component_id, the smallest id reachable over links."""
    prints = stage(fingerprints(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words))
    distinct = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").cast("bigint").alias("node")))
    links = near_links(distinct, max_bits)
    labels = connected_components(docs.sparkSession, links)
    classes = distinct.join(labels, "node", "left").select("fingerprint", F.coalesce("label", "node").alias("component_id"))
    return (prints.join(classes, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def keep_one_of_each(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without those that have a near duplicate with a smaller id.
    Rows without an id stay."""
    found = near_duplicates(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words, max_bits=max_bits)
    dropped = found.where("doc_id <> component_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(dropped, id_col, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
