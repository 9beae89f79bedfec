"""Near-duplicate documents by SetSketch registers, with every link confirmed on full shingle sets.

Registers are exponentially spaced, truncated minima of a document's hashed
shingles: the sketch of a union is the larger of two registers, and equal
registers are likely for similar sets. Documents meet where a band of
registers agrees. In each meeting all are compared with one of them; whoever
is still in different components is then compared in bounded blocks, so that
large groups need no table of pairs and still lose no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.components import components
from pricewise.llm.row_keys import ROW_KEY, keyed
from pricewise.llm.shingles import Shingler, scramble
from pricewise.llm.skew import join_groups
from pricewise.session import checkpoint_root

#: Registers of a sketch, and the base by whose powers they are spaced.
REGISTERS, BASE = 120, 1.001
#: The chance that two documents exactly at the threshold never meet.
MISSED = 1e-6
#: How far below the threshold an estimate may lie for the pair to be confirmed on full sets: six deviations.
MARGIN = 0.2
#: Documents of a meeting that one task compares with as many others.
BLOCK = 256


#: An odd factor for each register orders the hashes anew.
_SEEDS = scramble(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


def band_width(threshold: float) -> int:
    """The most registers a band can have for a pair at the threshold to meet all but surely."""
    fits = [r for r in range(1, 13) if (1 - threshold**r) ** (REGISTERS // r) <= MISSED]
    return max(fits, default=1)


def registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set of 64-bit hashes."""
    lowest = np.full(REGISTERS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(hashes), 1024):
        np.minimum(lowest, (hashes[i : i + 1024, None] * _SEEDS).min(0), out=lowest)
    spread = -np.log1p(-np.minimum((lowest.astype(float) + 1) / 2.0**64, 1 - 1e-16))
    return np.clip(np.floor(1 - np.log(spread) / np.log(BASE)), 0, 65535).astype("<u2")


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of row pairs of sketches by maximum likelihood, given the set sizes.

    How often a's register is larger, smaller or equal has a known chance for each similarity.
    """
    larger, smaller = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    share_a = (n_a / (n_a + n_b))[:, None]
    share_b = 1 - share_a
    most = np.minimum(share_a / share_b, share_b / share_a)
    j = np.linspace(0, 1, 201)[None] * most
    chance = lambda x: -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
    up, down = chance(share_a - share_b * j), chance(share_b - share_a * j)
    safe = lambda p: np.log(np.maximum(p, 1e-12))
    likelihood = larger * safe(up) + smaller * safe(down) + (a.shape[1] - larger - smaller) * safe(1 - up - down)
    return np.take_along_axis(j, likelihood.argmax(1)[:, None], 1)[:, 0]


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, the set's key and its sketch."""

    @F.pandas_udf("n_shingles bigint, k1 bigint, k2 bigint, sketch binary")
    def sketched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        shingle = Shingler(width)
        for texts in batches:
            out = []
            for text in texts:
                hashes = shingle(text)
                if not len(hashes):
                    out.append((0, None, None, None))
                    continue
                sums = np.array([hashes.sum(), scramble(hashes).sum()], dtype=np.uint64).view(np.int64)
                out.append((len(hashes), *sums.tolist(), registers(hashes).tobytes()))
            yield pd.DataFrame(out, columns=["n_shingles", "k1", "k2", "sketch"]).astype({"k1": "Int64", "k2": "Int64"})

    return docs.select("doc_id", sketched("text").alias("s")).select("doc_id", "s.*")


def band_keys(sketch: str, rows: int) -> Column:
    """The keys of a sketch's bands of ``rows`` registers. They take more room than the sketch, so they are never stored with it."""
    bands = REGISTERS // rows

    @F.pandas_udf("array<bigint>")
    def keys(found: pd.Series) -> pd.Series:
        cells = np.frombuffer(b"".join(found), dtype="<u2").reshape(len(found), REGISTERS)[:, : bands * rows]
        key = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(found), 1))
        for column in np.moveaxis(cells.reshape(len(found), bands, rows), 2, 0):
            key = scramble(key) + column
        return pd.Series(list(scramble(key).view(np.int64)), dtype="object")

    return keys(sketch)


def _likely(pairs: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b, with sketches and sizes) whose estimated similarity comes near the threshold."""

    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        unpack = lambda s: np.frombuffer(b"".join(s), dtype="<u2").reshape(len(s), REGISTERS)
        out = np.zeros(len(a), dtype=bool)
        for i in range(0, len(a), 1000):
            part = slice(i, i + 1000)
            out[part] = estimated_similarity(unpack(a[part]), unpack(b[part]), n_a[part].to_numpy(float),
                                             n_b[part].to_numpy(float)) >= threshold - MARGIN
        return pd.Series(out)

    return pairs.filter(near("sketch_a", "sketch_b", "n_a", "n_b")).select("a", "b")


def _linked_in_blocks(met: DataFrame, percent: int) -> DataFrame:
    """Links between members (meeting, part, node, component, hashes) of the same part of a meeting.

    Members of one component are not compared, and once two components are
    linked no further link between them is returned.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        nodes, group = rows["node"].to_numpy(), rows["component"].to_numpy().copy()
        sizes = np.array([len(h) for h in rows["hashes"]])
        shared, at, times = np.unique(np.concatenate(rows["hashes"].to_list()), return_inverse=True, return_counts=True)
        common = np.cumsum(times > 1) - 1
        of = np.repeat(np.arange(len(rows)), sizes)[times[at] > 1]
        at = common[at[times[at] > 1]]
        both = np.zeros((len(rows), len(rows)), dtype=np.float32)
        order = np.argsort(at, kind="stable")
        of, at = of[order], at[order]
        for low in range(0, int(at[-1]) + 1 if len(at) else 0, 4096):
            i, j = np.searchsorted(at, (low, low + 4096))
            has = np.zeros((len(rows), 4096), dtype=np.float32)
            has[of[i:j], at[i:j] - low] = 1
            both += has @ has.T
        links = []
        close = 100 * both >= percent * (sizes[:, None] + sizes[None] - both)
        for i, j in zip(*np.nonzero(np.triu(close, 1) & (group[:, None] != group[None]))):
            if group[i] != group[j]:
                links.append((nodes[i], nodes[j]))
                group[group == group[j]] = group[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return met.groupBy("meeting", "part").applyInPandas(compare, "a bigint, b bigint")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``.

    Documents are linked when their sets of ``width``-word shingles share at
    least ``percent`` percent of their union. component_id is the smallest id
    reachable over links, kept marks that document. Null, empty and blank
    texts have no shingles and are linked with nothing. Rows that share an id
    are one document with several texts: all carry the id's component. Other
    columns of ``docs`` are neither read nor returned.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    threshold = percent / 100
    sketched = sketches(texts, width).checkpoint()
    some = sketched.filter("n_shingles > 0 and doc_id is not null")

    # Documents with equal sets are one node, named by the smallest id.
    nodes = (some.groupBy("n_shingles", "k1", "k2")
             .agg(F.min(F.struct("doc_id", "sketch")).alias("d"))
             .select(F.col("d.doc_id").alias("node"), "n_shingles", "k1", "k2", "d.sketch").checkpoint())
    equal = (some.join(nodes.select("n_shingles", "k1", "k2", "node"), ["n_shingles", "k1", "k2"])
             .select(F.col("doc_id").alias("a"), F.col("node").alias("b")))

    bands = nodes.select(F.explode(band_keys("sketch", band_width(threshold))).alias("meeting"), "node")
    meetings = (bands.groupBy("meeting").agg(F.min("node").alias("host"), F.count("*").alias("n"))
                .filter("n > 1").checkpoint())
    total = nodes.count() * (REGISTERS // band_width(threshold))
    met = join_groups(bands, meetings, "meeting", total).filter("node != host").checkpoint()

    sketch = lambda side: nodes.select(F.col("node").alias(side), F.col("sketch").alias(f"sketch_{side}"),
                                       F.col("n_shingles").alias(f"n_{side}"))
    pairs = met.select(F.col("host").alias("a"), F.col("node").alias("b")).distinct()
    likely = _likely(pairs.join(sketch("a"), "a").join(sketch("b"), "b"), threshold).checkpoint()

    @F.pandas_udf("array<bigint>")
    def hashes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        shingle = Shingler(width)
        for part in batches:
            yield pd.Series([shingle(text).view(np.int64) for text in part], dtype="object")

    crowded = met.filter("n > 2").select("meeting", "node")
    needed = likely.select(F.col("a").alias("doc_id")).union(likely.select("b")).union(crowded.select("node")).distinct()
    # An id with several texts is represented by the longest.
    sets = (texts.join(needed, "doc_id", "left_semi").select(F.col("doc_id").alias("node"), hashes("text").alias("hashes"))
            .groupBy("node").agg(F.max_by("hashes", F.size("hashes")).alias("hashes")).checkpoint())

    of = lambda side: sets.select(F.col("node").alias(side), F.col("hashes").alias(f"set_{side}"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    confirmed = (likely.join(of("a"), "a").join(of("b"), "b")
                 .filter(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b"))
    links = equal.union(confirmed).checkpoint()
    found = components(links)

    # Meetings whose other members are not yet in one component: compare them with each other, block by block.
    placed = (crowded.join(found, "node", "left")
              .select("meeting", "node", F.coalesce("component", "node").alias("component")))
    split = (placed.groupBy("meeting").agg(F.count("*").alias("n"), F.min("component").alias("x"), F.max("component").alias("y"))
             .filter("x != y").select("meeting", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    parts = (placed.join(split, "meeting").withColumn("own", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("meeting", "node", "component", F.concat_ws("-", F.least("own", "other"), F.greatest("own", "other")).alias("part")))
    late = _linked_in_blocks(parts.join(sets, "node"), percent).checkpoint()
    if not late.isEmpty():
        found = components(links.union(late))

    named = found.select(F.col("node").alias("doc_id"), "component")
    component = F.coalesce("component", "doc_id")
    return sketched.select("doc_id", "n_shingles").join(named, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of :func:`similar_documents`, the first in the table, with its columns as they are.

    Every row counts as a document of its own, whether its id is repeated, null or neither.
    """
    rows = keyed(docs)
    found = similar_documents(rows.select(F.col(ROW_KEY).alias("doc_id"), "text"), width, percent)
    gone = found.filter(~F.col("kept")).select(F.col("doc_id").alias("_gone"))
    return rows.join(gone, F.col(ROW_KEY) == F.col("_gone"), "left_anti").select(*docs.columns)
