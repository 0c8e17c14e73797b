"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint is a majority vote over the hashes of a text's word shingles, so
texts that share most shingles differ in few bits.  To find all pairs within
``d`` bits, the 64 bits form a ring of ``2 d + 1`` segments.  If two fingerprints
differ in at most ``d`` bits, some chain of consecutive segments keeps its
running difference within its proportional share of ``d`` all the way round; the
first two segments of that chain must then be equal.  Those two segments are the
join key, the rest of the chain prunes candidates, and the full distance decides.

A key that many different fingerprints share (a large family of near copies) is
not joined pairwise.  Its members are linked through the values half-way between
them: two fingerprints are within ``d`` bits exactly when a value lies within
``ceil(d / 2)`` bits of one and ``floor(d / 2)`` of the other.  Work there grows
with the number of members, and no link is lost.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemart.llm.components import connected_components
from changemart.llm.tasks import by_slices, lean_batches, settled, texts_as_bytes

BITS = 64
HASH_SEED = 42
#: Different fingerprints under one join key beyond which midpoints link them.
PAIRWISE_LIMIT = 64
#: Shingles hashed at once, to bound memory on very long texts.
SHINGLES_AT_ONCE = 1 << 16

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_OFFSETS = np.arange(8) * 256


def fingerprint(text: bytes, shingle: int) -> int:
    """The fingerprint of one UTF-8 text as a signed 64-bit integer; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    total = len(words) - width + 1
    votes = np.zeros((8, 8), np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = words[start : start + SHINGLES_AT_ONCE + width - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(width))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        columns = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS
        votes += np.bincount(columns.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    majority = np.packbits(votes.ravel() * 2 > total, bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and the ``fingerprint`` (long) of each whole text.

    Only A-Z are lower-cased and words are split at ASCII white space.  A text of
    fewer words than ``shingle`` is one shingle; null, empty and blank texts get 0.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = [fingerprint(text, shingle) for text in texts_as_bytes(batch.column(1))]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], [id_column, "fingerprint"])

    rows = lean_batches(docs).select(F.col(id_column), F.col(text_column).cast("string"))
    kind = docs.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(by_slices(work), f"`{id_column}` {kind}, fingerprint long")


def _segment_masks(max_distance: int) -> list[int]:
    """Signed 64-bit masks of the ring's segments, as equal in width as can be."""
    count = 2 * max_distance + 1
    edges = [round(i * BITS / count) for i in range(count + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def _chains(prints: DataFrame, masks: list[int]) -> DataFrame:
    """One row per chain start: the start, the bits of its first two segments, the print."""
    count = len(masks)
    keys = [f"fingerprint & {masks[i] | masks[(i + 1) % count]}L" for i in range(count)]
    return prints.selectExpr("fingerprint", f"posexplode(array({', '.join(keys)})) AS (start, bits)")


def _close_pairs(chains: DataFrame, masks: list[int], max_distance: int) -> DataFrame:
    """Pairs under one key whose chain stays within its budgets and whose distance fits."""
    count = len(masks)
    differ = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    within = F.col("a.fingerprint") < F.col("b.fingerprint")
    for length in range(3, count + 1):
        spans = []
        for start in range(count):
            mask = 0
            for k in range(length):
                mask |= masks[(start + k) % count]
            spans.append(F.lit(mask))
        chain = F.element_at(F.array(*spans), F.col("a.start") + 1)
        within &= F.bit_count(differ.bitwiseAND(chain)) <= length * max_distance // count
    within &= F.bit_count(differ) <= max_distance
    same_key = (F.col("a.start") == F.col("b.start")) & (F.col("a.bits") == F.col("b.bits"))
    return chains.alias("a").join(chains.alias("b"), same_key & within).select(
        F.col("a.fingerprint").alias("u"), F.col("b.fingerprint").alias("v")
    )


def _midpoint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links that connect all of ``prints`` within ``max_distance``, through midpoints.

    Different fingerprints near one midpoint are few (at most the values within
    half the distance), so each collected group is small.
    """
    near, far = max_distance // 2, (max_distance + 1) // 2
    flips = [(radius, sum(1 << bit for bit in bits)) for radius in range(far + 1) for bits in combinations(range(BITS), radius)]
    signed = [(radius, flip - (1 << BITS) if flip >> (BITS - 1) else flip) for radius, flip in flips]
    entries = F.array(*(F.struct(F.lit(flip).alias("flip"), F.lit(radius <= near).alias("near")) for radius, flip in signed))
    return (
        prints.select("fingerprint", F.explode(entries).alias("to"))
        .groupBy(F.col("fingerprint").bitwiseXOR(F.col("to.flip")).alias("middle"))
        .agg(F.min(F.when(F.col("to.near"), F.col("fingerprint"))).alias("u"), F.collect_list("fingerprint").alias("all"))
        .where("u IS NOT NULL AND size(all) > 1")
        .select("u", F.explode("all").alias("v"))
        .where("u <> v")
        .distinct()
    )


def close_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``u``, ``v`` that connect every pair of ``prints`` within ``max_distance`` bits.

    ``prints`` holds different fingerprints.  Each returned link is real; pairs in
    a crowded key may be connected through others rather than directly.
    """
    if not max_distance:
        return prints.selectExpr("fingerprint AS u", "fingerprint AS v").limit(0)
    masks = _segment_masks(max_distance)
    chains = settled(_chains(prints, masks))
    crowded = settled(chains.groupBy("start", "bits").count().where(F.col("count") > PAIRWISE_LIMIT).drop("count"))
    key = ["start", "bits"]
    pairs = _close_pairs(chains.join(crowded, key, "left_anti"), masks, max_distance)
    dense = chains.join(crowded, key, "left_semi").select("fingerprint").distinct()
    return pairs.union(_midpoint_links(dense, max_distance))


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's ``fingerprint`` (hex) and ``component_id``.

    Documents link when their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest id reachable over links, the document's
    own included.  Rows without words share fingerprint 0 and so one group.  Equal
    fingerprints are reduced to one before any pair is formed; a repeated row is
    returned as often as it comes.  Other columns are not read.
    """
    marked = settled(fingerprints(docs, shingle, id_column, text_column))
    prints = settled(marked.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")))
    groups = settled(connected_components(close_links(prints.select("fingerprint"), max_distance)))
    named = prints.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    firsts = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    lookup = named.join(firsts, "component").select("fingerprint", "component_id")
    return marked.join(lookup, "fingerprint").select(
        id_column, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` without near copies: of each group the row that is stored first stays.

    Rows are told apart by their place, so repeated rows and rows without an id are copies
    like any other.  ``docs`` must be a stored table, which gives its rows in the same
    order each time.
    """
    placed = docs.withColumn("_place", F.monotonically_increasing_id())
    grouped = near_duplicates(placed, shingle, max_distance, id_column="_place")
    copies = grouped.where("_place <> component_id").select("_place")
    return placed.join(copies, "_place", "left_anti").select(*docs.columns)
