"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint has a bit set when more than half of its
word shingles' hashes have it set.  Documents whose fingerprints differ in
at most `MAX_BITS` bits are linked, and linked documents form groups.

To find links, a fingerprint is cut into so few segments that two linked
ones agree in one segment up to a single bit.  Each segment is indexed with
each of its bits left out in turn; linked fingerprints then share a key.

Null, empty and blank texts have fingerprint zero and are linked like any
other.  Repeated texts share one fingerprint, which is indexed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm.components import smallest_reachable
from dockwise.llm.tables import documents, nested, stored
from dockwise.llm.texts import shingle_hashes

SHINGLE_WORDS = 3
MAX_BITS = 2
# Buckets up to this size are compared directly; larger ones by finer keys.
DIRECT_BUCKET = 64


def _count_bits(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each bit set, most significant bit first."""
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
    whole = len(bits) // 255 * 255  # 255 ones still fit a byte
    return (bits[:whole].reshape(-1, 255, 64).sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
            + bits[whole:].sum(0, dtype=np.uint8))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text, A-Z lower-cased, as a signed 64-bit number."""
    n, ones = 0, np.zeros(64, np.int64)
    for hashes in shingle_hashes((text or "").encode().lower(), shingle_words):
        n += len(hashes)
        for at in range(0, len(hashes), 1 << 14):
            ones += _count_bits(hashes[at:at + (1 << 14)])
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """`doc_id` and `fingerprint` (signed) of every document."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "fingerprint": [fingerprint(t, shingle_words) for t in batch["text"]]})
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, fingerprint long")


def _wildcard_keys(prints: DataFrame, max_bits: int) -> DataFrame:
    """Every fingerprint under each of its one-wildcard segment variants."""
    n = max_bits // 2 + 1
    edges = [64 * i // n for i in range(n + 1)]
    masks = [(1 << hi) - (1 << lo) - (1 << bit)
             for lo, hi in zip(edges, edges[1:], strict=False) for bit in range(lo, hi)]
    keys = F.array(*(F.struct(F.lit(i).cast("short").alias("variant"),
                              F.col("fp").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("value"))
                     for i, m in enumerate(masks)))
    return prints.select("fp", F.inline(keys))


def _close(a: str, b: str, max_bits: int):
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits


def _fine_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links of fingerprints from large buckets, by leaving out `max_bits`
    bits of the whole fingerprint: such a bucket holds 2**max_bits distinct
    fingerprints at most, all linked."""
    for step in range(max_bits):
        bit = F.explode(F.sequence(F.lit(0) if not step else F.col("last") + 1, F.lit(64 - max_bits + step)))
        prints = prints.select("fp", *(["mask"] if step else []), bit.alias("last")).select(
            "fp", "last", (F.col("mask") if step else F.lit(0).cast("long")).bitwiseOR(
                F.expr("shiftleft(1L, last)")).alias("mask"))
    value = F.col("fp").bitwiseAND(F.bitwise_not("mask"))
    groups = prints.groupBy("mask", value.alias("value")).agg(F.collect_list("fp").alias("fps")).filter("size(fps) > 1")
    return groups.select(F.array_min("fps").alias("x"), F.explode("fps").alias("y")).filter("x <> y")


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, direct_bucket: int = DIRECT_BUCKET) -> DataFrame:
    """Pairs `x`, `y` of distinct fingerprints (column `fp`) that connect all
    those differing in at most `max_bits` bits.

    Most buckets hold one or two fingerprints, and their smallest and
    largest value say which.  Others are joined on their key; a bucket over
    `direct_bucket` is searched by finer keys instead, so that no bucket
    makes more than `direct_bucket` pairs per fingerprint.
    """
    keys = _wildcard_keys(prints, max_bits)
    buckets = stored(keys.groupBy("variant", "value").agg(
        F.count("*").alias("n"), F.min("fp").alias("x"), F.max("fp").alias("y")).filter("n > 1"), "buckets")
    pairs = buckets.filter("n = 2").select("x", "y")
    members = keys.join(buckets.filter("n > 2").select("variant", "value", "n"), ["variant", "value"])
    members = stored(members, "buckets")
    small = members.filter(F.col("n") <= direct_bucket)
    joined = small.withColumnRenamed("fp", "x").join(small.withColumnRenamed("fp", "y").drop("n"),
                                                     ["variant", "value"]).filter("x < y").select("x", "y")
    large = members.filter(F.col("n") > direct_bucket).select("fp").distinct()
    return pairs.union(joined).filter(_close("x", "y", max_bits)).union(_fine_links(large, max_bits)).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """`doc_id`, `fingerprint` and `component_id` (the smallest `doc_id` of
    its group) of every document."""
    printed = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = stored(printed.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("first_id")),
                   "fingerprints")
    links = fingerprint_links(first.select("fp"), max_bits)
    by_id = (links.join(first.select(F.col("fp").alias("x"), F.col("first_id").alias("a")), "x")
             .join(first.select(F.col("fp").alias("y"), F.col("first_id").alias("b")), "y").select("a", "b"))
    groups = smallest_reachable(by_id)
    named = first.join(groups, first["first_id"] == groups["node"], "left").select(
        F.col("fp").alias("fingerprint"), F.coalesce("component", "first_id").alias("component_id"))
    return printed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest `doc_id` of each group.

    Rows with a repeated or null `doc_id` are documents of their own; a null
    one is kept only if its group has no other.
    """
    rows = stored(nested(docs).select("row", F.monotonically_increasing_id().alias("number")), "numbered")
    groups = near_duplicate_groups(rows.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text")))
    ids = rows.select("number", F.col("row.doc_id").alias("id"))
    kept = groups.select(F.col("doc_id").alias("number"), "component_id").join(ids, "number").groupBy("component_id").agg(
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "number")).alias("first")).select("first.number")
    return rows.join(kept, "number", "left_semi").select(*(F.col(f"row.`{c}`").alias(c) for c in docs.columns))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint, as hexadecimal digits, and near-duplicate group of every
    stored document."""
    groups = near_duplicate_groups(documents(spark, tables_dir, "doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
