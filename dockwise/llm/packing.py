"""Packing documents into training sequences by best fit.

Only the number of pieces of each length is planned: best fit, longest
first, runs over this histogram, whose size the sequence length bounds.
Each planned slot has a rank within its length, and every piece takes the
slot of its own rank.  The task that writes pieces counts those of each length,
so ranks follow from these counts, and the pieces themselves are not moved.

A null or empty text is a document with only its end id; repeated rows are
packed each; an empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockwise.llm.tables import documents, stored
from dockwise.llm.tokens import tokenizer_file, word_encoder

CAPACITY = 4096
# Pieces that a task ranks at a time.
RANKED_TOGETHER = 50_000
_DOCS_PER_FRAME = 500


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Encode documents and cut only those longer than a sequence: `doc_id`,
    `piece`, `start` (ids before it), `length`, `ids` (32-bit, little-endian)."""
    def pieces(docs: pd.DataFrame) -> Iterator[tuple]:
        for doc_id, ids in zip(docs["doc_id"], word_encoder(tokenizer).encode_all(docs["text"]), strict=True):
            ids = np.append(ids.astype("<u4"), np.uint32(end_id))
            for piece, start in enumerate(range(0, len(ids), capacity)):
                part = ids[start:start + capacity]
                yield doc_id, piece, start, len(part), part.tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), _DOCS_PER_FRAME):
                yield pd.DataFrame(list(pieces(batch.iloc[at:at + _DOCS_PER_FRAME])),
                                   columns=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        run, "doc_id long, piece int, start long, length long, ids binary")


def plan_slots(histogram: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Best fit over counts.  A row is a run of slots for one `length`: ranks
    from `rank` on go to sequences from `sequence` on, `each` to a sequence,
    the first at `offset`."""
    rows, sequences = [], 0
    room: list[int] = []  # free places that some open sequences have, ascending
    open_by_room: dict[int, list[tuple[int, int]]] = {}  # (first, number) of these

    def keep(free: int, first: int, number: int) -> None:
        if free and number:
            if free not in open_by_room:
                insort(room, free)
            open_by_room.setdefault(free, []).append((first, number))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            fit = bisect_left(room, length)
            if fit < len(room):
                free = room[fit]
                first, number = open_by_room[free].pop()
                if not open_by_room[free]:
                    del open_by_room[free], room[fit]
            else:
                free, first, number = capacity, sequences, -(-left // (capacity // length))
                sequences += number
            each = min(free // length, left)
            full = min(number, left // each)
            rows.append((length, rank, first, each, capacity - free))
            keep(free - each * length, first, full)
            keep(free, first + full, number - full)
            rank, left = rank + full * each, left - full * each
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "each", "offset"])


def _slots(plan: pd.DataFrame, length: Column, rank: Column) -> Column:
    """Sequence and offset of the slot with a rank within its length."""
    plan = plan.sort_values(["length", "rank"])
    keys = plan["length"].to_numpy(np.int64) << 48 | plan["rank"].to_numpy(np.int64)
    first, each, offset = (plan[c].to_numpy(np.int64) for c in ("sequence", "each", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = length.to_numpy(np.int64) << 48 | rank.to_numpy(np.int64)
        run = np.searchsorted(keys, key, "right") - 1
        past = key - keys[run]
        return pd.DataFrame({"sequence_id": first[run] + past // each[run],
                             "offset": offset[run] + past % each[run] * length.to_numpy(np.int64)})
    return slot(length, rank)


def _earlier(length: Column, ranked_together: int) -> Column:
    """For each piece, how many of its length came before it in the same task."""
    @F.pandas_udf("long")
    def earlier(lengths: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen: Counter[int] = Counter()
        for batch in lengths:
            ranks = [np.zeros(0, np.int64)]
            for at in range(0, len(batch), ranked_together):
                some = batch.iloc[at:at + ranked_together]
                ranks.append((some.groupby(some).cumcount() + some.map(lambda n: seen[n])).to_numpy(np.int64))
                seen.update(some.tolist())
            yield pd.Series(np.concatenate(ranks))
    return earlier(length)


def pack(pieces: DataFrame, capacity: int = CAPACITY, ranked_together: int = RANKED_TOGETHER) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` of 1 to `capacity`."""
    size = F.col("length").cast("long")
    numbered = stored(pieces.select(F.struct(*pieces.columns).alias("row"), size.alias("size"), F.spark_partition_id().alias("task"),
                                    _earlier(size, ranked_together).alias("earlier")), "pieces")
    before = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(numbered.groupBy("size", "task").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "first", F.coalesce(F.sum("n").over(before), F.lit(0))), "counts")
    histogram = {row["size"]: row["n"] for row in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    # One short row for each task and length that it has.
    ranked = numbered.join(F.broadcast(counts.select("size", "task", "first")), ["size", "task"])
    slot = _slots(plan_slots(histogram, capacity), F.col("size"), F.col("first") + F.col("earlier"))
    return ranked.withColumn("slot", slot).select("row.*", "slot.sequence_id", "slot.offset")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Token pieces of all documents with their places in sequences."""
    return pack(token_pieces(docs, tokenizer, end_id))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every stored document's pieces are packed, with a checksum of
    their ids."""
    pieces = token_pieces(documents(spark, tables_dir, "doc_id", "text"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
