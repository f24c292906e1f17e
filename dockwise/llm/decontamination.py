"""Documents that contain benchmark passages, exactly or with small edits.

Benchmark texts are cut into pieces of `PIECE` characters that start every
`PIECE_STEP` characters (shorter texts are one piece), so an excerpt of at
least `PIECE + PIECE_STEP - 1` characters holds a whole piece.  By the q-gram lemma, a place in a document that equals a
piece up to `e` edits keeps all but `Q * e` of its q-grams, and their
diagonals (place in the document less place in the piece) lie within `e` of
each other.  So shared q-grams are counted in overlapping diagonal bands,
and only bands with enough of them are verified, by banded alignment.  Only
every `STEP`-th q-gram of a document is looked up: of `n` in a row, at least
`n // STEP` remain, and an edit spoils `Q / STEP` of those, so no occurrence
is lost.  In such a band, the piece's q-grams that occur at all are counted.

Benchmark texts of under `2 * Q` characters must occur without edits and as
whole words; those of up to `Q`, which occur by chance, only match a document
that is nothing else.

Texts are compared in lower case with single spaces.  Null and empty texts
match nothing, as do null and empty benchmark texts; repeated documents are
reported each, and repeated benchmark texts under each of their ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm.tables import corpus_table, documents, nested, stored

Q = 12
STEP = 4
PIECE = 100
PIECE_STEP = 25
EDITS_PER_PIECE = 6
# Characters of benchmark text that one scan of the documents looks for; each
# is in PIECE / PIECE_STEP pieces of the index.
BLOCK_CHARS = 5_000_000

_POWERS = np.array([pow(0x9E3779B97F4A7C15, i, 1 << 64) for i in range(1, Q + 1)], np.uint64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_FILTER_BITS = 22


def characters(text: str | None) -> np.ndarray:
    """Code points of a text in lower case with single spaces, also around it."""
    return np.frombuffer(" ".join(["", *(text or "").lower().split(), ""]).encode("utf-32-le", "surrogatepass"), np.uint32)


def gram_hashes(chars: np.ndarray, step: int = 1) -> np.ndarray:
    """Hash of the Q characters from every `step`-th place; `step` is 1 or
    `STEP`, which divides Q."""
    starts = max(0, (len(chars) - Q) // step + 1)
    if not starts:
        return np.zeros(0, np.uint64)
    if step == 1:
        rows = np.lib.stride_tricks.sliding_window_view(chars, STEP)
    else:
        rows = chars[:len(chars) // STEP * STEP].reshape(-1, STEP)
    with np.errstate(over="ignore"):
        runs = rows.astype(np.uint64) @ _POWERS[:STEP]
        apart = STEP // step
        out = runs[:starts].copy()
        for i in range(1, Q // STEP):
            out *= _POWERS[STEP]
            out += runs[i * apart:i * apart + starts]
        out ^= out >> np.uint64(31)
        out *= _MIX
    return out


@dataclass
class PieceIndex:
    """The pieces of some benchmark texts and where their q-grams are."""

    items: list
    pieces: list[np.ndarray]
    edits: np.ndarray
    needed: np.ndarray
    hashes: np.ndarray
    piece_of: np.ndarray
    place_of: np.ndarray
    known: np.ndarray
    whole: dict[bytes, list]


def shared_at_least(length, edits):
    """Looked-up q-grams that an occurrence of a piece must share with it."""
    return (length - edits - Q + 1) // STEP - edits * (Q // STEP)


def index_pieces(texts: list[tuple], piece: int = PIECE, edits: int = EDITS_PER_PIECE) -> PieceIndex:
    """Index (id, text) pairs.  A piece shorter than `piece` has a smaller
    edit budget in proportion.  Short texts keep the spaces around them, so
    that they only occur as whole words."""
    items, pieces, whole = [], [], {}
    for item, text in texts:
        chars = characters(text)
        if len(chars) - 2 <= Q:
            if len(chars) > 2:
                whole.setdefault(chars.tobytes(), []).append(item)
            continue
        if len(chars) - 2 >= 2 * Q:
            chars = chars[1:-1]
        last = max(0, len(chars) - piece)
        for at in [*range(0, last, PIECE_STEP), last]:
            items.append(item)
            pieces.append(chars[at:at + piece])
    lengths = np.array([len(p) for p in pieces], np.int64)
    budget = lengths * edits // piece
    while (scarce := (shared_at_least(lengths, budget) < 1) & (budget > 0)).any():
        budget[scarce] -= 1
    grams = [gram_hashes(p) for p in pieces]
    hashes = np.concatenate([np.zeros(0, np.uint64), *grams])
    order = np.argsort(hashes, kind="stable")
    known = np.zeros(1 << _FILTER_BITS, bool)
    known[hashes >> np.uint64(64 - _FILTER_BITS)] = True
    return PieceIndex(items, pieces, budget, shared_at_least(lengths, budget), hashes[order],
                      np.repeat(np.arange(len(pieces)), [len(g) for g in grams])[order],
                      np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])[order], known, whole)


def fewest_edits(piece: np.ndarray, region: np.ndarray, band: int) -> int:
    """Fewest edits that turn the piece into some part of the region which
    starts within its first `band` characters."""
    if piece.tobytes() in region.tobytes():
        return 0
    width, far = 2 * band + 1, len(piece) + band
    steps = np.arange(width)
    padded = np.concatenate([np.full(band, 0xFFFFFFFF, np.uint32), region,
                             np.full(len(piece) + width, 0xFFFFFFFF, np.uint32)])
    differs = np.lib.stride_tricks.sliding_window_view(padded, width)[:len(piece)] != piece[:, None]
    # Column k of row i stands for the region's place i + k - band.
    row = np.full(width + 1, far)
    row[band:width] = 0
    for cost in differs:
        best = np.minimum(row[:-1] + cost, row[1:] + 1)
        best -= steps
        np.minimum.accumulate(best, out=best)
        np.add(best, steps, out=row[:-1])
    return int(row.min())


def find_pieces(text: str | None, index: PieceIndex) -> dict:
    """Item id -> (edits, start) of its piece with most shared q-grams in a
    text; places count in the text with single spaces."""
    chars = characters(text)
    found: dict = dict.fromkeys(index.whole.get(chars.tobytes(), ()), (0, 0))
    hashes = gram_hashes(chars, STEP)
    at = np.nonzero(index.known[hashes >> np.uint64(64 - _FILTER_BITS)])[0]
    if not len(at):
        return found
    low = np.searchsorted(index.hashes, hashes[at], "left")
    many = np.searchsorted(index.hashes, hashes[at], "right") - low
    if not many.any():
        return found
    hit = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
    piece, diagonal = index.piece_of[hit], np.repeat(at * STEP, many) - index.place_of[hit]
    # A band spans two widths and starts at each width, so any run of
    # diagonals within the budget lies inside one band.
    width = index.edits[piece] + 1
    band = diagonal // width
    keys = np.stack([np.concatenate([piece, piece]), np.concatenate([band, band - 1])])
    bands, counts = np.unique(keys, axis=1, return_counts=True)
    enough = np.nonzero(counts >= index.needed[bands[0]])[0]
    for p, b in bands[:, enough[np.argsort(-counts[enough], kind="stable")]].T:
        if index.items[p] in found:
            continue
        budget = int(index.edits[p])
        start = int(b) * (budget + 1)
        region = chars[max(0, start - budget):start + len(index.pieces[p]) + 3 * (budget + 1)]
        shared = np.isin(gram_hashes(index.pieces[p]), gram_hashes(region)).sum()
        if shared < len(index.pieces[p]) - Q + 1 - Q * budget:
            continue
        edits = fewest_edits(index.pieces[p], region, 4 * (budget + 1))
        if edits <= budget:
            found[index.items[p]] = (edits, max(0, start - 1))
    return found


def _benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple]]:
    """Benchmark texts in blocks of bounded size; a stored query set is read
    part by part, never as a whole."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").filter("text is not null").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and benchmark item found in it: `doc_id`,
    `item_id`, `edits` of a piece found and about where that `start`s."""
    spark = docs.sparkSession
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = ["doc_id", "item_id", "edits", "start"]
    schema = f"doc_id {id_type}, item_id {item_type}, edits int, start long"
    found = spark.createDataFrame([], schema)
    for block in _benchmark_blocks(benchmark):
        shared = spark.sparkContext.broadcast(index_pieces(block))

        def run(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame([(doc_id, item, edits, start)
                                    for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                                    for item, (edits, start) in find_pieces(text, shared.value).items()],
                                   columns=columns)
        found = found.union(docs.select("doc_id", "text").mapInPandas(run, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage.

    Each row is judged by its own text, also if its `doc_id` is null or
    repeated.
    """
    rows = stored(nested(docs).select("row", F.monotonically_increasing_id().alias("number")), "numbered")
    found = benchmark_matches(rows.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text")), benchmark)
    return rows.join(found.select(F.col("doc_id").alias("number")).distinct(), "number", "left_anti").select(
        *(F.col(f"row.`{c}`").alias(c) for c in docs.columns))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the stored documents."""
    return benchmark_matches(documents(spark, tables_dir, F.col("doc_id").cast("long").alias("doc_id"), "text"),
                             corpus_table(spark, tables_dir, "benchmark"))
