"""Phrases whose words belong together, mined by stripes.

A stripe belongs to a prefix and counts the words that follow it.  The
stripe of the empty prefix counts all words, that of a word its two-word
phrases, and that of a two-word phrase its three-word phrases.  So the
stripes alone give the extensions of a phrase, the count of every part of
it, and the most frequent longer phrase that holds it.

Tasks count the stripes of their own documents, block by block.  Stripes are
then merged word by word: an entry is shuffled by its prefix and its next
word, so the stripe of a very frequent prefix is merged by many tasks.

Most pairs of words are rare, and a phrase is never more frequent than its
pairs.  Words and pairs are therefore counted by their hashes first, then
three-word phrases made of frequent pairs, and bitmaps of fixed size tell all
tasks which may be frequent.  Stripes hold only those.  Rare phrases that share
a bit with a frequent one are counted for nothing, but no frequent one is missed.

Null texts are empty, and a null language is `und`.  Every row is a document
of its own, whatever its `doc_id`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockwise.llm import word_runs
from dockwise.llm.tables import documents, stored
from dockwise.llm.word_runs import Block, WordRuns, mixed

MIN_COUNT = 10
SUBSUMED_PERCENT = 50
TOP = 2000
BITMAP_BITS = 1 << 27
_PART_BITS = 12  # parts of a bitmap that are counted by themselves
_HELD = 1 << 22  # hashes that wait to be added up
_TEXTS = 512  # texts that are decoded together
_ENTRIES = 1 << 16  # entries of stripes in one row
_STRIPES = "lang string, prefix array<string>, next array<array<string>>, n array<array<long>>"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Block]]:
    """The words of a task's documents by language.

    However many languages there are, the words that wait are few: beyond one
    block of them, the language with the most gives its words early.
    """
    runs: dict[str, WordRuns] = {}
    for batch in batches:
        langs = batch.column("lang")
        for lang in langs.unique():
            texts = batch.column("text").filter(pc.equal(langs, lang)).drop_null()
            words = runs.setdefault(lang.as_py(), WordRuns())
            for start in range(0, len(texts), _TEXTS):
                for block in words.add("\n".join(texts.slice(start, _TEXTS).to_pylist()).encode()):
                    yield lang.as_py(), block
            if sum(r.size for r in runs.values()) > word_runs.BLOCK_WORDS:
                most = max(runs, key=lambda name: runs[name].size)
                yield most, runs[most].take()
    for lang, rest in runs.items():
        yield lang, rest.take()


def _place(hashes: np.ndarray) -> np.ndarray:
    """The bit of a hash; larger hashes never have a smaller one."""
    return (hashes >> np.uint64(65 - BITMAP_BITS.bit_length())).astype(np.int64)


def _known(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = _place(hashes)
    return bitmap[place >> 3] << (place & 7).astype(np.uint8) & 128 > 0


def _pair_hashes(block: Block, at: np.ndarray) -> np.ndarray:
    return mixed(block.hashes[at] * np.uint64(3) + block.hashes[at + 1])


def _frequent_pairs(block: Block, bitmap: np.ndarray) -> np.ndarray:
    """The hash of every frequent pair where it begins, 0 elsewhere."""
    pairs = np.zeros(len(block.hashes), np.uint64)
    whole = np.flatnonzero(block.pieces[:-1] == block.pieces[1:])
    hashes = _pair_hashes(block, whole)
    pairs[whole] = np.where(_known(bitmap, hashes), hashes, np.uint64(0))
    return pairs


def _triples(block: Block, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where three-word phrases made of frequent pairs begin, and their hashes."""
    at = block.runs(3)
    at = at[(pairs[at] > 0) & (pairs[at + 1] > 0)]
    return at, mixed(pairs[at] * np.uint64(5) + block.hashes[at + 2])


def _added(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Equal hashes once, in order, with the sums of their counts."""
    found, group = np.unique(np.concatenate(hashes), return_inverse=True)
    sums = np.zeros(len(found), np.int64)
    np.add.at(sums, group, np.concatenate(counts))
    return found, sums


def _frequent(docs: DataFrame, min_count: int, runs: Callable[[Block], np.ndarray]) -> Broadcast:
    """A bitmap of 16 MB with a bit for every hash that `runs` gives `min_count` times in all blocks.

    Tasks send the counts of each block as arrays, one for each part of the
    bitmap, and each part is added up by itself.  The 32 bits after those that
    name the part tell its hashes apart; two that agree in them at most set a
    bit too many.
    """
    width = BITMAP_BITS >> _PART_BITS
    kind = np.min_scalar_type(min_count)  # counts matter up to `min_count`

    def arrays(values: np.ndarray, starts: np.ndarray) -> pa.Array:
        offsets = np.append(starts, len(values)) * values.itemsize
        return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
                                     ).cast(pa.binary())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in _blocks(batches):
            hashes, counts = np.unique(runs(block) >> np.uint64(32 - _PART_BITS), return_counts=True)
            part = (hashes >> np.uint64(32)).astype(np.int64)
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            yield pa.RecordBatch.from_arrays([
                pa.array(part[starts]), arrays(hashes.astype(np.uint32), starts),
                arrays(np.minimum(counts, min_count).astype(kind), starts)], names=["part", "hashes", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for batch in batches:
            for name, held, dtype in (("hashes", hashes, np.uint32), ("counts", counts, kind)):
                held += [np.frombuffer(v.as_buffer(), dtype) for v in batch.column(name)]
            if sum(map(len, hashes[1:])) > _HELD + len(hashes[0]):
                hashes, counts = ([sums] for sums in _added(hashes, counts))
        sums, counts = _added(hashes, counts)
        bits = np.zeros(width, bool)
        bits[sums[counts >= min_count] // np.uint32((1 << 32) // width)] = True
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([np.packbits(bits).tobytes()])],
                                         names=["part", "bits"])

    found = docs.mapInArrow(count, "part long, hashes binary, counts binary").groupBy("part").applyInArrow(
        add, "part long, bits binary")
    bitmap = np.zeros((1 << _PART_BITS, width // 8), np.uint8)
    for row in found.collect():
        bitmap[row.part] = np.frombuffer(row.bits, np.uint8)
    return docs.sparkSession.sparkContext.broadcast(bitmap.ravel())


def frequent_runs(docs: DataFrame, min_count: int) -> tuple[Broadcast, Broadcast]:
    """Bitmaps of the words and pairs, and of the three-word phrases, that occur `min_count` times."""
    pairs = _frequent(docs, min_count, lambda block: np.concatenate(
        [block.hashes[block.runs(1)], _pair_hashes(block, block.runs(2))]))
    return pairs, _frequent(docs, min_count, lambda block: _triples(block, _frequent_pairs(block, pairs.value))[1])


def _row(lang: str, prefixes: pa.Array, prefix: np.ndarray, words: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    """Entries ordered by prefix as stripes, all in one row."""
    starts = np.append(0, np.flatnonzero(prefix[1:] != prefix[:-1]) + 1)
    offsets = pa.array(np.append(starts, len(prefix)), pa.int32())
    stripes = [prefixes.take(pa.array(starts)), pa.ListArray.from_arrays(offsets, words),
               pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))]
    return pa.RecordBatch.from_arrays([pa.array([lang], pa.string()), *(
        pa.ListArray.from_arrays(pa.array([0, len(starts)], pa.int32()), column) for column in stripes)],
                                      names=["lang", "prefix", "next", "n"])


def _stripes(lang: str, block: Block, size: int, at: np.ndarray, hashes: np.ndarray, prefixes: np.ndarray
             ) -> Iterator[pa.RecordBatch]:
    """The stripes of phrases of `size` words that begin `at` these places and have these `hashes`."""
    _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
    order = np.argsort(prefixes[at[first]], kind="stable")
    at, counts = at[first[order]], counts[order]
    for start in range(0, len(at), _ENTRIES):
        part = at[start:start + _ENTRIES]
        names = [block.words(part + i) for i in range(size - 1)] or [pa.array([""] * len(part))]
        yield _row(lang, pc.binary_join_element_wise(*names, " "), prefixes[part], block.words(part + size - 1),
                   counts[start:start + _ENTRIES])


def count_stripes(docs: DataFrame, frequent: tuple[Broadcast, Broadcast]) -> DataFrame:
    """The stripes of frequent words and phrases as counted by each task (`lang`, and arrays of `prefix`, `next`, `n`).

    All words of a language are counted under the prefix null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap, longer = (f.value for f in frequent)
        for lang, block in _blocks(batches):
            new = block.runs(1)
            if not len(new):
                continue
            yield _row(lang, pa.array([None], pa.string()), np.zeros(1, int), pa.array([""]), np.array([len(new)]))
            new = new[_known(bitmap, block.hashes[new])]
            yield from _stripes(lang, block, 1, new, block.hashes[new], np.zeros(len(block.hashes), bool))
            pairs = _frequent_pairs(block, bitmap)
            two = block.runs(2)
            two = two[pairs[two] > 0]
            yield from _stripes(lang, block, 2, two, pairs[two], block.hashes)
            three, hashes = _triples(block, pairs)
            known = _known(longer, hashes)
            yield from _stripes(lang, block, 3, three[known], hashes[known], pairs)
    return docs.mapInArrow(run, _STRIPES)


def _merged(stripes: DataFrame) -> DataFrame:
    """The entries of all stripes (`lang`, `prefix`, `word`, `n`), added up."""
    single = stripes.select("lang", F.inline(F.arrays_zip("prefix", "next", "n")).alias("prefix", "next", "n"))
    entries = single.select("lang", "prefix", F.inline(F.arrays_zip("next", "n")).alias("word", "n"))
    return entries.groupBy("lang", "prefix", "word").agg(F.sum("n").alias("n"))


def _score(a: str, left: str, right: str) -> Column:
    """floor(1000000 * a * a / (left * right)) without rounding; the products need up to 36 digits."""
    a, left, right = (f"cast({c} as decimal(15, 0))" for c in (a, left, right))
    return F.expr(f"({a} * {a} * 1000000BD) div ({left} * {right})")


def _scored_pairs(counts: DataFrame, min_count: int) -> DataFrame:
    """Frequent two-word phrases (`first`, `second`) with the counts of both words."""
    counts = counts.filter(F.col("n") >= min_count)
    words = counts.filter("prefix = ''")
    pairs = counts.filter("prefix <> '' and prefix not like '% %'").select(
        "lang", F.col("prefix").alias("first"), F.col("word").alias("second"), F.col("n").alias("a"))
    return (pairs
            .join(words.select("lang", F.col("word").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(words.select("lang", F.col("word").alias("second"), F.col("n").alias("r")), ["lang", "second"])
            .select("lang", "first", "second", "a", "l", "r", _score("a", "l", "r").alias("score")))


def _scored_triples(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    """Frequent three-word phrases with the counts of their parts at the lowest-scoring cut."""
    head = pairs.select("lang", "first", "second", F.col("a").alias("head"), F.col("l").alias("start"))
    tail = pairs.select("lang", F.col("first").alias("second"), F.col("second").alias("third"),
                        F.col("a").alias("tail"), F.col("r").alias("end"))
    cuts = triples.join(head, ["lang", "first", "second"]).join(tail, ["lang", "second", "third"])
    # The smallest struct has the lowest score, then the earliest cut.
    cut = F.least(F.struct(_score("a", "start", "tail").alias("score"), F.lit(1).alias("cut"),
                           F.col("start").alias("l"), F.col("tail").alias("r")),
                  F.struct(_score("a", "head", "end").alias("score"), F.lit(2).alias("cut"),
                           F.col("head").alias("l"), F.col("end").alias("r")))
    return cuts.select("lang", F.concat_ws(" ", "first", "second", "third").alias("phrase"), "a", cut.alias("best")).select(
        "lang", "phrase", "a", "best.l", "best.r", "best.score")


def scored_phrases(docs: DataFrame, min_count: int = MIN_COUNT, subsumed_percent: int = SUBSUMED_PERCENT) -> DataFrame:
    """Every phrase of two or three words that occurs `min_count` times or more in its language.

    `a` counts the phrase, `l` and `r` the two parts of its lowest-scoring
    cut, and `n` all words of the language.  Phrases that stand in one longer
    phrase for `subsumed_percent` of their occurrences or more are left out.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    stripes = _merged(count_stripes(docs, frequent_runs(docs, min_count)))
    counts = stored(stripes.filter((F.col("n") >= min_count) | F.col("prefix").isNull()), "stripes")
    totals = counts.filter("prefix is null").select("lang", "n")  # one row for each language
    pairs = stored(_scored_pairs(counts, min_count), "pairs")
    triples = counts.filter("prefix like '% %'").select(
        "lang", F.substring_index("prefix", " ", 1).alias("first"), F.substring_index("prefix", " ", -1).alias("second"),
        F.col("word").alias("third"), F.col("n").alias("a"))
    parts = F.array(F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("third").alias("second")))
    longest = triples.select("lang", "a", F.explode(parts).alias("part"))
    longest = longest.groupBy("lang", "part.first", "part.second").agg(F.max("a").alias("longer"))
    free = pairs.join(longest, ["lang", "first", "second"], "left").filter(
        100 * F.coalesce("longer", F.lit(0)) < subsumed_percent * F.col("a"))
    free = free.select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), "a", "l", "r", "score")
    return free.unionByName(_scored_triples(triples, pairs)).join(F.broadcast(totals), "lang").select(
        "lang", "phrase", "a", "l", "r", "n", "score")


def top_phrases(phrases: DataFrame, top: int = TOP) -> DataFrame:
    """The first `top` phrases of each language by score, with their `rank`.

    Every sixteenth of a language is cut to its first `top` phrases before
    one task ranks them all.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(16))
    some = phrases.withColumn("place", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order)))
    ranked = some.filter(F.col("place") <= top).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the stored documents."""
    return top_phrases(scored_phrases(documents(spark, tables_dir, "text", "lang")))
