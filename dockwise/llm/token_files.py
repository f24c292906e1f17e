"""Token ids of a corpus in Arrow files that are read without copying.

Documents are written in ascending order of `doc_id`, one after the other,
each with an end id.  A file is an Arrow stream whose batches hold
`SEQUENCES` rows of two fixed-size lists: `tokens`, and `mask`, which is
false where the last sequence is filled up.  All rows have the same length,
so any sequence or document is found by arithmetic in a memory-mapped file.

A null text is an empty one and has only its end id; rows with a repeated or
null `doc_id` are written each; an empty table gives no files.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockwise.llm.tables import documents, stored
from dockwise.llm.tokens import tokenizer_file, word_encoder
from dockwise.session import new_work_dir

LENGTH = 2048
SEQUENCES = 512


def _place(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a Hadoop-style address."""
    if "://" not in uri or uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


class TokenFileWriter:
    """Appends ids and writes a batch whenever enough sequences are full."""

    def __init__(self, uri: str, dtype: np.dtype, length: int = LENGTH, sequences: int = SEQUENCES):
        system, path = _place(uri)
        system.create_dir(os.path.dirname(path), recursive=True)
        self._length, self._batch = length, length * sequences
        self._schema = pa.schema([("tokens", pa.list_(pa.from_numpy_dtype(dtype), length)),
                                  ("mask", pa.list_(pa.bool_(), length))])
        self._sink = system.open_output_stream(path)
        self._stream = pa.ipc.new_stream(self._sink, self._schema)
        self._waiting: list[np.ndarray] = []
        self._n_waiting = 0

    def append(self, ids: np.ndarray) -> None:
        self._waiting.append(ids)
        self._n_waiting += len(ids)
        if self._n_waiting >= self._batch:
            ids = np.concatenate(self._waiting)
            whole = len(ids) // self._batch * self._batch
            for at in range(0, whole, self._batch):
                self._write(ids[at:at + self._batch], self._batch)
            self._waiting, self._n_waiting = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray, filled: int) -> None:
        lists = (pa.array(ids), pa.array(np.arange(len(ids)) < filled))
        self._stream.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(x, self._length) for x in lists], schema=self._schema))

    def close(self) -> None:
        if self._n_waiting:
            ids = np.concatenate(self._waiting)
            self._write(np.pad(ids, (0, -len(ids) % self._length)), len(ids))
        self._stream.close()
        self._sink.close()


class TokenFile:
    """Random access to a file's sequences and to runs of ids in it."""

    def __init__(self, uri: str):
        system, path = _place(uri)
        source = pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(path)
        self._batches = pa.ipc.open_stream(source).read_all().to_batches()
        self.length = self._batches[0].schema.field("tokens").type.list_size
        self._per_batch = len(self._batches[0])

    def __len__(self) -> int:
        return sum(map(len, self._batches))

    def _flat(self, batch: int) -> np.ndarray:
        return self._batches[batch]["tokens"].flatten().to_numpy()

    def sequence(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """Tokens and mask of the i-th sequence."""
        batch, row = divmod(i, self._per_batch)
        at = row * self.length
        return self._flat(batch)[at:at + self.length], self._batches[batch]["mask"].flatten()[at:at + self.length]

    def run(self, start: int, count: int) -> np.ndarray:
        """`count` ids from the file's `start`-th on; copied only where they
        go over the end of a batch."""
        size, parts = self._per_batch * self.length, []
        while count > 0:
            batch, at = divmod(start, size)
            parts.append(self._flat(batch)[at:at + count])
            start, count = start + len(parts[-1]), count - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate([*parts, np.zeros(0, np.uint16)])


@lru_cache(maxsize=4)
def open_token_file(uri: str) -> TokenFile:
    return TokenFile(uri)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write the files and return the list of documents in them: `doc_id`,
    `file`, `part` (the files' order), `at` (place in the file), `n_tokens`.

    Each attempt of a task writes a file of its own, and the list names the
    one that counted, so lost or repeated tasks leave no gap and no double.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, writer, at = word_encoder(tokenizer), None, 0
        part = TaskContext.get().partitionId()
        file = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            writer = writer or TokenFileWriter(file, encoder.dtype)
            counts = []
            for ids in encoder.encode_all(batch["text"]):
                ids = np.append(ids, encoder.dtype.type(end_id))
                writer.append(ids)
                counts.append(len(ids))
            ends = at + np.cumsum(counts, dtype=np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "file": file, "part": part, "at": ends - counts,
                                "n_tokens": counts})
            at = int(ends[-1]) if len(ends) else at
        if writer:
            writer.close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text")
    return stored(ordered.mapInPandas(run, "doc_id long, file string, part int, at long, n_tokens long"), "token-index")


def read_token_files(index: DataFrame) -> DataFrame:
    """Read every listed document's ids back: `doc_id`, `start` (ids of all
    documents before it), `n_tokens`, `ids_crc32`."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = [zlib.crc32(open_token_file(file).run(at, n).astype("<u4"))
                    for file, at, n in zip(batch["file"], batch["at"], batch["n_tokens"], strict=True)]
            yield batch[["doc_id", "part", "at", "n_tokens"]].assign(ids_crc32=np.array(sums, np.int64))

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    read = index.mapInPandas(run, "doc_id long, part int, at long, n_tokens long, ids_crc32 long")
    return read.join(files, "part").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens",
                                           "ids_crc32")


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into token files and check them in again."""
    docs = documents(spark, tables_dir, "doc_id", "text")
    return read_token_files(write_token_files(docs, new_work_dir(spark, "token-files"),
                                              tokenizer_file("byte_bpe_50k.json"), end_id=0))
