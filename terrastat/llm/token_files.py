"""Token ids of a corpus in Arrow files that readers map into memory.

Documents become token ids with an end token, in ascending order of their id, and
the ids fill sequences of equal length. Each task writes its range of documents as
two Arrow IPC files:

* ``tokens-NNNNNN.arrow``: ``ids`` and ``mask``, two fixed-size lists per sequence. All
  record batches but the last have the same number of sequences, so that a sequence
  is found by one division and read without copying. The mask is false where the
  last sequence of a file is filled up.
* ``documents-NNNNNN.arrow``: id, first token and number of tokens of each document
  within the file.

Ids take two bytes where the vocabulary allows it. A repeated task replaces its
files in one step.

Defined results: a null text is an empty one, which is one end token. Null document
ids come first; rows with equal ids are kept, ordered by text. Other columns are
ignored. An empty table gives no files, and reading them gives no rows.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize, scratch_path
from ..sources.tables import read_table
from .common import prepare_workers
from .tokens import SLICE_BYTES, TextEncoder
from .words import slices

BATCH_SEQUENCES = 256


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else os.path.abspath(folder))


class _SequenceWriter:
    """Fills equal sequences with ids and writes them in equal record batches."""

    def __init__(self, sink: pa.NativeFile, length: int, id_type: pa.DataType):
        self.length, self.held, self.rest, self.tokens = length, [], 0, 0
        self.dtype = id_type.to_pandas_dtype()
        self.schema = pa.schema({"ids": pa.list_(id_type, length), "mask": pa.list_(pa.bool_(), length)})
        self.writer = pa.ipc.new_file(sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids.astype(self.dtype))
        self.rest += len(ids)
        self.tokens += len(ids)
        size = self.length * BATCH_SEQUENCES
        if self.rest >= size:
            ids = np.concatenate(self.held)
            for a in range(0, len(ids) - size + 1, size):
                self._write(ids[a:a + size], size)
            self.held, self.rest = [ids[len(ids) // size * size:].copy()], len(ids) % size

    def _write(self, ids: np.ndarray, known: int) -> None:
        mask = np.arange(len(ids)) < known
        self.writer.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)], schema=self.schema))

    def close(self) -> None:
        if self.rest:
            ids = np.concatenate(self.held)
            self._write(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.writer.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, length: int = 2048, end_id: int = 0,
                      text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Write the files of a byte-level tokenizer; returns (file, documents, tokens, first_token), one row per pair of files.

    ``first_token`` is the number of tokens in all files before.
    """
    prepare_workers(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, own = TaskContext.get().partitionId(), uuid.uuid4().hex
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        encoder = TextEncoder(definition, "bytes")
        id_type = pa.uint16() if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else pa.uint32()
        system, root = _open(folder)
        system.create_dir(root)
        places = {name: f"{root}/{name}-{number:06d}.arrow" for name in ("tokens", "documents")}
        index_schema = pa.schema([first.schema.field(0), ("start", pa.int64()), ("n_tokens", pa.int64())])
        documents = 0
        with (system.open_output_stream(f"{places['tokens']}.{own}") as tokens,
              system.open_output_stream(f"{places['documents']}.{own}") as index,
              pa.ipc.new_file(index, index_schema) as index_writer):
            writer = _SequenceWriter(tokens, length, id_type)
            while first is not None:
                for lo, hi, data, offsets in slices(first.column(1), SLICE_BYTES):
                    ids, begins = encoder.encode(data, offsets)
                    counts = np.diff(begins) + 1
                    start = writer.tokens + np.cumsum(counts) - counts
                    writer.add(np.insert(ids, begins[1:], end_id))
                    index_writer.write_batch(pa.RecordBatch.from_arrays(
                        [first.column(0).slice(lo, hi - lo), pa.array(start), pa.array(counts)], schema=index_schema))
                documents += first.num_rows
                first = next(batches, None)
            writer.close()
        for place in places.values():
            system.move(f"{place}.{own}", place)
        yield pa.RecordBatch.from_pydict({"file": pa.array([number], pa.int32()), "documents": [documents],
                                          "tokens": [writer.tokens]})

    files = materialize(docs.sparkSession, rows.mapInArrow(write, "file int, documents long, tokens long"), "token-files")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("first_token", F.coalesce(F.sum("tokens").over(before), F.lit(0)).cast("long"))


class TokenFile:
    """Random access to the sequences and documents of one pair of files."""

    def __init__(self, folder: str, number: int):
        system, root = _open(folder)

        def opened(name: str) -> pa.RecordBatchFileReader:
            place = f"{root}/{name}-{number:06d}.arrow"
            local = isinstance(system, fs.LocalFileSystem)
            return pa.ipc.open_file(pa.memory_map(place) if local else system.open_input_file(place))

        self.reader, self.index = opened("tokens"), opened("documents")
        self.length = self.reader.schema.field("ids").type.list_size
        self.batch_tokens = self.length * BATCH_SEQUENCES

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of sequence ``i``; the ids are a view of the mapped file."""
        batch, row = self.reader.get_batch(i // BATCH_SEQUENCES), i % BATCH_SEQUENCES
        ids = batch.column(0).slice(row, 1).flatten().to_numpy()
        return ids, batch.column(1).slice(row, 1).flatten().to_numpy(zero_copy_only=False)

    def tokens(self, start: int, n: int) -> Iterator[np.ndarray]:
        """Views that together hold ``n`` tokens from ``start`` on."""
        while n > 0:
            batch, at = divmod(start, self.batch_tokens)
            part = self.reader.get_batch(batch).column(0).flatten().to_numpy()[at:at + n]
            yield part
            start, n = start + len(part), n - len(part)


def read_documents(files: DataFrame, folder: str, id_type: str = "bigint") -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the files; ``start`` counts over all files."""
    spark = files.sparkSession
    prepare_workers(spark)
    files = files.select("file", "first_token").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for listed in batches:
            for number, first in zip(*(c.to_pylist() for c in listed.columns)):
                source = TokenFile(folder, number)
                for k in range(source.index.num_record_batches):
                    part = source.index.get_batch(k)
                    sums = []
                    for start, n in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                        crc = 0
                        for ids in source.tokens(start, n):
                            crc = zlib.crc32(ids.astype("<u4"), crc)
                        sums.append(crc)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array(part.column(1).to_numpy() + first), part.column(2),
                         pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def byte_vocabulary() -> str:
    """The public byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files below the shared scratch folder and read back."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    place = scratch_path(spark, "tokens")
    files = write_token_files(docs, place, byte_vocabulary())
    return read_documents(files, place, docs.schema["doc_id"].dataType.simpleString())
