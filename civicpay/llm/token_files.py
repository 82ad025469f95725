"""Flat token files: documents as unsigned integers that training jobs memory-map.

Each partition of the documents, taken in ascending order of their ids, becomes one shard:

* ``<shard>.tokens`` holds the ids of all its documents one after another, as little-endian
  unsigned integers of 2 bytes (4 if the vocabulary needs them);
* ``<shard>.index`` holds, as little-endian 64-bit integers, the document ids and then the
  position of each document's first token in the shard, closed by the shard's token count.

A manifest has one row per shard with its base: the number of tokens in all shards before it,
which is a prefix sum over the shards' counts.  A document's place in the whole corpus is the
base of its shard plus its position there.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window, functions as F

from civicpay.llm.common import open_folder, shared_folder, stored, whole_text
from civicpay.llm.word_ids import tokenizer_path, word_ids

MANIFEST = "shard int, path string, documents long, tokens long, width int"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"
# Stands for a missing document id in the index, which holds plain integers.
NO_ID = -2**63


def _write_shard(batches: Iterator[pa.RecordBatch], folder: str, shard: int,
                 tokenizer_file: str, end_id: int) -> dict | None:
    """Write one shard; a repeated attempt replaces the same files with the same content."""
    encoder = word_ids(tokenizer_file)
    kind = np.dtype("<u2" if max(encoder.largest, end_id) < 2**16 else "<u4")
    system, root = open_folder(folder)
    system.create_dir(root, recursive=True)
    name, attempt = f"{root}/{shard:06d}", uuid.uuid4().hex
    end = np.array([end_id], "<u4").tobytes()
    doc_ids, lengths = [], []
    with system.open_output_stream(f"{name}.{attempt}.tokens") as out:
        for batch in batches:
            doc_ids += [NO_ID if x is None else x for x in batch.column(0).to_pylist()]
            for ids in encoder.encode(x.as_py() for x in batch.column(1)):
                ids = np.frombuffer(ids + end, "<u4")
                lengths.append(len(ids))
                out.write(ids.astype(kind).tobytes())
    starts = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]).astype("<i8")
    with system.open_output_stream(f"{name}.{attempt}.index") as out:
        out.write(np.array(doc_ids, "<i8").tobytes())
        out.write(starts.tobytes())
    for suffix in ("tokens", "index"):
        system.move(f"{name}.{attempt}.{suffix}", f"{name}.{suffix}")
    return {"shard": shard, "path": f"{folder}/{shard:06d}", "documents": len(lengths),
            "tokens": int(starts[-1]), "width": kind.itemsize}


def write_token_files(docs: DataFrame, folder: str | None = None, tokenizer_file: str | None = None,
                      end_id: int = 2) -> DataFrame:
    """Write ``docs`` (doc_id, text) as token files and return their manifest with bases.

    Each document's ids are followed by ``end_id``; a missing or empty text is that id alone.
    Rows with equal ids are all written, a missing id comes first, and other columns are not
    read.  An empty table gives an empty manifest.  ``folder`` must be reachable by every
    executor; by default it is a new one under the cluster's shared folder.
    """
    spark = docs.sparkSession
    folder = shared_folder(spark, folder, "token_files")
    tokenizer_file = tokenizer_file or tokenizer_path()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = next(batches, None)
        if first is None:
            return
        row = _write_shard((b for part in ([first], batches) for b in part), folder,
                           TaskContext.get().partitionId(), tokenizer_file, end_id)
        if row["documents"]:
            yield pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("shard", pa.int32()), ("path", pa.string()), ("documents", pa.int64()),
                ("tokens", pa.int64()), ("width", pa.int32())]))

    ordered = (docs.select(F.col("doc_id").cast("long"), whole_text())
                   .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    shards = stored(ordered.mapInArrow(write, MANIFEST), "token_manifest")
    # One row per file, so a single window over all of them stays small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _open_mapped(path: str) -> pa.NativeFile:
    """A memory map where the file lies on a mounted disk, else a random-access reader."""
    system, name = open_folder(path)
    return pa.memory_map(name) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(name)


def read_shard(path: str, documents: int, width: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(document id, position in the shard, ids) of each document of a shard, in file order."""
    with _open_mapped(f"{path}.index") as index:
        numbers = np.frombuffer(index.read_buffer(), "<i8")
        doc_ids, starts = numbers[:documents], numbers[documents:]
    with _open_mapped(f"{path}.tokens") as tokens:
        for doc_id, start, stop in zip(doc_ids.tolist(), starts[:-1].tolist(), starts[1:].tolist()):
            tokens.seek(start * width)
            yield doc_id, start, np.frombuffer(tokens.read_buffer((stop - start) * width), f"<u{width}")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Each document as the files hold it: its place in the corpus, token count and checksum.

    The checksum is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = [(None if doc_id == NO_ID else doc_id, row["base"] + start, len(ids),
                          zlib.crc32(ids.astype("<u4")))
                         for doc_id, start, ids in read_shard(row["path"], row["documents"], row["width"])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in zip(*found)],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # A shard is much work behind a small row: give each a task of its own.
    return manifest.repartition(max(1, manifest.count())).mapInArrow(read, DOCUMENTS)
