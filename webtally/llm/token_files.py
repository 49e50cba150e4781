"""Token ids as flat binary files that training jobs can map into memory.

``write_token_files`` sorts documents by id and writes, for each partition,

* ``<name>.bin``: the ids of its documents, one after the other, as unsigned
  little-endian integers (16 bits if the vocabulary allows, else 32),
* ``<name>.idx``: 64-bit offsets of its documents in that file, in ids, one more
  than there are documents, followed by as many 64-bit document ids.

The returned manifest has one row per file.  Its ``base`` is the number of ids in
all files before it, so a document's place in the whole corpus is the sum of base
and offset.  A repeated task writes new files, and the manifest names only those of
the tasks that Spark committed.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webtally.llm.common import written
from webtally.llm.tokens import encoder

_NULL_ID = -2**63


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = folder.replace("file:", "file://", 1)
    return fs.FileSystem.from_uri(folder)


def _runs(store: fs.FileSystem, path: str, dtype: str, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """A file's integers in consecutive runs.  A mounted store's file is mapped into
    memory; another one is read run by run, ahead by a megabyte."""
    if isinstance(store, fs.LocalFileSystem):
        data, ends = np.memmap(path, dtype, "r"), np.cumsum(lengths)
        yield from (data[end - n:end] for end, n in zip(ends, lengths))
        return
    with store.open_input_stream(path, buffer_size=1 << 20) as f:
        for n in lengths:
            yield np.frombuffer(f.read(int(n) * np.dtype(dtype).itemsize), dtype)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 1) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into token files under ``folder``.

    ``end_id`` follows each document; a null text is empty and yields that id
    alone.  Documents are in ascending order of id, a null id first; rows with equal
    ids are all kept, in order of their text.  An empty table gives an empty manifest.
    """
    width = "<u2" if max(encoder(tokenizer).tokenizer.get_vocab_size(), end_id) < 2**16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        name, ends, ids = uuid.uuid4().hex, [0], []
        with store.open_output_stream(f"{root}/{name}.bin") as out:
            for batch in batches:
                ids += batch.column(0).fill_null(_NULL_ID).to_pylist()
                for text in batch.column(1):
                    tokens = np.frombuffer(encode(text.as_py() or "") + end, "<u4")
                    out.write(tokens.astype(width).tobytes())
                    ends.append(ends[-1] + len(tokens))
        if ids:
            with store.open_output_stream(f"{root}/{name}.idx") as out:
                out.write(np.array(ends + ids, "<i8").tobytes())
            yield pa.RecordBatch.from_pydict({"name": [name], "first_id": [ids[0]],
                                              "n_docs": [len(ids)], "n_ids": [ends[-1]]})

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    manifest = written(ordered.mapInArrow(
        write, "name string, first_id long, n_docs long, n_ids long"), "token_files")
    before = Window.orderBy("first_id", "name").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.select("*", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"),
                           F.lit(width).alias("width"))


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per stored document: its place in the corpus, length and checksum.

    ``ids_crc32`` is taken over the ids as 32-bit integers whatever the files' width.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for batch in batches:
            for f in batch.to_pylist():
                ends, docs = _runs(store, f"{root}/{f['name']}.idx", "<i8", np.array([f["n_docs"] + 1, f["n_docs"]]))
                ids = _runs(store, f"{root}/{f['name']}.bin", f["width"], np.diff(ends))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(docs, mask=docs == _NULL_ID),
                    "start": f["base"] + ends[:-1],
                    "n_tokens": np.diff(ends),
                    "ids_crc32": [zlib.crc32(run.astype("<u4").tobytes()) for run in ids]})

    # The manifest is tiny whatever the files hold, so their number says how to deal them.
    return (manifest.repartitionByRange(max(1, manifest.count()), "base", "name")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
