"""Token ids in compressed binary files with access to single documents.

Documents are sorted by id over all files. A file holds one Zstandard frame for each document, its
ids as little-endian integers, and ends with an index of ids, frame offsets and token counts. All
frames share one dictionary, trained on the serialized ids of a sample, without which short
documents would hardly compress; every file names the dictionary by its hash.

    file:  frames | index (compressed) | length of the index (8 bytes) | dictionary hash (8) | MAGIC (8)

Tasks write under names of their own, and only the files of finished tasks enter the list of
files, so lost executors and repeated tasks leave the store whole. The folder must be reachable
from every executor through pyarrow's file systems.
"""

from __future__ import annotations

import io
import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm.bounds import hash_sample
from shoplake.llm.words import Words, slices

MAGIC = b"TOKENS01"
TAIL = "<Q8s8s"
#: Documents that the dictionary is trained on, at most, and its size in bytes.
SAMPLE = 2_000
DICTIONARY_BYTES = 1 << 16
#: Words whose ids a worker remembers.
REMEMBERED = 2_000_000
#: Stands between new words that are encoded together, and how many those are.
SEPARATOR = "\x01"
JOINED = 300
#: Documents that a reader returns at once.
ROWS = 2_000


def _runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[start : start + size]`` of all runs, one after another."""
    before = np.cumsum(sizes) - sizes
    return values[np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)]


class Encoder:
    """Token ids of texts. White space separates tokens, so each different word is encoded once.

    Words are told apart by 64-bit hashes. The first ``REMEMBERED`` different ones are kept as arrays;
    frequent words are among them. New words go to the tokenizer many at a time, in texts of their own,
    with a separator that has an id which nothing else has.
    """

    def __init__(self, definition: str, end_id: int | None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; idle helper threads would spin
        self._tokenizer = Tokenizer.from_str(definition)
        self._end = np.array([] if end_id is None else [end_id], np.uint32)
        self._hashes, self._ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self._starts, self._sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        own, other = (self._tokenizer.encode(c, add_special_tokens=False).ids for c in (SEPARATOR, "\x02"))
        self._separator = own[0] if len(own) == 1 and own != other else None  # equal ones stand for unknown words

    def _encode(self, words: list[str], joined: bool) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in a row, and how many each has."""
        groups = [words[i : i + JOINED] for i in range(0, len(words), JOINED)] if joined else [[w] for w in words]
        ids, sizes = [self._end[:0]], [self._starts[:0]]
        for found in self._tokenizer.encode_batch_fast([f" {SEPARATOR} ".join(g) for g in groups], add_special_tokens=False):
            row = np.array(found.ids, np.uint32)
            between = row == self._separator if joined else np.zeros(len(row), bool)
            ids.append(row[~between])
            sizes.append(np.diff(np.flatnonzero(between), prepend=-1, append=len(row)) - 1)
        return np.concatenate(ids), np.concatenate(sizes)

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, with the end id; a null text is empty."""
        for start, stop in slices(texts):
            words = Words.of(texts.slice(start, stop - start))
            hashes, where, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
            place = np.searchsorted(self._hashes, hashes)
            known = np.zeros(len(hashes), bool)
            known[place < len(self._hashes)] = self._hashes[place[place < len(self._hashes)]] == hashes[place < len(self._hashes)]
            at = where[~known]
            data = words.data.tobytes()
            new = [data[a:b].decode() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
            ids, sizes = self._encode(new, self._separator is not None and SEPARATOR.encode() not in data)
            old_sizes = self._sizes[place[known]]
            own = np.concatenate([_runs(self._ids, self._starts[place[known]], old_sizes), ids])  # known words first
            size, begin = np.empty(len(hashes), np.int64), np.empty(len(hashes), np.int64)
            size[known], size[~known] = old_sizes, sizes
            begins = np.cumsum(np.concatenate([old_sizes, sizes])) - np.concatenate([old_sizes, sizes])
            begin[known], begin[~known] = begins[: len(old_sizes)], begins[len(old_sizes) :]
            if len(self._hashes) < REMEMBERED:
                self._starts = np.insert(self._starts, place[~known], len(self._ids) + np.cumsum(sizes) - sizes)
                self._sizes = np.insert(self._sizes, place[~known], sizes)
                self._hashes = np.insert(self._hashes, place[~known], hashes[~known])
                self._ids = np.concatenate([self._ids, ids])
            flat = _runs(own, begin[which], size[which])
            ends = np.concatenate([[0], np.cumsum(size[which])])[words.first]
            for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
                yield np.concatenate([flat[a:b], self._end])


@lru_cache(maxsize=2)
def encoder(definition: str, end_id: int | None) -> Encoder:
    return Encoder(definition, end_id)


def _width(definition: str) -> str:
    """Two bytes for each id where the vocabulary allows it."""
    return "<u2" if Tokenizer.from_str(definition).get_vocab_size(with_added_tokens=True) <= 1 << 16 else "<u4"


def excerpt(ids: np.ndarray, size: int = 4096, pieces: int = 8) -> np.ndarray:
    """``size`` ids in equal pieces from the whole length of a document; a shorter one is taken whole."""
    if len(ids) <= size:
        return ids
    length = size // pieces
    starts = np.linspace(0, len(ids) - length, pieces).astype(int)
    return np.concatenate([ids[start : start + length] for start in starts])


def train_dictionary(docs: DataFrame, encode, width: str, sample: int = SAMPLE) -> bytes:
    """A dictionary for the serialized ids of ``docs``; empty if there is too little to learn from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # training looks at excerpts; documents are still written whole
            yield pa.record_batch({"ids": pa.array([excerpt(ids).astype(width).tobytes() for ids in encode(batch["text"])], pa.binary())})

    samples = hash_sample(docs.select("doc_id", "text"), sample, "doc_id").select("text").mapInArrow(run, "ids binary").toArrow()["ids"].to_pylist()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _codec(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def _digest(dictionary: bytes) -> bytes:
    return struct.pack("<Q", zlib.crc32(dictionary) << 32 | len(dictionary))


def qualified(spark: SparkSession, folder: str) -> str:
    """``folder`` as a URI for pyarrow; without a scheme it lies in Spark's default file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    scheme = {"s3a": "s3", "s3n": "s3"}.get(uri.getScheme(), uri.getScheme())
    return f"{scheme}://{uri.getAuthority() or ''}{uri.getPath()}"


def write(docs: DataFrame, folder: str, definition: str, end_id: int | None = None) -> DataFrame:
    """Writes the ids of every row of ``docs`` (whole-number doc_id, text) below ``folder``, a new folder.

    ``definition`` is the JSON of a tokenizers file; ``end_id`` is appended to every document.
    Returns the list of files: path, part (their order), n_docs, n_tokens and n_bytes.

    Null texts are empty. Rows without an id come first, repeated ids are kept each and stand next
    to each other, other columns are ignored, and an empty table gives an empty list.
    """
    spark, width = docs.sparkSession, _width(definition)
    shared = spark.sparkContext.broadcast(definition)
    dictionary = train_dictionary(docs, lambda texts: encoder(shared.value, end_id)(texts), width)
    target, root = fs.FileSystem.from_uri(folder)
    target.create_dir(root, recursive=True)
    with target.open_output_stream(f"{root}/dictionary") as out:
        out.write(dictionary)

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, pack = encoder(shared.value, end_id), zstandard.ZstdCompressor(level=3, **_codec(dictionary))
        ids, sizes, counts, part, path, out = [], [], [], 0, "", None
        for batch in batches:
            if out is None and len(batch):
                part = batch["part"][0].as_py()
                path = f"{root}/{part:06d}-{uuid.uuid4().hex}.tokens"
                out = fs.FileSystem.from_uri(folder)[0].open_output_stream(path)
            for doc_id, tokens in zip(batch["doc_id"], encode(batch["text"])):
                frame = pack.compress(tokens.astype(width).tobytes())
                out.write(frame)
                ids.append(doc_id.as_py())
                sizes.append(len(frame))
                counts.append(len(tokens))
        if out is None:
            return
        index = io.BytesIO()
        table = pa.table({"doc_id": pa.array(ids, pa.int64()), "size": pa.array(sizes, pa.int64()), "n_tokens": pa.array(counts, pa.int64())})
        with pa.ipc.new_file(index, table.schema) as sink:
            sink.write_table(table)
        packed = zstandard.ZstdCompressor().compress(index.getvalue())
        out.write(packed + struct.pack(TAIL, len(packed), _digest(dictionary), MAGIC))
        out.close()
        yield pa.record_batch({"path": [path], "part": [part], "n_docs": [len(ids)], "n_tokens": [sum(counts)], "n_bytes": [sum(sizes)]})

    order = [F.col("doc_id"), F.xxhash64("text")]
    files = (
        docs.select("doc_id", "text")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(F.col("doc_id").cast("long"), "text", F.spark_partition_id().cast("long").alias("part"))
        .mapInArrow(save, "path string, part long, n_docs long, n_tokens long, n_bytes long")
    )
    files.write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


class TokenFile:
    """Reads one file; :meth:`document` fetches a single document without the rest."""

    def __init__(self, folder: str, path: str):
        self._fs, root = fs.FileSystem.from_uri(folder)
        self._file = self._fs.open_input_file(path)
        end = self._file.size()
        length, digest, magic = struct.unpack(TAIL, self._file.read_at(struct.calcsize(TAIL), end - struct.calcsize(TAIL)))
        with self._fs.open_input_stream(f"{root}/dictionary") as source:
            dictionary = source.read()
        if magic != MAGIC or digest != _digest(dictionary):
            raise ValueError(f"{path} is no token file of this dictionary")
        packed = self._file.read_at(length, end - struct.calcsize(TAIL) - length)
        self.index = pa.ipc.open_file(zstandard.ZstdDecompressor().decompress(packed)).read_all()
        self._ends = np.cumsum(self.index["size"].to_numpy())
        self._unpack = zstandard.ZstdDecompressor(**_codec(dictionary))

    def document(self, row: int) -> np.ndarray:
        """The ids of the document in this row of the index."""
        size, count = self.index["size"][row].as_py(), self.index["n_tokens"][row].as_py()
        data = self._unpack.decompress(self._file.read_at(size, int(self._ends[row]) - size))
        return np.frombuffer(data, f"<u{len(data) // count}") if count else np.zeros(0, "<u2")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """[doc_id, start, ids] of every document in a folder that :func:`write` filled.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned 32-bit
    integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = spark.read.parquet(f"{folder}/files").select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                file = TokenFile(folder, path)
                starts = start + np.cumsum(file.index["n_tokens"].to_numpy()) - file.index["n_tokens"].to_numpy()
                for first in range(0, len(starts), ROWS):
                    rows = range(first, min(first + ROWS, len(starts)))
                    ids = pa.array([file.document(row).astype("<u4").tobytes() for row in rows], pa.binary())
                    yield pa.record_batch({"doc_id": file.index["doc_id"].slice(first, ROWS).combine_chunks(), "start": starts[rows.start : rows.stop], "ids": ids})

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # a given number keeps short file lists spread
    return files.repartition(tasks, "path").mapInArrow(load, "doc_id long, start long, ids binary")
