"""Token ids of a corpus in compressed, searchable shard files.

A shard holds the ids of consecutive documents as a wavelet matrix: one bit
plane per bit of the ids, where each plane also sorts the ids stably by that
bit for the next one. Ranks on the planes give the token at a place, the number
of times a token occurs in a range and the place of its k-th occurrence
without unpacking the ids. Planes are compressed one by one.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statsilo.llm.common import open_store, qualified, saved, slices
from statsilo.llm.word_pieces import word_ids
from statsilo.session import FileSystem

MAGIC = b"WMTOKEN1"
# Ids per shard; a shard takes about one byte per id on disk and ten in memory.
SHARD_TOKENS = 4_000_000
END_OF_DOCUMENT = 1


class WaveletMatrix:
    """A sequence of unsigned integers below ``2**n_bits`` with rank and select support."""

    def __init__(self, planes: list[np.ndarray], size: int):
        """``planes``: packed bits, highest first."""
        self.planes, self.size = planes, size
        self._ranks: list[np.ndarray] | None = None

    @classmethod
    def of(cls, values: np.ndarray, n_bits: int) -> WaveletMatrix:
        rest, planes = values.astype(np.uint16 if n_bits <= 16 else np.uint32), []
        for b in range(n_bits - 1, -1, -1):
            bit = (rest >> b & 1).astype(bool)
            planes.append(np.packbits(bit, bitorder="little"))
            rest = np.concatenate([rest[~bit], rest[bit]])
        return cls(planes, len(values))

    def values(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane upwards."""
        n_bits = len(self.planes)
        out = np.zeros(self.size, np.uint16 if n_bits <= 16 else np.uint32)
        for b, plane in enumerate(reversed(self.planes)):
            bit = np.unpackbits(plane, count=self.size, bitorder="little").view(bool)
            zeros = self.size - int(np.count_nonzero(bit))
            up = np.empty_like(out)
            up[~bit] = out[:zeros]
            up[bit] = out[zeros:] | (1 << b)
            out = up
        return out

    def _ones(self, plane: int, end: int) -> int:
        """Set bits of a plane before ``end``."""
        if self._ranks is None:
            self._ranks = [np.concatenate([[0], np.cumsum(np.bitwise_count(p), dtype=np.int64)]) for p in self.planes]
        byte, bit = divmod(end, 8)
        rest = int(self.planes[plane][byte]) & ((1 << bit) - 1) if bit else 0
        return int(self._ranks[plane][byte]) + rest.bit_count()

    def __getitem__(self, at: int) -> int:
        value = 0
        for p in range(len(self.planes)):
            ones, bit = self._ones(p, at), int(self.planes[p][at // 8]) >> at % 8 & 1
            at = self.size - self._ones(p, self.size) + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` within a range lie below the last plane."""
        for p in range(len(self.planes)):
            a, b = self._ones(p, start), self._ones(p, end)
            if value >> (len(self.planes) - 1 - p) & 1:
                zeros = self.size - self._ones(p, self.size)
                start, end = zeros + a, zeros + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of ``value`` in ``[start, end)``."""
        a, b = self._range(value, start, self.size if end is None else end)
        return b - a

    def find(self, value: int, k: int = 0) -> int | None:
        """The place of the ``k``-th occurrence of ``value`` (from 0), or None."""
        a, b = self._range(value, 0, self.size)
        if k >= b - a:
            return None
        at = a + k
        for p in range(len(self.planes) - 1, -1, -1):
            zeros = self.size - self._ones(p, self.size)
            at = self._select(p, at - zeros, True) if at >= zeros else self._select(p, at, False)
        return at

    def _select(self, plane: int, k: int, bit: bool) -> int:
        """The place of the ``k``-th set (or clear) bit of a plane, by bisection on ranks."""
        low, high = 0, self.size
        while low < high:
            mid = (low + high) // 2
            ones = self._ones(plane, mid + 1)
            if (ones if bit else mid + 1 - ones) > k:
                high = mid
            else:
                low = mid + 1
        return low


def shard_bytes(ids: np.ndarray, doc_ids: list[int | None], lengths: np.ndarray, n_bits: int) -> bytes:
    """The file of one shard: a JSON head, then the compressed document table and planes."""
    codec = pa.Codec("zstd", compression_level=1)
    parts = [np.array([d or 0 for d in doc_ids], "<i8"), np.packbits([d is None for d in doc_ids]), lengths.astype("<i8"),
             *WaveletMatrix.of(ids, n_bits).planes]
    packed = [codec.compress(p.tobytes(), asbytes=True) for p in parts]
    head = json.dumps({"tokens": len(ids), "docs": len(doc_ids), "sizes": [[len(x), p.nbytes] for x, p in zip(packed, parts, strict=True)]}).encode()
    return b"".join([MAGIC, struct.pack("<I", len(head)), head, *packed])


def read_shard(data: bytes) -> tuple[WaveletMatrix, list[int | None], np.ndarray]:
    """The ids, document ids and token counts of a shard file."""
    if data[:8] != MAGIC:
        raise ValueError("not a token shard")
    start = 12 + struct.unpack("<I", data[8:12])[0]
    head, codec, parts = json.loads(data[12:start]), pa.Codec("zstd"), []
    for size, plain in head["sizes"]:
        parts.append(codec.decompress(data[start : start + size], plain, asbytes=True))
        start += size
    missing = np.unpackbits(np.frombuffer(parts[1], np.uint8), count=head["docs"])
    doc_ids = [None if m else d for d, m in zip(np.frombuffer(parts[0], "<i8").tolist(), missing.tolist(), strict=True)]
    return WaveletMatrix([np.frombuffer(p, np.uint8) for p in parts[3:]], head["tokens"]), doc_ids, np.frombuffer(parts[2], "<i8")


def write_token_shards(docs: DataFrame, tokenizer: str, path: str, shard_tokens: int = SHARD_TOKENS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenize whole texts into shard files in ascending ``doc_id`` order; one row per shard.

    ``tokenizer`` is the path of a word-level BPE file. ``end_id`` follows each
    document. A missing text has no other ids, documents without ``doc_id``
    come first, rows that repeat one are ordered by their text. The result has
    ``shard`` (file name), ``start`` (ids in all shards before it) and ``tokens``.
    An empty table writes no file.
    """
    spark = docs.sparkSession
    target = qualified(spark, path)
    FileSystem(spark, target).mkdirs(target)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, (store, root) = word_ids(tokenizer), open_store(target)
        n_bits = max(words.tokenizer.get_vocab_size() - 1, end_id).bit_length()
        task, n_shards = TaskContext.get().partitionId(), 0
        ids, docs, lengths, size = [], [], [], 0

        def close() -> pa.RecordBatch:
            nonlocal n_shards, size
            name, draft = f"shard-{task:06d}-{n_shards:05d}.tokens", f"{root}/_{uuid.uuid4().hex}"
            with store.open_output_stream(draft) as out:
                out.write(shard_bytes(np.concatenate(ids), docs, np.concatenate(lengths), n_bits))
            store.move(draft, f"{root}/{name}")
            row = pa.RecordBatch.from_pydict({"shard": [name], "tokens": [size]})
            n_shards, size = n_shards + 1, 0
            for part in (ids, docs, lengths):
                part.clear()
            return row

        for batch in batches:
            for part in slices(batch, 1):
                found, bounds = words.encode(part.column(1))
                ids.append(np.insert(found, bounds[1:], end_id))
                docs += part.column(0).to_pylist()
                lengths.append(np.diff(bounds) + 1)
                size += len(ids[-1])
                if size >= shard_tokens:
                    yield close()
        if docs:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = saved(ordered.mapInArrow(write, "shard string, tokens long"), "token-shards")
    before = F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    return shards.select("shard", F.coalesce(before, F.lit(0)).alias("start"), "tokens")


def read_token_shards(spark: SparkSession, path: str, shards: DataFrame) -> DataFrame:
    """Per document of the shard files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum is that of
    the document's ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                matrix, doc_ids, lengths = read_shard(batch.column(1)[row].as_py())
                ids, ends = matrix.values().astype("<u4"), np.cumsum(lengths)
                starts = ends - lengths
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(0)[row].as_py()] * len(sums)), pa.array(doc_ids, pa.int64()), pa.array(starts), pa.array(lengths),
                     pa.array(sums, pa.int64())], names=["file", "doc_id", "place", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(path)
    files = files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    rows = files.mapInArrow(read, "file string, doc_id long, place long, n_tokens long, ids_crc32 long")
    starts = shards.select("shard", "start")
    return rows.join(starts, F.col("file") == F.col("shard")).select("doc_id", (F.col("start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
