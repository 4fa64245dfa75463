"""Shared helpers of the text jobs: Python columns over Arrow, saved tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from statsilo.session import new_work_dir

# Rows whose texts are held as Python strings at the same time.
SLICE_ROWS = 500
# Bytes of text (or of ids) that vectorised code takes on at the same time; one row may have more.
SLICE_BYTES = 8_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared work folder and read back.

    Work that several later steps need is then done once, and a lost executor
    costs a re-read of files instead of the whole lineage.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, so that Python workers open it in the file system Spark would take."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return str(hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop).toUri())


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a qualified path and the path within it."""
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if re.match("file:/[^/]", path) else path)


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """A batch in parts of at most ``SLICE_BYTES`` in one of its string or list columns, each with one row at least."""
    values = batch.column(column)
    lists = pa.types.is_list(values.type)
    lengths = pc.fill_null(pc.list_value_length(values) if lists else pc.binary_length(values), 0)
    ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64)) * (values.type.value_type.bit_width // 8 if lists else 1)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(int(np.searchsorted(ends, before + SLICE_BYTES, side="right")), start + 1)
        yield batch.slice(start, end - start)
        start = end


def distinct_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different words of all texts, the word numbers in text order, and where each text's words start and end.

    Words are what ASCII white space separates; an empty one may occur at the
    ends of a text. A missing text has no words but possibly an empty one.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten().dictionary_encode()
    return words.dictionary.to_pylist(), words.indices.to_numpy(), split.offsets.to_numpy()


def mixed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers with their bits well mixed, one to one (the finisher of the SplitMix64 generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string: the sum of a random number for each byte times one for its place."""
    words = words.cast(pa.large_string())
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    sizes = np.diff(offsets)
    if not len(sizes) or not sizes.any():
        return np.zeros(len(sizes), np.uint64)
    text = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    place = np.arange(len(text)) - np.repeat(offsets[:-1] - offsets[0], sizes)
    terms = mixed(np.arange(1, 257, dtype=np.uint64))[text] * (mixed(np.arange(1000, 1000 + sizes.max(), dtype=np.uint64)) | np.uint64(1))[place]
    hashes = np.zeros(len(sizes), np.uint64)
    hashes[sizes > 0] = np.add.reduceat(terms, (offsets[:-1] - offsets[0])[sizes > 0])
    return mixed(hashes)


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` within each text, by a prefix sum over all of them."""
    before = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    return before[bounds[1:]] - before[bounds[:-1]]


def add_columns(df: DataFrame, inputs: Sequence[str], outputs: str, compute: Callable, keep: Sequence[str] | None = None,
                arrow: bool = False) -> DataFrame:
    """Add the columns declared in ``outputs``, computed in Python from ``inputs``.

    ``compute`` gets one list of values per input column (with ``arrow``, Arrow
    arrays, cut by the size of the first) and returns one list or array per output
    column, all of the same length. The columns in ``keep`` (all by
    default) pass through unchanged; one that has the name of an output column
    is replaced by it.
    """
    added = T._parse_datatype_string(outputs)
    names = {f.name.lower() for f in added}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in names]
    taken = [*kept, *(c for c in dict.fromkeys(inputs) if c not in kept)]
    source = df.select(*[df[f"`{c}`"] for c in taken])
    at = [taken.index(c) for c in inputs]
    schema = T.StructType([*(source.schema[c] for c in kept), *added])
    types = [to_arrow_type(f.dataType) for f in added]
    field_names = [f.name for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at[0]) if arrow else (batch.slice(i, SLICE_ROWS) for i in range(0, batch.num_rows, SLICE_ROWS)):
                values = compute(*(part.column(i) if arrow else part.column(i).to_pylist() for i in at))
                columns = [part.column(i) for i in range(len(kept))]
                columns += [v if isinstance(v, pa.Array) else pa.array(v, type=t) for v, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=field_names)

    return source.mapInArrow(run, schema)


def same_columns(docs: DataFrame, change: Callable[[DataFrame], DataFrame], used: Sequence[str]) -> DataFrame:
    """The result of ``change`` with the columns of ``docs`` only.

    ``change`` sees the ``used`` columns under their names and all others under
    neutral ones, so columns that it adds never replace any of ``docs``.
    """
    names = [c if c in used else f"_kept_{i}" for i, c in enumerate(docs.columns)]
    return change(docs.toDF(*names)).select(*names).toDF(*docs.columns)
