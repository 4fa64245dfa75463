"""Session-level helpers: the shared work folder and file-system operations.

Jobs that write (upserts, published views, landing tables of streams) put
their files under the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared storage visible to every executor. File-system calls go
through Hadoop's ``FileSystem``. Stored tables rely on its atomic rename and
exclusive create, which HDFS and shared mounts have and object stores lack.
"""

from __future__ import annotations

import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a shared folder"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared folder named by the setting."""
    sc = spark.sparkContext
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(checkpoint_root(spark))


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{checkpoint_root(spark)}/statsilo/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, columnar: bool = False) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    ``columnar`` suits large tables of which later steps read a few columns each.
    """
    if columnar:
        path = f"{new_work_dir(df.sparkSession, 'rows')}/rows"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class FileSystem:
    """Thin access to Hadoop's FileSystem for a path's scheme."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark._jvm
        self._jvm = jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(conf)

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def is_dir(self, path: str) -> bool:
        p = self._p(path)
        return bool(self._fs.exists(p) and self._fs.getFileStatus(p).isDirectory())

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._p(path))

    def create_new(self, path: str, text: str = "") -> bool:
        """Create a file; False when it already exists."""
        try:
            out = self._fs.create(self._p(path), False)
        except Py4JJavaError:
            if self.exists(path):
                return False
            raise
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        return True

    def age_seconds(self, path: str) -> float | None:
        """Seconds since a file was last written or touched; None when it is gone."""
        if not self.exists(path):
            return None
        return time.time() - self._fs.getFileStatus(self._p(path)).getModificationTime() / 1000

    def touch(self, path: str) -> None:
        if self.exists(path):
            self._fs.setTimes(self._p(path), int(time.time() * 1000), -1)

    def write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._p(path), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._p(path))
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    def size(self, path: str) -> int:
        """Bytes of a file, or of all files below a folder."""
        return self._fs.getContentSummary(self._p(path)).getLength()

    def list_names(self, path: str) -> list[str]:
        """The names of everything in a folder; none if it doesn't exist."""
        p = self._p(path)
        return [s.getPath().getName() for s in self._fs.listStatus(p)] if self._fs.exists(p) else []

    def list_dirs(self, path: str) -> list[str]:
        p = self._p(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory()]

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self._p(src), self._p(dst)))

    def delete(self, path: str, recursive: bool = True) -> bool:
        return bool(self._fs.delete(self._p(path), recursive))
