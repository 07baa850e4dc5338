"""Versioned Parquet tables with atomic replacement.

A table is a folder of versions ``v=000001``, ``v=000002``, ...  A version is committed once its
data is complete and its ``_SUCCESS`` marker is written, so a failed or interrupted write
never becomes visible: readers always see the newest committed version.  Replacing a table
(truncate-and-load, delete-then-insert, upsert) therefore means writing a new version, and the
previous version stays intact until the new one is complete.

A table partitioned into folders (for example by date) can also commit a *partial* version
that holds only the partitions it rewrites; its ``_inherited`` file lists the folders of the
earlier version it keeps.  An upsert that touches a few days of a large table therefore writes
those days only, and still becomes visible all at once.

Paths go through the Hadoop FileSystem API, so the same code works on a local disk, HDFS or an
object store.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION_PREFIX = "v="
_INHERITED = "_inherited"
# Spark leaves the commit marker to the table, which looks for newer versions first
_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# the folder name Spark gives the partition of NULL values
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def workspace_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints: the session's ``spark.checkpoint.dir``.

    Only a local (single-machine) session without that setting gets a fresh temporary folder,
    which is then set as the context's checkpoint folder (the setting itself cannot change
    once the session runs).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return str(root).rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="retailpulse-"))
    return str(spark.sparkContext.getCheckpointDir()).rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the workspace for one run of ``job``."""
    return f"{workspace_root(spark)}/retailpulse/{job}/{uuid.uuid4().hex}"


class OutdatedBaseError(RuntimeError):
    """Another writer has committed a version since the one that a write builds on."""


#: no base given: the write does not build on an earlier version
_ANY = (-1, "")


class VersionedTable:
    """A table stored as a series of immutable Parquet versions under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        seed: DataFrame | None = None,
        partition_by: tuple[str, ...] = (),
    ):
        """``seed`` is what the table holds before its first committed version (default: no rows);
        versions are written in folders per value of ``partition_by``, so filters on those
        columns skip whole folders."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.seed = seed
        self.partition_by = tuple(partition_by)

    def _committed(self, newest_only: bool = False) -> list[tuple[int, str]]:
        """Committed versions, oldest first; with ``newest_only``, at most the newest one, found
        by checking commit markers from the newest folder down."""
        fs, jpath = _fs(self.spark, self.root)
        if not fs.exists(jpath):
            return []
        jvm = self.spark.sparkContext._jvm
        folders = []
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_VERSION_PREFIX):
                number, _, tag = name[len(_VERSION_PREFIX):].partition("__")
                folders.append(((int(number), tag), status.getPath()))
        out = []
        for version, path in sorted(folders, reverse=True):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
                out.append(version)
                if newest_only:
                    break
        return out[::-1]

    def versions(self) -> list[tuple[int, str]]:
        """Committed versions as (number, tag), oldest first."""
        return self._committed()

    def exists(self) -> bool:
        return self.current() is not None

    def _path(self, number: int, tag: str = "") -> str:
        suffix = f"__{tag}" if tag else ""
        return f"{self.root}/{_VERSION_PREFIX}{number:06d}{suffix}"

    def path(self, version: tuple[int, str]) -> str:
        return self._path(*version)

    def current(self) -> tuple[int, str] | None:
        versions = self._committed(newest_only=True)
        return versions[-1] if versions else None

    def _next_number(self) -> int:
        """One above every version folder, so that what a failed write left never blocks the next."""
        fs, jpath = _fs(self.spark, self.root)
        names = [status.getPath().getName() for status in fs.listStatus(jpath)] if fs.exists(jpath) else []
        taken = [int(n[len(_VERSION_PREFIX) :].partition("__")[0]) for n in names if n.startswith(_VERSION_PREFIX)]
        return max(taken, default=0) + 1

    def partition_folders(self, version: tuple[int, str]) -> list[str] | None:
        """The partition folders making up a partial ``version``; None for a whole version."""
        fs, jpath = _fs(self.spark, self.path(version))
        jvm = self.spark.sparkContext._jvm
        manifest = jvm.org.apache.hadoop.fs.Path(jpath, _INHERITED)
        if not fs.exists(manifest):
            return None
        stream = fs.open(manifest)
        try:
            text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        # kept folders are listed relative to the table root, so a copied table still reads
        inherited = [f"{self.root}/{line}" for line in str(text).splitlines() if line]
        return inherited + self._own_folders(version)

    def _own_folders(self, version: tuple[int, str]) -> list[str]:
        fs, jpath = _fs(self.spark, self.path(version))
        return sorted(
            str(st.getPath().toString())
            for st in fs.listStatus(jpath)
            if st.isDirectory() and "=" in st.getPath().getName()
        )

    def _all_folders(self, version: tuple[int, str]) -> list[str]:
        folders = self.partition_folders(version)
        return self._own_folders(version) if folders is None else folders

    def read(self, version: tuple[int, str] | None = None) -> DataFrame:
        """The newest committed version (or ``version``); an empty typed frame when there is none."""
        version = version or self.current()
        if version is None:
            return self.initial()
        names = [f.name for f in self.schema.fields]
        folders = self.partition_folders(version)
        if folders is None:
            return self.spark.read.schema(self.schema).parquet(self._path(*version)).select(*names)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        # folders of several versions: discovered from the table root, which also yields a
        # version column that is dropped again; filters on the partition columns still prune
        df = self.spark.read.schema(self.schema).option("basePath", self.root).parquet(*folders)
        return df.select(*names)

    def initial(self) -> DataFrame:
        """What the table holds before its first version: the seed, else no rows."""
        if self.seed is not None:
            return self.seed.select([self.seed[f.name].cast(f.dataType).alias(f.name) for f in self.schema.fields])
        return self.spark.createDataFrame([], self.schema)

    def ensure(self) -> None:
        """Create the table, empty and with its fixed schema, when it has no version yet."""
        if not self.exists() and self.seed is None:
            self.write(self.spark.createDataFrame([], self.schema))

    def _commit(self, number: int, tag: str, base: tuple[int, str] | None) -> None:
        """Make a written version visible, unless the table has moved on from ``base``."""
        if base != _ANY and self.current() != base:
            raise OutdatedBaseError(f"{self.root} has a newer version than {base}, which this write builds on")
        fs, marker = _fs(self.spark, f"{self._path(number, tag)}/_SUCCESS")
        fs.create(marker, False).close()

    def write(self, df: DataFrame, tag: str = "", base: tuple[int, str] | None = _ANY) -> tuple[int, str]:
        """Commit ``df`` as the next version and return it.

        Columns are selected by name and cast to the table schema.  A caller that has changed what
        it read passes the version as ``base`` (None: there was none); if another writer has committed
        since, the table stays as that one left it and :class:`OutdatedBaseError` is raised.
        """
        number = self._next_number()
        aligned = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in self.schema.fields])
        if self.partition_by:
            # rows of one folder go to few tasks (few files per folder); adaptive execution
            # splits a folder holding a large share of the rows and merges small ones
            aligned = aligned.hint("rebalance", *self.partition_by)
        writer = aligned.write.mode("errorifexists").option(_MARKER_OPTION, "false")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self._path(number, tag))
        self._commit(number, tag, base)
        return number, tag

    def write_partitions(
        self,
        df: DataFrame,
        replaced: Iterable,
        tag: str = "",
        base: tuple[int, str] | None = None,
        unless_newer: bool = False,
    ) -> tuple[int, str]:
        """Commit ``df`` as the new content of the partitions ``replaced`` and keep the others.

        For a table partitioned by one column.  ``replaced`` holds partition values (``None``
        for the NULL partition), compared by their text; every row of ``df`` must fall in one of
        them.  A replaced partition with no rows in ``df`` is left out of the new version.  The
        other partitions are those of ``base`` (default: the newest version); their folders are
        listed, not copied.  With ``unless_newer``, a version committed after ``base`` makes the write
        fail with :class:`OutdatedBaseError`.
        """
        if len(self.partition_by) != 1:
            raise ValueError("partial versions need a table partitioned by exactly one column")
        current = self.current()
        if current is None and self.seed is not None:
            # the seed is not stored anywhere yet: write it whole once
            current = self.write(self.initial())
        base = base or current
        column = self.partition_by[0]
        names = {f"{column}={_NULL_PARTITION if v is None else v}" for v in replaced}
        kept = []
        if base is not None:
            for folder in self._all_folders(base):
                version_name, name = folder.rstrip("/").split("/")[-2:]
                if unquote(name) not in names:
                    kept.append(f"{version_name}/{name}")
        number = self._next_number()
        fs, jpath = _fs(self.spark, self._path(number, tag))
        if fs.exists(jpath):
            raise FileExistsError(f"version folder {self._path(number, tag)} already exists")
        jvm = self.spark.sparkContext._jvm
        # created without overwriting: a second writer of the same version number fails here
        stream = fs.create(jvm.org.apache.hadoop.fs.Path(jpath, _INHERITED), False)
        try:
            stream.write(bytearray("".join(f"{folder}\n" for folder in kept), "utf-8"))
        finally:
            stream.close()
        aligned = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in self.schema.fields])
        aligned = aligned.hint("rebalance", column)
        # the folder already holds the manifest; the commit marker is written after the data
        writer = aligned.write.mode("append").option(_MARKER_OPTION, "false")
        writer.partitionBy(column).parquet(self._path(number, tag))
        self._commit(number, tag, base if unless_newer else _ANY)
        return number, tag


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    With ``path``, ``df`` is written below it as Parquet and read back; when an earlier attempt of
    the same job has completed its write there, that one is reused, and what an attempt left
    unfinished is passed over.  ``path`` must name the job's input, such as its range of days.
    Without it, ``df`` is checkpointed into the session's checkpoint folder.
    """
    spark = df.sparkSession
    workspace_root(spark)
    if path is None:
        return df.checkpoint(eager=True)
    attempts = VersionedTable(spark, path, df.schema)
    return attempts.read(attempts.current() or attempts.write(df))


def write_table(df: DataFrame, path: str, mode: str = "append", partition_by=None) -> None:
    """Bulk write to a plain Parquet folder: ``append``, ``replace`` or ``fail`` if it exists."""
    modes = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}
    if mode not in modes:
        raise ValueError(f"unknown mode {mode!r}; use one of {sorted(modes)}")
    writer = df.write.mode(modes[mode])
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def query_tables(spark: SparkSession, sql: str, params: dict | None = None, **tables: DataFrame) -> DataFrame:
    """Run a caller's SQL over ``tables``, written as ``{name}`` in it.

    Parameters are written as ``:name`` and only ever compared as data.  A query that cannot be
    resolved raises at once.
    """
    return spark.sql(sql, args=params or {}, **tables)
