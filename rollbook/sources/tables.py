"""Reading the source tables and writing snapshots.

A job takes the location of its tables either as one folder holding
``<name>.parquet`` for each table, or as a mapping from table name to a location: a
Parquet path (any Spark-readable URI), or a :class:`Source` naming another format
and its reader options (CSV, JSON, ORC, or JDBC for a table on a database server,
with ``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions`` for a
parallel read). Every table is returned with its declared schema.

Writes never go over a location that is being read: every snapshot lands in a fresh
folder under the session's checkpoint directory, which on a cluster is the shared
folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.schemas import schema_of


#: Folders named by :func:`new_location` since the innermost open :func:`temporary_tables`.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary_tables", default=None)


@dataclass(frozen=True)
class Source:
    """A table stored in another format than Parquet.

    ``options`` go to the reader unchanged (``path`` for files; ``url``, ``dbtable``
    and the partitioning options for JDBC). Columns are cast to the declared schema.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict)


Tables = str | Mapping[str, "str | Source"]


def table_path(tables: Tables, name: str) -> str:
    """Path of table ``name`` under ``tables`` (a folder or a name-to-path mapping)."""
    if isinstance(tables, Mapping):
        location = tables[name]
        if isinstance(location, Source):
            return location.options["path"]
        return location
    return f"{str(tables).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read ``name`` with its declared schema."""
    schema = schema_of(name)
    location = tables.get(name) if isinstance(tables, Mapping) else None
    if isinstance(location, Source):
        reader = spark.read.format(location.format).options(**location.options)
        if location.format != "jdbc":
            reader = reader.schema(schema)
        raw = reader.load()
        return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).parquet(table_path(tables, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, on any file system Spark reads, is an existing folder."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(location) and files.getFileStatus(location).isDirectory()


def read_stream(
    spark: SparkSession, tables: Tables, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Open ``name`` as a file stream with its declared schema.

    A table stored as a folder is streamed from that folder, part file by part file. For
    a single file or a name pattern, files of that name in its folder are picked up. A
    micro-batch takes all files that have arrived unless ``max_files_per_trigger`` is set.
    """
    location = tables.get(name) if isinstance(tables, Mapping) else None
    form = location.format if isinstance(location, Source) else "parquet"
    reader = spark.readStream.format(form).schema(schema_of(name))
    if isinstance(location, Source):
        reader = reader.options(**{k: v for k, v in location.options.items() if k != "path"})
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables, name).rstrip("/")
    if is_folder(spark, path):
        return reader.load(path)
    folder, _, file_name = path.rpartition("/")
    return reader.option("pathGlobFilter", file_name).load(folder)


def work_root(spark: SparkSession) -> str:
    """The shared folder where jobs write snapshots and streaming progress.

    It is the session's checkpoint directory (``spark.checkpoint.dir``). Only a
    local-mode session without one gets a private temporary folder; a cluster
    session without a shared checkpoint folder is refused.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def new_location(spark: SparkSession, label: str) -> str:
    """A fresh, never used folder under :func:`work_root` for one output."""
    stamp = dt.datetime.now(dt.UTC).strftime("%Y%m%dT%H%M%S")
    path = f"{work_root(spark)}/rollbook/{label}/{stamp}-{uuid.uuid4().hex[:12]}"
    if (made := _temporary.get()) is not None:
        made.append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that jobs write under :func:`work_root` within this block at its end.

    Jobs leave such tables behind because their results are still read from them. Write a
    result out, or collect it, before the block ends. Tables written to a given ``output``
    stay, and so do those of other runs and of blocks further out. If the block fails, its
    tables are removed too.
    """
    made: list[str] = []
    outer = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(outer)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet snapshot at a new ``path`` and read it back.

    The write fails if the folder exists, so a snapshot is never overwritten. Reading
    the written files back cuts the lineage: later stages start from the snapshot,
    and a lost executor recomputes from files instead of from the whole plan.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def single_district(district_setting: DataFrame) -> int:
    """The installation's district id; fails unless the table holds exactly one row."""
    rows = district_setting.select("district_id").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(
            f"district_setting must hold exactly one row, found {len(rows) if rows else 0}"
            + (" or more" if len(rows) > 1 else "")
        )
    return rows[0]["district_id"]


def ntz_literal(value: dt.datetime):
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
