"""Writing results: appends by column name, staged overwrites, migrations.

Tables are catalog tables (``saveAsTable`` / ``insertInto``) or Parquet
folders.  Parquet cannot update rows in place, so a rewrite is staged in
the shared work folder first and then swapped in with an overwrite.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.session import large_rows, new_work_dir
from callscope.sources.tables import is_path


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema`` by column name; absent columns
    read NULL."""
    cols = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in cols else F.lit(None))
        .cast(f.dataType).alias(f.name) for f in schema.fields])


def _file_system(spark: SparkSession, target: str):
    """Hadoop's Path class, and the file system of ``target``."""
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return Path, Path(target).getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration())


def table_exists(spark: SparkSession, target: str) -> bool:
    """Whether there is such a table.  A folder that a stopped :func:`swap` left
    without its name gets it back first."""
    if is_path(target):
        Path, fs = _file_system(spark, target)
        return bool(fs.exists(Path(target))) or _finish_swap(spark, target)
    return spark.catalog.tableExists(target)


def _finish_swap(spark: SparkSession, target: str) -> bool:
    """Take the second step of a swap that stopped after the first one: the old
    contents are set aside and the new ones complete."""
    Path, fs = _file_system(spark, target)
    path = Path(target)
    parent = path.getParent()
    if parent is None or not fs.exists(parent):
        return False
    names = {s.getPath().getName() for s in fs.listStatus(parent)}
    new, old = f"{path.getName()}-new-", f"{path.getName()}-old-"
    for name in sorted(names):
        tag = name.removeprefix(new)
        if tag != name and old + tag in names:
            return bool(fs.rename(Path(parent, name), path))
    return False


def read_target(spark: SparkSession, target: str,
                schema: T.StructType) -> DataFrame:
    """Current contents of a result table; a missing table reads empty."""
    if not table_exists(spark, target):
        return spark.createDataFrame([], schema)
    if is_path(target):
        return spark.read.parquet(target)
    return spark.table(target)


def append(df: DataFrame, target: str, schema: T.StructType) -> None:
    """Append rows by column name; a missing table is created."""
    out = conform(df, schema)
    if is_path(target):
        out.write.mode("append").parquet(target)
    else:
        out.write.mode("append").saveAsTable(target)


def stage(df: DataFrame, purpose: str,
          partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared work folder and read
    it back, cutting its lineage (safe against lost executors).  A filter on the
    column ``partition_by`` then reads the files of its values only."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    if partition_by:
        df.hint("rebalance", partition_by).write.partitionBy(
            partition_by).parquet(path)
        # Without rows there is no file to take the columns from.
        return spark.read.schema(df.schema).parquet(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def stage_large_rows(df: DataFrame, purpose: str,
                     group_rows: int | None = None,
                     lone_files: bool = False) -> DataFrame:
    """:func:`stage` for steps that read or write whole recordings or long
    stretches of samples: few of them are in memory at once.

    Readers take up to thousands of rows of a row group at once, so rows that
    are large themselves should be stored in groups of ``group_rows``.
    ``lone_files`` is for files that others wrote with all rows in one page.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    # Statistics would keep the least and the largest value of every group, each
    # as large as a recording, until the file is complete.
    options = {} if group_rows is None else {
        "parquet.block.row.count.limit": str(group_rows),
        "parquet.column.statistics.enabled": "false"}
    with large_rows(spark, lone_files):
        df.write.options(**options).parquet(path)
    return spark.read.parquet(path)


def overwrite(df: DataFrame, target: str, schema: T.StructType) -> None:
    """Replace a table's contents, staging first so that the new contents
    may be computed from the table itself.  An existing catalog table keeps
    its columns and their order; values go to the column of their name."""
    if not is_path(target) and table_exists(df.sparkSession, target):
        own = df.sparkSession.table(target).schema
        stage(conform(df, own), "overwrite").write.insertInto(
            target, overwrite=True)
        return
    staged = stage(conform(df, schema), "overwrite")
    if is_path(target):
        staged.write.mode("overwrite").parquet(target)
    else:
        staged.write.saveAsTable(target)


def swap(df: DataFrame, target: str, schema: T.StructType) -> str | None:
    """Replace a table's contents so that a stop at any time loses none.

    For a Parquet folder, the new contents are written beside it and the two
    folders change names.  The old one is kept, and its new name returned.
    After a stop between the two changes, the next use of the table makes the
    second one.
    """
    if not is_path(target) or not table_exists(df.sparkSession, target):
        overwrite(df, target, schema)
        return None
    spark = df.sparkSession
    tag = uuid.uuid4().hex[:12]
    new, old = (f"{target.rstrip('/')}-{name}-{tag}" for name in
                ("new", "old"))
    conform(df, schema).write.parquet(new)
    Path, fs = _file_system(spark, target)
    if not fs.rename(Path(target), Path(old)):
        raise OSError(f"can't move {target} to {old}")
    if not fs.rename(Path(new), Path(target)):
        if not fs.exists(Path(target)):
            fs.rename(Path(old), Path(target))
        raise OSError(f"can't move {new} to {target}")
    spark.catalog.refreshByPath(target)
    return old


def ensure_column(spark: SparkSession, target: str, name: str,
                  data_type: str = "STRING") -> bool:
    """Add a nullable column to a catalog table when it is absent.

    Only the table schema changes; no data file is rewritten, and existing
    rows read NULL in the new column.  Returns True when it was added.
    """
    cols = [c.name for c in spark.catalog.listColumns(target)]
    if name in cols:
        return False
    spark.sql(f"ALTER TABLE {target} ADD COLUMNS (`{name}` {data_type})")
    return True


def register_parquet_table(spark: SparkSession, name: str, path: str,
                           schema: T.StructType | None = None) -> str:
    """Register (or create) an external Parquet table at ``path``."""
    if not spark.catalog.tableExists(name):
        if schema is not None and not table_exists(spark, path):
            spark.createDataFrame([], schema).write.parquet(path)
        spark.catalog.createTable(name, path=path, source="parquet")
    return name


def append_groups(df: DataFrame, group_col: str, target: str,
                  schema: T.StructType) -> list:
    """Append ``df`` as one commit per value of ``group_col``, in order.

    For a Parquet folder, one job writes every group to the shared work
    folder as its own file (all rows of a group go to one task), and each
    file is then moved into the table, group by group: a reader sees a
    group completely or not at all, and a stop leaves every earlier group
    committed.  A catalog table gets one append per group.  Returns the
    committed group values.
    """
    spark = df.sparkSession
    groups = sorted(r[0] for r in df.select(group_col).distinct().collect())
    if not is_path(target):
        for g in groups:
            append(df.where(F.col(group_col) == g), target, schema)
        return groups
    staging = new_work_dir(spark, "commit-groups")
    out = conform(df, T.StructType(schema.fields + [df.schema[group_col]]))
    (out.repartition(F.col(group_col)).write.partitionBy(group_col)
     .parquet(staging))
    Path, fs = _file_system(spark, target)
    if not fs.exists(Path(target)):
        spark.createDataFrame([], schema).write.parquet(target)
    for g in groups:
        folder = Path(f"{staging}/{group_col}={g}")
        if not fs.exists(folder):
            continue
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if name.endswith(".parquet"):
                to = Path(f"{target}/group-{g}-{name}")
                if not fs.rename(status.getPath(), to):
                    raise OSError(f"can't move group {g} to {to}")
    return groups
