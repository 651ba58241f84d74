"""Writing tables: appends, keyed rewrites, table definitions and console previews.

Tables are Parquet by default; ``fmt`` selects any other Spark data source
(for example a lakehouse format when its package is on the class path).
Work that must survive a lost executor is cut from its lineage with
``checkpoint()`` into the cluster's checkpoint directory before it is written.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory the session names (``spark.checkpoint.dir``).

    On a cluster it must be set, to a folder every executor can reach.  A local-mode
    session without one (a test or a laptop run) gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            if not sc.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their state")
            configured = tempfile.mkdtemp(prefix="logbrook-checkpoints-")
        sc.setCheckpointDir(configured)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint directory for one run's tables and stream state."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders under ``path`` that Spark finished writing; none if ``path`` does not exist."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place)
    return [f.getPath().getParent().getName() for f in files or []]


def table_name_for_topic(topic: str) -> str:
    """A topic's table name: each '-' replaced by '_'."""
    return topic.replace("-", "_")


def append(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Append every row (duplicates kept, no key lookup) to the table at ``path``."""
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def show(df: DataFrame, rows: int = 20) -> None:
    """Print rows of a batch result to the console."""
    df.show(rows, truncate=False)


def create_table(
    spark: SparkSession,
    name: str,
    columns_ddl: str,
    partition_by: list[str] | None = None,
    location: str | None = None,
    fmt: str = "parquet",
) -> None:
    """``CREATE TABLE IF NOT EXISTS`` with the given columns, partitioning and location."""
    sql = f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING {fmt}"
    if partition_by:
        sql += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
    if location:
        sql += f" LOCATION '{location}'"
    spark.sql(sql)


def drop_table(spark: SparkSession, name: str) -> None:
    """``DROP TABLE``; fails when the table does not exist."""
    spark.sql(f"DROP TABLE {name}")


def partition_table(spark: SparkSession, name: str, rows: DataFrame, partition: str, location: str) -> None:
    """Create the table ``name`` at ``location`` from ``rows``, with a folder for each value of ``partition``."""
    append(rows, location, partition_by=[partition])
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    create_table(spark, name, columns, [partition], location)
    spark.catalog.recoverPartitions(name)


def replace_partitions(
    spark: SparkSession, name: str, rows: DataFrame, partition: str, values: list[int], location: str
) -> None:
    """Let the partitions ``values`` of the table ``name`` hold ``rows`` from now on.

    All rows are written to the new folder ``location`` first; then one partition after the other is pointed there.
    Readers thus find every partition whole, as it was or as it is now, also if the job fails midway.  A value without
    rows leaves the table.  The old files stay on disk, for readers that began before.
    """
    rows.write.mode("errorifexists").partitionBy(partition).parquet(location)
    written = {v for (v,) in spark.read.schema(rows.schema).parquet(location).select(partition).distinct().collect()}
    for value in values:
        spec = f"PARTITION (`{partition}` = {value})"
        if value in written:
            place = f"LOCATION '{location}/{partition}={value}'"
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {spec} {place}")
            spark.sql(f"ALTER TABLE {name} {spec} SET {place}")
        else:
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {spec}")
    spark.catalog.refreshTable(name)
