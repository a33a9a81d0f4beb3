"""Publish models to the session catalog as views and stored tables.

Each version of a stored table is a folder and a catalog entry of its own, and
the table's name is a view of the newest version. Replacing a table writes a
new version and then alters the view: one catalog change that switches rows,
columns and partitioning together. A write or replacement that stops at any
point leaves the old version readable under the name.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_DATABASE = "payroll"
BATCH = "_batch"  # partition column of tables that grow by batches


def ensure_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def qualified(name: str, database: str = DEFAULT_DATABASE) -> str:
    return name if "." in name else f"{database}.{name}"


def table_exists(spark: SparkSession, name: str, database: str = DEFAULT_DATABASE) -> bool:
    return spark.catalog.tableExists(qualified(name, database))


def _version_root(spark: SparkSession, name: str, database: str) -> str:
    # Beside the databases' own folders: dropping a managed table deletes its
    # default location, and creating one there fails if the folder exists.
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/versions/{database}/{name.split('.')[-1]}"


def new_version_path(spark: SparkSession, name: str, database: str = DEFAULT_DATABASE) -> str:
    """A folder that no earlier version of ``name`` used."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{_version_root(spark, name, database)}/v{stamp}-{uuid.uuid4().hex[:8]}"


def _location(spark: SparkSession, path: str):
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location, location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_exists(spark: SparkSession, path: str) -> bool:
    location, files = _location(spark, path)
    return files.exists(location)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the partition folders (``column=value``) right below ``path``."""
    location, files = _location(spark, path)
    names = [status.getPath().getName() for status in files.listStatus(location)]
    return sorted(name for name in names if "=" in name)


def publish_table(
    df: DataFrame,
    name: str,
    database: str = DEFAULT_DATABASE,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Store ``df`` as table ``name``, replacing its rows (and schema if it changed).

    Returns the stored table, read back from the catalog.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    full = qualified(name, database)
    path = new_version_path(spark, name, database)
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    _point_table_at(spark, full, path, df.schema, partition_by)
    return spark.table(full)


def point_table_at(
    spark: SparkSession, name: str, path: str, schema, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Point table ``name`` at an already written Parquet folder with ``schema``.

    Declared columns are read from the files; extra columns in the files
    are ignored. Returns the table.
    """
    ensure_database(spark, database)
    full = qualified(name, database)
    _point_table_at(spark, full, path, schema, None)
    return spark.table(full)


def stored_batches(spark: SparkSession, name: str, database: str = DEFAULT_DATABASE) -> list[str]:
    """Labels of the batches that table ``name`` holds, in sort order."""
    version = current_version(spark, qualified(name, database))
    return sorted(r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {version}").collect()) if version else []


def append_batch(
    df: DataFrame,
    name: str,
    database: str = DEFAULT_DATABASE,
    label: str | None = None,
    buckets: tuple[int, *tuple[str, ...]] | None = None,
) -> DataFrame:
    """Add the rows of ``df`` to table ``name``, creating it if absent; returns the table.

    A batch is a folder of its own. One catalog change adds it to the table, so
    readers see all of its rows or none, also after a stop. The catalog refuses a
    ``label`` that the table holds already. With ``buckets``, their number and the
    columns that they hash, a join on these columns need not shuffle the table; all
    batches of a table need the same ones.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    full, path = qualified(name, database), new_version_path(spark, name, database)
    writer, layout = df.write.mode("errorifexists").format("parquet"), ""
    if buckets:
        number, *columns = buckets
        layout = f"CLUSTERED BY ({', '.join(f'`{c}`' for c in columns)}) INTO {number} BUCKETS"
        written = new_version_name(full)  # Spark writes buckets only into a table; its entry goes, its files stay
        writer.bucketBy(number, *columns).option("path", path).saveAsTable(written)
        spark.sql(f"DROP TABLE {written}")
    else:
        writer.save(path)
    if current_version(spark, full) is None:
        version = new_version_name(full)
        spark.sql(
            f"CREATE TABLE {version} ({df.schema.toDDL()}, {BATCH} string) USING parquet "
            f"PARTITIONED BY ({BATCH}) {layout} LOCATION '{new_version_path(spark, name, database)}'"
        )
        switch_version(spark, full, version, df.columns)
    batch = label or path.rsplit("/", 1)[1]
    spark.sql(f"ALTER TABLE {current_version(spark, full)} ADD PARTITION ({BATCH} = '{batch}') LOCATION '{path}'")
    return spark.table(full)


def _point_table_at(spark, full, path, schema, partition_by) -> None:
    # Declared columns spare Spark a schema inference pass over the new folder,
    # and let a result without rows be stored.
    version = new_version_name(full)
    layout = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {version} ({schema.toDDL()}) USING parquet {layout} LOCATION '{path}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {version} RECOVER PARTITIONS")
    switch_version(spark, full, version, schema.fieldNames())


def new_version_name(full: str) -> str:
    """Catalog name of a new version of the table ``full``; later versions sort last."""
    return f"{full}__v{time.time_ns()}_{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, full: str) -> str | None:
    """Catalog name of the version that readers of ``full`` see now."""
    if not spark.catalog.tableExists(full):
        return None
    text = spark.sql(f"DESCRIBE TABLE EXTENDED {full}").where("col_name = 'View Text'").first()
    found = text and re.search(r"FROM (\S+__v\d+_\w+)( WHERE |$)", text["data_type"])
    return found[1] if found else None


def switch_version(spark: SparkSession, full: str, version: str, columns: list[str], where: str = "") -> None:
    """Let readers of ``full`` see ``version``: one catalog change, so they find the old or the new one.

    With ``where``, they see only the rows that meet this condition.

    The version before stays in the catalog for readers that began on it; older
    entries go, while all files stay.
    """
    previous = current_version(spark, full)
    query = f"SELECT {', '.join(f'`{c}`' for c in columns)} FROM {version}" + (f" WHERE {where}" if where else "")
    if previous:
        spark.sql(f"ALTER VIEW {full} AS {query}")
    else:
        if spark.catalog.tableExists(full):  # a plain table from elsewhere becomes the first version
            spark.sql(f"ALTER TABLE {full} RENAME TO {new_version_name(full)}")
        spark.sql(f"CREATE VIEW {full} AS {query}")
        return
    database, name = full.split(".")
    for row in spark.sql(f"SHOW TABLES IN {database} LIKE '{name}__v*'").collect():
        entry = f"{database}.{row['tableName']}"
        if re.fullmatch(re.escape(full.lower()) + r"__v\d+_\w{8}", entry.lower()) and entry.lower() < previous.lower():
            spark.sql(f"DROP TABLE IF EXISTS {entry}")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` by name for this session without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def table_scan(spark: SparkSession, name: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """A stored model or raw table by name, or a published view."""
    if spark.catalog.tableExists(name):
        return spark.table(name)
    return spark.table(qualified(name, database))


def read_table(spark: SparkSession, name: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """A stored table, refreshed first: another session (a stream's batch writer)
    may have pointed it at a newer version since this session last read it."""
    full = qualified(name, database)
    spark.catalog.refreshTable(full)
    return spark.table(full)
