"""The landing area: which delivered files exist and whether they pass the size gate.

A delivery is a folder ``landing/src=<source>/dt=<date>/``; each must hold
``employees.csv``, ``pay_periods.csv`` and ``transactions.csv`` of at
least 100 bytes. The audit reports every expected file instead of
stopping at the first bad one. It works on a listing DataFrame
(path, size_bytes, modified_at), which can come from a stored listing or
from :func:`list_files` over a real folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.schemas import LANDING_FILES, MIN_LANDED_BYTES

_FOLDER = r"^(.*/)[^/]+$"


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Listing of every file under ``root``: path, size_bytes, modified_at, relative_path.

    Uses the Hadoop FileSystem listing (file metadata only, as Spark's own
    file index does), so empty files are listed with size 0 rather than
    skipped as the binaryFile source would. ``relative_path`` is the part
    of the path below ``root``.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    base = fs.makeQualified(path).toString().rstrip("/") + "/"
    files = fs.listFiles(path, True)
    rows = []
    while files.hasNext():
        status = files.next()
        full = status.getPath().toString()
        stamp = dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc)
        relative = full[len(base):] if full.startswith(base) else full.rsplit("/", 1)[-1]
        rows.append((full, status.getLen(), stamp.replace(tzinfo=None), relative))
    return spark.createDataFrame(
        rows, "path string, size_bytes bigint, modified_at timestamp_ntz, relative_path string"
    )


def landing_audit(
    listing: DataFrame,
    expected: Sequence[str] = LANDING_FILES,
    min_bytes: int = MIN_LANDED_BYTES,
) -> DataFrame:
    """One row per delivery folder and expected file: path, size_bytes, verdict.

    verdict is ``missing`` (not listed), ``too_small`` (under ``min_bytes``)
    or ``ok``. Repeated listing rows count once (largest size).
    """
    sizes = listing.groupBy("path").agg(F.max("size_bytes").alias("size_bytes"))
    folders = (
        listing.select(F.regexp_extract("path", _FOLDER, 1).alias("folder"))
        .where(F.col("folder") != "")
        .distinct()
    )
    wanted = folders.select(
        "folder", F.explode(F.array(*[F.lit(n) for n in expected])).alias("file")
    ).select(F.concat("folder", "file").alias("path"))
    audited = wanted.join(sizes, "path", "left")
    verdict = (
        F.when(F.col("size_bytes").isNull(), "missing")
        .when(F.col("size_bytes") < min_bytes, "too_small")
        .otherwise("ok")
    )
    return audited.select("path", "size_bytes", verdict.alias("verdict"))


def landing_completeness(
    listing: DataFrame,
    expected: Sequence[str] = LANDING_FILES,
    min_bytes: int = MIN_LANDED_BYTES,
) -> DataFrame:
    """Per delivery folder: files ok, missing and too small, and whether it is ready."""
    audit = landing_audit(listing, expected, min_bytes)
    folder = F.regexp_extract("path", _FOLDER, 1)
    return (
        audit.select(
            F.regexp_extract(folder, r"src=([^/]*)/", 1).alias("source"),
            F.regexp_extract(folder, r"dt=([^/]*)/", 1).cast("date").alias("dt"),
            "verdict",
        )
        .groupBy("source", "dt")
        .agg(
            F.count_if(F.col("verdict") == "ok").cast("int").alias("files_ok"),
            F.count_if(F.col("verdict") == "missing").cast("int").alias("files_missing"),
            F.count_if(F.col("verdict") == "too_small").cast("int").alias("files_too_small"),
        )
        .withColumn("ready", F.col("files_ok") == len(expected))
    )


# Reference SQL (DuckDB) over the stored listing table landing_listing.
LANDING_AUDIT_SQL = """WITH sizes AS (SELECT path, max(size_bytes) AS size_bytes FROM landing_listing GROUP BY path),
folders AS (SELECT DISTINCT regexp_extract(path, '^(.*/)[^/]+$', 1) AS folder FROM landing_listing),
wanted AS (SELECT folder || f AS path FROM folders,
           (VALUES ('employees.csv'), ('pay_periods.csv'), ('transactions.csv')) v(f)
           WHERE folder <> '')
SELECT w.path, s.size_bytes,
       CASE WHEN s.size_bytes IS NULL THEN 'missing' WHEN s.size_bytes < 100 THEN 'too_small' ELSE 'ok' END
         AS verdict
FROM wanted w LEFT JOIN sizes s ON w.path = s.path"""

LANDING_COMPLETENESS_SQL = f"""WITH a AS ({LANDING_AUDIT_SQL})
SELECT regexp_extract(path, 'src=([^/]*)/', 1) AS source,
       CAST(regexp_extract(path, 'dt=([^/]*)/', 1) AS DATE) AS dt,
       CAST(count(*) FILTER (WHERE verdict = 'ok') AS INTEGER) AS files_ok,
       CAST(count(*) FILTER (WHERE verdict = 'missing') AS INTEGER) AS files_missing,
       CAST(count(*) FILTER (WHERE verdict = 'too_small') AS INTEGER) AS files_too_small,
       count(*) FILTER (WHERE verdict = 'ok') = 3 AS ready
FROM a GROUP BY 1, 2"""
