"""CSV files held as text: split into records and bound to columns by each file's own header.

Deliveries are many small files whose column order differs from source to
source. Each file is one row (path, content), as a stored table of files or
:func:`read_files` gives it, and Spark's own text functions do the splitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.functions import null_missing

# A field: a quoted part, in which quotes are doubled, if there is one; then all up to the next comma or line end.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|)[^,\n]*+'
_RECORD = f"{_FIELD}(?:,{_FIELD})*+"


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """path and content of every file below ``root``; each file must fit into one value.

    Files without any content are missing from the result.
    """
    files = spark.read.text(root, wholetext=True, recursiveFileLookup=True)
    return files.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


def csv_records(content: Column) -> Column:
    """The lines of a CSV text; a line break inside quotes doesn't end a line, and blank lines are left out."""
    lines = F.regexp_extract_all(content, F.lit(_RECORD), F.lit(0))
    ended = F.transform(lines, lambda line: F.regexp_replace(line, r"\r\z", ""))
    return F.filter(ended, lambda line: line != "")


def csv_fields(record: Column) -> Column:
    """The values of one line: without their outer quotes, doubled quotes read as one."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), F.lit(1))
    return F.transform(fields, _unquoted)


def _unquoted(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def parse_csv_files(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per data line of ``files`` (content and any other columns), with ``columns`` as text.

    Values bind by the header line of their own file. Columns that a header lacks
    are null, others of the file are ignored, and so are values beyond the header.
    Empty fields and missing-value tokens become null; all other text stays as it is.
    """
    kept = [c for c in files.columns if c != "content"]
    lines = files.select(*kept, csv_records(F.col("content")).alias("_lines"))
    # Before the lines are spread out, so that no row carries all lines of its file.
    lines = lines.withColumn("_header", csv_fields(F.get("_lines", F.lit(0))))
    data = F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(0)))
    rows = lines.select(*kept, "_header", F.explode(data).alias("_line"))
    rows = rows.select(*kept, "_header", csv_fields(F.col("_line")).alias("_fields"))

    def value(name: str) -> Column:
        place = F.array_position("_header", name).cast("int")
        return F.when(place > 0, F.try_element_at("_fields", F.greatest(place, F.lit(1)))).alias(name)

    bound = rows.select(*kept, *[value(c) for c in columns])
    return bound.select(*kept, *[null_missing(c).alias(c) for c in columns])
