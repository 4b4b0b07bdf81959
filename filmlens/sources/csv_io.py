"""CSV scans and writes that keep text exactly.

Values are written with '"' as quote and escape character (quotes inside a
value are doubled), nothing is trimmed on write, and reads accept quoted line
breaks.  An empty string reads back as NULL.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: CSV files, whatever the case of their extension.
CSV_FILES = "*.[cC][sS][vV]"


def scan_csv(
    spark: SparkSession, path: str | list[str], infer: bool = False, multi_line: bool = True, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read CSV files with a header.  Without ``infer`` every column is text,
    so amounts and dates reach the cleaning rules exactly as exported.
    ``columns`` names the columns in order and spares reading the header first.
    ``multi_line`` accepts quoted line breaks but makes each file one split;
    turn it off for large single-line exports."""
    return spark.read.csv(
        path,
        schema=T.StructType([T.StructField(c, T.StringType()) for c in columns]) if columns else None,
        header=True,
        inferSchema=infer,
        quote='"',
        escape='"',
        multiLine=multi_line,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as a CSV folder with a header, replacing what is at
    ``path``.  Spark removes the old folder before writing, so a stop during
    the write leaves an incomplete folder until the next run replaces it; the
    write is not atomic.  ``single_file`` funnels the output through one task
    and is only for small tables."""
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def keyword_condition(column: str, keywords: Iterable[str]):
    """True when ``column``, lower-cased, contains any of ``keywords``."""
    lowered = F.lower(F.col(column))
    cond = F.lit(False)
    for k in keywords:
        cond = cond | F.contains(lowered, F.lit(k.lower()))
    return cond


def list_files_by_keyword(spark: SparkSession, root: str, keywords: Iterable[str], glob: str = CSV_FILES) -> DataFrame:
    """Paths under ``root`` (searched recursively) whose file name matches
    ``glob`` and contains any keyword, ignoring case.  Only file metadata is
    read, never file contents."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
        .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"))
    )
    return listing.where(keyword_condition("file_name", keywords))


def _first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a file, None if it is empty."""
    java = spark._jvm.java.io
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark._jsc.hadoopConfiguration()).open(file)
    reader = java.BufferedReader(java.InputStreamReader(stream, "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def _column_names(header: str) -> list[str]:
    """The names in a header line; by number where one is missing or repeated."""
    names: list[str] = []
    for i, name in enumerate(next(csv.reader([header.lstrip("\ufeff")]), [])):
        known = {n.lower() for n in names}
        names.append(name if name and name.lower() not in known else f"_c{i}")
    return names


def scan_exports(spark: SparkSession, root: str, keywords: Iterable[str], glob: str = CSV_FILES) -> list[DataFrame]:
    """Every CSV file at any depth under ``root`` whose name carries a keyword,
    ignoring case: one table for each header among them, since a scan reads all
    its files by the columns of the first.  Raises when no file matches.  The
    driver reads one line of each file; empty files take no part."""
    listed = list_files_by_keyword(spark, root, keywords, glob).select("path").distinct()
    by_header: dict[str, list[str]] = {}
    for path in sorted(unquote(r.path) for r in listed.collect()):
        header = _first_line(spark, path)
        if header is not None:
            by_header.setdefault(header, []).append(re.sub(r"([\\\[\]{}*?])", r"\\\1", path))
    if not by_header:
        raise FileNotFoundError(f"no file under {root} matches any of {sorted(keywords)}")
    return [scan_csv(spark, paths, columns=_column_names(header)) for header, paths in by_header.items()]


def scan_by_keyword(spark: SparkSession, root: str, keywords: Iterable[str], glob: str = CSV_FILES) -> DataFrame:
    """The files of :func:`scan_exports` as one table of text columns.  Columns
    that a file lacks are NULL for its rows."""
    tables = scan_exports(spark, root, keywords, glob)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
