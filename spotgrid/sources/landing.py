"""The landing zone: report files in dated day folders.

A landing zone is any DataFrame with ``file_path, modified_at, length,
content``: the ``report_files`` table, or ``read_landing`` over a real
folder tree (Spark's ``binaryFile`` source).  Report files sit directly in
folders named ``<prefix>_YYYYMMDD`` below a root; anything else (deeper
folders, checksum and text files, undated folders) is not a report.
"""

from __future__ import annotations

import dataclasses
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotgrid.catalog import REPORT_FILES_SCHEMA

DEFAULT_ROOT = "/data/landing"

REPORT_SUFFIX = r"(?i)\.(csv|zip)$"

# Scheme and authority of a URI ("hdfs://nn:8020", "file://", "file:").
URI_PREFIX = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def uri_path(location: str) -> str:
    """The path part of a location: ``hdfs://nn/data/x`` gives ``/data/x``."""
    return re.sub(URI_PREFIX, "", location).rstrip("/") or "/"


def read_landing(spark: SparkSession, root: str, folders: list[str] | None = None) -> DataFrame:
    """Read report files of a folder tree as a landing-zone DataFrame.

    With ``folders`` given only those day folders are listed and read, so a
    load never opens folders it does not need.  Paths are reported without
    their URI scheme so that they compare with ``root``.
    """
    base = root.rstrip("/")
    paths = [f"{base}/{f}/*" for f in folders] if folders is not None else [f"{base}/*/*"]
    if not paths:
        return spark.createDataFrame([], REPORT_FILES_SCHEMA)
    files = (
        spark.read.format("binaryFile")
        .option("ignoreMissingFiles", "true")
        .load(paths)
    )
    return files.select(
        F.regexp_replace("path", URI_PREFIX, "").alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length"),
        F.col("content"),
    )


@dataclasses.dataclass
class TableLanding:
    """A landing zone kept as a table of files (``file_path, ..., content``).

    ``files`` filters by path prefix, which Parquet turns into row-group
    skipping on ``file_path``.
    """

    table: DataFrame
    root: str = DEFAULT_ROOT

    def listing(self) -> DataFrame:
        return self.table.select("file_path", "modified_at", "length")

    def files(self, folders: list[str]) -> DataFrame:
        return self.table.where(folder_filter(folders, self.root)).select("file_path", "content")


@dataclasses.dataclass
class FolderLanding:
    """A landing zone on a file system, read with Spark's ``binaryFile`` source.

    The listing never reads file bytes, and ``files`` lists and opens only the
    given day folders: ``binaryFile`` does not push path filters into the
    scan, so folder pruning is done by the paths it is given.
    """

    spark: SparkSession
    root: str

    @property
    def path_root(self) -> str:
        """The root as it appears at the start of every listed ``file_path``."""
        return uri_path(self.root)

    def listing(self) -> DataFrame:
        return read_landing(self.spark, self.root).select("file_path", "modified_at", "length")

    def files(self, folders: list[str]) -> DataFrame:
        return read_landing(self.spark, self.root, folders).select("file_path", "content")


def as_landing(landing, root: str = DEFAULT_ROOT):
    """A landing zone object from a landing zone or a table of files."""
    if isinstance(landing, DataFrame):
        return TableLanding(landing, root)
    return landing


def landing_root(landing, root: str | None) -> str:
    """The path root to list against: given, or the folder landing's own."""
    if root is not None:
        return root
    return landing.path_root if isinstance(landing, FolderLanding) else DEFAULT_ROOT


def folder_date(folder: Column) -> Column:
    """Date from the 8 characters after the last underscore of a folder name.

    NULL without an underscore, for a suffix that is not 8 characters, or for
    an impossible date; the prefix is not checked.
    """
    suffix = F.regexp_extract(folder, r"_([^_]*)$", 1)
    return F.when(
        suffix.rlike(r"^[0-9]{8}$"), F.try_to_date(suffix, "yyyyMMdd")
    )


def split_path(files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Add ``_parts``: the path components below ``root`` (NULL outside it)."""
    prefix = root.rstrip("/") + "/"
    rel = F.when(
        F.col("file_path").startswith(prefix),
        F.substring(F.col("file_path"), len(prefix) + 1, 1 << 30),
    )
    return files.withColumn("_parts", F.split(rel, "/"))


def folder_dates(files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Every first-level folder of the landing zone with its date or NULL."""
    return (
        split_path(files.select("file_path"), root)
        .where(F.size("_parts") >= 2)
        .select(F.col("_parts")[0].alias("folder"))
        .distinct()
        .select("folder", folder_date(F.col("folder")).alias("day"))
    )


def with_listing(files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Keep report files of dated day folders, adding the listing columns.

    The listing is a function of the path alone, so it filters the rows it
    is given (content included) without any join.
    """
    parts = split_path(files, root)
    return (
        parts.where(F.size("_parts") == 2)
        .withColumn("folder", F.col("_parts")[0])
        .withColumn("file_name", F.col("_parts")[1])
        .withColumn("day", folder_date(F.col("folder")))
        .where(F.col("day").isNotNull() & F.col("file_name").rlike(REPORT_SUFFIX))
        .withColumn("is_zip", F.lower(F.col("file_name")).endswith(".zip"))
        .drop("_parts")
    )


def list_report_files(files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Report files directly inside a validly dated day folder.

    Columns ``file_path, folder, day, file_name, is_zip``.  Content is not
    read, so the scan prunes it away.
    """
    return with_listing(files.select("file_path"), root).select(
        "file_path", "folder", "day", "file_name", "is_zip"
    )


def path_order(file_path: Column, root: str = DEFAULT_ROOT) -> Column:
    """Struct ``(folder, file_name)`` of a listed path, for first-wins order."""
    prefix = root.rstrip("/") + "/"
    rel = F.substring(file_path, len(prefix) + 1, 1 << 30)
    return F.struct(
        F.substring_index(rel, "/", 1).alias("folder"),
        F.substring_index(rel, "/", -1).alias("file_name"),
    )


def folder_filter(folders: list[str], root: str = DEFAULT_ROOT) -> Column:
    """Predicate on ``file_path`` that keeps files of the given day folders.

    Written as prefix tests on the raw column so that Parquet row groups of
    other folders are skipped.
    """
    prefix = root.rstrip("/") + "/"
    cond = F.lit(False)
    for f in sorted(set(folders)):
        cond = cond | F.col("file_path").startswith(f"{prefix}{f}/")
    return cond


FOLDER_DATES_SQL = """
SELECT DISTINCT split_part(substr(file_path, 15), '/', 1) AS folder,
       CASE WHEN regexp_matches(regexp_extract(split_part(substr(file_path, 15), '/', 1), '_([^_]*)$', 1), '^[0-9]{8}$')
            THEN try_strptime(regexp_extract(split_part(substr(file_path, 15), '/', 1), '_([^_]*)$', 1), '%Y%m%d')::DATE
       END AS day
FROM report_files
WHERE file_path LIKE '/data/landing/%/%'
"""

LIST_REPORT_FILES_SQL = """
SELECT file_path, folder, day, file_name, lower(file_name) LIKE '%.zip' AS is_zip
FROM (
    SELECT file_path,
           split_part(substr(file_path, 15), '/', 1) AS folder,
           split_part(substr(file_path, 15), '/', 2) AS file_name,
           CASE WHEN regexp_matches(regexp_extract(split_part(substr(file_path, 15), '/', 1), '_([^_]*)$', 1), '^[0-9]{8}$')
                THEN try_strptime(regexp_extract(split_part(substr(file_path, 15), '/', 1), '_([^_]*)$', 1), '%Y%m%d')::DATE
           END AS day
    FROM report_files
    WHERE file_path LIKE '/data/landing/%/%' AND len(string_split(substr(file_path, 15), '/')) = 2
) t
WHERE day IS NOT NULL AND regexp_matches(lower(file_name), '\\.(csv|zip)$')
"""
