"""Read and write whole files as rows, for formats that are not splittable.

All I/O goes through Spark's own file systems, so any path that Spark can read is supported, using
the session's mounts and credentials.
"""

from __future__ import annotations

from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lotcheck import paths
from lotcheck.operators.frames import alias_exprs, union_by_name
from lotcheck.scratch import new_scratch_path
from lotcheck.sources.store import Store

FILES_PER_PAGE = 50_000

_PAGES_DIR = "pages"


def read_files(
    spark: SparkSession, folder: str, extension: str, page_files: int = FILES_PER_PAGE
) -> DataFrame:
    """Recursively read each file's ``path``, ``modified_at`` and ``content`` from a folder or glob.

    The extension is case-insensitive, and hidden files and folders are skipped. Spark's scan also
    skips zero-byte files. Those are added back, so that a failed upload is reported instead of
    overlooked.
    """
    nonempty_df = read_nonempty_files(spark, folder, extension)
    modified_at = "CAST(timestamp_millis(modified_millis) AS timestamp_ntz)"
    empty_files_df = _list_empty_files(spark, folder, extension, page_files).selectExpr(
        *alias_exprs(path="uri", modified_at=modified_at, content="X''")
    )
    return union_by_name([nonempty_df, empty_files_df])


def read_nonempty_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Like ``read_files``, but skip zero-byte files, which avoids a second file listing."""
    pattern = "*." + "".join(
        f"[{letter.lower()}{letter.upper()}]" for letter in extension
    )
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    modified_at = "CAST(modificationTime AS timestamp_ntz)"
    return reader.load(folder, pathGlobFilter=pattern).selectExpr(
        *alias_exprs(path="_metadata.file_path", modified_at=modified_at), "content"
    )


def write_files(target: Store, files_df: DataFrame, last_byte: str) -> None:
    """Write each row's ``content``, which must end in the ASCII ``last_byte``, to file ``name``.

    Spark has no whole-file writer, but its text writer copies a row's bytes unchanged and appends a
    line separator, which here supplies the last byte. Spark's commit protocol therefore discards
    the output of failed tasks, and the driver only renames the committed files.
    """
    spark = target.spark
    staging_folder = paths.TempFolder(target.spark, target.folder)
    bodies_df = files_df.selectExpr(
        "name", "string(substring(content, 1, length(content) - 1)) AS body"
    )
    bodies_df.write.partitionBy("name").text(
        staging_folder.path, compression="none", lineSep=last_byte
    )
    paths.flatten_partition_folders(spark, staging_folder, "name", target.folder)
    staging_folder.remove()


def _list_empty_files(
    spark: SparkSession, folder: str, extension: str, page_files: int
) -> DataFrame:
    """List zero-byte files, writing the results page by page so that only one page is in memory."""
    suffix = f".{extension.lower()}"
    listing_store = Store(spark, new_scratch_path(spark))
    empty_files = paths.find_empty_files(spark, folder)
    matching_files = (file for file in empty_files if file.uri.lower().endswith(suffix))
    while page := [file._asdict() for file in islice(matching_files, page_files)]:
        listing_store.append(
            _PAGES_DIR, spark.createDataFrame(pa.Table.from_pylist(page)).coalesce(1)
        )
    return listing_store.read_or_empty(_PAGES_DIR, "uri string, modified_millis bigint")
