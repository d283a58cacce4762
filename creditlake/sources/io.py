"""Sources and sinks: raw sources, Parquet layers and the landing listing.

Everything here is a thin, declarative use of Spark's readers and writers,
so column pruning and filter push-down reach the Parquet scans.  Writers
replace a whole dataset (``mode('overwrite')``); a job stopped half way is
recovered by running it again, which rewrites every output from scratch.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlake.operators.cleaning import require_columns
from creditlake.plans.schema import (
    GOLD_TABLES,
    LABEL,
    POSITION,
    RAW_COLUMNS,
    SOURCE,
    SOURCE_ORDER,
    TEST,
    TRAIN,
)
from creditlake.scratch import scratch_root

# File names of the raw sources inside a source folder.
RAW_TABLES: dict[str, str] = {TRAIN: "credit_train", TEST: "credit_test"}


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Read one Parquet table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(folder, name))
    return df if columns is None else df.select(*columns)


def read_raw_sources(
    spark: SparkSession, folder: str, columns: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Both raw credit sources as landed, keyed by source name.

    ``columns`` limits the read to the named data columns (``line_no`` is
    always kept); a column the unlabelled source lacks is skipped for it.
    Columns are bound by name, never by position.
    """
    out = {}
    for source in SOURCE_ORDER:
        df = read_table(spark, folder, RAW_TABLES[source])
        if columns is not None:
            keep = [POSITION, *[c for c in columns if c in df.columns and c != POSITION]]
            df = df.select(*keep)
        out[source] = df
    return out


def scan_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read comma-separated files with a header, every cell as text.

    Quotes are doubled inside quoted cells; leading and trailing white space
    is kept, so cells arrive exactly as landed.  Columns are bound by the
    header names.  ``path`` may be a folder, searched recursively for
    ``*.csv`` files.

    A cell may hold line breaks, so only a reader that starts at the top of a
    file knows where rows begin, and each file is read by one task.  Where no
    cell holds any, pass ``line_breaks=False``: Spark then splits large files
    over many tasks.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("multiLine", line_breaks)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .csv(path)
    )


def scan_csv_numbered(spark: SparkSession, path: str, position: str = POSITION, line_breaks: bool = True) -> DataFrame:
    """:func:`scan_csv` plus ``position``, the 1-based number of each row in file order.

    Files are ordered by path, and numbering runs through all of them, so with
    one file per source it is that file's data-line number.  The rows are
    checkpointed as they are read and never sorted: a block of a file is read in
    order by one task, so a row's number is its place in the block plus the
    rows of the blocks before.  With ``line_breaks`` a whole file is one block,
    so a large source should then land as many files.
    """
    scratch_root(spark)
    df = scan_csv(spark, path, line_breaks)
    data = df.columns
    block = {"_file": F.col("_metadata.file_path"), "_start": F.col("_metadata.file_block_start")}
    read = df.select(*data, *(value.alias(name) for name, value in block.items()), F.monotonically_increasing_id().alias("_record")).checkpoint()
    blocks = read.groupBy(*block).agg(F.min("_record").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(*block, (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    # One small row per block, of which the driver lists all anyway.
    numbered = read.join(F.broadcast(offsets), list(block))
    return numbered.select((F.col("_record") + F.col("_offset")).alias(position), *data)


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Replace the whole Parquet dataset at ``path`` with ``df``.

    Zstandard packs the hexadecimal keys of the star into half their length, which Snappy leaves as they are.
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet dataset at ``path``, or no rows if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def parquet_view(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Register every file of the dataset at ``path`` as one view ``name``.

    An earlier view of the same name is replaced.  Returns the view.
    """
    df = spark.read.parquet(path)
    df.createOrReplaceTempView(name)
    return spark.table(name)


def export_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each named table to its own sub-folder of ``folder``, replacing it.

    Returns the folder of each table.
    """
    paths = {}
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        overwrite_parquet(df, path)
        paths[name] = path
    return paths


def load_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four published gold tables, read from their folders under ``folder``."""
    return {name: spark.read.parquet(f"{folder.rstrip('/')}/{name}") for name in GOLD_TABLES}


def bronze_rows(source: str, df: DataFrame) -> DataFrame:
    """Raw rows of one source in the bronze layout: tag, position, 28 text cells.

    Cells are copied unchanged.  The unlabelled source, and any source without
    a label, gets a null one; a source that lacks another column is refused.
    """
    require_columns(df, [POSITION, *(c for c in RAW_COLUMNS if c != LABEL)], f"raw source {source!r}")
    labelled = source != TEST and LABEL in df.columns
    cells = [F.col(c) if c != LABEL or labelled else F.lit(None).cast("string").alias(c) for c in RAW_COLUMNS]
    return df.select(F.lit(source).alias(SOURCE), F.col(POSITION), *cells)


def ingest_bronze(sources: Mapping[str, DataFrame], bronze_dir: str) -> dict[str, str]:
    """Land each raw source unchanged as its own bronze dataset, replacing the last load.

    Returns the folder of each source.  The label column is added (null) to
    sources that lack it so every bronze dataset shares one layout.  All
    sources are checked before the first one is replaced.
    """
    return export_tables({source: bronze_rows(source, df) for source, df in sources.items()}, bronze_dir)


def landed_csv_files(listing: DataFrame, key: str = "object_key", size: str = "size_bytes") -> DataFrame:
    """Files the bronze landing takes from a listing of landed objects.

    An object is taken when its base name (text after the last ``/``) ends
    with ``.csv``, case-sensitive.  Folders are flattened, so objects that
    share a base name land as one file; one row per base name with the number
    of objects and their total size.
    """
    base = F.substring_index(F.col(key), "/", -1)
    return (
        listing.select(base.alias("file_name"), F.col(size))
        .filter(F.col("file_name").endswith(".csv"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("object_count"), F.sum(size).cast("bigint").alias("total_bytes"))
    )


__all__ = [
    "RAW_TABLES",
    "scan_csv_numbered",
    "bronze_rows",
    "export_tables",
    "ingest_bronze",
    "landed_csv_files",
    "load_star",
    "overwrite_parquet",
    "parquet_view",
    "read_if_written",
    "read_raw_sources",
    "read_table",
    "scan_csv",
    "table_path",
]
