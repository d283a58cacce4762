"""Sources and sinks: CSV scan, bronze landing, Parquet replacement, refresh."""

from __future__ import annotations

import os
import re
import subprocess
import sys
from datetime import datetime

import pytest
from creditlake.sources import ingest_bronze, landed_csv_files, overwrite_parquet, parquet_view, scan_csv, scan_csv_numbered
from rows import sources


def test_scan_keeps_cells_as_landed(spark, tmp_path):
    # A made-up landed file: padded cells, a doubled quote, an embedded comma and newline.
    folder = tmp_path / "landing" / "nested"
    folder.mkdir(parents=True)
    (folder / "train.csv").write_text(
        'ID,Name,Monthly_Balance\n0x1, Ana ,"1,000"\n0x2,"Say ""hi""",\n0x3,"two\nlines",NA\n'
    )
    (folder / "readme.txt").write_text("not a table\n")
    df = scan_csv(spark, str(tmp_path / "landing"))
    rows = sorted(tuple(r) for r in df.collect())
    assert df.columns == ["ID", "Name", "Monthly_Balance"]
    assert all(f.dataType.simpleString() == "string" for f in df.schema.fields)
    assert rows == [("0x1", " Ana ", "1,000"), ("0x2", 'Say "hi"', None), ("0x3", "two\nlines", "NA")]


def test_overwrite_leaves_only_the_latest_rows(spark, tmp_path):
    path = str(tmp_path / "dataset")
    overwrite_parquet(spark.range(10), path)
    overwrite_parquet(spark.range(3), path)
    assert sorted(r.id for r in parquet_view(spark, path, "latest").collect()) == [0, 1, 2]
    assert spark.table("latest").count() == 3


def test_landing_takes_csv_base_names_only(spark):
    # A made-up listing of landed objects.
    listing = spark.createDataFrame(
        [
            ("a/train.csv", 10, datetime(2024, 1, 1)),
            ("b/c/train.csv", 5, None),
            ("a/Train.CSV", 7, None),
            ("a/test.csv.gz", 3, None),
            ("a/.train.csv.crc", 1, None),
            ("test.csv", 0, None),
        ],
        "object_key string, size_bytes bigint, last_modified timestamp",
    )
    rows = {r["file_name"]: (r["object_count"], r["total_bytes"]) for r in landed_csv_files(listing).collect()}
    assert rows == {"train.csv": (2, 15), "test.csv": (1, 0)}


def test_bronze_never_scores_the_unlabelled_source(spark, tmp_path):
    both = sources(spark, train=[{}], test=[{}])
    ingest_bronze({"test": both["train"], "train": both["train"]}, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "test")).first().Credit_Score is None
    assert spark.read.parquet(str(tmp_path / "train")).first().Credit_Score == "Good"


def test_csv_lines_are_numbered_in_file_order(spark, tmp_path):
    # Made-up landed files; some cells hold line breaks.
    for part in range(4):
        lines = ["ID,Name"] + [f'0x{part}{i:04x},"name\n{i}"' for i in range(700)]
        (tmp_path / f"part{part}.csv").write_text("\n".join(lines) + "\n")
    numbered = scan_csv_numbered(spark, str(tmp_path))
    rows = numbered.orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == list(range(1, 2801))
    assert [r["ID"] for r in rows] == [f"0x{part}{i:04x}" for part in range(4) for i in range(700)]
    assert rows[700]["Name"] == "name\n0"
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange (range|hash)partitioning\([^)]*line_no", plan)


def test_a_plain_session_needs_no_settings(small_dir):
    code = (
        "import sys; from pyspark.sql import SparkSession; from creditlake.plans.raw import stacked_positions\n"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "print('rows', stacked_positions(spark, sys.argv[1]).count())"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = subprocess.run([sys.executable, "-c", code, small_dir], cwd=root, env=os.environ | {"PYTHONPATH": root}, capture_output=True, text=True, timeout=300)
    assert "rows" in run.stdout, run.stderr[-2000:]


def test_large_files_are_read_in_blocks_and_numbered_in_order(spark, tmp_path):
    for name, first in (("b", 3000), ("a", 0)):
        lines = ["name,text", *(f'{i},"cell, {i}"' for i in range(first, first + 3000))]
        (tmp_path / f"{name}.csv").write_text("\n".join(lines) + "\n")
    size = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(size, "10000")
    try:
        assert scan_csv(spark, str(tmp_path), line_breaks=False).rdd.getNumPartitions() > 8
        numbered = scan_csv_numbered(spark, str(tmp_path), line_breaks=False).collect()
    finally:
        spark.conf.unset(size)
    assert sorted((row.line_no, row.name, row.text) for row in numbered) == [(i + 1, str(i), f"cell, {i}") for i in range(6000)]
