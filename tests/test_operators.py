"""Generic operators against brute-force versions on small generated rows."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from creditlake.operators.grouping import dedup_keep_first, fill_from_group, packed_position
from creditlake.operators.ordering import with_position
from creditlake.operators.packing import packed_text, unpack_text


def generated_rows(seed: int, n: int = 400):
    """Rows with a hot key (about a third of all rows), null keys and null values."""
    rnd = random.Random(seed)
    rows = []
    for pos in rnd.sample(range(10_000), n):
        key = "hot" if rnd.random() < 0.33 else rnd.choice([None, "a", "b", "c", "d", "e"])
        month = rnd.choice([None, "Jan", "Feb", "Mar"])
        value = rnd.choice([None, None, "x", "y", "z"])
        rows.append((pos, key, month, value))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_dedup_keeps_the_first_row_per_key(spark, seed):
    rows = generated_rows(seed)
    df = spark.createDataFrame(rows, "pos long, key string, month string, value string").repartition(7)
    got = sorted(tuple(r) for r in dedup_keep_first(df, ["key", "month"], "pos").collect())
    first = {}
    for row in sorted(rows):
        first.setdefault((row[1], row[2]), row)
    assert got == sorted(first.values())


def test_dedup_drops_repeats_of_frequent_keys_before_the_shuffle(spark):
    rows = generated_rows(6)
    df = spark.createDataFrame(rows, "pos long, key string, month string, value string").repartition(7)
    first = {}
    for row in sorted(rows):
        first.setdefault((row[1], row[2]), row)
    for frequent in (1, 20, 1000):
        got = dedup_keep_first(df, ["key", "month"], F.col("pos"), together=["key"], partitions=3, frequent=frequent)
        assert sorted(tuple(r) for r in got.collect()) == sorted(first.values())


@pytest.mark.parametrize("seed", [4, 5])
def test_group_fill_takes_the_first_known_value_of_the_key(spark, seed):
    rows = generated_rows(seed)
    df = spark.createDataFrame(rows, "pos long, key string, month string, value string").repartition(5)
    got = {r["pos"]: r["value"] for r in fill_from_group(df, "key", ["value"], ["pos"]).collect()}
    donors = {}
    for pos, key, _, value in sorted(rows):
        if key is not None and value is not None:
            donors.setdefault(key, value)
    want = {pos: value if value is not None or key is None else donors.get(key) for pos, key, _, value in rows}
    assert got == want


def test_positions_number_rows_in_order_across_partitions(spark):
    rnd = random.Random(7)
    rows = [(rnd.randrange(3), i) for i in rnd.sample(range(100_000), 2000)]
    df = spark.createDataFrame(rows, "rank int, line long").repartition(9)
    got = [(r["rank"], r["line"], r["position"]) for r in with_position(df, ["rank", "line"]).collect()]
    want = [(rank, line, i + 1) for i, (rank, line) in enumerate(sorted(rows))]
    assert sorted(got) == want


def test_packed_position_orders_and_rejects_out_of_range(spark):
    df = spark.createDataFrame([(0, 5), (1, 0), (0, 7)], "rank int, line long")
    got = [r["p"] for r in df.select(packed_position("rank", "line").alias("p")).orderBy("p").collect()]
    assert got == [5, 7, 1 << 44]
    bad = spark.createDataFrame([(0, -1)], "rank int, line long")
    with pytest.raises(PySparkException):
        bad.select(packed_position("rank", "line")).collect()
    huge = spark.createDataFrame([(0, 1 << 44)], "rank int, line long")
    with pytest.raises(PySparkException):
        huge.select(packed_position("rank", "line").alias("p")).filter(F.col("p") > 0).collect()


def test_packed_texts_come_back_as_they_were(spark):
    rnd = random.Random(8)
    # Made-up cells of the characters and letters that packing itself uses.
    cell = lambda: rnd.choice([None, "", "é 日\n", "".join(rnd.choices("\x1e\x1fens", k=rnd.randrange(5)))])
    rows = [(i, cell(), cell(), cell()) for i in range(3000)]
    df = spark.createDataFrame(rows, "i int, a string, b string, c string").repartition(3)
    packed = df.select("i", packed_text(["a", "b", "c"]).alias("all"))
    assert sorted(tuple(row) for row in unpack_text(packed, "all", ["a", "b", "c"]).collect()) == rows
