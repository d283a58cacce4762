"""Raw-layer views and data-quality reports over the landed credit sources.

These answer "what does each cleaning rule do to the raw cells?" and "what
is wrong with the feed?".  Cell-level reports unpivot the text columns with
``unpivot`` (a generator inside the scan stage, no shuffle) and filter right
away, so only the affected cells travel further.  Reports per customer-month
aggregate with map-side combine, so a customer holding a large share of the
rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.functions import BLANK_PATTERN, MONTH_NAMES, NA_TOKENS, is_blank, is_na_token, month_number
from creditlake.operators.cleaning import add_null_column, coerce_numeric, fill_zero, replace_value, sentinel_to_null
from creditlake.operators.grouping import packed_position
from creditlake.operators.ordering import with_position
from creditlake.plans.schema import (
    CUSTOMER,
    INVESTMENT_PLACEHOLDER,
    INVESTMENT_PLACEHOLDER_VALUE,
    LABEL,
    NUMERIC_COLUMNS,
    OCCUPATION_PLACEHOLDER,
    POSITION,
    RAW_COLUMNS,
    RECORD_KEY,
    SOURCE,
    SOURCE_ORDER,
    TEST,
    TRAIN,
    ZERO_FILLED,
)
from creditlake.operators.cleaning import negative_to_null, union_sources
from creditlake.plans.silver import ORDER, RANK, month_no_sql, parsed_sql, raw_records, with_stages
from creditlake.sources import read_raw_sources


def stacked_as_landed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both sources stacked in row order with cells exactly as landed."""
    sources = read_raw_sources(spark, source_dir)
    frames = []
    for name in SOURCE_ORDER:
        df = sources[name]
        if LABEL not in df.columns:
            df = add_null_column(df, LABEL)
        frames.append((name, df.select(POSITION, *RAW_COLUMNS)))
    return union_sources(frames, SOURCE, RANK)


def cells(df: DataFrame, cols: tuple[str, ...] = RAW_COLUMNS) -> DataFrame:
    """One row per (row, column): source, line_no, column_name, raw_value."""
    return df.select(SOURCE, POSITION, *cols).unpivot(
        [SOURCE, POSITION], list(cols), "column_name", "raw_value"
    )


def flagged_cells(df: DataFrame, rule: Column) -> DataFrame:
    """Non-null cells for which ``rule`` (over ``raw_value``) holds."""
    return cells(df).filter(F.col("raw_value").isNotNull() & rule)


def source_shapes(sources: dict[str, DataFrame]) -> DataFrame:
    """Rows, data columns (without line_no) and text columns of each source."""
    out = None
    for name in SOURCE_ORDER:
        df = sources[name]
        data = [f for f in df.schema.fields if f.name != POSITION]
        text = sum(1 for f in data if f.dataType.simpleString() == "string")
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(SOURCE),
            "row_count",
            F.lit(len(data)).alias("column_count"),
            F.lit(text).alias("text_columns"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def overlap(raw: DataFrame) -> DataFrame:
    """Customer-months present in both sources, with row counts and the kept test line."""
    is_test = F.col(SOURCE) == F.lit(TEST)
    return (
        raw.filter(F.col(CUSTOMER).isNotNull() & F.col("Month").isNotNull())
        .groupBy(*RECORD_KEY)
        .agg(
            F.count_if(is_test).alias("test_rows"),
            F.count_if(F.col(SOURCE) == F.lit(TRAIN)).alias("train_rows"),
            F.min(F.when(is_test, F.col(POSITION))).alias("kept_line_no"),
        )
        .filter((F.col("test_rows") > 0) & (F.col("train_rows") > 0))
        .select(*RECORD_KEY, "test_rows", "train_rows", F.lit(TEST).alias("kept_source"), "kept_line_no")
    )


def repeats(raw: DataFrame) -> DataFrame:
    """Customer-months with several raw rows; copies equal to the first row or not.

    Rows are first grouped by a digest of every data cell (nulls equal), which
    counts exact copies without comparing rows pairwise or shuffling their
    cells; the group holding the first row gives the exact copies.  Both
    aggregations combine map-side.
    """
    first = packed_position(RANK, POSITION)
    digest = F.md5(F.to_json(F.struct(*RAW_COLUMNS), {"ignoreNullFields": "false"}))
    groups = raw.groupBy(*RECORD_KEY, digest.alias("_digest")).agg(F.count(F.lit(1)).alias("_n"), F.min(first).alias("_first"))
    return (
        groups.groupBy(*RECORD_KEY)
        .agg(F.sum("_n").alias("rows"), F.min_by("_n", "_first").alias("_head_n"))
        .filter(F.col("rows") >= 2)
        .select(
            *RECORD_KEY,
            F.col("rows").cast("bigint").alias("rows"),
            (F.col("_head_n") - 1).cast("bigint").alias("exact_copies"),
            (F.col("rows") - F.col("_head_n")).cast("bigint").alias("differing_copies"),
        )
    )


def month_spellings(stacked: DataFrame) -> DataFrame:
    """Month values that are not a canonical month name, with their row counts."""
    canonical = F.col("Month").isin(list(MONTH_NAMES))
    return (
        stacked.filter(~F.coalesce(canonical, F.lit(False)))
        .groupBy("Month")
        .agg(F.count(F.lit(1)).alias("raw_rows"))
        .select("Month", "raw_rows", month_number(F.col("Month")).alias("month_no"))
    )


# Jobs: each reads the raw tables from ``source_dir`` and returns a DataFrame.


def raw_source_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column counts of each raw source, read by column name."""
    return source_shapes(read_raw_sources(spark, source_dir))


def na_token_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw cell that a missing-value token (or the empty string) turns into null."""
    return flagged_cells(stacked_as_landed(spark, source_dir), is_na_token(F.col("raw_value"), NA_TOKENS))


def blank_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw cell that is empty or only white space."""
    return flagged_cells(stacked_as_landed(spark, source_dir), is_blank(F.col("raw_value")))


def unlabelled_with_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """The unlabelled source with its all-null score column."""
    test = read_raw_sources(spark, source_dir, [POSITION])[TEST]
    return add_null_column(test, LABEL).select(POSITION, LABEL)


def stacked_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank of every raw row in the stacking order (unlabelled source first)."""
    sources = read_raw_sources(spark, source_dir, [POSITION])
    stacked = union_sources([(name, sources[name]) for name in SOURCE_ORDER], SOURCE, RANK)
    return with_position(stacked, ORDER, "position").select(SOURCE, POSITION, "position")


def occupation_placeholders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occupation of every raw row after the seven-underscore placeholder is nulled."""
    raw = raw_records(read_raw_sources(spark, source_dir))
    return sentinel_to_null(raw, "Occupation", OCCUPATION_PLACEHOLDER).select(SOURCE, POSITION, "Occupation")


def zero_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delayed payments and investments of every raw row after the zero fill, as text."""
    raw = raw_records(read_raw_sources(spark, source_dir))
    return fill_zero(raw, ZERO_FILLED).select(SOURCE, POSITION, *ZERO_FILLED)


def bank_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed bank-account count of every raw row with negative counts nulled."""
    raw = coerce_numeric(raw_records(read_raw_sources(spark, source_dir)), ["Num_Bank_Accounts"])
    return negative_to_null(raw, "Num_Bank_Accounts").select(SOURCE, POSITION, "Num_Bank_Accounts")


def investment_placeholder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly investment text of every raw row after the zero fill and placeholder rule."""
    col = "Amount_invested_monthly"
    df = fill_zero(raw_records(read_raw_sources(spark, source_dir)), [col])
    return replace_value(df, col, INVESTMENT_PLACEHOLDER, INVESTMENT_PLACEHOLDER_VALUE).select(SOURCE, POSITION, col)


def parsed_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every numeric cell of every raw row parsed to a double (null when malformed)."""
    raw = coerce_numeric(raw_records(read_raw_sources(spark, source_dir)), NUMERIC_COLUMNS)
    return raw.select(SOURCE, POSITION, *NUMERIC_COLUMNS).unpivot(
        [SOURCE, POSITION], list(NUMERIC_COLUMNS), "column_name", "value"
    )


def month_spelling_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month spellings other than the twelve canonical names."""
    sources = read_raw_sources(spark, source_dir, ["Month"])
    stacked = sources[TEST].select("Month").unionByName(sources[TRAIN].select("Month"))
    return month_spellings(stacked)


def source_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer-months that both sources carry."""
    return overlap(raw_records(read_raw_sources(spark, source_dir)))


def duplicate_customer_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer-months that arrive more than once, split into exact and differing copies."""
    return repeats(raw_records(read_raw_sources(spark, source_dir)))


# Reference SQL (DuckDB dialect) over views ``credit_train`` and ``credit_test``.
def _cells_sql(stage: str, cols: tuple[str, ...] = RAW_COLUMNS) -> str:
    """Non-null cells of ``stage`` as (source, line_no, column_name, raw_value)."""
    return (
        f"SELECT source, line_no, column_name, raw_value FROM "
        f"(SELECT source, line_no, {', '.join(cols)} FROM {stage}) "
        f"UNPIVOT (raw_value FOR column_name IN ({', '.join(cols)}))"
    )


_NA_LIST = ", ".join("'" + t + "'" for t in ("", *NA_TOKENS))

RAW_SOURCE_SHAPES_SQL = """
SELECT 'train' AS source, count(*) AS row_count, 28 AS column_count, 28 AS text_columns FROM credit_train
UNION ALL
SELECT 'test', count(*), 27, 27 FROM credit_test
"""
NA_TOKEN_CELLS_SQL = with_stages(f"SELECT * FROM ({_cells_sql('landed')}) WHERE raw_value IN ({_NA_LIST})")
BLANK_CELLS_SQL = with_stages(
    f"SELECT * FROM ({_cells_sql('landed')}) WHERE regexp_matches(raw_value, '{BLANK_PATTERN}')"
)
UNLABELLED_WITH_LABEL_SQL = f"SELECT line_no, CAST(NULL AS VARCHAR) AS {LABEL} FROM credit_test"
STACKED_POSITIONS_SQL = with_stages(
    "SELECT source, line_no, row_number() OVER (ORDER BY source_rank, line_no) AS position FROM landed"
)
OCCUPATION_PLACEHOLDERS_SQL = with_stages(
    f"SELECT source, line_no, CASE WHEN Occupation = '{OCCUPATION_PLACEHOLDER}' THEN NULL ELSE Occupation END "
    "AS Occupation FROM nulled"
)
ZERO_FILLED_SQL = with_stages(
    "SELECT source, line_no, coalesce(Num_of_Delayed_Payment, '0') AS Num_of_Delayed_Payment, "
    "coalesce(Amount_invested_monthly, '0') AS Amount_invested_monthly FROM nulled"
)
BANK_ACCOUNTS_SQL = with_stages(
    f"SELECT source, line_no, CASE WHEN ({parsed_sql('Num_Bank_Accounts')}) >= 0 "
    f"THEN {parsed_sql('Num_Bank_Accounts')} END AS Num_Bank_Accounts FROM nulled"
)
INVESTMENT_PLACEHOLDER_SQL = with_stages(
    f"SELECT source, line_no, CASE WHEN coalesce(Amount_invested_monthly, '0') = '{INVESTMENT_PLACEHOLDER}' "
    f"THEN '{INVESTMENT_PLACEHOLDER_VALUE}' ELSE coalesce(Amount_invested_monthly, '0') END "
    "AS Amount_invested_monthly FROM nulled"
)
PARSED_NUMBERS_SQL = with_stages(
    "\nUNION ALL\n".join(
        f"SELECT source, line_no, '{c}' AS column_name, {parsed_sql(c)} AS value FROM nulled" for c in NUMERIC_COLUMNS
    )
)
MONTH_SPELLINGS_SQL = f"""
WITH months AS (SELECT Month FROM credit_test UNION ALL SELECT Month FROM credit_train)
SELECT Month, count(*) AS raw_rows, {month_no_sql('Month')} AS month_no FROM months
WHERE Month IS NULL OR Month NOT IN ({", ".join("'" + m + "'" for m in MONTH_NAMES)})
GROUP BY Month
"""
SOURCE_OVERLAP_SQL = with_stages("""
SELECT Customer_ID, Month,
       count(*) FILTER (WHERE source = 'test') AS test_rows,
       count(*) FILTER (WHERE source = 'train') AS train_rows,
       'test' AS kept_source,
       min(line_no) FILTER (WHERE source = 'test') AS kept_line_no
FROM nulled WHERE Customer_ID IS NOT NULL AND Month IS NOT NULL
GROUP BY Customer_ID, Month
HAVING count(*) FILTER (WHERE source = 'test') > 0 AND count(*) FILTER (WHERE source = 'train') > 0
""")
# The leading comma continues the list of cleaning stages with two more.
DUPLICATE_CUSTOMER_MONTHS_SQL = with_stages(f"""
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Customer_ID, Month ORDER BY source_rank, line_no) AS rn,
         count(*) OVER (PARTITION BY Customer_ID, Month) AS n
  FROM nulled
), firsts AS (SELECT * FROM ranked WHERE rn = 1)
SELECT r.Customer_ID, r.Month, CAST(max(r.n) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE r.rn > 1 AND {" AND ".join(f"r.{c} IS NOT DISTINCT FROM f.{c}" for c in RAW_COLUMNS)}) AS BIGINT)
         AS exact_copies,
       CAST(count(*) FILTER (WHERE r.rn > 1 AND NOT ({" AND ".join(f"r.{c} IS NOT DISTINCT FROM f.{c}" for c in RAW_COLUMNS)})) AS BIGINT)
         AS differing_copies
FROM ranked r JOIN firsts f
  ON r.Customer_ID IS NOT DISTINCT FROM f.Customer_ID AND r.Month IS NOT DISTINCT FROM f.Month
WHERE r.n >= 2
GROUP BY r.Customer_ID, r.Month
""")
