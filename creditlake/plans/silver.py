"""Silver layer: clean raw monthly credit records into one typed row per customer-month.

The rules and their order are fixed, including the lossy ones, because
several of them interact (a filled value is parsed later, a dropped row has
already donated values).  The whole chain is one lazy plan:

1. missing-value tokens and blank cells become null; the unlabelled source
   gets a null label; sources are stacked unlabelled first;
2. the first row of each raw ``(Customer_ID, Month)`` is kept; the rows are
   shuffled by customer for this, the only time that whole rows move;
3. name, income, occupation and loan type are filled from the customer's
   first known value (one window partitioned by customer, evaluated after
   deduplication when every group is small);
4. zero fills and the investment placeholder, still on text;
5. numeric parsing, negative account counts, the age fill;
6. the age filter, the label fill, the derived salary, removal of SSN.

Rules that look at one cell only give the same result before and after the
second step, so :func:`typed_records` applies them first: numbers take less
room in the shuffle than their text.

Row order ("first") is the unlabelled source before the labelled one, each by
``line_no``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.functions import BLANK_PATTERN, MONTH_NAMES, NA_TOKENS, NUMBER_PATTERN, is_number
from creditlake.operators.cleaning import (
    add_null_column,
    coerce_numeric,
    drop_sensitive,
    fill_derived,
    fill_label,
    fill_zero,
    filter_range,
    missing_to_null,
    negative_to_null,
    replace_value,
    require_columns,
    sentinel_to_null,
    stringify_text,
    union_sources,
)
from creditlake.operators.grouping import (
    dedup_keep_first,
    fill_from_group,
    packed_position,
    repair_numeric_from_group,
)
from creditlake.operators.packing import packed_text, unpack_text
from creditlake.plans.schema import (
    AGE_RANGE,
    CUSTOMER,
    GROUP_FILLED_TEXT,
    INVESTMENT_PLACEHOLDER,
    INVESTMENT_PLACEHOLDER_VALUE,
    LABEL,
    NOT_ANALYZED,
    NUMERIC_COLUMNS,
    OCCUPATION_PLACEHOLDER,
    POSITION,
    RAW_COLUMNS,
    RECORD_KEY,
    SENSITIVE_COLUMNS,
    SILVER_COLUMNS,
    SILVER_TEXT_COLUMNS,
    SOURCE,
    SOURCE_ORDER,
    TEST,
    ZERO_FILLED,
)
from creditlake.sources import Lake, overwrite_parquet, read_raw_sources

# Rank of the source in the stacking order; with line_no it orders all rows.
RANK = "source_rank"
ORDER: tuple[str, ...] = (RANK, POSITION)
LINEAGE: tuple[str, ...] = (SOURCE, POSITION)

# Text columns filled from the customer's other months, in rule order.
FILLED_BEFORE_PLACEHOLDER: tuple[str, ...] = ("Name", "Annual_Income")
FILLED_AFTER_PLACEHOLDER: tuple[str, ...] = ("Occupation", "Type_of_Loan")
# Numbers that a customer's other months can fill, so they are parsed after that.
FILLED_NUMBERS: tuple[str, ...] = ("Annual_Income", "Age")
# Text outside the key that every silver row needs.  What stays the same from month to month comes first, so that
# the rows of a customer share a long stretch of text.
CARRIED_TEXT: tuple[str, ...] = (
    *FILLED_BEFORE_PLACEHOLDER,
    *FILLED_AFTER_PLACEHOLDER,
    *(c for c in RAW_COLUMNS if c in SILVER_TEXT_COLUMNS + ("Age",) and c not in RECORD_KEY + GROUP_FILLED_TEXT),
)


def check_sources(sources: Mapping[str, DataFrame]) -> None:
    """Fail when a raw source lacks a required column (SSN included)."""
    for name, df in sources.items():
        required = [POSITION, *[c for c in RAW_COLUMNS if c != LABEL]]
        require_columns(df, required, f"raw source {name!r}")


def stacked_records(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Both sources stacked in row order, cells as landed, label present.

    ``sources`` maps source names (``'test'``, ``'train'``) to frames with
    ``line_no`` and the raw text columns; extra columns are ignored.  Adds
    ``source`` and ``source_rank``.
    """
    check_sources(sources)
    frames = []
    for name in SOURCE_ORDER:
        df = sources[name]
        if name == TEST or LABEL not in df.columns:
            # The unlabelled source never carries a score, even if its file has one.
            df = add_null_column(df, LABEL)
        frames.append((name, df.select(POSITION, *RAW_COLUMNS)))
    return union_sources(frames, SOURCE, RANK)


def raw_records(sources: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`stacked_records` with missing cells null."""
    return missing_to_null(stacked_records(sources), RAW_COLUMNS)


def deduplicated(raw: DataFrame, partitions: int | None = None) -> DataFrame:
    """The first raw row of every ``(Customer_ID, Month)``, nulls equal, placed by customer."""
    return dedup_keep_first(raw, RECORD_KEY, packed_position(RANK, POSITION), together=[CUSTOMER], partitions=partitions)


def cell_text(df: DataFrame) -> DataFrame:
    """Placeholder rules and zero fills, on raw text."""
    df = sentinel_to_null(df, "Occupation", OCCUPATION_PLACEHOLDER)
    df = fill_zero(df, ZERO_FILLED)
    return replace_value(df, "Amount_invested_monthly", INVESTMENT_PLACEHOLDER, INVESTMENT_PLACEHOLDER_VALUE)


def filled_text(kept: DataFrame) -> DataFrame:
    """Name, income, occupation and loan type filled from the customer, as text."""
    return fill_from_group(kept, CUSTOMER, [*FILLED_BEFORE_PLACEHOLDER, *FILLED_AFTER_PLACEHOLDER], ORDER)


def repaired_text(kept: DataFrame) -> DataFrame:
    """Group fills, placeholder rules and zero fills, all on raw text."""
    return filled_text(cell_text(kept))


def typed_records(
    sources: Mapping[str, DataFrame], flag: str | None = None, partitions: int | None = None, whole: bool = False
) -> DataFrame:
    """The first row of every customer-month with all fills, numbers parsed and ages repaired.

    Set ``whole`` where every column is needed: texts are then shuffled as one
    column, which takes less room but can't leave out those that nobody reads.
    """
    own = [c for c in NUMERIC_COLUMNS if c not in FILLED_NUMBERS]
    # Missing cells are no numbers, so parsing alone nulls them; only zero fills must tell them from malformed ones.
    text = missing_to_null(stacked_records(sources), [c for c in RAW_COLUMNS if c not in own or c in ZERO_FILLED])
    numbers = negative_to_null(coerce_numeric(cell_text(text), own), "Num_Bank_Accounts")
    if whole:
        packed = numbers.withColumn("_texts", packed_text(CARRIED_TEXT)).drop(*CARRIED_TEXT)
        kept = unpack_text(deduplicated(packed, partitions), "_texts", CARRIED_TEXT)
    else:
        kept = deduplicated(numbers, partitions)
    df = coerce_numeric(filled_text(kept), ["Annual_Income"])
    return repair_numeric_from_group(df, CUSTOMER, "Age", ORDER, flag=flag)


def finished(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rules after the age repair, in order; ``keep`` lists extra columns to carry."""
    df = filter_range(df, "Age", *AGE_RANGE)
    df = fill_label(df, LABEL, NOT_ANALYZED)
    df = fill_derived(df, "Monthly_Inhand_Salary", F.col("Annual_Income") / F.lit(12.0))
    df = drop_sensitive(df, SENSITIVE_COLUMNS)
    return df.select(*SILVER_COLUMNS, *keep)


def age_rejected(df: DataFrame) -> DataFrame:
    """Rows of the typed stage that the age rule removes (null or out of range)."""
    lo, hi = AGE_RANGE
    return df.filter(~F.coalesce(F.col("Age").between(lo, hi), F.lit(False)))


def compat_text(silver: DataFrame) -> DataFrame:
    """Silver with null text written in the legacy layout ('None' or 'nan')."""
    return stringify_text(silver, SILVER_TEXT_COLUMNS, grouped=GROUP_FILLED_TEXT, key=CUSTOMER)


def clean(sources: Mapping[str, DataFrame], compat: bool = False, keep: tuple[str, ...] = (), whole: bool = False) -> DataFrame:
    """The whole cleaning chain from raw sources to silver rows (lazy); for ``whole`` see :func:`typed_records`."""
    silver = finished(typed_records(sources, whole=whole), keep)
    return compat_text(silver) if compat else silver


def silver_from_folder(spark: SparkSession, source_dir: str, compat: bool = False) -> DataFrame:
    """Silver rows computed from the raw tables in ``source_dir`` (not written)."""
    return clean(read_raw_sources(spark, source_dir), compat=compat)


def publish_silver(spark: SparkSession, sources: Mapping[str, DataFrame], lake: Lake, compat: bool = False) -> DataFrame:
    """Write silver to the lake, replacing the previous table, and read it back.

    Reading the written table back means the cleaning runs once however many
    gold tables are derived from it, and the lineage of later steps starts at
    stable files.
    """
    overwrite_parquet(clean(sources, compat=compat, whole=True), lake.silver)
    return spark.read.parquet(lake.silver)


def null_profile(silver: DataFrame) -> DataFrame:
    """Rows and nulls per column, from one pass with map-side partial counts."""
    cols = list(silver.columns)
    counts = silver.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    return counts.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, nulls)", "_rows as rows").select(
        "column_name", "rows", "nulls"
    )


def coercion_report(text: DataFrame, cols: tuple[str, ...] = NUMERIC_COLUMNS) -> DataFrame:
    """Present and unparsable values per numeric column, all columns listed.

    Counts come from one aggregate over the wide rows.  Distinct failing texts
    are counted from the unpivoted failing cells only, which are few, so no
    aggregate over every cell of every column is needed.
    """
    counts = text.agg(
        *[F.count(F.col(c)).alias(f"_p{i}") for i, c in enumerate(cols)],
        *[F.count_if(_fails(F.col(c))).alias(f"_f{i}") for i, c in enumerate(cols)],
    )
    pairs = ", ".join(f"'{c}', _p{i}, _f{i}" for i, c in enumerate(cols))
    totals = counts.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, present, failures)")
    failing = (
        text.select(*cols)
        .unpivot([], list(cols), "column_name", "value")
        .filter(_fails(F.col("value")))
        .groupBy("column_name")
        .agg(F.count_distinct("value").alias("distinct_failures"))
    )
    return (
        totals.join(failing, "column_name", "left")
        .select(
            "column_name",
            F.col("present").cast("bigint").alias("present"),
            F.col("failures").cast("bigint").alias("failures"),
            F.coalesce("distinct_failures", F.lit(0)).cast("bigint").alias("distinct_failures"),
        )
    )


def _fails(c: Column) -> Column:
    return c.isNotNull() & ~is_number(c)


# Jobs: each reads the raw tables from ``source_dir`` and returns a DataFrame.


def build_silver(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Clean both raw sources into the silver table, replace it in the lake, return it."""
    lake = lake or Lake.for_job(spark, "silver")
    return publish_silver(spark, read_raw_sources(spark, source_dir), lake)


def build_silver_compat(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """As :func:`build_silver`, with null text stored as 'None' or 'nan'."""
    lake = lake or Lake.for_job(spark, "silver_compat")
    return publish_silver(spark, read_raw_sources(spark, source_dir), lake, compat=True)


def first_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which raw row is kept for every customer-month."""
    kept = deduplicated(raw_records(read_raw_sources(spark, source_dir)))
    return kept.select(CUSTOMER, "Month", SOURCE, POSITION)


def group_filled_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name, income, occupation and loan type after the customer fills."""
    text = repaired_text(deduplicated(raw_records(read_raw_sources(spark, source_dir))))
    return text.select(CUSTOMER, "Month", *FILLED_BEFORE_PLACEHOLDER, *FILLED_AFTER_PLACEHOLDER)


def repaired_ages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed ages after the customer fill, with a flag for filled values."""
    df = typed_records(read_raw_sources(spark, source_dir), flag="filled")
    return df.select(CUSTOMER, "Month", "Age", "filled")


def ages_in_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer-months kept by the age rule."""
    df = typed_records(read_raw_sources(spark, source_dir))
    return filter_range(df, "Age", *AGE_RANGE).select(CUSTOMER, "Month", "Age")


def age_quarantine(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Write the customer-months that the age rule removes apart from silver; return them."""
    lake = lake or Lake.for_job(spark, "age_quarantine")
    df = typed_records(read_raw_sources(spark, source_dir))
    rejected = age_rejected(df).select(CUSTOMER, "Month", "Age", SOURCE, POSITION)
    path = lake.quarantine("age")
    overwrite_parquet(rejected, path)
    return spark.read.parquet(path)


def coercion_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per numeric column: present values, unparsable ones, distinct unparsable texts."""
    text = repaired_text(deduplicated(raw_records(read_raw_sources(spark, source_dir))))
    return coercion_report(text)


def labelled_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit score of every silver row after the 'Not Analyzed' fill."""
    return silver_from_folder(spark, source_dir).select(CUSTOMER, "Month", LABEL)


def derived_salaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly in-hand salary of every silver row after the income-derived fill."""
    return silver_from_folder(spark, source_dir).select(CUSTOMER, "Month", "Monthly_Inhand_Salary")


def silver_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column names and positions of silver, which fails to build when SSN is absent."""
    silver = silver_from_folder(spark, source_dir)
    rows = [(name, i) for i, name in enumerate(silver.columns, start=1)]
    return spark.createDataFrame(rows, "column_name string, position int")


def stored_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key and group-filled text columns in the legacy layout."""
    silver = silver_from_folder(spark, source_dir, compat=True)
    return silver.select(CUSTOMER, "Month", *GROUP_FILLED_TEXT)


def silver_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls left in each silver column."""
    return null_profile(silver_from_folder(spark, source_dir))


# Reference SQL (DuckDB dialect) over views ``credit_train`` and ``credit_test``.
# It states the cleaning rules row by row with window functions, independently
# of the DataFrame plan above, so tests can compare the two.  ``CLEANING_STAGES``
# is a list of common table expressions, one per stage of the chain; each
# constant below selects from the stage it describes.
def missing_sql(c: str) -> str:
    """SQL for ``c``, null where it is a missing-value token or blank."""
    tokens = ", ".join("'" + t + "'" for t in ("", *NA_TOKENS))
    return f"CASE WHEN {c} IN ({tokens}) OR regexp_matches({c}, '{BLANK_PATTERN}') THEN NULL ELSE {c} END"


def parsed_sql(c: str) -> str:
    """SQL for the strict number parse of ``c``."""
    return f"CASE WHEN regexp_matches({c}, '{NUMBER_PATTERN}') THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def month_no_sql(c: str) -> str:
    """SQL for the calendar month of an English month name in ``c`` (case ignored)."""
    cases = " ".join(f"WHEN '{m.lower()}' THEN {i}" for i, m in enumerate(MONTH_NAMES, start=1))
    return f"CAST(CASE lower({c}) {cases} END AS INTEGER)"


def _first_known_sql(c: str) -> str:
    return (
        f"coalesce({c}, CASE WHEN Customer_ID IS NOT NULL THEN first_value({c} IGNORE NULLS) OVER ("
        "PARTITION BY Customer_ID ORDER BY source_rank, line_no "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) END)"
    )


def _silver_select(compat: bool) -> str:
    out = []
    for c in SILVER_COLUMNS:
        if c == LABEL:
            expr = f"coalesce({LABEL}, '{NOT_ANALYZED}')"
        elif c == "Monthly_Inhand_Salary":
            expr = "coalesce(Monthly_Inhand_Salary, Annual_Income / 12.0)"
        else:
            expr = c
        if compat and c in SILVER_TEXT_COLUMNS:
            token = "CASE WHEN Customer_ID IS NOT NULL THEN 'None' ELSE 'nan' END" if c in GROUP_FILLED_TEXT else "'nan'"
            expr = f"coalesce({expr}, {token})"
        out.append(f"{expr} AS {c}")
    return ", ".join(out)


def _typed_select() -> str:
    out = []
    for c in RAW_COLUMNS:
        if c == "Age":
            continue
        if c in NUMERIC_COLUMNS:
            expr = parsed_sql(c)
            if c == "Num_Bank_Accounts":
                expr = f"CASE WHEN ({expr}) >= 0 THEN {expr} END"
            out.append(f"{expr} AS {c}")
        else:
            out.append(c)
    return ", ".join(out)


_DATA = ", ".join(c for c in RAW_COLUMNS if c != LABEL)

# Stages of the cleaning chain as common table expressions:
# landed (as read) -> nulled -> kept (first per customer-month) -> filled (text
# rules) -> typed (parsed) -> aged (age repaired) -> silver -> silver_compat.
CLEANING_STAGES = f"""
landed AS (
  SELECT 'test' AS source, 0 AS source_rank, line_no, {_DATA}, CAST(NULL AS VARCHAR) AS {LABEL}
  FROM credit_test
  UNION ALL
  SELECT 'train', 1, line_no, {_DATA}, {LABEL} FROM credit_train
),
nulled AS (SELECT source, source_rank, line_no, {", ".join(f"{missing_sql(c)} AS {c}" for c in RAW_COLUMNS)} FROM landed),
kept AS (
  SELECT * FROM nulled
  QUALIFY row_number() OVER (PARTITION BY Customer_ID, Month ORDER BY source_rank, line_no) = 1
),
filled AS (
  SELECT * REPLACE (
    {_first_known_sql('Name')} AS Name,
    {_first_known_sql('Annual_Income')} AS Annual_Income,
    {_first_known_sql(f"CASE WHEN Occupation = '{OCCUPATION_PLACEHOLDER}' THEN NULL ELSE Occupation END")} AS Occupation,
    {_first_known_sql('Type_of_Loan')} AS Type_of_Loan,
    coalesce(Num_of_Delayed_Payment, '0') AS Num_of_Delayed_Payment,
    CASE WHEN coalesce(Amount_invested_monthly, '0') = '{INVESTMENT_PLACEHOLDER}' THEN '{INVESTMENT_PLACEHOLDER_VALUE}'
         ELSE coalesce(Amount_invested_monthly, '0') END AS Amount_invested_monthly
  ) FROM kept
),
typed AS (SELECT source, source_rank, line_no, {_typed_select()}, {parsed_sql('Age')} AS age_parsed FROM filled),
aged AS (SELECT *, {_first_known_sql('age_parsed')} AS Age FROM typed),
silver AS (SELECT {_silver_select(False)} FROM aged WHERE Age BETWEEN {AGE_RANGE[0]} AND {AGE_RANGE[1]}),
silver_compat AS (SELECT {_silver_select(True)} FROM aged WHERE Age BETWEEN {AGE_RANGE[0]} AND {AGE_RANGE[1]})
"""


def with_stages(select: str) -> str:
    """A full query: the cleaning stages followed by ``select``."""
    return f"WITH {CLEANING_STAGES}\n{select}"


SILVER_ROWS_SQL = with_stages("SELECT * FROM silver")
SILVER_ROWS_COMPAT_SQL = with_stages("SELECT * FROM silver_compat")
FIRST_ROWS_SQL = with_stages("SELECT Customer_ID, Month, source, line_no FROM kept")
GROUP_FILLED_TEXT_SQL = with_stages(
    "SELECT Customer_ID, Month, Name, Annual_Income, Occupation, Type_of_Loan FROM filled"
)
REPAIRED_AGES_SQL = with_stages(
    "SELECT Customer_ID, Month, Age, (age_parsed IS NULL AND Age IS NOT NULL) AS filled FROM aged"
)
AGES_IN_RANGE_SQL = with_stages(
    f"SELECT Customer_ID, Month, Age FROM aged WHERE Age BETWEEN {AGE_RANGE[0]} AND {AGE_RANGE[1]}"
)
AGE_REJECTS_SQL = with_stages(
    "SELECT Customer_ID, Month, Age, source, line_no FROM aged "
    f"WHERE Age IS NULL OR NOT (Age BETWEEN {AGE_RANGE[0]} AND {AGE_RANGE[1]})"
)
LABELLED_SCORES_SQL = with_stages("SELECT Customer_ID, Month, Credit_Score FROM silver")
DERIVED_SALARIES_SQL = with_stages("SELECT Customer_ID, Month, Monthly_Inhand_Salary FROM silver")
# Column layout of silver: DuckDB lists a query's columns in order with DESCRIBE.
SILVER_LAYOUT_SQL = (
    "SELECT column_name, CAST(row_number() OVER () AS INTEGER) AS position "
    f"FROM (DESCRIBE ({SILVER_ROWS_SQL}))"
)
STORED_TEXT_SQL = with_stages("SELECT Customer_ID, Month, Name, Occupation, Type_of_Loan FROM silver_compat")
SILVER_NULL_PROFILE_SQL = with_stages(
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls FROM silver"
        for c in SILVER_COLUMNS
    )
)
COERCION_FAILURES_SQL = with_stages(
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count({c}) AS present, "
        f"count({c}) FILTER (WHERE NOT regexp_matches({c}, '{NUMBER_PATTERN}')) AS failures, "
        f"count(DISTINCT {c}) FILTER (WHERE NOT regexp_matches({c}, '{NUMBER_PATTERN}')) AS distinct_failures "
        "FROM filled"
        for c in NUMERIC_COLUMNS
    )
)
