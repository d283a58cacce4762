"""Cleaning rules on small hand-built sources, one rule per test.

Each test runs the whole silver chain, so the rules are checked in the order
in which they interact (a filled value is parsed later, a dropped row has
already donated its values).
"""

from __future__ import annotations

import pytest

from creditlake.plans.silver import clean
from creditlake.sources import read_raw_sources
from rows import sources


def silver_rows(spark, train=(), test=(), compat=False, order=("Month",)):
    df = clean(sources(spark, train=train, test=test), compat=compat)
    return [r.asDict() for r in df.orderBy(*order).collect()]


def by_month(rows):
    return {r["Month"]: r for r in rows}


def test_unlabelled_row_wins_a_shared_customer_month(spark):
    rows = silver_rows(spark, train=[{"Month": "March", "Credit_Score": "Good", "Age": "40"}], test=[{"Month": "March"}])
    assert len(rows) == 1
    assert rows[0]["Credit_Score"] == "Not Analyzed"
    assert rows[0]["Age"] == 30.0


def test_unlabelled_source_label_is_replaced(spark):
    srcs = sources(spark, train=[{"Month": "January"}], test=[])
    from rows import source

    srcs["test"] = source(spark, [{"ID": "0xt1", "Month": "September", "Credit_Score": "Good"}], labelled=True)
    rows = by_month([r.asDict() for r in clean(srcs).collect()])
    assert rows["September"]["Credit_Score"] == "Not Analyzed"
    assert rows["January"]["Credit_Score"] == "Good"


def test_bad_first_duplicate_removes_the_customer_month(spark):
    rows = silver_rows(spark, train=[{"Month": "May", "Age": "5"}, {"Month": "May", "Age": "30"}, {"Month": "June"}])
    assert [r["Month"] for r in rows] == ["June"]


def test_group_fill_takes_the_first_known_value(spark):
    # Blank cells here are made up: two spaces stand for an empty name.
    rows = silver_rows(
        spark,
        train=[{"Name": None}, {"Name": "Ana"}, {"Name": "Bia"}, {"Name": "  "}],
        order=("ID",),
    )
    assert [r["Name"] for r in rows] == ["Ana", "Ana", "Bia", "Ana"]


def test_rows_without_customer_are_deduplicated_but_never_filled(spark):
    rows = silver_rows(
        spark,
        train=[
            {"Customer_ID": None, "Month": "January", "Name": "Ana"},
            {"Customer_ID": None, "Month": "January", "Name": "Bia"},
            {"Customer_ID": None, "Month": "February", "Name": None},
        ],
    )
    names = {r["Month"]: r["Name"] for r in rows}
    assert names == {"January": "Ana", "February": None}


def test_only_the_seven_underscore_occupation_is_a_placeholder(spark):
    rows = silver_rows(
        spark, train=[{"Occupation": "_______"}, {"Occupation": "Nurse"}, {"Occupation": "______"}], order=("ID",)
    )
    assert [r["Occupation"] for r in rows] == ["Nurse", "Nurse", "______"]


def test_income_is_filled_before_parsing(spark):
    rows = silver_rows(
        spark,
        train=[
            {"Annual_Income": "1200_", "Monthly_Inhand_Salary": None},
            {"Annual_Income": None, "Monthly_Inhand_Salary": None},
            {"Annual_Income": "2400", "Monthly_Inhand_Salary": None},
        ],
        order=("ID",),
    )
    assert [r["Annual_Income"] for r in rows] == [None, None, 2400.0]
    assert [r["Monthly_Inhand_Salary"] for r in rows] == [None, None, 200.0]


def test_malformed_age_is_repaired_from_the_customer(spark):
    rows = silver_rows(spark, train=[{"Age": "30_"}, {"Age": "31"}], order=("ID",))
    assert [r["Age"] for r in rows] == [31.0, 31.0]


def test_out_of_range_donor_drops_the_filled_rows(spark):
    rows = silver_rows(spark, train=[{"Age": "-500"}, {"Age": None}, {"Age": "31"}], order=("ID",))
    assert [r["Age"] for r in rows] == [31.0]


def test_age_range_is_inclusive(spark):
    rows = silver_rows(
        spark,
        train=[
            {"Customer_ID": "CUS_a", "Age": "17"},
            {"Customer_ID": "CUS_b", "Age": "18"},
            {"Customer_ID": "CUS_c", "Age": "100"},
            {"Customer_ID": "CUS_d", "Age": "101"},
        ],
        order=("Age",),
    )
    assert [r["Age"] for r in rows] == [18.0, 100.0]


def test_dropped_row_has_already_donated(spark):
    rows = silver_rows(spark, train=[{"Age": "5", "Name": "Ana"}, {"Age": "30", "Name": None}])
    assert [(r["Name"], r["Age"]) for r in rows] == [("Ana", 30.0)]


def test_zero_fill_comes_before_parsing(spark):
    rows = silver_rows(
        spark,
        train=[
            {"Num_of_Delayed_Payment": None},
            {"Num_of_Delayed_Payment": "NA"},
            {"Num_of_Delayed_Payment": "3_"},
            {"Num_of_Delayed_Payment": "-1"},
        ],
        order=("ID",),
    )
    assert [r["Num_of_Delayed_Payment"] for r in rows] == [0.0, 0.0, None, -1.0]


def test_investment_placeholder_matches_the_padded_cell_only(spark):
    rows = silver_rows(
        spark,
        train=[
            {"Amount_invested_monthly": None},
            {"Amount_invested_monthly": " __10000__ "},
            {"Amount_invested_monthly": "__10000__"},
        ],
        order=("ID",),
    )
    assert [r["Amount_invested_monthly"] for r in rows] == [0.0, 10000.0, None]


def test_negative_bank_accounts_become_null(spark):
    rows = silver_rows(
        spark, train=[{"Num_Bank_Accounts": "-1"}, {"Num_Bank_Accounts": "0"}, {"Num_Bank_Accounts": "3"}], order=("ID",)
    )
    assert [r["Num_Bank_Accounts"] for r in rows] == [None, 0.0, 3.0]


def test_strict_number_parsing(spark):
    values = ["1e3", ".5", "1d", "1_000", "1,000", " 7 ", "0x1p3", "NaN", "inf", "+2.", "\t4"]
    rows = silver_rows(
        spark, train=[{"Customer_ID": f"CUS_{i}", "Monthly_Balance": v} for i, v in enumerate(values)], order=("ID",)
    )
    assert [r["Monthly_Balance"] for r in rows] == [1000.0, 0.5, None, None, None, 7.0, None, None, None, 2.0, None]


def test_missing_tokens_and_unicode_blanks_become_null(spark):
    # Made-up cells: every missing-value token and several kinds of blank.
    cells = ["NA", "null", "N/A", "nan", "NaN", "None", "#N/A", "NULL", "n/a", "<NA>", "", " ", "\t", "\n", " ", "\u000b"]
    rows = silver_rows(
        spark,
        train=[{"Customer_ID": f"CUS_{i}", "Payment_Behaviour": c} for i, c in enumerate(cells)]
        + [{"Customer_ID": "CUS_keep", "Payment_Behaviour": " x "}],
        order=("ID",),
    )
    assert [r["Payment_Behaviour"] for r in rows] == [None] * len(cells) + [" x "]


def test_missing_text_stays_null_by_default_and_is_literal_with_compat(spark):
    train = [
        {"Customer_ID": "CUS_a", "Credit_Mix": None, "Type_of_Loan": None},
        {"Customer_ID": "CUS_a", "Credit_Mix": None, "Type_of_Loan": None},
        {"Customer_ID": "CUS_b", "Month": "March"},
    ]
    plain = silver_rows(spark, train=train, order=("ID",))
    assert [(r["Credit_Mix"], r["Type_of_Loan"]) for r in plain[:2]] == [(None, None), (None, None)]
    compat = silver_rows(spark, train=train, compat=True, order=("ID",))
    assert [(r["Credit_Mix"], r["Type_of_Loan"]) for r in compat[:2]] == [("nan", "None"), ("nan", "None")]
    assert compat[2]["Credit_Mix"] == "Good"


def test_sensitive_column_is_dropped_and_required(spark):
    rows = silver_rows(spark, train=[{}])
    assert "SSN" not in rows[0] and rows[0]["Name"] == "Ana"
    with pytest.raises(ValueError):
        clean(sources(spark, train=[{}], drop=("SSN",)))


def test_whole_records_move_their_texts_as_one_column(spark, odd_dir):
    raw = read_raw_sources(spark, odd_dir)
    lazy, whole = clean(raw), clean(raw, whole=True)
    assert whole.schema == lazy.schema
    assert whole.count() > 0 and whole.exceptAll(lazy).isEmpty() and lazy.exceptAll(whole).isEmpty()
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "_texts" in plan(whole) and "_texts" not in plan(lazy)
