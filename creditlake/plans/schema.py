"""Column names and layouts of the credit lake's layers.

The raw sources, the silver table and the four gold tables use the
established table and column names of the credit data (the gold names are
Portuguese), so dashboards built on them keep working.
"""

from __future__ import annotations

# Data columns of the labelled raw source, in file order (the unlabelled
# source has the same columns without Credit_Score).
RAW_COLUMNS: tuple[str, ...] = (
    "ID",
    "Customer_ID",
    "Month",
    "Name",
    "Age",
    "SSN",
    "Occupation",
    "Annual_Income",
    "Monthly_Inhand_Salary",
    "Num_Bank_Accounts",
    "Num_Credit_Card",
    "Interest_Rate",
    "Num_of_Loan",
    "Type_of_Loan",
    "Delay_from_due_date",
    "Num_of_Delayed_Payment",
    "Changed_Credit_Limit",
    "Num_Credit_Inquiries",
    "Credit_Mix",
    "Outstanding_Debt",
    "Credit_Utilization_Ratio",
    "Credit_History_Age",
    "Payment_of_Min_Amount",
    "Total_EMI_per_month",
    "Amount_invested_monthly",
    "Payment_Behaviour",
    "Monthly_Balance",
    "Credit_Score",
)

LABEL = "Credit_Score"
CUSTOMER = "Customer_ID"
MONTH = "Month"
POSITION = "line_no"
SOURCE = "source"

# Natural key of a cleaned monthly record.
RECORD_KEY: tuple[str, ...] = (CUSTOMER, MONTH)

# Names of the two raw sources and the order in which they are stacked:
# the unlabelled source first, so its rows win a duplicate customer-month.
TEST, TRAIN = "test", "train"
SOURCE_ORDER: tuple[str, ...] = (TEST, TRAIN)

# Columns parsed from text to double during cleaning.
NUMERIC_COLUMNS: tuple[str, ...] = (
    "Age",
    "Annual_Income",
    "Monthly_Inhand_Salary",
    "Num_Bank_Accounts",
    "Num_Credit_Card",
    "Interest_Rate",
    "Num_of_Loan",
    "Delay_from_due_date",
    "Num_of_Delayed_Payment",
    "Changed_Credit_Limit",
    "Num_Credit_Inquiries",
    "Outstanding_Debt",
    "Credit_Utilization_Ratio",
    "Total_EMI_per_month",
    "Amount_invested_monthly",
    "Monthly_Balance",
)

# Columns removed before anything leaves the raw layer.
SENSITIVE_COLUMNS: tuple[str, ...] = ("SSN",)

# Silver layer: every raw column but the sensitive ones.
SILVER_COLUMNS: tuple[str, ...] = tuple(c for c in RAW_COLUMNS if c not in SENSITIVE_COLUMNS)
SILVER_TEXT_COLUMNS: tuple[str, ...] = tuple(c for c in SILVER_COLUMNS if c not in NUMERIC_COLUMNS)

# Text columns filled from the customer's other months.
GROUP_FILLED_TEXT: tuple[str, ...] = ("Name", "Occupation", "Type_of_Loan")

# Gold table names.
DIM_CUSTOMER = "dim_cliente"
DIM_PROFILE = "dim_perfil_credito"
DIM_BANKING = "dim_bancarizacao"
FACT = "fato_historico_credito"
GOLD_TABLES: tuple[str, ...] = (DIM_CUSTOMER, DIM_PROFILE, DIM_BANKING, FACT)

PROFILE_KEY = "ID_Perfil_Credito"
BANKING_KEY = "ID_Emprestimo"

# Attributes hashed into each content key, in hash order.
PROFILE_ATTRIBUTES: tuple[str, ...] = (
    "Credit_Score",
    "Credit_Mix",
    "Payment_Behaviour",
    "Payment_of_Min_Amount",
    "Credit_History_Age",
    "Changed_Credit_Limit",
)
BANKING_ATTRIBUTES: tuple[str, ...] = (
    "Type_of_Loan",
    "Num_of_Loan",
    "Num_Bank_Accounts",
    "Num_Credit_Card",
)

CUSTOMER_ATTRIBUTES: tuple[str, ...] = ("Name", "Age", "Occupation")

# Measures carried by the monthly credit-history fact.
FACT_MEASURES: tuple[str, ...] = (
    "Annual_Income",
    "Monthly_Inhand_Salary",
    "Outstanding_Debt",
    "Monthly_Balance",
    "Credit_Utilization_Ratio",
    "Total_EMI_per_month",
    "Amount_invested_monthly",
    "Interest_Rate",
    "Delay_from_due_date",
    "Num_of_Delayed_Payment",
    "Num_Credit_Inquiries",
)
FACT_COLUMNS: tuple[str, ...] = (
    "ID",
    CUSTOMER,
    MONTH,
    PROFILE_KEY,
    BANKING_KEY,
    *FACT_MEASURES,
)

# Key of each gold table, used for integrity checks and summaries.
GOLD_KEYS: dict[str, tuple[str, ...]] = {
    DIM_CUSTOMER: (CUSTOMER,),
    DIM_PROFILE: (PROFILE_KEY,),
    DIM_BANKING: (BANKING_KEY,),
    FACT: RECORD_KEY,
}

# Rules of the cleaning step.
OCCUPATION_PLACEHOLDER = "_______"
INVESTMENT_PLACEHOLDER = " __10000__ "
INVESTMENT_PLACEHOLDER_VALUE = "10000"
ZERO_FILLED: tuple[str, ...] = ("Num_of_Delayed_Payment", "Amount_invested_monthly")
AGE_RANGE: tuple[float, float] = (18.0, 100.0)
NOT_ANALYZED = "Not Analyzed"
