"""Physical plan shapes that matter at scale.

* Deduplication shuffles only (key, position) by key, after combining in
  each map task, so a customer holding a large share of the rows sends at
  most one small row per key and map task; wide rows move once, by customer,
  after the repeats of such customers are gone.
* The fact adds no shuffle to silver: its keys are computed, not looked up.
* No plan evaluates Python row by row.
* Scans read only the columns a query needs.
"""

from __future__ import annotations

import re

from creditlake.plans import dashboard, gold, raw
from creditlake.plans.gold import fact_credit_history
from creditlake.plans.silver import silver_from_folder


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(df) -> list[str]:
    return re.findall(r"Exchange (hashpartitioning\([^)]*\)|SinglePartition|rangepartitioning\([^)]*\))", plan_text(df))


def test_deduplication_combines_before_shuffling_and_joins_on_position(spark, small_dir):
    silver = silver_from_folder(spark, small_dir)
    lines = [line.strip(" :+-") for line in plan_text(silver).splitlines()]
    key_shuffles = [i for i, line in enumerate(lines) if re.match(r"Exchange hashpartitioning\(Customer_ID#\d+, Month#", line)]
    assert key_shuffles
    for i in key_shuffles:
        assert lines[i + 1].startswith("HashAggregate"), "only combined (key, position) rows may shuffle by key"
    customer_shuffles = [line for line in lines if re.match(r"Exchange hashpartitioning\(Customer_ID#\d+, \d+\)", line)]
    assert len(customer_shuffles) == 1
    assert not any("SortAggregate" in line for line in lines)


def test_whole_rows_are_shuffled_once_however_large_the_input(spark, small_dir):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for tables too large to broadcast
    try:
        silver = silver_from_folder(spark, small_dir)
        assert "SortMergeJoin" not in plan_text(silver)
        assert len(exchanges(silver)) == 2  # the keys and the rows
    finally:
        spark.conf.set(threshold, before)


def test_fact_adds_no_shuffle(spark, small_dir):
    silver = silver_from_folder(spark, small_dir)
    assert len(exchanges(fact_credit_history(silver))) == len(exchanges(silver))


def test_no_python_evaluation(spark, small_dir):
    for job in (dashboard.score_distribution_job, dashboard.kpis_by_month_job, dashboard.total_loans_compat):
        text = plan_text(job(spark, small_dir))
        assert "Python" not in text and "ArrowEval" not in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(raw.month_spelling_check(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all("SSN" not in s and "Name" not in s for s in schemas), schemas


def test_queries_of_several_star_tables_clean_once(spark, small_dir):
    jobs = [gold.fact_with_dimensions, dashboard.kpis_by_month_job, dashboard.score_by_month_job, dashboard.loans_by_type_job]
    jobs += [dashboard.income_by_score_job, dashboard.delay_by_credit_mix_job, dashboard.monthly_loan_volume_job]
    for job in jobs:
        assert "credit_train" not in job(spark, small_dir)._jdf.queryExecution().toString(), job.__name__
