"""Physical-plan properties the pipelines rely on at scale."""

import re

from splitledger.jobs import accounts, core, refresh, reports
from splitledger.operators import rows
from splitledger.plans.commission import rollup_credits
from splitledger.plans.models import Models
from splitledger.plans import payroll
from splitledger.plans.refresh import commission_history


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_children(plan: str) -> list[str]:
    lines = plan.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


def test_no_python_udf_and_only_bounded_single_partition_steps(spark, sf001, monkeypatch):
    monkeypatch.setattr(rows, "SINGLE_TASK_ROWS", 100)  # plans as for tables too large for one task
    for df in (core.stage_form_response(spark, sf001), core.commission(spark, sf001),
               core.invoice_detail(spark, sf001), core.stage_form_activity(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        # The only one-partition steps are the prefix sums over the sizes of sorted parts.
        for child in _single_partition_children(plan):
            assert "_part" in child, child


def test_year_filter_stays_above_the_deduplication(spark, sf001):
    plan = _plan(core.stage_form_response(spark, sf001))
    scan_lines = [l for l in plan.splitlines() if "FileScan parquet" in l and "offer_signature_date" in l]
    assert scan_lines and all("offer_signature_date" not in l.split("PushedFilters")[1].split("]")[0]
                              for l in scan_lines if "PushedFilters" in l)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(reports.payment_terms_audit(spark, sf001))
    scans = [l for l in plan.splitlines() if "FileScan parquet" in l]
    assert scans and all("ReadSchema: struct<invoice_payment_terms:string>" in l for l in scans)


def test_top_one_per_job_uses_a_group_limit(spark, sf001):
    assert "WindowGroupLimit" in _plan(core.stage_form_response(spark, sf001))


def test_credits_of_an_invoice_are_added_up_where_it_was_staged(spark, sf001, monkeypatch):
    monkeypatch.setattr(rows, "SINGLE_TASK_ROWS", 100)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # plans as for tables too large to broadcast
    try:
        plan = _plan(rollup_credits(Models(spark, sf001).credit_rows, ["is_valid_split"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and not re.search(r"hashpartitioning\([^)]*form_response_pk", plan)


def test_history_holds_only_the_columns_asked_for(spark, sf001):
    columns = ["recruiter_name", "inv_date", "total_commission_ytd"]
    slim, whole = commission_history(Models(spark, sf001), columns=columns), commission_history(Models(spark, sf001))
    assert sorted(map(str, slim.collect())) == sorted(map(str, whole.select("report_year", *columns).collect()))
    assert "notes" not in spark.read.parquet(*slim.inputFiles()).columns


def test_rolled_rows_carry_row_numbers_instead_of_hashes(spark, sf001):
    for rows_of in (Models(spark, sf001).commission, commission_history(Models(spark, sf001))):
        columns = spark.read.parquet(*rows_of.inputFiles()).columns
        assert "source_row_number" in columns and "form_response_pk" not in columns


def test_checks_write_only_the_columns_they_look_at(spark, sf001):
    outputs = refresh.model_outputs(Models(spark, sf001))
    for model, columns in {"invoice_detail": ["invoice_detail_pk", "form_response_pk"], "commission": ["commission_pk", "recruiter_name"]}.items():
        assert spark.read.parquet(*outputs[model].inputFiles()).columns == columns


def test_refresh_keeps_no_whole_copy_of_staged_rows(spark, sf001, tmp_path):
    sizes = refresh.full_refresh(spark, sf001, warehouse=str(tmp_path))
    written = {f.rsplit("/", 1)[0] for f in sizes.inputFiles() if "/runs/" in f}
    assert written and not [f for f in written if "client_name" in spark.read.parquet(f).columns]


def test_report_writes_no_key_that_it_does_not_show(spark, sf001, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(accounts, "materialize", lambda df, name: written.extend(df.columns) or df)
    accounts.commission_report(spark, sf001, warehouse=str(tmp_path))
    assert "commission_pk" in written and "form_response_pk" not in written


def test_edit_history_shuffles_no_texts(spark, sf001):
    node = reports.submission_edit_history(spark, sf001)._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Expand":
        node = node.children().head()
    types = [node.output().apply(i).dataType().catalogString() for i in range(node.output().size())]
    assert not [t for t in types if "string" in t]


def test_payment_dates_need_no_shuffle_of_commission_rows(spark, sf001):
    m = Models(spark, sf001)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # plans as for tables too large to broadcast
    try:
        plans = [_plan(reports.commission_hold_dates(spark, sf001)), _plan(m.paid_history)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert not [p for p in plans if re.search(r"hashpartitioning\(job_order_number", p)]
    rows = m.commission
    expected = payroll.commission_hold_dates(rows, m.config_relationship, m.src.form_payment)
    assert sorted(map(str, reports.commission_hold_dates(spark, sf001).collect())) == sorted(map(str, expected.collect()))
