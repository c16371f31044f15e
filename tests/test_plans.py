"""Plan checks: pricing stays in the JVM, scans read only needed columns, filters reach the scan."""

from __future__ import annotations

from shortfall.operators import reports
from shortfall.plans import jobs
from shortfall.plans.reconcile import reconcile_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pricing_has_no_python_stage(spark, sf_small):
    run = reconcile_tables(spark, sf_small)
    plan = _plan(run.detail)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_line_scan_is_pruned(spark, sf_small):
    plan = _plan(reports.party_summary(reconcile_tables(spark, sf_small).detail))
    scans = [line for line in plan.splitlines() if "invoice_lines.parquet" in line]
    assert scans
    for line in scans:
        schema = line[line.index("ReadSchema"):]
        for unused in ("batch_no", "expiry", "mrp", "invoice_no"):
            assert unused not in schema


def test_party_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(reports.party_summary(reconcile_tables(spark, sf_small).detail))
    scans = [line for line in plan.splitlines() if "invoice_lines.parquet" in line]
    assert any("IsNotNull(party_name)" in line for line in scans)


def test_the_preview_moves_no_whole_lines(spark, sf_small):
    """Before the first rows are known, only their places in the sheets are shuffled."""
    plan = jobs.input_preview(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    limit = next(i for i, line in enumerate(lines) if "LocalLimit" in line and "selling_price" not in line and any("load_id" in x for x in lines[i:i + 8]))
    below = next(line for line in lines[limit:] if "Aggregate" in line)
    assert "source_row" in below and "selling_price" not in below and "batch_no" not in below


def test_filter_choices_take_parties_and_products_from_one_pass(spark, sf_small):
    """Pricing the lines once for each of the two columns would double the work."""
    detail = reconcile_tables(spark, sf_small).detail
    values = reports.filter_values(detail)._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in values
