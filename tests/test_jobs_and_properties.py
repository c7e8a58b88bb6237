"""Report jobs end to end, and properties that must hold for any input."""

from __future__ import annotations

import sqlcheck
from hypothesis import given, settings
from hypothesis import strategies as st

from martlens.operators.shares import share_summary
from martlens.plans import ad_reports, reports, shop_reports
from martlens.session import fresh_location
from martlens.sources.tables import read_table


def test_area_report_job_appends(spark, sf001):
    out = f"{fresh_location(spark, 'area-test')}/report"
    args = [read_table(spark, sf001, t) for t in ("user_visit_action", "city_info", "product_info")]
    first = reports.area_top_products_job(spark, *args, out).count()
    assert reports.area_top_products_job(spark, *args, out).count() == first
    assert spark.read.parquet(out).count() == 2 * first


def test_jobs_pass_credentials_on(spark, sf001, monkeypatch, tmp_path):
    """No database runs here, so the write is replaced and only its arguments are checked."""
    from martlens import __main__ as commands

    written = []
    monkeypatch.setattr("martlens.sources.sinks.write_jdbc", lambda df, url, table, properties: written.append((url, table, properties)))
    secrets = tmp_path / "report.properties"
    secrets.write_text("user=reporter\npassword=made up for the test\n")
    commands.main(["area-report", sf001, "jdbc:mysql://db/shop", "--jdbc-properties", str(secrets)])
    assert written == [
        ("jdbc:mysql://db/shop", "area_product_top3_info", {"user": "reporter", "password": "made up for the test", "batchsize": "1000"})
    ]


def test_the_log_is_read_and_deduplicated_once(spark, sf001):
    for report in (ad_reports.ad_click_totals, ad_reports.blocked_clicks_by_reason, ad_reports.blocked_click_share):
        rows = report(spark, sf001)
        rows.collect()
        plan = rows._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert plan.count("FileScan parquet [kafka_partition") == 1 and "ReusedExchange" in plan, report.__name__


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(
                (
                    sorted(map(tuple, shop_reports.area_top_products(spark, sf001).collect()), key=repr),
                    sorted(map(tuple, ad_reports.area_top_ads(spark, sf001).collect()), key=repr),
                    sorted(map(tuple, shop_reports.top_sessions_per_category(spark, sf001).collect()), key=repr),
                )
            )
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_totals_sum_to_admitted_clicks(spark, sf001):
    totals = ad_reports.ad_click_totals(spark, sf001).groupBy().sum("click_count").first()[0]
    assert totals == ad_reports.admitted_ad_clicks(spark, sf001).count()


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=10_000), min_size=3, max_size=8))
def test_remark_with_remainder_sums_to_100(spark, counts):
    rows = [("g", f"c{i}", n) for i, n in enumerate(counts)]
    remark = share_summary(spark.createDataFrame(rows, "g string, label string, n long"), ["g"]).first().city_remark
    parts = remark.split(",")
    assert len(parts) == 3 and parts[2].startswith("其他:")
    values = [float(p.split(":")[1].rstrip("%")) for p in parts]
    assert abs(sum(values) - 100.0) < 0.05
