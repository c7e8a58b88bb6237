"""Run the jobs from the command line.

    python -m martlens nightly /data/shop /data/store --reports jdbc:mysql://db/shop --jdbc-properties /etc/shop/report.properties
    python -m martlens category-report /data/shop /reports/categories /reports/sessions --start-date 2026-03-01
    python -m martlens area-report /data/shop jdbc:mysql://db/shop --jdbc-properties /etc/shop/report.properties
    python -m martlens ads-stream /data/shop /jobs/ads --brokers broker:9092 --threshold 100
    python -m martlens report top_categories /data/shop /reports/top_categories

The second argument of a job is the folder holding the input tables, or
``catalog:<database>`` for tables in the catalog. A properties file has one
``name=value`` per line and keeps credentials off the command line.
"""

from __future__ import annotations

import argparse
import inspect
from pathlib import Path

from martlens.operators import ads, cohort
from martlens.plans import ad_reports, daily_categories, nightly, reports, shop_reports
from martlens.session import build_session
from martlens.sources.tables import read_table
from martlens.streaming.ads_job import RealtimeAdsJob, ensure_blacklist
from martlens.streaming.source import read_file_click_stream, read_kafka_click_stream


def _single_reports() -> dict:
    found = {}
    for module in (shop_reports, ad_reports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == module.__name__:
                found[name] = fn
    return found


def _properties(path: str | None) -> dict[str, str]:
    lines = Path(path).read_text().splitlines() if path else []
    return dict(line.split("=", 1) for line in lines if "=" in line)


def _arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martlens", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    jobs = parser.add_subparsers(dest="job", required=True)

    def job(name: str, text: str, *targets: str) -> argparse.ArgumentParser:
        command = jobs.add_parser(name, help=text)
        if name == "report":
            command.add_argument("name", choices=sorted(_single_reports()))
        for argument in ("tables", *targets):
            command.add_argument(argument)
        return command

    category = job("category-report", "top categories of a cohort and their top sessions", "category_target", "session_target")
    update = job("category-update", "count one date's actions into the stored daily category counts", "store")
    update.add_argument("--date", required=True, help="the date to load, yyyy-MM-dd")
    nightly_run = job("nightly", "reload the stored tables and write all reports", "store")
    nightly_run.add_argument("--reports", help="where the reports go, if not into the store")
    for command in (category, nightly_run):
        command.add_argument("--start-date", default=cohort.DEFAULT_START_DATE)
        command.add_argument("--end-date", default=cohort.DEFAULT_END_DATE)
        command.add_argument("--start-age", type=int, default=cohort.DEFAULT_START_AGE)
        command.add_argument("--end-age", type=int, default=cohort.DEFAULT_END_AGE)
    area = job("area-report", "each area's top products", "target")
    for command in (category, area, nightly_run):
        command.add_argument("--jdbc-properties", help="file with user, password and driver for jdbc: targets")
    stream = job("ads-stream", "the real-time ad-click job", "root")
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="Kafka servers; runs until stopped")
    source.add_argument("--replay", help="folder of stored click records; stops after the last")
    stream.add_argument("--topic", default="ads_log")
    stream.add_argument("--blacklist", help="folder of the blacklist shared with others; by default the job starts one from the stored table")
    stream.add_argument("--starting-offsets", default="latest")
    stream.add_argument("--threshold", type=int, default=ads.DEFAULT_THRESHOLD)
    single = job("report", "one report, stored in a new folder", "output")
    single.add_argument("--threshold", type=int, help="ban threshold for the ad reports")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _arguments().parse_args(argv)
    spark = build_session()
    table = lambda name: read_table(spark, args.tables, name)
    if args.job == "category-report":
        reports.category_report_job(
            spark, table("user_visit_action"), table("user_info"), args.category_target, args.session_target,
            args.start_date, args.end_date, args.start_age, args.end_age, jdbc_properties=_properties(args.jdbc_properties),
        )
    elif args.job == "nightly":
        nightly.nightly_run(
            spark, args.tables, args.store, args.reports, args.start_date, args.end_date, args.start_age, args.end_age,
            _properties(args.jdbc_properties),
        ).show()
    elif args.job == "category-update":
        daily_categories.load_date(table("user_visit_action"), args.date, args.store)
    elif args.job == "area-report":
        inputs = map(table, ("user_visit_action", "city_info", "product_info"))
        reports.area_top_products_job(spark, *inputs, args.target, jdbc_properties=_properties(args.jdbc_properties))
    elif args.job == "ads-stream":
        blacklist = args.blacklist or f"{args.root}/blacklist"
        if not args.blacklist:
            ensure_blacklist(table("ad_blacklist"), blacklist)
        job = RealtimeAdsJob(spark, blacklist, args.root, args.threshold)
        if args.replay:
            job.run_available(read_file_click_stream(spark, args.replay))
        else:
            job.start(read_kafka_click_stream(spark, args.brokers, args.topic, args.starting_offsets))
            spark.streams.awaitAnyTermination()  # if one query fails, the job ends with its error
    else:
        report = _single_reports()[args.name]
        takes_threshold = args.threshold is not None and "threshold" in inspect.signature(report).parameters
        options = {"threshold": args.threshold} if takes_threshold else {}
        report(spark, args.tables, **options).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
