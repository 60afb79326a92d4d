"""Command line entry point: run one job over a table root and write its result.

    python -m sparkmart.cli fulfillment-report --tables /data/mart --out /data/reports/fulfillment
    python -m sparkmart.cli lead-time-report --tables /data/mart --as-of 2024-07-01 --out /data/lead_times
    python -m sparkmart.cli sales-report --tables /data/mart --out /data/reports/sales
    python -m sparkmart.cli shop-study --tables /data/mart --out /data/studies/shop
    python -m sparkmart.cli house-study --tables /data/mart --out /data/studies/house

Reports are written per as_of date (a rerun replaces that date's folder); studies write their
profile, statistics, curves, scores and model under ``--out``.
"""

from __future__ import annotations

import argparse

from sparkmart.plans import fulfillment, house_prices, lead_times, sales, shop_revenue
from sparkmart.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sparkmart")
    parser.add_argument(
        "job", choices=["fulfillment-report", "lead-time-report", "sales-report", "shop-study", "house-study"]
    )
    parser.add_argument("--tables", required=True, help="folder of <name>.parquet tables")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--as-of", default=None, help="run date (reports cover the days before it); today in UTC if left out")
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)

    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    if args.job == "fulfillment-report":
        fulfillment.run_fulfillment_report(spark, args.tables, args.as_of, output=args.out)
    elif args.job == "lead-time-report":
        lead_times.run_lead_time_report(spark, args.tables, args.as_of, output=args.out)
    elif args.job == "sales-report":
        sales.run_sales_report(spark, args.tables, args.as_of, output=args.out)
    elif args.job == "shop-study":
        shop_revenue.shop_revenue_pipeline(spark, args.tables, args.out)
    else:
        house_prices.house_price_pipeline(spark, args.tables, args.out)


if __name__ == "__main__":
    main()
