"""Run one job from the command line.

    python -m ordersight --list
    python -m ordersight customer_favourites /data/raw --show 20
    python -m ordersight delivery_report /data/raw --output /data/reports/delivery_report

The job reads the raw tables under the base folder; ``--output`` stores the result as
Parquet (replacing an earlier result there), ``--show`` prints the first rows.
"""

from __future__ import annotations

import argparse
import sys

from ordersight.catalog import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ordersight", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    parser.add_argument("--output", help="store the result as Parquet at this path")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", default=None, help="Spark master when run outside spark-submit")
    args = parser.parse_args(argv)

    catalog = jobs()
    if args.list:
        print("\n".join(catalog))
        return 0
    if args.job not in catalog or not args.base_dir:
        parser.error(f"give a job name from --list and a base folder (got {args.job!r})")

    from ordersight.session import build_session

    spark = build_session(master=args.master or "")
    result = catalog[args.job](spark, args.base_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
