"""Command line: run a day, the whole history, the streams, or the ingest.

    python -m rentwatch day --data DIR --out DIR --as-of 2024-03-04
    python -m rentwatch captures --data DIR --out DIR
    python -m rentwatch events --data DIR --out DIR
    python -m rentwatch stream-cards --data DIR --out DIR
    python -m rentwatch stream-captures --data DIR --out DIR
    python -m rentwatch ingest --data DIR --out DIR

DIR for --data holds the input tables as ``<name>.parquet``.
"""

from __future__ import annotations

import argparse

from rentwatch.session import build_session


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="rentwatch")
    p.add_argument("command", choices=["day", "captures", "events", "stream-cards", "stream-captures", "ingest"])
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--as-of")
    p.add_argument("--days", type=int, default=7)
    p.add_argument("--max-price", type=int, default=1500)
    p.add_argument("--master")
    a = p.parse_args(argv)
    spark = build_session(a.master)
    if a.command == "day":
        from rentwatch.plans.daily_run import run_day

        print(run_day(spark, a.data, a.out, a.as_of, a.days, max_price=a.max_price))
    elif a.command == "captures":
        from rentwatch.plans.run_jobs import listing_run_batch

        listing_run_batch(spark, a.data, a.days, out_dir=a.out)
    elif a.command == "events":
        from rentwatch.plans.event_jobs import listing_events

        listing_events(spark, a.data, a.days).write.mode("errorifexists").partitionBy("event_date").parquet(f"{a.out}/events")
    elif a.command == "stream-cards":
        from rentwatch.plans.run_jobs import card_stream_events

        card_stream_events(spark, a.data, out_dir=a.out)
    elif a.command == "stream-captures":
        from rentwatch.plans.run_jobs import listing_run_stream

        listing_run_stream(spark, a.data, out_dir=a.out)
    else:
        from rentwatch.plans.daily_run import ingest

        ingest(spark, a.data, a.out)


if __name__ == "__main__":
    main()
