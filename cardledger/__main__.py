"""Command line entry point: run one job from an input folder of tables to an output folder.

    spark-submit --py-files cardledger.zip -m cardledger authorize /data/ledger /data/out/authorize
    python -m cardledger replay /data/ledger /data/out/replay
    python -m cardledger purchase-service /data/arriving /data/out/service --every "10 seconds"
    python -m cardledger stop-purchase-service /data/arriving /data/out/service

The master and resources come from spark-submit; the session is set to UTC
and adaptive execution.  Every job overwrites or idempotently appends its
outputs, so a rerun after a failure is safe.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from cardledger.plans import authorization, history, intake, ledger, publishing, requests, statements, takeover, topics
from cardledger.streaming import service

JOBS = {
    "authorize": authorization.run_authorization,
    "authorize-snapshot": authorization.run_snapshot_authorization,
    "replay": ledger.run_replay_ledger,
    "update-balances": ledger.run_update_balances,
    "post-adjustments": ledger.run_post_accepted_purchases,
    "issue-cards": intake.run_issue_cards,
    "ingest-requests": intake.run_ingest_purchase_requests,
    "process-requests": requests.run_process_purchase_requests,
    "take-over": takeover.run_take_over,
    "card-statements": statements.run_card_statement,
    "publish-topics": publishing.run_publish_ledger_topics,
    "restore-cards": publishing.run_restore_card_store,
    "validate-applications": intake.run_validate_applications,
    "land-topics": topics.run_land_topic_records,
    "export-log": topics.run_export_event_log,
    "build-history": history.run_build_purchase_history,
    "serve-queries": history.run_serve_card_queries,
}

# Streaming jobs; with --every they run until they are stopped.
SERVICES = {"purchase-service": service.run_purchase_service}
STOPS = {"stop-purchase-service": service.stop_purchase_service}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cardledger", description="Run one card ledger job.")
    parser.add_argument("job", choices=sorted(JOBS | SERVICES | STOPS))
    parser.add_argument("input_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output_dir", help="folder for the job's outputs")
    parser.add_argument("--every", help="keep a streaming job running and start a batch at this interval, such as '10 seconds'")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"cardledger-{args.job}")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
    if args.job in SERVICES:
        result = SERVICES[args.job](spark, args.input_dir, args.output_dir, args.every)
    else:
        result = (JOBS | STOPS)[args.job](spark, args.input_dir, args.output_dir)
    print(json.dumps({"job": args.job, "outputs": result}))


if __name__ == "__main__":
    main()
