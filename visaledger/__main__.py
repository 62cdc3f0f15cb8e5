"""Command line: run the jobs on demand or from a scheduler (cron, an orchestrator, spark-submit).

    python -m visaledger build    --bronze DIR [--lake DIR] [--out DIR] [--only-if-changed]
    python -m visaledger ingest   --landing DIR --lake DIR [--source lca|uscis|all] [--force]
    python -m visaledger refresh  --landing DIR --lake DIR --build DIR --out DIR [--adopt DIR]
    python -m visaledger export   {gold,feeds,extracts,scorecard} (--build DIR | --bronze DIR) --out DIR
    python -m visaledger discover --landing DIR --seen-out DIR [--new-out DIR]
    python -m visaledger stream   --source DIR --table DIR --checkpoint DIR

Folders may be any path Spark can read (local, HDFS, object stores). The
session's `spark.checkpoint.dir` is used for materialised intermediates.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys

from visaledger.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="visaledger")
    sub = p.add_subparsers(dest="command", required=True)

    b = sub.add_parser("build", help="build fact, dimension and marts, then run the data checks")
    b.add_argument("--bronze", required=True, help="folder with the bronze tables and the title rules")
    b.add_argument("--lake", help="take filings and petitions from this ingested lake")
    b.add_argument("--out", help="folder of the build, for exports to open")
    b.add_argument("--only-if-changed", action="store_true",
                   help="skip when the build in --out has used just the releases that --lake holds")

    i = sub.add_parser("ingest", help="ingest new or replaced releases into a bronze lake")
    i.add_argument("--landing", required=True)
    i.add_argument("--lake", required=True)
    i.add_argument("--source", choices=("lca", "uscis", "all"), default="all")
    i.add_argument("--force", action="store_true")

    r = sub.add_parser("refresh", help="ingest, rebuild, check and publish whatever has changed")
    r.add_argument("--landing", required=True, help="folder with the landing-zone tables and the title rules")
    r.add_argument("--lake", required=True)
    r.add_argument("--build", required=True)
    r.add_argument("--out", required=True, help="folder of the published feeds and gold tables")
    r.add_argument("--adopt", help="bronze tables whose releases count until the lake holds newer ones")

    e = sub.add_parser("export", help="write gold tables, report feeds, workbook extracts or the scorecard")
    e.add_argument("what", choices=("gold", "feeds", "extracts", "scorecard"))
    source = e.add_mutually_exclusive_group(required=True)
    source.add_argument("--build", help="finished build to read")
    source.add_argument("--bronze", help="bronze folder, built anew for this export")
    e.add_argument("--out", required=True)

    d = sub.add_parser("discover", help="find release links not announced before")
    d.add_argument("--landing", required=True)
    d.add_argument("--seen-out", required=True)
    d.add_argument("--new-out", help="also write the newly found release files as a table")

    s = sub.add_parser("stream", help="upsert the newest row per case from arriving release files")
    s.add_argument("--source", required=True)
    s.add_argument("--table", required=True)
    s.add_argument("--checkpoint", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session()
    out: dict = {}
    if args.command == "build":
        from visaledger.plans.ingest_jobs import Lake
        from visaledger.plans.warehouse import build_warehouse, is_current

        lake = Lake(args.lake) if args.lake else None
        if args.only_if_changed:
            if not (lake and args.out):
                raise SystemExit("--only-if-changed needs --lake and --out")
            if is_current(spark, lake, args.out):
                print(json.dumps({"rebuilt": False}))
                return 0
        tables, failures = build_warehouse(spark, args.bronze, args.out, lake)
        out = {"tables": {r["table_name"]: r["rows"] for r in tables.collect()},
               "failing_checks": {r["check_name"]: r["failures"] for r in failures.collect()}}
    elif args.command == "ingest":
        from visaledger.plans import ingest_jobs
        from visaledger.sources.bronze import read_table

        lake = ingest_jobs.Lake(args.lake)
        raw = read_table(spark, args.landing, "raw_files")
        if args.source in ("lca", "all"):
            report = ingest_jobs.ingest_filings(spark, lake, raw, read_table(spark, args.landing, "sheet_rows"),
                                                read_table(spark, args.landing, "sheet_headers"), force=args.force)
            out["lca"] = {"processed": report.processed}
        if args.source in ("uscis", "all"):
            report = ingest_jobs.ingest_petitions(spark, lake, raw,
                                                  read_table(spark, args.landing, "petition_csv_lines"),
                                                  read_table(spark, args.landing, "csv_headers"), force=args.force)
            out["uscis"] = {"processed": report.processed, "errors": report.errors}
    elif args.command == "refresh":
        from dataclasses import asdict

        from visaledger.plans.ingest_jobs import Lake
        from visaledger.plans.refresh import refresh

        out = asdict(refresh(spark, args.landing, Lake(args.lake, args.adopt), args.build, args.out))
    elif args.command == "export":
        from visaledger.plans import exports
        from visaledger.plans.warehouse import open_build, open_warehouse

        wh = open_build(spark, args.build) if args.build else open_warehouse(spark, args.bronze)
        job = {"gold": exports.export_gold, "feeds": exports.export_feeds, "extracts": exports.export_extracts,
               "scorecard": exports.export_scorecard}[args.what]
        result = job(wh, args.out)
        out = {"written": result.count() if args.what == "scorecard" else {r[0]: r[1] for r in result.collect()}}
    elif args.command == "discover":
        from visaledger.sources import releases
        from visaledger.sources.bronze import read_table

        seen = read_table(spark, args.landing, "seen_releases")
        fresh = releases.discover_releases(read_table(spark, args.landing, "release_pages"), seen)
        releases.announce_releases(fresh, seen, args.seen_out)
        if args.new_out:
            fresh.write.mode("overwrite").parquet(args.new_out)
        out = {"new": fresh.count()}
    elif args.command == "stream":
        from visaledger.streaming import latest_cases

        latest_cases.upsert_latest_cases(spark, args.source, args.table, args.checkpoint).awaitTermination()
        out = {"table": args.table}
    print(json.dumps(out, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
