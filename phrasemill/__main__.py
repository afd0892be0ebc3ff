"""Command line: ``python -m phrasemill <job> ...`` (see ``phrasemill.files``)."""

from __future__ import annotations

import argparse

from phrasemill import files
from phrasemill.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="phrasemill")
    jobs = parser.add_subparsers(dest="job", required=True)
    p = jobs.add_parser("web", help="phrase counts of archive titles and links")
    p.add_argument("archives")
    p.add_argument("out")
    p.add_argument("--min-count", type=int, default=3)
    p = jobs.add_parser("trusted", help="followed-link phrases of allow-listed pages")
    p.add_argument("archives")
    p.add_argument("allow_list")
    p.add_argument("out")
    p.add_argument("--min-count", type=int, default=3)
    p = jobs.add_parser("queries", help="training or held-out query counts")
    p.add_argument("mode", choices=["train", "test"])
    p.add_argument("log")
    p.add_argument("out")
    p.add_argument("--seed", type=int, default=42)
    p = jobs.add_parser("audit", help="clean archive records and a quarantine")
    p.add_argument("archives")
    p.add_argument("out")
    args = parser.parse_args(argv)
    spark = build_session(f"phrasemill-{args.job}")
    if args.job == "web":
        files.web_phrase_job(spark, args.archives, args.out, args.min_count)
    elif args.job == "trusted":
        files.trusted_phrase_job(spark, args.archives, args.allow_list, args.out,
                                 args.min_count)
    elif args.job == "queries":
        files.query_count_job(spark, args.mode, args.log, args.out, args.seed)
    else:
        files.audit_job(spark, args.archives, args.out)
    spark.stop()


if __name__ == "__main__":
    main()
