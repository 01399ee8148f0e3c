"""Run one batch job: ``python -m shelfcast JOB DATA_DIR [--output PATH]``.

Without ``--output`` the first rows are shown; with it the result is
written as parquet to a path that does not exist yet.
"""

from __future__ import annotations

import argparse

from .plans.catalog import JOBS
from .session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shelfcast", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder with outlet_train, outlet_score, "
                                         "oof_preds and score_preds parquet tables")
    parser.add_argument("--output", help="write the result as parquet here")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--checkpoint-dir", help="shared folder for staged tables")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(master=args.master, conf=conf)
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
