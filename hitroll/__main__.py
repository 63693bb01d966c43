"""Run one named job over a data folder and store its result as Parquet.

    spark-submit --py-files hitroll.zip hitroll/__main__.py rebuild_database /data/run1 /out/counts
    python -m hitroll --list
"""

from __future__ import annotations

import argparse

from hitroll.jobs import JOBS
from hitroll.session import build_session


#: Rows printed when no output folder is named.
SHOWN_ROWS = 50


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="hitroll", description=__doc__.splitlines()[0])
    ap.add_argument("job", nargs="?", help="job name (see --list)")
    ap.add_argument("data_dir", nargs="?", help="folder holding the input Parquet tables")
    ap.add_argument("out", nargs="?", help="where to write the result (Parquet); prints its first rows when absent")
    ap.add_argument("--list", action="store_true", help="list the job names")
    ap.add_argument("--master", default=None, help="Spark master, e.g. local[8]; the cluster's by default")
    args = ap.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    if args.job not in JOBS or not args.data_dir:
        ap.error("give a known job name and a data folder")
    spark = build_session(master=args.master)
    df = JOBS[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(SHOWN_ROWS, truncate=False)
        print(f"At most {SHOWN_ROWS} rows are printed; name an output folder to get them all.")


if __name__ == "__main__":
    main()
