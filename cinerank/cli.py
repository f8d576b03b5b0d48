"""Command-line jobs.

Usage:
    python -m cinerank.cli prepare <ratings_csv> <movies_csv> <data_dir>
    python -m cinerank.cli recommend <data_dir> <profile>
    python -m cinerank.cli leaderboard <total|genre_avg|user_avg|all> <data_dir> <output_dir>
    python -m cinerank.cli ingest-ratings <data_dir> <output_dir> [--strict]
    python -m cinerank.cli ingest-movies <data_dir> <output_dir>

``data_dir`` holds the Parquet tables (``ratings``, ``movies``, ...); ``prepare``
builds one from raw ``userId,movieId,rating,timestamp`` and ``movieId,title,genres``
export files (a file, a folder or a glob each).  The profile
is a Parquet table or a text file of ``user,movie,rating,timestamp`` lines.
Output folders must not exist yet.  Set ``spark.checkpoint.dir`` (for example
with ``--conf`` on ``spark-submit``) to a folder every executor can reach.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from cinerank.plans import ingest, leaderboards, recommend
from cinerank.session import build_session

USAGE = __doc__.strip()
REPORTS = {
    "total": leaderboards.leaderboard_report_total,
    "genre_avg": leaderboards.leaderboard_report_genre_avg,
    "user_avg": leaderboards.leaderboard_report_user_avg,
}


def print_recommendations(spark: SparkSession, data_dir: str, profile: str, out=sys.stdout) -> None:
    """Score every profile user and print a heading and up to 50 lines per user.

    Lines stream to the driver one partition at a time, never all at once.
    """
    lines = recommend.recommend_first_pair_lines(spark, data_dir, profile).orderBy("user_id", "rank")
    current = None
    for row in lines.toLocalIterator():
        if row.user_id != current:
            current = row.user_id
            print("Movies recommended for you:", file=out)
        print(row.line, file=out)


def main(argv: list[str]) -> int:
    if len(argv) < 1 or argv[0] not in {"prepare", "recommend", "leaderboard", "ingest-ratings", "ingest-movies"}:
        print(USAGE, file=sys.stderr)
        return 1
    command, args = argv[0], argv[1:]
    expected = {"prepare": 3, "recommend": 2, "leaderboard": 3, "ingest-movies": 2}
    if (command in expected and len(args) != expected[command]) or \
            (command == "ingest-ratings" and len(args) not in (2, 3)) or \
            (command == "leaderboard" and args[0] not in {*REPORTS, "all"}):
        print(USAGE, file=sys.stderr)
        return 1
    spark = build_session(f"cinerank-{command}")
    try:
        if command == "prepare":
            ingest.prepare_data_folder(spark, args[0], args[1], args[2])
        elif command == "recommend":
            print_recommendations(spark, args[0], args[1])
        elif command == "leaderboard" and args[0] == "all":
            leaderboards.leaderboard_reports(spark, args[1], args[2])
        elif command == "leaderboard":
            REPORTS[args[0]](spark, args[1], output_dir=args[2]).count()
        elif command == "ingest-ratings":
            strict = len(args) == 3 and args[2] == "--strict"
            ingest.ingest_ratings(spark, args[0], output_dir=args[1], on_bad="fail" if strict else "drop")
        else:
            ingest.ingest_movies(spark, args[0], output_dir=args[1])
    except FileNotFoundError as err:
        print(str(err), file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
