"""Command line: ``python -m itemkin <job> ...``.

Each command reads raw files (text by default, or Parquet line tables with
``--format parquet``) and writes its output; outputs that already exist are
never overwritten.
"""

from __future__ import annotations

import argparse
import json

from itemkin.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="itemkin")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    sub = parser.add_subparsers(dest="job", required=True)

    for name in ("dump-to-ratings", "dump-to-dictionary", "dump-to-user-dictionary"):
        p = sub.add_parser(name, help="review dump files to headerless text output")
        p.add_argument("input")
        p.add_argument("output")
        p.add_argument("--min-reviews", type=int, default=2)
        p.add_argument("--format", default="text", choices=["text", "parquet"])

    for name in ("reviews-to-ratings", "reviews-to-dictionary"):
        p = sub.add_parser(name, help="review feed table to a ratings or dictionary table")
        p.add_argument("reviews")
        p.add_argument("output")
        p.add_argument("--min-reviews", type=int, default=2)

    p = sub.add_parser("reviews-to-similar-items", help="review feed and query list to published neighbours")
    p.add_argument("reviews")
    p.add_argument("queries", help="query-list table with line_no and line")
    p.add_argument("output_dir")
    p.add_argument("-k", type=int, default=10)

    p = sub.add_parser("train-item-factors", help="ratings files to an item vector table")
    p.add_argument("ratings")
    p.add_argument("output")
    p.add_argument("--format", default="text", choices=["text", "parquet"])

    p = sub.add_parser("ratings-to-similar-items", help="train on ratings files and answer a query list")
    for arg in ("ratings", "dictionary", "queries", "output"):
        p.add_argument(arg)
    p.add_argument("--rank", type=int, default=3)
    p.add_argument("--iterations", type=int, default=1)
    p.add_argument("--reg", type=float, default=0.01)
    p.add_argument("--seed", type=int, default=42)
    p.add_argument("-k", type=int, default=10)
    p.add_argument("--format", default="text", choices=["text", "parquet"])

    p = sub.add_parser("similar-items", help="answer a query list from given item vectors")
    for arg in ("queries", "dictionary", "factors", "output"):
        p.add_argument(arg)
    p.add_argument("-k", type=int, default=10)
    p.add_argument("--format", default="text", choices=["text", "parquet"])

    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    from itemkin.plans import dump_jobs, feed_jobs, similarity_jobs, training_jobs

    result = None
    if args.job == "dump-to-ratings":
        result = dump_jobs.run_dump_to_ratings(spark, args.input, args.output, args.min_reviews, args.format)
    elif args.job == "dump-to-dictionary":
        dump_jobs.run_dump_to_dictionary(spark, args.input, args.output, args.min_reviews, args.format)
    elif args.job == "dump-to-user-dictionary":
        dump_jobs.run_dump_to_user_dictionary(spark, args.input, args.output, args.min_reviews, args.format)
    elif args.job == "reviews-to-ratings":
        result = feed_jobs.run_reviews_to_ratings(spark, args.reviews, args.output, args.min_reviews)
    elif args.job == "reviews-to-dictionary":
        feed_jobs.run_reviews_to_dictionary(spark, args.reviews, args.output, args.min_reviews)
    elif args.job == "reviews-to-similar-items":
        result = training_jobs.run_reviews_to_similar_items(spark, args.reviews, args.queries, args.output_dir,
                                                            k=args.k)
    elif args.job == "train-item-factors":
        result = training_jobs.run_train_item_factors(spark, args.ratings, args.output, args.format)
    elif args.job == "ratings-to-similar-items":
        result = training_jobs.run_ratings_to_similar_items(
            spark, args.ratings, args.dictionary, args.queries, args.output, rank=args.rank,
            iterations=args.iterations, reg=args.reg, seed=args.seed, k=args.k, fmt=args.format)
    elif args.job == "similar-items":
        similarity_jobs.run_similar_items(spark, args.queries, args.dictionary, args.factors, args.output,
                                          k=args.k, fmt=args.format)
    if result is not None:
        print(json.dumps(result))


if __name__ == "__main__":
    main()
