"""Ratings, dictionary and query files read from text, with dirty lines."""

from __future__ import annotations

import os

from itemkin.functions.parsing import is_valid_score
from itemkin.sources.files import (
    read_dictionary,
    read_queries,
    read_ratings,
    rating_lines_quarantine,
    winning_dictionary_lines,
)
from itemkin.sources.lines import read_text_lines
from itemkin.sources.sinks import write_headerless

# Made-up ratings lines: valid ones, and one of each kind of defect.
RATING_LINES = [
    "-2117397969,2064,5.0",     # valid
    "-2117397969,2064,5.0",     # repeated verbatim: both kept
    " 12 , -7 , 4 ,extra",      # padding and a fourth field: valid
    "",                         # blank
    "   ",                      # blank
    "1,2",                      # too few fields
    "9999999999,1,5.0",         # key beyond 32 bits
    "1,A1B2C3D4E5F6G7,5.0",     # user id in place of its key
    "1,2,NaN",                  # not a finite decimal
    "1,2,",                     # missing score
    "3,4,5",                    # score without decimals: valid
]

DICTIONARY_LINES = [
    "-2117397969,B000000001",
    "B000000002,-2117397968",   # columns swapped
    "",
    "5,B000000003,extra",       # third column ignored
    "6, B000000004",            # product kept exactly, with its space
    "7,B000000003",             # the later line wins for this product
]


def write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines) + "\n")
    return folder


def test_ratings_lines_and_quarantine(spark, scratch):
    folder = write(os.path.join(scratch, "ratings"), "part-00000", RATING_LINES)
    rows = sorted(map(tuple, read_ratings(spark, folder).collect()))
    assert rows == [(-2117397969, 2064, 5.0), (-2117397969, 2064, 5.0), (3, 4, 5.0), (12, -7, 4.0)]
    reasons = {r["line_no"]: r["reason"] for r in rating_lines_quarantine(read_text_lines(spark, folder)).collect()}
    assert reasons == {4: "blank", 5: "blank", 6: "too_few_fields", 7: "bad_item_key", 8: "bad_user_key",
                       9: "bad_score", 10: "bad_score"}


def test_dictionary_and_queries(spark, scratch):
    folder = write(os.path.join(scratch, "dict"), "id_dict.txt", DICTIONARY_LINES)
    valid = read_dictionary(spark, folder)
    assert sorted((r["item_key"], r["product_id"]) for r in valid.collect()) == [
        (-2117397969, "B000000001"), (5, "B000000003"), (6, " B000000004"), (7, "B000000003")]
    winning = {r["product_id"]: r["item_key"] for r in winning_dictionary_lines(valid).collect()}
    assert winning["B000000003"] == 7
    qfolder = write(os.path.join(scratch, "queries"), "items.txt", ["B000000001", "", " B000000001 ", "b000000001",
                                                                   "B000000001", "   "])
    assert sorted(r["query_id"] for r in read_queries(spark, qfolder).collect()) == [
        "   ", " B000000001 ", "B000000001", "b000000001"]


def test_command_line_dump_to_dictionary(spark, scratch):
    from itemkin.__main__ import main

    folder = write(os.path.join(scratch, "dump"), "d.txt", [
        "product/productId: B1", "review/userId: A1", "review/score: 5.0", "",
        "product/productId: B1", "review/userId: A2", "review/score: 4.0", "",
        "product/productId: B2", "review/userId: unknown", "review/score: 4.0", "",
    ])
    out = os.path.join(scratch, "out")
    main(["dump-to-dictionary", folder, out])
    rows = [line.strip() for name in os.listdir(out) if name.startswith("part-") for line in open(os.path.join(out, name))]
    assert rows == ["2095,B1"]


def test_command_line_reviews_to_ratings(spark, data_root, scratch):
    from itemkin.__main__ import main
    from itemkin.plans.feed_jobs import feed_ratings

    reviews = f"{data_root}/sf0.001/reviews.parquet"
    out = os.path.join(scratch, "ratings")
    main(["reviews-to-ratings", reviews, out])
    written = {tuple(r) for r in spark.read.parquet(out).collect()}
    assert written == {tuple(r) for r in feed_ratings(spark.read.parquet(reviews)).collect()}


def test_headerless_files_keep_values_exactly(spark, scratch):
    path = os.path.join(scratch, "out")
    rows = [(1, " 5.0 "), (2, 'a"b'), (3, "5.0"), (4, None)]
    write_headerless(spark.createDataFrame(rows, "item_key int, text string"), path)
    assert sorted(r[0] for r in spark.read.text(path).collect()) == ["1, 5.0 ", '2,a"b', "3,5.0", "4,"]


def test_scores_beyond_a_double_or_with_a_line_break_are_not_numbers(spark):
    texts = spark.createDataFrame([("9" * 400,), ("5.0\n",), (" 5.0 ",)], "t string")
    assert [r[0] for r in texts.select(is_valid_score("t")).collect()] == [False, False, True]
