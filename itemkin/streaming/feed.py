"""Continuous jobs over the review feed, the dump folder and the query list.

Every job is a Structured Streaming query whose sink is ``foreachBatch``:
each micro-batch writes its output as one *unit* (folder per table plus a
done-marker named by the epoch id). Spark's checkpoint records source
progress and operator state; the markers make replays of an epoch after a
restart add nothing. Readers union the marked units, and for tables updated
in place (running counts) keep the newest row per key.

Deduplication and running per-key aggregates use Spark's state store.
Thresholds that must release an earlier row when a key qualifies (ratings,
dictionary) deduplicate first, keyed by the full row so a hot key is spread
over many tasks, and then keep one small state per key or group of keys with
``applyInPandasWithState``. Daily counts need distinct products per day, a
set per key; those pairs are kept as a month-partitioned table, and each
micro-batch reads only the months it touches.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from itemkin.functions.keys import string_key
from itemkin.functions.parsing import is_anonymous
from itemkin.operators.item_index import build_index, indexed_top_k
from itemkin.operators.similarity import DEFAULT_K, attach_status, decode_items, query_vectors, resolve_queries
from itemkin.operators.ratings import RATING_COLUMNS, usable_ratings
from itemkin.plans.incremental_jobs import TRIPLE_SCHEMA
from itemkin.plans.reports import utc_day, utc_hour
from itemkin.session import checkpoint_root
from itemkin.sources import files
from itemkin.sources.dump import records_from_lines
from itemkin.sources.feed import REVIEWS_SCHEMA, review_schema
from itemkin.sources.lines import LINES_SCHEMA
from itemkin.sources.sinks import committed_units, list_names, make_folder, read_shared, read_units, write_unit

WEEK_SECONDS = 7 * 86400

# The per-key state functions run in Python workers; shipping this module's
# code with the task means executors need only pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def review_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """The feed as a stream of Parquet files, oldest files first."""
    return (
        spark.readStream.schema(REVIEWS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )


def line_stream(spark: SparkSession, source_dir: str, schema: str = LINES_SCHEMA,
                files_per_trigger: int = 1) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep operator state in RocksDB unless the session already chose a provider.

    Deduplication of review ids keeps one entry per review for good (late
    copies must still be recognised); RocksDB keeps that on local disk and
    checkpoints it incrementally instead of holding it in executor memory.
    The provider is fixed when a query first starts, so this must run before.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if spark.conf.get(key, default) == default:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def run_units(stream: DataFrame, root: str, process: Callable[[DataFrame, int], dict[str, DataFrame] | None],
              output_mode: str = "append", once: bool = True,
              partitions: dict[str, list[str]] | None = None) -> StreamingQuery:
    """Run ``stream`` with each micro-batch turned into tables by ``process`` and written as a unit.

    With ``once`` the query processes everything available and stops
    (``availableNow``); otherwise it keeps running until stopped.
    """
    def sink(batch: DataFrame, epoch_id: int) -> None:
        if epoch_id in committed_units(batch.sparkSession, root):
            return
        parts = process(batch, epoch_id)
        if parts:
            write_unit(parts, root, epoch_id, partitions)

    use_disk_backed_state(stream.sparkSession)
    checkpoint_root(stream.sparkSession)  # micro-batches cut lineage with checkpoint()
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .foreachBatch(sink)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def latest_per_key(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Newest version (highest epoch) of each key's row."""
    latest = F.max_by(F.struct(*columns), F.col("epoch"))
    return df.groupBy(*keys).agg(latest.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in columns])


# Exactly-once review table -------------------------------------------------------

def feed_dedupe(spark: SparkSession, source_dir: str, root: str, once: bool = True,
                files_per_trigger: int = 1) -> DataFrame:
    """Append each review once, however often and however late it is delivered."""
    stream = review_stream(spark, source_dir, files_per_trigger).dropDuplicates(["review_id"])
    run_units(stream, root, lambda batch, epoch: {"reviews": batch}, once=once)
    return read_units(spark, root, "reviews", REVIEWS_SCHEMA)


# Dump ingestion ------------------------------------------------------------------

INGEST_FIELDS = [("product/productId", "product_id"), ("review/userId", "user_id"),
                 ("review/score", "score_text"), ("review/time", "time_text")]
INGEST_SCHEMA = ("file_name string, first_line_no bigint, product_id string, user_id string, "
                 "score_text string, review_time bigint")


def dump_ingest(spark: SparkSession, source_dir: str, root: str, once: bool = True,
                files_per_trigger: int = 1) -> DataFrame:
    """Parse dump files as they land (whole files; records never span files)."""
    from itemkin.functions.parsing import integer_text

    def process(batch: DataFrame, epoch: int):
        recs = records_from_lines(batch, INGEST_FIELDS)
        return {"records": recs.select("file_name", "first_line_no", "product_id", "user_id", "score_text",
                                       integer_text("time_text").alias("review_time"))}

    run_units(line_stream(spark, source_dir, files_per_trigger=files_per_trigger), root, process, once=once)
    return read_units(spark, root, "records", INGEST_SCHEMA)


# Ratings and dictionary ----------------------------------------------------------

#: Items are dealt to so many groups. A group has one state entry and costs one Python call per micro-batch.
ITEM_GROUPS = 256


def _release_ratings(key, batches, state):
    """Hold each item's first distinct triple back until a second one arrives.

    The state of a group of items is the keys of those released so far and, as three
    columns, the held triples of the others. Rows are taken chunk by chunk, so that a hot item
    doesn't have to fit in memory.
    """
    released, *columns = state.get if state.exists else ([], [], [], [])
    released = set(released)
    held = pd.DataFrame(dict(zip(RATING_COLUMNS, columns))).astype({"item_key": "int32", "user_key": "int32"})
    for rows in batches:
        rows = pd.concat([held, rows[RATING_COLUMNS]], ignore_index=True)
        out = rows["item_key"].isin(released) | rows["item_key"].duplicated(keep=False)
        released.update(rows.loc[out, "item_key"].tolist())
        held = rows[~out]
        yield rows[out]
    state.update((list(released), *(held[c].tolist() for c in RATING_COLUMNS)))


def _release_products(key, batches, state):
    rows = pd.concat(list(batches), ignore_index=True)
    seen = state.get[0] if state.exists else 0
    total = min(2, seen + len(rows))
    state.update((total,))
    if seen < 2 <= total:
        yield pd.DataFrame({"product_id": [key[0]]})
    else:
        yield pd.DataFrame({"product_id": pd.Series([], dtype=object)})


def ratings_stream(spark: SparkSession, source_dir: str, root: str, once: bool = True,
                   files_per_trigger: int = 1) -> DataFrame:
    """Maintain the training ratings continuously; ends equal to the batch job.

    Distinct triples come from ``dropDuplicates`` on the triple, whose state
    is spread by the triple's hash, so a hot item costs no single task more
    than its share. Behind it, the first triple of an item is held back until a
    second one arrives. That state is kept per group of items, as a call for every item
    of a micro-batch would take most of the time.
    """
    triples = (
        usable_ratings(review_stream(spark, source_dir, files_per_trigger), score_col="score")
        .select(string_key("product_id").alias("item_key"), string_key("user_id").alias("user_key"),
                F.col("score").alias("score_text"))
        .dropDuplicates(RATING_COLUMNS)
    )
    grouped = triples.withColumn("item_group", F.pmod(F.xxhash64("item_key"), F.lit(ITEM_GROUPS)))
    released = grouped.groupBy("item_group").applyInPandasWithState(
        _release_ratings, TRIPLE_SCHEMA,
        "released array<int>, item_keys array<int>, user_keys array<int>, score_texts array<string>", "append",
        GroupStateTimeout.NoTimeout,
    )
    run_units(released, root, lambda batch, epoch: {"ratings": batch}, once=once)
    return read_units(spark, root, "ratings", TRIPLE_SCHEMA)


DICT_SCHEMA = "item_key int, product_id string"


def dictionary_stream(spark: SparkSession, source_dir: str, root: str, once: bool = True,
                      files_per_trigger: int = 1) -> DataFrame:
    """Add a product to the dictionary when it reaches two distinct named reviews.

    ``(product, review_id)`` pairs are deduplicated in the state store; per
    product only a count capped at two is kept, and the product is emitted
    once, when the count reaches two.
    """
    named = (
        review_stream(spark, source_dir, files_per_trigger)
        .where(F.col("product_id").isNotNull() & ~is_anonymous("user_id"))
        .select("product_id", "review_id")
        .dropDuplicates(["product_id", "review_id"])
    )
    added = named.groupBy("product_id").applyInPandasWithState(
        _release_products, "product_id string", "seen int", "append", GroupStateTimeout.NoTimeout
    )

    def process(batch: DataFrame, epoch: int):
        return {"dictionary": batch.select(string_key("product_id").alias("item_key"), "product_id")}

    run_units(added, root, process, once=once)
    return read_units(spark, root, "dictionary", DICT_SCHEMA)


# Running counts ------------------------------------------------------------------

COUNTS_SCHEMA = "product_id string, n_reviews bigint, n_named bigint, last_review timestamp, epoch bigint"


def review_counts_stream(spark: SparkSession, source_dir: str, root: str, once: bool = True,
                         files_per_trigger: int = 1) -> DataFrame:
    """Running review counts per product; copies are dropped by the state store first."""
    stream = (
        review_stream(spark, source_dir, files_per_trigger)
        .dropDuplicates(["review_id"])
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count_if(~is_anonymous("user_id")).alias("n_named"),
            F.max("review_time").alias("last_review"),
        )
    )
    run_units(stream, root, lambda batch, epoch: {"counts": batch.withColumn("epoch", F.lit(epoch))},
              output_mode="update", once=once)
    counts = read_units(spark, root, "counts", COUNTS_SCHEMA)
    return latest_per_key(counts, ["product_id"], ["n_reviews", "n_named", "last_review"])


# Daily counts with a late side output --------------------------------------------

PAIRS_SCHEMA = "day date, product_id string, month date"
#: A micro-batch writes a month's new pairs as so many files at most, since all later ones list them.
MONTH_FILES = 4
DELTAS_SCHEMA = "day date, n_reviews bigint, n_products bigint"
LATE_SCHEMA = "review_id bigint, product_id string, review_time timestamp, ingested_at timestamp, days_late int"


def _micros_after_day_end(posted: str = "review_time", arrived: str = "ingested_at"):
    """Microseconds from the end of the posting day (UTC) to arrival."""
    day_end = (F.floor(F.unix_seconds(posted) / 86400) + 1) * 86400
    return F.unix_micros(arrived) - day_end * 1_000_000


def _pairs_of_days(spark: SparkSession, root: str, days: DataFrame) -> DataFrame:
    """Known (day, product) pairs of the given days.

    The pairs table is partitioned by month; the semi join on the touched
    months lets dynamic partition pruning skip every other month.
    """
    known = read_shared(spark, root, "pairs", PAIRS_SCHEMA)
    months = days.select(F.trunc("day", "month").alias("month")).distinct()
    return known.join(months, "month", "left_semi").join(days, "day", "left_semi").select("day", "product_id")


def daily_counts_stream(spark: SparkSession, source_dir: str, root: str, once: bool = True,
                        files_per_trigger: int = 1) -> None:
    """Per posting day, on-time reviews and products; later arrivals go to a side table.

    A review is on time when it arrives at most seven days after its posting
    day ends. Copies are dropped by the state store before the sink, so each
    micro-batch sees every review once: it writes additive per-day review
    counts, the late reviews, and the (day, product) pairs not seen before,
    looking up only the months it touches in a month-partitioned table.
    """
    stream = review_stream(spark, source_dir, files_per_trigger).select(
        "review_id", "product_id", "review_time", "ingested_at").dropDuplicates(["review_id"])

    def process(batch: DataFrame, epoch: int):
        lateness = _micros_after_day_end()
        rows = batch.withColumn("late", lateness > WEEK_SECONDS * 1_000_000).checkpoint()
        on_time = rows.where(~F.col("late")).select(utc_day("review_time").alias("day"), "product_id")
        late = rows.where(F.col("late")).select(
            "review_id", "product_id", "review_time", "ingested_at",
            F.floor(lateness / 86_400_000_000).cast("int").alias("days_late"),
        )
        pairs = on_time.where(F.col("product_id").isNotNull()).distinct()
        known = _pairs_of_days(spark, root, pairs.select("day").distinct())
        new_pairs = (
            pairs.join(known, ["day", "product_id"], "left_anti")
            .withColumn("month", F.trunc("day", "month"))
            .repartition("month", F.pmod(F.xxhash64("product_id"), F.lit(MONTH_FILES)))
            .checkpoint()
        )
        reviews = on_time.groupBy("day").agg(F.count(F.lit(1)).alias("n_reviews"))
        products = new_pairs.groupBy("day").agg(F.count(F.lit(1)).alias("n_products"))
        deltas = reviews.join(products, "day", "full").select(
            "day", F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"),
            F.coalesce("n_products", F.lit(0)).alias("n_products"),
        )
        horizon = rows.agg(F.max("ingested_at").alias("horizon"))
        return {"deltas": deltas, "late": late, "pairs": new_pairs, "horizon": horizon}

    run_units(stream, root, process, once=once, partitions={"pairs": ["month"]})


def daily_counts_table(spark: SparkSession, root: str) -> DataFrame:
    deltas = read_units(spark, root, "deltas", DELTAS_SCHEMA)
    return deltas.groupBy("day").agg(
        F.sum("n_reviews").cast("bigint").alias("n_reviews"), F.sum("n_products").cast("bigint").alias("n_products")
    )


def closed_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Only the days that can no longer change: the feed has arrived a week past their end."""
    horizon = read_units(spark, root, "horizon", "horizon timestamp").agg(F.max("horizon")).scalar()
    closes = (F.unix_date("day") + 1) * 86400 + WEEK_SECONDS
    return daily_counts_table(spark, root).where(F.unix_seconds(horizon) > closes)


# Daily counts, each day once -------------------------------------------------------

CLOSED_SCHEMA = "day date, closes_at timestamp, n_reviews bigint, n_products bigint, flushed boolean"
#: From the beginning of a posting day until it closes, a week after its end.
OPEN_SECONDS = 86400 + WEEK_SECONDS
#: Tasks that one day's products are dealt to.
DAY_SHARDS = 16
#: Arrival time of the row that ends the feed. A watermark beyond half of it can't come from a review.
END_OF_FEED_SECONDS = 200_000_000_000


def _count_until_closed(key, batches, state):
    """Count one shard of a posting day, and emit it when the watermark says that the day has closed.

    The watermark trails the newest arrival by as long as a day is open, so it passes
    the beginning of a day when an arrival passes the day's closing time.
    """
    begins_ms = int(key[0]) * 86_400_000
    watermark_ms = state.getCurrentWatermarkMs()
    n_reviews, products = state.get if state.exists else (0, [])
    if not state.hasTimedOut:
        if not state.exists and watermark_ms > begins_ms:
            return  # the day was emitted before these rows came
        rows = pd.concat(list(batches), ignore_index=True)
        n_reviews += len(rows)
        products = sorted({*products, *rows["product_id"].dropna()})
        if watermark_ms <= begins_ms:
            state.update((n_reviews, products))
            state.setTimeoutTimestamp(max(begins_ms, watermark_ms + 1))
            return
    state.remove()
    yield pd.DataFrame({"day_no": [key[0]], "n_reviews": [n_reviews], "n_products": [len(products)],
                        "flushed": [watermark_ms > END_OF_FEED_SECONDS * 500]})


def closed_days_stream(spark: SparkSession, source_dir: str, root: str, ended: bool = False,
                       once: bool = True, files_per_trigger: int = 1) -> DataFrame:
    """Each posting day's on-time reviews and products, emitted once, when the day has closed.

    Reviews arrive in order, give or take ``OPEN_SECONDS``. A day closes when something arrives
    more than a week after its end; a review that arrives later never counts. Until then its
    counts are keyed state with a timer, and they are dropped when the day is emitted, as are the ids by which
    copies are recognised. A day's products are dealt to several keys, whose timers
    run out in the same micro-batch, and the sink adds them up to one row.

    ``ended`` says that the feed is complete: after the remaining files are read, a last row
    moves the watermark past every timer, which emits the days that are still open, marked
    ``flushed``. Anything that arrives after that is late.
    """
    marks = f"{root}/ended"
    make_folder(spark, marks)
    arrived = F.timestamp_millis(F.ceil(F.unix_micros("ingested_at") / 1000))  # watermarks have whole milliseconds
    day_no = F.floor(F.unix_seconds("review_time") / 86400).cast("int")
    reviews = (
        review_stream(spark, source_dir, files_per_trigger).unionByName(review_stream(spark, marks))
        .select("review_id", "product_id", day_no.alias("day_no"), arrived.alias("arrived"),
                (_micros_after_day_end() <= WEEK_SECONDS * 1_000_000).alias("on_time"))
        .withWatermark("arrived", f"{OPEN_SECONDS} seconds")
        .dropDuplicatesWithinWatermark(["review_id"])
        .where("on_time")
        .select("day_no", F.pmod(F.xxhash64("product_id"), F.lit(DAY_SHARDS)).cast("int").alias("shard"), "product_id",
                "arrived")
    )
    counted = reviews.groupBy("day_no", "shard").applyInPandasWithState(
        _count_until_closed, "day_no int, n_reviews bigint, n_products bigint, flushed boolean",
        "n_reviews bigint, products array<string>", "append", GroupStateTimeout.EventTimeTimeout)

    def process(batch: DataFrame, epoch: int):
        days = batch.groupBy("day_no").agg(F.sum("n_reviews").alias("n_reviews"), F.sum("n_products").alias("n_products"),
                                           F.max("flushed").alias("flushed"))
        closes = F.timestamp_seconds(F.col("day_no").cast("bigint") * 86400 + OPEN_SECONDS)
        return {"closed": days.select(F.date_from_unix_date("day_no").alias("day"), closes.alias("closes_at"),
                                      "n_reviews", "n_products", "flushed")}

    run_units(counted, root, process, once=once)
    if ended and once:
        if not list_names(spark, marks):
            last = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in review_schema()])
            last.withColumn("ingested_at", F.timestamp_seconds(F.lit(END_OF_FEED_SECONDS))).write.mode("append").parquet(marks)
        run_units(counted, root, process)
    return read_units(spark, root, "closed", CLOSED_SCHEMA)


def late_reviews_table(spark: SparkSession, root: str) -> DataFrame:
    return read_units(spark, root, "late", LATE_SCHEMA)


# Hourly trending products --------------------------------------------------------

HOURLY_SCHEMA = "hour timestamp, product_id string, n_reviews bigint, epoch bigint"


def hourly_top_stream(spark: SparkSession, source_dir: str, root: str, top: int = 5,
                      once: bool = True, files_per_trigger: int = 1) -> DataFrame:
    """Per arrival hour, the products receiving the most first deliveries.

    Copies are dropped by review id (kept for good, so a redelivery months
    later is still recognised). Counts are kept per one-hour window of
    ``ingested_at``. There is no watermark: a review counts in its hour however
    far out of order it arrives, and the state keeps one number per hour and
    product.
    """
    stream = (
        review_stream(spark, source_dir, files_per_trigger)
        .dropDuplicates(["review_id"])
        .where(F.col("product_id").isNotNull())
        .groupBy(F.window("ingested_at", "1 hour").alias("w"), "product_id")
        .agg(F.count(F.lit(1)).alias("n_reviews"))
        .select(F.col("w.start").alias("hour"), "product_id", "n_reviews")
    )
    run_units(stream, root, lambda batch, epoch: {"hourly": batch.withColumn("epoch", F.lit(epoch))},
              output_mode="update", once=once)
    counts = latest_per_key(read_units(spark, root, "hourly", HOURLY_SCHEMA), ["hour", "product_id"],
                            ["n_reviews"])
    w = Window.partitionBy("hour").orderBy(F.desc("n_reviews"), F.asc("product_id"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        "hour", "rank", "product_id", "n_reviews"
    )


# Query answering -----------------------------------------------------------------

ANSWER_SCHEMA = "query_id string, rank int, item_key int, product_id string, similarity double"
QUERY_LINE_SCHEMA = "line_no bigint, line string"


def query_answers_stream(spark: SparkSession, source_dir: str, dictionary_lines: DataFrame,
                         factors: DataFrame, root: str, k: int = DEFAULT_K, once: bool = True,
                         files_per_trigger: int = 1) -> DataFrame:
    """Answer each new query once, from fixed dictionary files and item vectors.

    Both are prepared once and not for every micro-batch: the dictionary is stored in
    the form of its lookups, and the vectors are indexed.
    """
    checkpoint_root(spark)
    valid = files.parse_dictionary_lines(dictionary_lines)
    product_keys = files.winning_dictionary_lines(valid).checkpoint()
    decoder = files.decode_table(valid).checkpoint()
    index = build_index(factors)

    def process(batch: DataFrame, epoch: int):
        answered = read_units(spark, root, "answered", "query_id string")
        fresh = files.distinct_queries(files.query_line_table(batch)).join(answered, "query_id", "left_anti")
        fresh = fresh.checkpoint()
        status = attach_status(resolve_queries(fresh, product_keys), factors)
        return {"answered": fresh, "answers": decode_items(indexed_top_k(index, query_vectors(status), k), decoder)}

    run_units(line_stream(spark, source_dir, QUERY_LINE_SCHEMA, files_per_trigger), root, process, once=once)
    return read_units(spark, root, "answers", ANSWER_SCHEMA)
