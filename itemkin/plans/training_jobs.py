"""Training jobs: fit item and user vectors and use them.

Ratings come from the raw ratings files (first field item, second user,
third score; repeats all train) or are built from the review feed. Fitting
is Spark ML's distributed ALS; everything after it is DataFrame joins and the
blocked similarity scan.
"""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from itemkin.functions.keys import dense_numbers, string_key
from itemkin.functions.parsing import score_value
from itemkin.functions.vectors import dot
from itemkin.operators import model as als
from itemkin.operators.ratings import filter_min_support, usable_ratings
from itemkin.operators.recommend import solve_vectors
from itemkin.operators.similarity import DEFAULT_K, max_product_decoder, similar_items
from itemkin.plans.feed_jobs import feed_dictionary, feed_ratings
from itemkin.plans.lookup_jobs import query_lines, valid_dictionary, valid_ratings
from itemkin.plans.tables import load
from itemkin.session import checkpoint_root, scratch_path
from itemkin.sources import files
from itemkin.sources.sinks import committed_units, publish_version, unit_path, write_table, write_unit


def fit_rating_lines(spark: SparkSession, tables_dir: str, **params):
    ratings = valid_ratings(spark, tables_dir).select("item_key", "user_key", "score")
    return als.train_als(ratings, **params), ratings


def train_item_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One latent vector per item key of the valid ratings lines."""
    model, _ = fit_rating_lines(spark, tables_dir)
    return als.item_factors(model)


def user_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One latent vector per user key of the valid ratings lines."""
    model, _ = fit_rating_lines(spark, tables_dir)
    return als.user_factors(model)


def collision_free_factors(reviews: DataFrame, min_reviews: int = 2, **params) -> DataFrame:
    """One vector per product id, even where products share a key: ``product_id, item_key, n_ratings, features``.

    Products and users are trained under dense numbers of their ids instead of hashes.
    Ratings are distinct ``(product_id, user_id, score)`` texts.
    """
    checkpoint_root(reviews.sparkSession)
    triples = usable_ratings(reviews, score_col="score").select("product_id", "user_id", "score").distinct()
    ratings = filter_min_support(triples, min_reviews, key="product_id").checkpoint()
    products = dense_numbers(ratings, "product_id", "product_number").checkpoint()
    users = dense_numbers(ratings, "user_id", "user_number")
    numbered = ratings.join(products, "product_id").join(users, "user_id").select(
        F.col("product_number").cast("int").alias("item_key"), F.col("user_number").cast("int").alias("user_key"),
        score_value("score").alias("score"))
    trained = als.item_factors(als.train_als(numbered, **params)).withColumnRenamed("item_key", "product_number")
    counts = ratings.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return products.join(trained, "product_number").join(counts, "product_id").select(
        "product_id", string_key("product_id").alias("item_key"), "n_ratings", "features")


def train_collision_free_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product vectors of the feed, in which hash collisions merge no unrelated products."""
    return spark.read.parquet(publish_version(
        collision_free_factors(load(spark, tables_dir, "reviews")), scratch_path(spark, "product-vectors")))


def predict_training_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rated (item, user) pair with its ratings, mean score and the model's prediction."""
    model, ratings = fit_rating_lines(spark, tables_dir)
    pairs = ratings.groupBy("item_key", "user_key").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("score").alias("mean_score")
    )
    return als.predict_pairs(model, pairs).select("item_key", "user_key", "n_ratings", "mean_score", "predicted")


def als_holdout_error(spark: SparkSession, tables_dir: str, holdout_percent: int = 20,
                      seed: int = als.DEFAULT_SEED) -> DataFrame:
    """RMSE on held-out ratings: a seed-fixed 20% of distinct (item, user) pairs is held out."""
    ratings = valid_ratings(spark, tables_dir).select("item_key", "user_key", "score")
    held = F.pmod(F.xxhash64("item_key", "user_key", F.lit(seed)), F.lit(100)) < holdout_percent
    ratings = ratings.withColumn("held_out", held)
    train = ratings.where(~F.col("held_out"))
    test = ratings.where(F.col("held_out"))
    model = als.train_als(train, seed=seed)
    pred = als.predict_pairs(model, test)
    scored = F.col("predicted").isNotNull() & ~F.isnan("predicted")
    test_stats = pred.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(scored).alias("n_scored"),
        F.sqrt(F.avg(F.when(scored, (F.col("predicted") - F.col("score")) ** 2))).alias("rmse"),
    )
    n_train = train.agg(F.count(F.lit(1)).alias("n_train"))
    stacked = n_train.unionByName(test_stats, allowMissingColumns=True)
    return stacked.agg(
        F.max("n_train").alias("n_train"), F.max("n_test").alias("n_test"),
        F.max("n_scored").alias("n_scored"), F.max("rmse").alias("rmse"),
    ).select(
        F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"),
        F.coalesce("rmse", F.lit(0.0)).alias("rmse"),
    )


def fit_until_converged(ratings: DataFrame, state_path: str, tolerance: float = 1e-4, max_iterations: int = 20,
                        reg: float = als.DEFAULT_REG, **params) -> dict:
    """Train until an iteration changes the training error by less than ``tolerance``.

    Spark ML makes the first iteration. Each later one solves the users' vectors from
    the items' and then the items' from the users', and writes both to ``state_path`` with the error
    reached. A run that was stopped goes on after its last finished iteration, and a
    finished one returns its tables again. The number of iterations is thus also the number of
    passes over the ratings.
    Returns ``item_factors``, ``user_factors``, ``iterations`` and ``rmse``.
    """
    spark = ratings.sparkSession
    checkpoint_root(spark)
    ratings = ratings.select("item_key", "user_key", "score").checkpoint()

    def stored(table: str, iteration: int) -> DataFrame:
        return spark.read.parquet(unit_path(state_path, table, iteration, committed_units(spark, state_path)[iteration]))

    def save(iteration: int, items: DataFrame, users: DataFrame) -> None:
        items, users = (side.withColumn("features", F.col("features").cast("array<float>")).checkpoint()
                        for side in (items, users))
        scored = ratings.join(items, "item_key").join(
            users.withColumnRenamed("features", "user_features"), "user_key")
        error = F.sqrt(F.avg((dot("features", "user_features") - F.col("score")) ** 2)).alias("rmse")
        write_unit({"items": items, "users": users, "errors": scored.agg(error)}, state_path, iteration)

    done = len(committed_units(spark, state_path))
    if done == 0:
        model = als.train_als(ratings, iterations=1, reg=reg, stored=True, **params)
        save(1, als.item_factors(model), als.user_factors(model))
        done = 1
    errors = [stored("errors", i).first()["rmse"] for i in range(1, done + 1)]
    while done < max_iterations and (done == 1 or abs(errors[-1] - errors[-2]) >= tolerance):
        users = solve_vectors(ratings, stored("items", done), reg, skip_zero=False).checkpoint()
        items = solve_vectors(ratings, users, reg, solve="item_key", given="user_key", skip_zero=False)
        done += 1
        save(done, items, users)
        errors.append(stored("errors", done).first()["rmse"])
    return {"item_factors": stored("items", done), "user_factors": stored("users", done), "iterations": done,
            "rmse": errors[-1]}


def train_als_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item vectors trained until the training error stops improving (at most 20 iterations)."""
    return fit_until_converged(valid_ratings(spark, tables_dir), scratch_path(spark, "als-progress"))["item_factors"]


def run_train_als_converged(spark: SparkSession, rating_lines_path: str, output_dir: str,
                            fmt: str = "parquet") -> dict:
    """Publish item and user vector tables; report iterations and final training error.

    Started again after a failure it goes on where it stopped; after a success it publishes the same tables.
    """
    from itemkin.sources.lines import read_lines

    fitted = fit_until_converged(files.parse_rating_lines(read_lines(spark, rating_lines_path, fmt)),
                                 f"{output_dir}/_progress")
    for table in ("item_factors", "user_factors"):
        publish_version(fitted.pop(table), f"{output_dir}/{table}")
    return fitted


PARAMETER_GRID = {"rank": [3, 10], "maxIter": [1, 10], "regParam": [0.01, 0.1]}


def als_parameter_search(spark: SparkSession, tables_dir: str, folds: int = 3) -> DataFrame:
    """Cross-validated RMSE of each (rank, iterations, regularization) candidate; best marked."""
    ratings = valid_ratings(spark, tables_dir).select("item_key", "user_key", F.col("score").cast("float"),
        # All ratings of a pair are in one fold, so none is predicted from its own copy.
        F.pmod(F.xxhash64("item_key", "user_key"), F.lit(folds)).cast("int").alias("fold"))
    estimator = ALS(userCol="user_key", itemCol="item_key", ratingCol="score", seed=als.DEFAULT_SEED,
                    coldStartStrategy="drop", nonnegative=False, implicitPrefs=False)
    grid = (
        ParamGridBuilder()
        .addGrid(estimator.rank, PARAMETER_GRID["rank"])
        .addGrid(estimator.maxIter, PARAMETER_GRID["maxIter"])
        .addGrid(estimator.regParam, PARAMETER_GRID["regParam"])
        .build()
    )
    evaluator = RegressionEvaluator(metricName="rmse", labelCol="score", predictionCol="prediction")
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator,
                        numFolds=folds, foldCol="fold", seed=als.DEFAULT_SEED, parallelism=2)
    fitted = cv.fit(ratings)
    rows = []
    for params, metric in zip(grid, fitted.avgMetrics):
        named = {p.name: v for p, v in params.items()}
        rows.append((int(named["rank"]), int(named["maxIter"]), float(named["regParam"]), float(metric)))
    best = min(range(len(rows)), key=lambda i: rows[i][3])
    table = [(r[0], r[1], r[2], r[3], i == best) for i, r in enumerate(rows)]
    return spark.createDataFrame(
        table, "rank int, iterations int, regularization double, cv_rmse double, best boolean"
    )


def ratings_to_similar_items(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, **params) -> DataFrame:
    """Train on the ratings files, then answer the query list through the dictionary files."""
    model, _ = fit_rating_lines(spark, tables_dir, **params)
    valid = valid_dictionary(spark, tables_dir)
    return similar_items(
        files.distinct_queries(query_lines(spark, tables_dir)),
        files.winning_dictionary_lines(valid),
        files.decode_table(valid),
        als.item_factors(model),
        k=k,
    )


def feed_neighbours(reviews: DataFrame, query_table: DataFrame, k: int = DEFAULT_K, **params):
    """Feed → ratings and dictionary → ALS → neighbours. Returns all four frames."""
    ratings = feed_ratings(reviews)
    dictionary = feed_dictionary(reviews)
    typed = ratings.select("item_key", "user_key", F.col("score_text").try_cast("double").alias("score"))
    model = als.train_als(typed, **params)
    factors = als.item_factors(model)
    product_keys = dictionary.select("product_id", "item_key")
    neighbours = similar_items(files.distinct_queries(query_table), product_keys,
                               max_product_decoder(dictionary), factors, k=k)
    return ratings, dictionary, factors, neighbours


def reviews_to_similar_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end from the review feed to each query's ten similar products."""
    _, _, _, neighbours = feed_neighbours(load(spark, tables_dir, "reviews"), query_lines(spark, tables_dir))
    return neighbours


def checkpointed_ratings(lines: DataFrame, observation: Observation) -> DataFrame:
    """Valid ratings written once to the checkpoint folder; line counts land in ``observation``.

    Training reads its input several times; the checkpoint makes that one
    pass over the raw files, and the counts come from the same pass.
    """
    checkpoint_root(lines.sparkSession)
    return files.observed_rating_lines(lines, observation).select("item_key", "user_key", "score").checkpoint()


def run_train_item_factors(spark: SparkSession, rating_lines_path: str, output_path: str, fmt: str = "text",
                           **params) -> dict:
    """Fit ALS on ratings files and write ``item_key, features`` as a table.

    Returns how many lines were read and rejected; raises ``EmptyRatingsError``
    when no line is valid.
    """
    from itemkin.sources.lines import read_lines

    obs = Observation("rating_lines")
    ratings = checkpointed_ratings(read_lines(spark, rating_lines_path, fmt), obs)
    model = als.train_als(ratings, stored=True, **params)
    write_table(als.item_factors(model), output_path)
    return dict(obs.get)


def run_ratings_to_similar_items(spark: SparkSession, rating_lines_path: str, dictionary_path: str,
                                 query_path: str, output_path: str, rank: int = als.DEFAULT_RANK,
                                 iterations: int = als.DEFAULT_ITERATIONS, reg: float = als.DEFAULT_REG,
                                 seed: int = als.DEFAULT_SEED, k: int = DEFAULT_K, fmt: str = "text") -> dict:
    """Train on ratings files, answer a query list, write neighbours as CSV with a header.

    Returns how many ratings lines were read and rejected.
    """
    from itemkin.sources.lines import read_lines
    from itemkin.sources.sinks import write_with_header

    obs = Observation("rating_lines")
    ratings = checkpointed_ratings(read_lines(spark, rating_lines_path, fmt), obs)
    model = als.train_als(ratings, rank=rank, iterations=iterations, reg=reg, seed=seed, stored=True)
    valid = files.read_dictionary(spark, dictionary_path, fmt)
    neighbours = similar_items(files.read_queries(spark, query_path, fmt), files.winning_dictionary_lines(valid),
                               files.decode_table(valid), als.item_factors(model), k=k)
    write_with_header(neighbours, output_path)
    return dict(obs.get)


def run_reviews_to_similar_items(spark: SparkSession, reviews_path: str, query_path: str, output_dir: str,
                                 k: int = DEFAULT_K) -> dict:
    """Write ratings, dictionary, item vectors and neighbours; neighbours are published atomically."""
    reviews = spark.read.parquet(reviews_path)
    queries = files.query_line_table(spark.read.parquet(query_path))
    ratings, dictionary, factors, neighbours = feed_neighbours(reviews, queries, k=k)
    write_table(ratings, f"{output_dir}/ratings")
    write_table(dictionary, f"{output_dir}/dictionary")
    write_table(factors, f"{output_dir}/item_factors")
    return {"neighbours": publish_version(neighbours, f"{output_dir}/neighbours")}
