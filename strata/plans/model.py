"""Rating model: viewer and movie factors learned by alternating least squares (Spark ML).

Ids are text in the star; ALS needs integers, so each distinct id is numbered (exact text,
'0123' and '123' stay apart) by a distributed dense numbering rather than an indexer that
gathers every id on the driver. Ratings without a rate are not evidence and are left out of
training. Held-out rows are a deterministic hash split of the viewer/movie pair, so the held-out
pairs are really unseen by the model. Where ALS has no factors for a side (a cold start), the
prediction falls back to the movie's mean, then to the global mean, so every row is scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.ranking import dense_ids
from strata.session import read_table


# Largest int id: numbering never reaches it, so no factor exists for it.
UNSEEN_ID = 2**31 - 1


def split_pairs(ratings: DataFrame, test_share: float = 0.1, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Deterministic train/test split on the (userid, movieid) pair."""
    u = F.pmod(F.xxhash64(F.lit(seed), "userid", "movieid"), F.lit(10_000)) / 10_000.0
    marked = ratings.withColumn("_u", u)
    return (marked.where(F.col("_u") >= test_share).drop("_u"),
            marked.where(F.col("_u") < test_share).drop("_u"))


def fit_and_predict(train: DataFrame, test: DataFrame, rank: int = 10, reg: float = 0.1,
                    iterations: int = 10, seed: int = 7) -> DataFrame:
    """Fit ALS on ``train`` and score ``test``: ``(userid, movieid, rate, prediction)``."""
    from pyspark.ml.recommendation import ALS

    rated = train.where(F.col("rate").isNotNull())
    users = dense_ids(rated, "userid", "u").withColumn("u", F.col("u").cast("int"))
    movies = dense_ids(rated, "movieid", "m").withColumn("m", F.col("m").cast("int"))

    def indexed(df: DataFrame) -> DataFrame:
        # Ids unseen in training get a number no factor has, so ALS leaves them unscored.
        unseen = F.lit(UNSEEN_ID)
        return (df.join(users, "userid", "left").join(movies, "movieid", "left")
                .withColumn("u", F.coalesce("u", unseen)).withColumn("m", F.coalesce("m", unseen))
                .withColumn("r", F.col("rate").cast("float")))

    als = ALS(userCol="u", itemCol="m", ratingCol="r", rank=rank, regParam=reg,
              maxIter=iterations, seed=seed, coldStartStrategy="nan", nonnegative=False)
    model = als.fit(indexed(rated))
    scored = model.transform(indexed(test))
    movie_mean = rated.groupBy("movieid").agg(F.avg("rate").alias("movie_mean"))
    global_mean = rated.agg(F.avg("rate")).scalar()
    pred = F.when(~F.isnan("prediction"), F.col("prediction").cast("double"))
    return scored.join(movie_mean, "movieid", "left").select(
        "userid", "movieid", "rate",
        F.least(F.greatest(F.coalesce(pred, F.col("movie_mean"), global_mean), F.lit(1.0)),
                F.lit(5.0)).alias("prediction"))


def rmse(scored: DataFrame) -> DataFrame:
    """Root mean squared error over scored rows with a known rate."""
    return scored.where(F.col("rate").isNotNull()).agg(
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rate"), 2))).alias("rmse"))


def run_rating_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Predicted rates for held-out (viewer, movie) pairs of the ``ratings`` table."""
    train, test = split_pairs(read_table(spark, root, "ratings"))
    return fit_and_predict(train, test)
