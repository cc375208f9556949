"""Learned models with Spark MLlib: symbol clusters and a next-minute direction classifier."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.session import checkpoint_root

PROFILE_FEATURES = ["mean_daily_return", "daily_return_sd", "mean_realized_vol"]


def symbol_profiles(daily: DataFrame, volatility: DataFrame) -> DataFrame:
    """Per symbol: mean and spread of daily open-to-close returns, and mean realized volatility."""
    moves = daily.where(F.col("open") > 0).select(
        "symbol", "day", (F.col("close") / F.col("open") - 1).alias("daily_return"))
    per_symbol = moves.groupBy("symbol").agg(
        F.avg("daily_return").alias("mean_daily_return"),
        F.coalesce(F.stddev_samp("daily_return"), F.lit(0.0)).alias("daily_return_sd"),
        F.count(F.lit(1)).alias("days"))
    vol = volatility.groupBy("symbol").agg(F.coalesce(F.avg("realized_vol"), F.lit(0.0)).alias("mean_realized_vol"))
    return per_symbol.join(vol, "symbol", "inner")


def kmeans_symbol_clusters(profiles: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """Cluster symbols by their standardised return and volatility profile with k-means.

    Returns each symbol's features, its cluster and the distance to its
    cluster centre (in standardised units).
    """
    # One row per symbol: checkpoint it so fitting and scoring do not
    # recompute the profiles from the trade tape on every k-means pass.
    checkpoint_root(profiles.sparkSession)
    profiles = profiles.checkpoint()
    assembler = VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster", maxIter=20)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(profiles)
    centres = model.stages[-1].clusterCenters()
    scored = model.transform(profiles)
    centre_col = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    feats = vector_to_array("_features")
    dist = F.sqrt(F.aggregate(
        F.zip_with(feats, F.element_at(centre_col, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, v: acc + v))
    return scored.select("symbol", *PROFILE_FEATURES, F.col("cluster").cast("int").alias("cluster"),
                         dist.alias("distance"))


def direction_features(bars: DataFrame, returns: DataFrame, lags: int = 3) -> DataFrame:
    """Per minute bar: the last ``lags`` log returns, log volume and the next return's sign.

    Features look back within the same (symbol, day); the label is whether
    the next bar's return is positive, and null for the newest bar of a day, whose
    next return is what a user wants predicted.  A (symbol, day) holds at most
    1,440 bars, so these windows are bounded.
    """
    w = Window.partitionBy("symbol", F.to_date("bar_ts")).orderBy("bar_ts")
    joined = returns.join(bars.select("symbol", "bar_ts", "volume"), ["symbol", "bar_ts"], "inner")
    feats = joined.select(
        "symbol", "bar_ts",
        *[F.lag("log_return", i).over(w).alias(f"ret_{i}") for i in range(lags)],
        F.log1p(F.greatest(F.coalesce("volume", F.lit(0)), F.lit(0)).cast("double")).alias("log_volume"),
        F.lead("log_return", 1).over(w).alias("_next"),
    )
    cols = [f"ret_{i}" for i in range(lags)]
    return (feats.dropna(subset=cols)
            .withColumn("label", (F.col("_next") > 0).cast("double"))
            .drop("_next"))


def next_minute_direction_model(features: DataFrame, train_fraction: float = 0.8, seed: int = 11) -> DataFrame:
    """Train a logistic regression on the earlier days and score every bar.

    The split is by time: days up to the ``train_fraction`` quantile of days
    train the model, later days are held out.  Output: symbol, bar_ts, the
    split, the true label, the predicted label and the probability of a rise.
    """
    cols = [c for c in features.columns if c.startswith("ret_")] + ["log_volume"]
    # Training iterates over the features and scoring reads them again;
    # checkpoint them once to the shared checkpoint folder.
    checkpoint_root(features.sparkSession)
    features = features.checkpoint()
    days = features.select(F.to_date("bar_ts").alias("day")).distinct()
    ranked = days.select("day", F.percent_rank().over(Window.orderBy("day")).alias("_q"))
    split = features.join(ranked, F.to_date(features["bar_ts"]) == ranked["day"]).withColumn(
        "split", F.when(F.col("_q") <= train_fraction, F.lit("train")).otherwise(F.lit("test")))
    assembler = VectorAssembler(inputCols=cols, outputCol="_features")
    lr = LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[assembler, lr]).fit(split.where("split = 'train' AND label IS NOT NULL"))
    scored = model.transform(split)
    return scored.select("symbol", "bar_ts", "split", F.col("label").cast("int").alias("label"),
                         F.col("prediction").cast("int").alias("prediction"),
                         vector_to_array("probability")[1].alias("p_up"))
