"""Learning a movie's reception from its localization profile.

Features per kept movie: version count, distinct regions and languages,
localized versions, runtime (with a missing flag), decade of release and its
genres as a bag of tokens. Movies are split into training and held-out sets by
a hash of their id, so the split is the same on every run. Training and
scoring are distributed Spark ML jobs; the result holds a prediction for every
rated movie and which set it belongs to.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcube.functions.numeric import decade_or_unknown
from reelcube.plans.reports import per_title_versions
from reelcube.plans.warehouse import ReportView, is_kept_runtime, is_movie
from reelcube.sources.raw import RawTables

# One movie in this many is held out for evaluation.
HOLDOUT_MODULUS = 5
# No genre is left out of the vocabulary.
ALL_GENRES = 2**31 - 1
NUMERIC_FEATURES = [
    "localization_count",
    "num_regions",
    "num_languages",
    "localized_versions",
    "runtime",
    "runtime_missing",
    "decade",
    "decade_missing",
]


def movie_features(raw: RawTables, v: ReportView) -> DataFrame:
    """One row per kept movie with its numeric features, genre tokens and targets."""
    basics = raw.title_basics.where(is_movie() & is_kept_runtime()).select(
        "tconst", "runtimeMinutes", "startYear"
    )
    genres = v.genres.groupBy("tconst").agg(F.collect_set("genre_name").alias("genre_tokens"))
    versions = per_title_versions(v).select("tconst", F.col("localized_count").alias("localized_versions"))
    decade = decade_or_unknown(F.when(F.col("startYear") >= 0, F.col("startYear")))
    return (
        v.titles.join(basics, "tconst", "inner")
        .join(versions, "tconst", "left")
        .join(genres, "tconst", "left")
        .select(
            "tconst",
            F.col("localization_count").cast("double").alias("localization_count"),
            F.col("num_regions").cast("double").alias("num_regions"),
            F.col("num_languages").cast("double").alias("num_languages"),
            F.coalesce("localized_versions", F.lit(0)).cast("double").alias("localized_versions"),
            F.coalesce("runtimeMinutes", F.lit(0)).cast("double").alias("runtime"),
            F.col("runtimeMinutes").isNull().cast("double").alias("runtime_missing"),
            F.when(decade >= 0, decade).otherwise(F.lit(0)).cast("double").alias("decade"),
            (decade < 0).cast("double").alias("decade_missing"),
            F.coalesce("genre_tokens", F.array().cast("array<string>")).alias("genre_tokens"),
            "num_votes",
            "average_rating",
            F.when(F.pmod(F.xxhash64("tconst"), F.lit(HOLDOUT_MODULUS)) == 0, F.lit("test"))
            .otherwise(F.lit("train"))
            .alias("split"),
        )
    )


def _fit_and_score(data: DataFrame, label: str, numeric: list[str]) -> DataFrame:
    pipeline = Pipeline(
        stages=[
            CountVectorizer(inputCol="genre_tokens", outputCol="genre_vec", binary=True, vocabSize=ALL_GENRES),
            VectorAssembler(inputCols=numeric + ["genre_vec"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol=label, regParam=0.01, elasticNetParam=0.0),
        ]
    )
    model = pipeline.fit(data.where(F.col("split") == "train"))
    return model.transform(data)


def votes_prediction_model(raw: RawTables, v: ReportView) -> DataFrame:
    """Predicted votes of every rated movie, learned on log votes from the training set."""
    data = movie_features(raw, v).where(F.col("num_votes").isNotNull()).withColumn(
        "label", F.log1p(F.col("num_votes").cast("double"))
    )
    scored = _fit_and_score(data, "label", NUMERIC_FEATURES)
    return scored.select(
        "tconst",
        "split",
        "num_votes",
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_votes"),
    )


def rating_prediction_model(raw: RawTables, v: ReportView) -> DataFrame:
    """Predicted average rating of every rated movie from localization and genres."""
    numeric = ["localization_count", "num_regions", "num_languages", "localized_versions"]
    data = movie_features(raw, v).where(F.col("average_rating").isNotNull()).withColumn(
        "label", F.col("average_rating").cast("double")
    )
    scored = _fit_and_score(data, "label", numeric)
    return scored.select(
        "tconst",
        "split",
        F.col("label").alias("average_rating"),
        F.col("prediction").alias("predicted_rating"),
    )


def held_out_rmse(predictions: DataFrame, actual: str, predicted: str, log_scale: bool = False) -> DataFrame:
    """RMSE of the model and of predicting the training mean, on the held-out movies."""
    def value(c: str) -> F.Column:
        return F.log1p(F.col(c).cast("double")) if log_scale else F.col(c).cast("double")

    train_mean = predictions.where(F.col("split") == "train").agg(F.avg(value(actual))).first()[0]
    test = predictions.where(F.col("split") == "test")
    return test.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg((value(actual) - value(predicted)) ** 2)).alias("model_rmse"),
        F.sqrt(F.avg((value(actual) - F.lit(train_mean)) ** 2)).alias("baseline_rmse"),
    )
