"""Models of reactions from the person and the moment of elimination, trained
with Spark ML on all seasons except every fifth, which is held out.

Features never use the coded reaction itself (flags, quote, score). Trees
train on distributed histograms, so training scales with the scored rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewell.plans.reactions import scored_reactions
from farewell.runtime import new_location, read_table

# Seasons whose number is a multiple of this are held out for evaluation.
HOLDOUT_EVERY = 5

CATEGORICAL = ["gender", "personality_type"]
NUMERIC = ["vote", "episode_n", "n_cast", "n_jury", "vote_share", "age", "premiere_year"]


def _valid_date(c: str):
    return F.when(F.col(c).rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(F.col(c), "yyyy-MM-dd"))


def reaction_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored reactions with the model features and a ``held_out`` flag."""
    rs = scored_reactions(spark, base_dir).withColumn("_season", F.col("season").cast("long"))
    facts = read_table(spark, base_dir, "seasons").where(F.col("version") == F.lit("US")) \
        .select(F.col("season").alias("_season"), "n_cast", "n_jury", "premiered")
    rows = rs.join(facts, "_season", "left")
    dob = _valid_date("date_of_birth")
    age = F.floor(F.months_between("premiered", dob) / 12)
    return rows.select(
        "season", "vote", "castaway_id", "ack_score", "acknowledge", "gender", "personality_type",
        F.col("episode").cast("double").alias("episode_n"),
        F.col("n_cast").cast("double").alias("n_cast"), F.col("n_jury").cast("double").alias("n_jury"),
        F.try_divide(F.col("vote").cast("double"), F.col("n_cast")).alias("vote_share"),
        age.cast("double").alias("age"),
        F.year("premiered").cast("double").alias("premiere_year"),
        (F.pmod(F.col("_season"), F.lit(HOLDOUT_EVERY)) == 0).alias("held_out"))


def _stages(label_col: str, estimator):
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep",
                              stringOrderType="alphabetAsc") for c in CATEGORICAL]
    assembler = VectorAssembler(inputCols=[f"{c}_ix" for c in CATEGORICAL] + NUMERIC,
                                outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[*indexers, assembler, estimator])


def _stored_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The filled features, written once because training reads them many times."""
    location = new_location(spark, "reaction-features")
    # Trees split on thresholds; a value below every real one marks "unknown".
    reaction_features(spark, base_dir).fillna(-1.0, subset=NUMERIC) \
        .fillna("unknown", subset=CATEGORICAL).write.parquet(location)
    return spark.read.parquet(location)


def _bins(rows: DataFrame) -> int:
    """Trees need a bin for each category and one for unseen ones; 32 at least."""
    counts = rows.agg(*[F.count_distinct(c) for c in CATEGORICAL]).first()
    return max(32, *[n + 1 for n in counts])


def ack_score_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted score (0-4) for each held-out reaction, from gradient-boosted
    trees trained with absolute loss on the other seasons. Absolute loss aims
    at the conditional median, which is what mean absolute error rewards."""
    rows = _stored_features(spark, base_dir)
    train = rows.where(~F.col("held_out"))
    model = _stages("ack_score", GBTRegressor(
        labelCol="ack_score", featuresCol="features", lossType="absolute", maxIter=20,
        maxDepth=3, maxBins=_bins(train), stepSize=0.1, seed=7)).fit(train.withColumn("ack_score", F.col("ack_score").cast("double")))
    scored = model.transform(rows.where("held_out"))
    return scored.select("season", "vote", "castaway_id",
                         F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(4.0))
                         .alias("predicted"))


def acknowledge_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each held-out reaction: whether the person acknowledged the tribe,
    the predicted probability and class, from gradient-boosted trees trained
    on the other seasons' biographies and game positions."""
    rows = _stored_features(spark, base_dir).withColumn(
        "label", F.col("acknowledge").cast("double"))
    train = rows.where(~F.col("held_out"))
    model = _stages("label", GBTClassifier(
        labelCol="label", featuresCol="features", maxIter=20, maxDepth=3,
        maxBins=_bins(train), seed=7)).fit(train)
    scored = model.transform(rows.where("held_out"))
    return scored.select("season", "vote", "castaway_id", "acknowledge",
                         vector_to_array("probability")[1].alias("probability"),
                         (F.col("prediction") == 1.0).alias("predicted"))
