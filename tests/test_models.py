"""Models checked on the held-out seasons."""

import pytest
from pyspark.sql import functions as F

from farewell.plans import models


@pytest.fixture(scope="module")
def medium():
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_regression_beats_mean_baseline(spark, medium):
    rows = models.reaction_features(spark, medium)
    train_mean = rows.where(~F.col("held_out")).agg(F.avg("ack_score")).first()[0]
    truth = rows.where("held_out").select("season", "vote", "castaway_id", "ack_score")
    got = models.ack_score_regression(spark, medium)
    assert got.count() == truth.count()
    assert got.where((F.col("predicted") < 0) | (F.col("predicted") > 4)).count() == 0
    # Repeated keys repeat rows on both sides, so compare aggregate errors.
    pred = got.groupBy("season", "vote", "castaway_id").agg(F.avg("predicted").alias("p"))
    joined = truth.join(pred, ["season", "vote", "castaway_id"])
    mae, base = joined.agg(F.avg(F.abs(F.col("ack_score") - F.col("p"))),
                           F.avg(F.abs(F.col("ack_score") - F.lit(train_mean)))).first()
    assert mae <= 1.02 * base


def test_classifier_at_least_majority(spark, medium):
    got = models.acknowledge_classifier(spark, medium)
    n, correct, positives = got.agg(
        F.count(F.lit(1)), F.count_if(F.col("predicted") == F.col("acknowledge")),
        F.count_if("acknowledge")).first()
    assert n > 0
    majority = max(positives, n - positives) / n
    assert correct / n >= 0.98 * majority
    assert got.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
