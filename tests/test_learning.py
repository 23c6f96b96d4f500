"""Learning jobs meet their quality bars on the sample tables.

Weather-day detection must reach accuracy 0.95 and recall 0.9 on bad-weather
days; delay prediction must cut the mean absolute error of predicting each
feed's median delay by at least a fifth.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from transitlake.plans import jobs

FOLDERS = ("sf0.001", "sf0.01")


@pytest.mark.parametrize("folder", FOLDERS)
def test_weather_day_detection_accuracy_and_recall(spark, data_dir, folder):
    out = jobs.weather_day_detection(spark, os.path.join(data_dir, folder))
    stats = out.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("predicted") == F.col("label")).cast("int")).alias("right"),
        F.sum(F.col("label").cast("int")).alias("bad"),
        F.sum((F.col("label") & F.col("predicted")).cast("int")).alias("found"),
        F.min("score").alias("lo"), F.max("score").alias("hi")).first()
    assert stats["n"] > 0
    assert 0.0 <= stats["lo"] and stats["hi"] <= 1.0
    assert stats["right"] / stats["n"] >= 0.95
    if stats["bad"]:
        assert stats["found"] / stats["bad"] >= 0.9


@pytest.mark.parametrize("folder", FOLDERS)
def test_delay_prediction_beats_feed_median(spark, data_dir, folder):
    out = jobs.delay_prediction(spark, os.path.join(data_dir, folder))
    median = out.groupBy("feed").agg(F.percentile("Delay", 0.5).alias("median"))
    scored = out.join(median, "feed").agg(
        F.avg(F.abs(F.col("Delay") - F.col("predicted_delay"))).alias("model"),
        F.avg(F.abs(F.col("Delay") - F.col("median"))).alias("baseline")).first()
    assert scored["model"] <= 0.8 * scored["baseline"]
