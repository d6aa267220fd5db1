"""No-show risk: learn from decided bookings who fails to show up, score upcoming ones.

Labels: a booking marked ``violated`` is a no-show (1), ``completed`` is
attended (0). Features use only what was known when the booking was made
(its ``created_at``): the booking's own timing and seat, and the user's
history of bookings decided and violations recorded before that moment.

The user history is an as-of lookup computed without any pairwise join:
decision events (a booking's no-show deadline, or its check-in if that came
later) and violation events are unioned with the bookings themselves,
ordered per user by time, and running sums give, at each booking, the
counts known just before it was made.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from carrel.functions import timefmt as tf
from carrel.functions.timefmt import ntz
from carrel.operators.scan import Running, running

DECIDED_AFTER = timedelta(minutes=15)
NUMERIC = ["lead_hours", "duration_hours", "prior_decided", "prior_no_shows", "prior_rate",
           "prior_violations", "prior_bookings", "has_socket_f"]


def booking_features(reservations: DataFrame, seats: DataFrame, violations: DataFrame) -> DataFrame:
    """One row per reservation with features known at its ``created_at``."""
    res = reservations.select("id", "user_id", "seat_id", "start_time", "end_time", "status",
                              "created_at", "checkin_time")
    deadline = F.col("start_time") + tf.interval(DECIDED_AFTER)
    # Event stream per user: order 0 = something became known, 1 = a booking was made.
    outcomes = res.filter(F.col("status").isin("completed", "violated")).select(
        "user_id", F.when(F.col("status") == "completed", F.greatest(deadline, "checkin_time"))
        .otherwise(deadline).alias("_t"), F.lit(0).alias("_o"), F.lit(None).cast("string").alias("id"),
        F.lit(1).alias("_decided"), (F.col("status") == "violated").cast("int").alias("_noshow"),
        F.lit(0).alias("_viol"), F.lit(0).alias("_made"))
    recorded = violations.select(
        "user_id", F.col("created_at").alias("_t"), F.lit(0).alias("_o"),
        F.lit(None).cast("string").alias("id"), F.lit(0).alias("_decided"), F.lit(0).alias("_noshow"),
        F.lit(1).alias("_viol"), F.lit(0).alias("_made"))
    made = res.select("user_id", F.col("created_at").alias("_t"), F.lit(1).alias("_o"), "id",
                      F.lit(0).alias("_decided"), F.lit(0).alias("_noshow"), F.lit(0).alias("_viol"),
                      F.lit(1).alias("_made"))
    # Sums over the user's earlier events, as a distributed scan: a user with
    # most of the bookings is split across tasks instead of sorted in one.
    counters = [("prior_decided", "_decided"), ("prior_no_shows", "_noshow"),
                ("prior_violations", "_viol"), ("prior_bookings", "_made")]
    history = (running(outcomes.unionByName(recorded).unionByName(made), "user_id",
                       ["_t", "_o", "id"], [Running(name, "sum", F.col(src)) for name, src in counters])
               .filter(F.col("_o") == 1)
               .select("id", *[name for name, _ in counters]))
    local = tf.to_local(F.col("start_time"))
    seat_flags = seats.select(F.col("id").alias("seat_id"), "has_socket")
    return (res.join(history, "id").join(seat_flags, "seat_id", "left")
            .withColumn("lead_hours", tf.hours_between(F.col("start_time"), F.col("created_at")))
            .withColumn("duration_hours", tf.hours_between(F.col("end_time"), F.col("start_time")))
            .withColumn("prior_rate", (F.col("prior_no_shows") + 0.5) / (F.col("prior_decided") + 2.0))
            .withColumn("has_socket_f", F.coalesce(F.col("has_socket").cast("double"), F.lit(0.0)))
            .withColumn("hour", F.hour(local).cast("double"))
            .withColumn("weekday", F.weekday(local).cast("double"))
            .withColumn("label", F.when(F.col("status") == "violated", 1.0)
                        .when(F.col("status") == "completed", 0.0)))


def _pipeline() -> Pipeline:
    encoder = OneHotEncoder(inputCols=["hour", "weekday"], outputCols=["hour_v", "weekday_v"],
                            handleInvalid="keep")
    numeric = VectorAssembler(inputCols=NUMERIC, outputCol="numeric", handleInvalid="keep")
    scaler = StandardScaler(inputCol="numeric", outputCol="numeric_s")
    features = VectorAssembler(inputCols=["numeric_s", "hour_v", "weekday_v"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[encoder, numeric, scaler, features, model])


def fit_no_show_model(features: DataFrame, split: datetime,
                      until: datetime) -> tuple[PipelineModel, float]:
    """Train on decided bookings starting before ``split``; AUC on those in ``[split, until)``."""
    labeled = features.filter(F.col("label").isNotNull())
    lo, hi = ntz(split), ntz(until)
    train = labeled.filter(F.col("start_time") < lo)
    test = labeled.filter((F.col("start_time") >= lo) & (F.col("start_time") < hi))
    model = _pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(model.transform(test))
    return model, auc


def score_upcoming(model: PipelineModel, features: DataFrame, as_of: datetime) -> DataFrame:
    """No-show probability of each still-reserved booking starting at or after ``as_of``."""
    upcoming = features.filter((F.col("status") == "reserved")
                               & (F.col("start_time") >= ntz(as_of)))
    return model.transform(upcoming).select(
        F.col("id").alias("reservation_id"),
        vector_to_array("probability")[1].alias("no_show_probability"))
