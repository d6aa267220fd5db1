"""Named analytical jobs: approximate reports, the no-show risk model, the demand forecast."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carrel.operators import approx, booking, contacts, forecast, reports, risk
from carrel.plans.booking import CANCEL_BOOKINGS_SQL
from carrel.session import cut_lineage
from carrel.sources.booking_log import book_requests, decode_booking_log
from carrel.sources.tables import Tables, write_table

SNAPSHOT_AT = datetime(2024, 12, 9)
TRAIN_UNTIL = datetime(2024, 11, 25)
TRACE_SINCE = datetime(2024, 11, 25)
# The front desk's account books for visitors who walk in.
KIOSK_USER = 2


def approx_distinct_users_per_room_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per room and local day, with exact booking counts."""
    t = Tables(spark, root)
    return approx.distinct_users_per_room_day(t.reservations, t.seats)


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile booking length per room."""
    t = Tables(spark, root)
    return approx.duration_quantiles(t.reservations, t.seats)


def approx_frequent_bookers(spark: SparkSession, root: str) -> DataFrame:
    """Users sending at least 1% of all booking-log requests."""
    return approx.frequent_requesters(Tables(spark, root).booking_log)


def _risk(spark: SparkSession, root: str):
    t = Tables(spark, root)
    # Fitting, evaluation and scoring each pass over the features: build them once.
    features = cut_lineage(risk.booking_features(t.reservations, t.seats, t.violations))
    model, auc = risk.fit_no_show_model(features, TRAIN_UNTIL, SNAPSHOT_AT)
    return features, model, auc


def no_show_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """No-show probability of every upcoming reserved booking, from a model of past outcomes."""
    features, model, _ = _risk(spark, root)
    return risk.score_upcoming(model, features, SNAPSHOT_AT)


def run_no_show_risk_model(spark: SparkSession, root: str, target: str) -> float:
    """Fit, save the model and its evaluation, and write the scores; returns the AUC."""
    features, model, auc = _risk(spark, root)
    model.write().overwrite().save(f"{target}/model")
    spark.createDataFrame([(json.dumps({"area_under_roc": auc}),)], "value string") \
        .coalesce(1).write.text(f"{target}/evaluation")
    write_table(risk.score_upcoming(model, features, SNAPSHOT_AT), f"{target}/scores")
    return auc


def seat_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast bookings per room and local hour for the week after the snapshot."""
    t = Tables(spark, root)
    return forecast.seat_demand_forecast(t.reservations, t.seats, SNAPSHOT_AT)


CANCELLATION_LEAD_TIMES_SQL = """
WITH verdicts AS (""" + CANCEL_BOOKINGS_SQL + """),
requests AS (SELECT DISTINCT seq, ts FROM booking_log),
c AS (SELECT v.reservation_id, q.ts FROM verdicts v JOIN requests q USING (seq) WHERE v.verdict = 'canceled'),
l AS (SELECT s.room_id, CAST(r.start_time + INTERVAL 8 HOUR AS DATE) AS day,
             (epoch_us(r.start_time) - epoch_us(c.ts)) / 60e6 AS lead
      FROM c JOIN reservations r ON lower(r.id) = c.reservation_id JOIN seats s ON s.id = r.seat_id),
k AS (SELECT *, row_number() OVER (PARTITION BY room_id, day ORDER BY lead) AS rn,
             count(*) OVER (PARTITION BY room_id, day) AS n FROM l)
SELECT room_id, day, count(*) AS cancellations,
       max(CASE WHEN rn = CAST(ceil(n / 2.0) AS BIGINT) THEN lead END) AS median_lead_minutes,
       sum(CASE WHEN lead < 120 THEN 1 ELSE 0 END) / count(*) AS late_share
FROM k GROUP BY room_id, day
"""


def cancellation_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """How long before the start users cancel, per room and local day of the booking."""
    t = Tables(spark, root)
    cancels = booking.cancel_bookings(decode_booking_log(t.booking_log), t.reservations).verdicts
    accepted = cancels.filter(cancels.verdict == "canceled")
    return reports.cancellation_lead_times(accepted, t.reservations, t.seats)


NO_SHOW_STREAKS_SQL = """
WITH d AS (SELECT user_id, id, start_time, CASE WHEN status = 'completed' THEN 1 ELSE 0 END AS attended
           FROM reservations WHERE status IN ('completed', 'violated')),
r AS (SELECT *, coalesce(sum(attended) OVER (PARTITION BY user_id ORDER BY start_time, id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run FROM d)
SELECT user_id, min(start_time) AS streak_start, max(start_time) AS streak_end, count(*) AS no_shows
FROM r WHERE attended = 0 GROUP BY user_id, run HAVING count(*) >= 3
"""


def no_show_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of three or more consecutive no-shows per user, as an input to suspensions."""
    return reports.no_show_streaks(Tables(spark, root).reservations)


KIOSK_SHARE_BY_ROOM_DAY_SQL = """
SELECT s.room_id, CAST(r.start_time + INTERVAL 8 HOUR AS DATE) AS day, count(*) AS bookings,
       count(*) FILTER (WHERE r.user_id = 2) AS account_bookings,
       count(*) FILTER (WHERE r.user_id = 2) / count(*) AS account_share
FROM reservations r JOIN seats s ON s.id = r.seat_id WHERE r.status <> 'canceled' GROUP BY 1, 2
"""


def kiosk_share_by_room_day(spark: SparkSession, root: str, kiosk_user_id: int = 2) -> DataFrame:
    """Share of each room's daily bookings made by the front-desk kiosk account."""
    t = Tables(spark, root)
    return reports.account_share_by_room_day(t.reservations, t.seats, kiosk_user_id)


SEAT_TURNOVER_GAPS_SQL = """
WITH d AS (SELECT seat_id, id, start_time, end_time FROM reservations WHERE status = 'completed'),
r AS (SELECT *, max(end_time) OVER (PARTITION BY seat_id ORDER BY start_time, end_time, id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM d),
g AS (SELECT seat_id, CAST(start_time + INTERVAL 8 HOUR AS DATE) AS day,
             epoch_us(start_time) - epoch_us(reach) AS gap FROM r
      WHERE reach IS NOT NULL
        AND CAST(reach + INTERVAL 8 HOUR AS DATE) = CAST(start_time + INTERVAL 8 HOUR AS DATE)
        AND epoch_us(start_time) - epoch_us(reach) > 3600000000)
SELECT seat_id, day, count(*) AS gaps, sum(gap) / 3600e6 AS idle_hours FROM g GROUP BY 1, 2
"""


def seat_turnover_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Idle gaps over an hour between attended bookings, per seat and local day."""
    return reports.seat_turnover_gaps(Tables(spark, root).reservations)


# Counts the seats held at each moment at which a booking starts or ends.
SIMULTANEOUS_SEAT_HOLDS_SQL = """
WITH h AS (SELECT user_id, seat_id, start_time, end_time FROM reservations
           WHERE status IN ('reserved', 'completed') AND end_time > start_time),
m AS (SELECT user_id, start_time AS moment FROM h UNION SELECT user_id, end_time FROM h),
c AS (SELECT m.user_id, m.moment, count(DISTINCT h.seat_id) AS n FROM m
      LEFT JOIN h ON h.user_id = m.user_id AND h.start_time <= m.moment AND m.moment < h.end_time GROUP BY 1, 2),
g AS (SELECT *, lag(n, 1, 0) OVER w AS n_before, lead(moment) OVER w AS until FROM c
      WINDOW w AS (PARTITION BY user_id ORDER BY moment)),
k AS (SELECT *, sum(CASE WHEN n >= 2 AND n_before < 2 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY moment) AS period FROM g)
SELECT user_id, min(moment) AS period_start, max(until) AS period_end, max(n) AS max_seats
FROM k WHERE n >= 2 AND user_id IS NOT NULL GROUP BY user_id, period
"""


def simultaneous_seat_holds(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which one user holds several seats at once, to spot hoarding and shared accounts."""
    return reports.simultaneous_seat_holds(Tables(spark, root).reservations)


def trace_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Whom one infected user may have infected in the study rooms, and when at the earliest."""
    t = Tables(spark, root)
    return contacts.trace_contacts(contacts.presence(t.reservations, t.seats, TRACE_SINCE, (KIOSK_USER,)))
