"""The writing jobs: what they write, and that reruns on their output behave."""

from __future__ import annotations

import json
import os

from carrel import schema as S
from carrel.plans import admin, audits, booking, insights, lifecycle
from carrel.sources.tables import Tables
from helpers import data_dir

ROOT = "sf0.001"


def _copy_tables(spark, source: str, target: str, **replaced) -> None:
    """A table folder with the stored tables of ``source``, some replaced by written ones."""
    t = Tables(spark, source)
    for name in S.TABLES:
        df = replaced.get(name)
        if df is None:
            df = getattr(t, name)
        df.write.parquet(os.path.join(target, name))


def test_admission_writes_next_snapshot_and_refusals(spark, scratch_dir):
    root = data_dir(ROOT)
    booking.run_admit_bookings(spark, root, os.path.join(scratch_dir, "admit"))
    written = spark.read.parquet(os.path.join(scratch_dir, "admit", "reservations"))
    verdicts = booking.admit_bookings(spark, root)
    accepted = verdicts.filter("verdict = 'accepted'").count()
    stored = Tables(spark, root).reservations.count()
    assert written.count() == stored + accepted
    assert written.columns == S.RESERVATIONS.fieldNames()
    new = written.filter("status = 'reserved' AND checkin_time = TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    assert new.join(verdicts.selectExpr("reservation_id AS id"), "id").count() == accepted
    refused = spark.read.parquet(os.path.join(scratch_dir, "admit", "refused"))
    assert refused.count() == verdicts.filter("verdict <> 'accepted'").count()


def test_expiry_rerun_on_written_output_finds_nothing(spark, scratch_dir):
    root = data_dir(ROOT)
    out = os.path.join(scratch_dir, "expire")
    booking.run_expire_no_shows(spark, root, out)
    notices = spark.read.parquet(os.path.join(out, "notices"))
    violations = spark.read.parquet(os.path.join(out, "violations"))
    stored_violations = Tables(spark, root).violations
    assert violations.count() == stored_violations.count() + notices.count()
    new = violations.join(stored_violations.select("id"), "id", "left_anti")
    assert new.filter(f"reason = '{S.REASON_NO_CHECK_IN}'").count() == notices.count()
    assert new.select("id").distinct().count() == notices.count()
    again = os.path.join(scratch_dir, "again")
    _copy_tables(spark, root, again,
                 reservations=spark.read.parquet(os.path.join(out, "reservations")),
                 violations=violations)
    assert booking.expire_no_shows(spark, again).count() == 0


def test_notifications_and_no_shows_write_from_one_set(spark, scratch_dir):
    root = data_dir(ROOT)
    out = os.path.join(scratch_dir, "notify")
    booking.run_notifications(spark, root, out)
    notices = spark.read.parquet(os.path.join(out, "no_show_notices"))
    reservations = spark.read.parquet(os.path.join(out, "reservations"))
    marked = reservations.join(notices.selectExpr("reservation_id AS id", "due_at"), "id")
    assert marked.filter("status = 'violated' AND checkin_time = due_at").count() == notices.count()
    for name in ("start_reminders", "late_reminders"):
        sent = spark.read.parquet(os.path.join(out, name))
        known = sent.join(reservations.selectExpr("id AS reservation_id"), "reservation_id", "left_semi")
        assert known.count() == sent.count() > 0


def test_ensure_users_is_idempotent(spark, scratch_dir):
    from carrel.operators import changes
    from carrel.sources.admin_requests import commands_for, decode_admin_requests
    root = data_dir(ROOT)
    t = Tables(spark, root)
    cmds = commands_for(decode_admin_requests(t.admin_requests), "create_user")
    first = changes.ensure_users(t.users, cmds, "pepper")
    path = os.path.join(scratch_dir, "users")
    first.change.table.write.parquet(path)
    users = spark.read.schema(S.USERS).parquet(path)
    second = changes.ensure_users(users, cmds, "pepper")
    assert second.verdicts.filter("verdict = 'inserted'").count() == 0
    assert second.change.table.count() == users.count()
    # Passwords of inserted accounts are stored only as digests.
    inserted = users.join(t.users.select("id"), "id", "left_anti")
    assert inserted.filter("length(password) = 64").count() == inserted.count()


def test_rotation_export_snapshots_and_decoders_write(spark, scratch_dir):
    root = data_dir(ROOT)
    booking.run_rotate_room_codes(spark, root, os.path.join(scratch_dir, "codes"))
    rooms = spark.read.parquet(os.path.join(scratch_dir, "codes", "rooms"))
    stored = Tables(spark, root).rooms
    assert rooms.count() == stored.count()
    same = rooms.join(stored, [c for c in stored.columns if c != "code"])
    assert same.count() == stored.count()
    assert rooms.filter("is_active AND code NOT RLIKE '^[0-9]{6}$'").count() == 0

    booking.run_export_reservations_json(spark, root, os.path.join(scratch_dir, "json"))
    lines = spark.read.text(os.path.join(scratch_dir, "json")).collect()
    assert len(lines) == Tables(spark, root).reservations.count()
    first = json.loads(lines[0].value)
    assert list(first) == ["id", "user_id", "seat_id", "start_time", "end_time", "status",
                           "checkin_time", "created_at"]

    audits.run_load_snapshots(spark, root, os.path.join(scratch_dir, "snap"))
    for name in S.STORED_TABLES:
        assert spark.read.parquet(os.path.join(scratch_dir, "snap", name)).count() == \
            getattr(Tables(spark, root), name).count()
    assert spark.read.parquet(os.path.join(scratch_dir, "snap", "breaches")).count() == 5

    booking.run_decode_booking_log(spark, root, os.path.join(scratch_dir, "log"))
    quarantine = spark.read.parquet(os.path.join(scratch_dir, "log", "quarantine"))
    commands = spark.read.parquet(os.path.join(scratch_dir, "log", "commands"))
    assert quarantine.count() == commands.filter("verdict = 'malformed'").count()

    admin.run_decode_admin_requests(spark, root, os.path.join(scratch_dir, "admin"))
    assert spark.read.parquet(os.path.join(scratch_dir, "admin", "commands")).count() > 0


def test_admin_log_and_replay_write_snapshots(spark, scratch_dir):
    root = data_dir(ROOT)
    admin.run_apply_admin_requests(spark, root, os.path.join(scratch_dir, "apply"))
    for name in S.STORED_TABLES:
        df = spark.read.parquet(os.path.join(scratch_dir, "apply", name))
        assert df.columns == S.TABLES[name].fieldNames()
        assert df.select("id").distinct().count() == df.count()
    verdicts = spark.read.parquet(os.path.join(scratch_dir, "apply", "verdicts"))
    assert verdicts.select("seq").distinct().count() == \
        Tables(spark, root).admin_requests.select("seq").distinct().count()

    out = os.path.join(scratch_dir, "replay")
    lifecycle.run_replay_lifecycle(spark, root, out)
    reservations = spark.read.parquet(os.path.join(out, "reservations"))
    assert reservations.select("id").distinct().count() == reservations.count()
    assert reservations.count() == lifecycle.replay_lifecycle(spark, root).count()
    violations = spark.read.parquet(os.path.join(out, "violations"))
    assert violations.select("id").distinct().count() == violations.count()


def test_risk_model_is_saved_with_its_evaluation(spark, scratch_dir):
    from pyspark.ml import PipelineModel
    root = data_dir(ROOT)
    out = os.path.join(scratch_dir, "risk")
    auc = insights.run_no_show_risk_model(spark, root, out)
    assert auc >= 0.6
    model = PipelineModel.load(os.path.join(out, "model"))
    assert len(model.stages) == 5
    record = json.loads(spark.read.text(os.path.join(out, "evaluation")).first().value)
    assert abs(record["area_under_roc"] - auc) < 1e-12


def test_each_admin_route_writes_its_table(spark, scratch_dir):
    root = data_dir(ROOT)
    for route, table in admin.TABLE_OF_ROUTE.items():
        out = os.path.join(scratch_dir, route)
        admin.run_admin_route(spark, root, out, route)
        written = spark.read.parquet(os.path.join(out, table))
        assert written.columns == S.TABLES[table].fieldNames(), route
        assert written.select("id").distinct().count() == written.count(), route
        refused = spark.read.parquet(os.path.join(out, "refused"))
        assert "password" not in refused.columns


def test_row_checks_split_rows(spark):
    import datetime as dt
    from carrel.operators import audits as A
    # Made-up rows for the test: one good user, a bad role, a bad email, a repeated name.
    users = spark.createDataFrame(
        [(1, "ann", "x", "student", "Physics", "ann@example.com", dt.datetime(2024, 1, 1)),
         (2, "bob", "x", "teacher", "Physics", "bob@example.com", dt.datetime(2024, 1, 1)),
         (3, "cy", "x", "admin", "Physics", "cy@", dt.datetime(2024, 1, 1))],
        S.USERS)
    ok, rejected = A.validate_fields(users, "users")
    assert [r.id for r in ok.collect()] == [1]
    assert {r.id: r.verdict for r in rejected.collect()} == {2: "invalid_role", 3: "invalid_email"}
    cmds = spark.createDataFrame([(10, dt.datetime(2024, 1, 2), "ann"), (11, dt.datetime(2024, 1, 2), "dan"),
                                  (12, dt.datetime(2024, 1, 3), "dan")], "seq long, ts timestamp_ntz, username string")
    ok, rejected = A.check_unique(cmds, ["username"], users)
    assert [r.seq for r in ok.collect()] == [11]
    assert sorted(r.seq for r in rejected.collect()) == [10, 12]
    seats = spark.createDataFrame([(1, 1, "A-1", True, True), (2, 9, "A-2", True, True)], S.SEATS)
    rooms = spark.createDataFrame([(1, "R", "D", 0, 3600, "123456", "", True)], S.ROOMS)
    ok, rejected = A.check_foreign_keys(seats, "seats", {"rooms": rooms})
    assert [r.id for r in ok.collect()] == [1]
    assert [(r.id, r.verdict) for r in rejected.collect()] == [(2, "room_not_found")]
