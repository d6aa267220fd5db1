"""Reservations stored by page, and by user, seat and time at once."""

from carrel.plans import booking
from carrel.sources import clustered
from carrel.sources.tables import Tables
from helpers import data_dir


def test_any_page_is_read_alone(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(clustered, "PAGES_PER_SECTION", 7)
    root = data_dir("sf0.001")
    booking.run_reservation_page_index(spark, root, scratch_dir + "/list")
    rows = sorted(Tables(spark, root).reservations.collect(), key=lambda r: r.id)
    rows.sort(key=lambda r: r.created_at, reverse=True)
    last = -(-len(rows) // 20)
    for page in (1, 3, 8, last):
        read = clustered.read_page(spark, scratch_dir + "/list/pages", page)
        assert [r.id for r in read.collect()] == [r.id for r in rows[20 * page - 20:20 * page]]
        assert "PartitionFilters: [isnotnull(section" in read._jdf.queryExecution().toString()
    assert clustered.read_page(spark, scratch_dir + "/list/pages", last + 1).count() == 0
    assert spark.read.parquet(scratch_dir + "/list/index").count() == last


def test_lookups_need_few_files(spark, scratch_dir):
    root, path = data_dir("sf0.001"), scratch_dir + "/clustered"
    stored = Tables(spark, root).reservations
    booking.run_cluster_reservations(spark, root, path, rows_per_part=stored.count() // 60)
    assert sorted(spark.read.parquet(path).collect()) == sorted(stored.collect())
    files = clustered.zones(spark, path).collect()
    assert len(files) > 40
    some = stored.filter("user_id > 10").orderBy("id").limit(20).collect()
    for column in ("user_id", "seat_id", "start_time"):
        hit = [sum(f[column].first <= r[column] <= f[column].last for f in files) for r in some]
        assert sum(hit) / len(hit) < 0.5 * len(files), column


def test_empty_table(spark, scratch_dir):
    none = Tables(spark, data_dir("sf0.001")).reservations.limit(0)
    clustered.write_clustered(none, scratch_dir + "/none", 10)
    assert clustered.zones(spark, scratch_dir + "/none").collect() == []
    assert clustered.page_index(clustered.with_pages(none)).collect() == []
