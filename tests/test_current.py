"""The current table takes each delivery file once, however runs are stopped or repeated."""

import datetime as dt
import os

from conftest import make_readings
from stormcell.sources.current import (applied_files, apply_deliveries, batches_in_use, current_table,
                                       finished_batches, merge_batches, stored_readings, upsert_current)


def ts(day):
    return dt.datetime(2020, 1, day, tzinfo=dt.timezone.utc)


def deliver(spark, folder, name, rows):
    make_readings(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def values(table):
    return {(r.station, str(r.date)): r.value for r in table.collect()}


def test_only_new_files_are_read(spark, tmp_path):
    folder, path = str(tmp_path / "in put"), str(tmp_path / "table")
    deliver(spark, folder, "a", [("1", "2019-12-01", "06:00:00", 1.0, "G", ts(2)), ("2", "2019-12-01", "06:00:00", 5.0, "G", ts(3))])
    assert values(apply_deliveries(spark, folder, path)) == {("1", "2019-12-01"): 1.0, ("2", "2019-12-01"): 5.0}
    # The first file can no longer be read, so a run that tried to would fail.
    first = next(f for f in (tmp_path / "in put" / "a").iterdir() if f.suffix == ".parquet")
    seen = first.stat()
    first.write_bytes(b"x" * seen.st_size)
    os.utime(first, ns=(seen.st_atime_ns, seen.st_mtime_ns))
    deliver(spark, folder, "b[1]", [("1", "2019-12-01", "06:00:00", 2.0, "G", ts(4)), ("2", "2019-12-01", "06:00:00", 9.0, "G", ts(1))])
    for _ in range(2):
        assert values(apply_deliveries(spark, folder, path)) == {("1", "2019-12-01"): 2.0, ("2", "2019-12-01"): 5.0}
    log = sorted((r.run, r.highest_loaded_at.astimezone(dt.timezone.utc)) for r in applied_files(spark, path).collect())
    assert log == [(0, ts(3)), (1, ts(4))]
    # The row that lost against the table was not stored.
    assert stored_readings(spark, path).count() == 3


def test_a_stop_before_the_log_loses_and_doubles_nothing(spark, tmp_path):
    folder, path = str(tmp_path / "in"), str(tmp_path / "table")
    rows = [("1", "2019-12-01", "06:00:00", 1.0, "G", ts(2))]
    deliver(spark, folder, "a", rows)
    upsert_current(spark, make_readings(spark, rows), path)  # as a run leaves it that stops before it logs the file
    assert values(apply_deliveries(spark, folder, path)) == {("1", "2019-12-01"): 1.0}
    assert stored_readings(spark, path).count() == 1 and applied_files(spark, path).count() == 1


def test_merged_batches_hold_the_same_table(spark, tmp_path):
    path, expected = str(tmp_path / "table"), {}
    for day in range(1, 8):
        for station in ("1", str(day)):
            expected[station, "2019-12-01"] = float(day)
        rows = [(s, "2019-12-01", "06:00:00", float(day), "G", ts(day)) for s in {"1", str(day)}]
        assert values(upsert_current(spark, make_readings(spark, rows), path, merge_after=2)) == expected
        if day == 4:  # a merge that was stopped has no _SUCCESS and does not count
            (tmp_path / "table" / "merged=99").mkdir()
            (tmp_path / "table" / "merged=99" / "part-0.parquet").write_bytes(b"half")
    assert len(finished_batches(spark, path)) == 7 and finished_batches(spark, path, "merged")
    assert len(batches_in_use(spark, path)[1]) <= 2
    assert not merge_batches(spark, path, 2) and values(current_table(spark, path)) == expected
    assert current_table(spark, str(tmp_path / "none")).count() == 0
