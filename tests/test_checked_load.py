"""The checked load: clean rows, quarantine and the report of counts."""

from linewise.operators import profile
from linewise.session import fresh_dir

# Made-up lines for the test: a BOM and a CR, a copy, a null line, an unknown file.
LINES = [(1, 1, "\ufeffa\r"), (1, 1, "\ufeffa\r"), (1, 2, None), (9, 1, "x"), (7, 1, "kept")]


def test_write_checked_sorts_and_reports(spark):
    lines = spark.createDataFrame(LINES, "file_id BIGINT, line_no BIGINT, line STRING")
    files = spark.createDataFrame([(1, "in/a.txt")], "file_id BIGINT, path STRING")
    out = fresh_dir(spark, "test-checked")
    report = profile.write_checked(lines, files, out, always_known=(7,))
    assert report == profile.LoadReport(read=5, accepted=2, quarantined=2)
    assert [tuple(r) for r in spark.read.parquet(f"{out}/report").collect()] == [(5, 2, 2)]
    assert sorted(tuple(r) for r in profile.read_checked(spark, f"{out}/lines").collect()) == [
        (1, 1, "a", "in/a.txt"), (7, 1, "kept", None)]
    assert sorted(tuple(r) for r in profile.read_checked(spark, f"{out}/lines", "quarantine").collect()) == [
        (1, 2, None, "null_line"), (9, 1, "x", "unknown_file")]


def test_write_checked_without_lines(spark):
    lines = spark.createDataFrame(LINES, "file_id BIGINT, line_no BIGINT, line STRING").where("line_no > 9")
    files = spark.createDataFrame([(1, "in/a.txt")], "file_id BIGINT, path STRING")
    out = fresh_dir(spark, "test-checked-none")
    assert profile.write_checked(lines, files, out) == profile.LoadReport(0, 0, 0)
    assert profile.read_checked(spark, f"{out}/lines").count() == 0
