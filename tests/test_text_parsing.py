"""Capture text parsing: every field validated, rejected lines quarantined."""

import pytest

from tracelab.sources import text_captures as tc

# Lines made up for the test, including deliberately malformed ones.
GOOD = "1\t1772438991.593729019\t10.41.46.2\t57341\t10.30.9.1\t443\t6\t1428\t1\t1\t3265274618\t3265276053"
LINES = [
    ("run/a/sender.tsv", 1, GOOD),
    ("run/a/sender.tsv", 2, GOOD.replace("\t1428\t", "\tNULL\t") + "\r"),  # NULL number, trailing CR
    ("run/a/sender.tsv", 3, GOOD.replace("\t1428\t", "\t\t")),  # empty number is null
    ("run/a/sender.tsv", 4, GOOD.replace("\t443\t", "\tn/a\t")),  # not a number
    ("run/a/sender.tsv", 5, GOOD.replace("\t1\t1\t", "\t3000000000\t1\t")),  # above 32-bit range
    ("run/a/sender.tsv", 6, GOOD + "\t7"),  # 13 fields
    ("run/a/sender.tsv", 7, ""),
    ("run/a/sender.tsv", 8, "# capture of run a"),
    ("run/a/sender.tsv", 9, "NULL" + GOOD[1:]),  # framenumber missing
    ("run/a/sender.tsv", 10, GOOD + "\r\r"),  # only one carriage return is removed
    ("run/a/receiver.tsv", 1, GOOD.replace("\t10.30.9.1\t", "\t\t")),  # empty text stays empty
    ("run/b/itg.log", 1, "  1  3  42  14.746102  3  42  14.785279  512  "),
    ("run/b/itg.log", 2, "2 3 42 14.746863 3 42 NULL 512"),  # no field may be null
    ("run/b/itg.log", 3, "3 3 42 14.7 3 42 14.8"),  # 7 fields
    ("run/b/itg.log", 4, "   "),
    ("run/c/tap.tsv", 1, "1\t1772456561.866493464\t0\t10.40.36.2\t49840\t10.30.12.1\t443\t6\t1428\t1\t1"),
    ("run/c/tap.tsv", 2, "2\t1772456561.866493464\t0\t10.40.36.2\t49840\t10.30.12.1\t443\t6\t1428\t1"),
    ("run/d/notes.txt", 1, "free text"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file string, line_no long, line string")


def test_frames_accept_exactly_the_well_formed_lines(spark):
    rows = {(r.file, r.line_no): r for r in tc.ingest_frames(_lines(spark)).collect()}
    assert sorted(k[1] for k in rows if k[0].endswith("sender.tsv")) == [1, 2, 3]
    assert rows[("run/a/sender.tsv", 2)].framelen is None
    assert rows[("run/a/sender.tsv", 3)].framelen is None
    assert rows[("run/a/receiver.tsv", 1)].dst == ""
    assert rows[("run/a/sender.tsv", 1)].dsn == 3265274618


def test_generator_and_tap_lines(spark):
    gen = tc.ingest_generator(_lines(spark)).collect()
    assert [(r.line_no, r.rx_second) for r in gen] == [(1, 14.785279)]
    tap = tc.ingest_tap(_lines(spark)).collect()
    assert [r.line_no for r in tap] == [1]


def test_quarantine_and_summary_cover_every_line(spark):
    lines = _lines(spark)
    bad = {(r.file, r.line_no) for r in tc.malformed_lines(lines).collect()}
    good = {(r.file, r.line_no) for df in (tc.ingest_frames(lines), tc.ingest_tap(lines), tc.ingest_generator(lines))
            for r in df.collect()}
    assert not bad & good and len(bad | good) == len(LINES)
    summary = {r.file: r for r in tc.capture_file_summary(lines).collect()}
    s = summary["run/a/sender.tsv"]
    assert (s.kind, s.lines, s.parsed, s.blank, s.comment, s.malformed) == ("frames", 10, 3, 1, 1, 5)
    assert summary["run/b/itg.log"].blank == 1 and summary["run/d/notes.txt"].kind is None


# Number tokens made up for the test, at and beyond the limits of their types.
@pytest.mark.parametrize("field, token, value", [
    (8, "2147483647", 2147483647), (8, "+002147483647", 2147483647), (8, "-2147483648", -2147483648),
    (8, "2147483648", "rejected"), (8, "-2147483649", "rejected"), (8, "1.0", "rejected"), (8, " 1", "rejected"),
    (10, "9223372036854775807", 2**63 - 1), (10, "-9223372036854775808", -2**63), (10, "9223372036854775808", "rejected"),
    (10, "-9223372036854775809", "rejected"), (10, "NULL", None), (10, "", None), (10, "NULL ", "rejected"),
    (1, "5.", 5.0), (1, "-.5e1", -5.0), (1, "e1", "rejected"), (1, "NaN", "rejected"),
    (2, "", ""), (2, "NULL", "rejected"), (2, "NULLA", "NULLA"), (4, "NULL", None), (3, "", "rejected"),
])
def test_a_field_is_accepted_exactly_if_its_type_holds_it(spark, field, token, value):
    tokens = GOOD.split("\t")
    tokens[field] = token
    lines = spark.createDataFrame([("run/a/sender.tsv", 1, "\t".join(tokens))], "file string, line_no long, line string")
    got = [r[tc.FRAME_FIELDS[field][0]] for r in tc.ingest_frames(lines).collect()]
    assert got == ([] if value == "rejected" else [value])
    assert tc.malformed_lines(lines).count() == (value == "rejected")


def test_lines_without_text_are_quarantined_and_lines_without_file_are_not(spark):
    lines = spark.createDataFrame([("run/a/sender.tsv", 1, None), ("run/b/itg.log", None, None), (None, 3, GOOD)],
                                  "file string, line_no long, line string")
    assert sorted(r.file for r in tc.malformed_lines(lines).collect()) == ["run/a/sender.tsv", "run/b/itg.log"]
    assert tc.ingest_frames(lines).count() == 0


def test_lines_are_validated_in_one_scan_without_splitting_them(spark, tmp_path, capsys):
    _lines(spark).write.parquet(str(tmp_path / "lines"))
    lines = spark.read.parquet(str(tmp_path / "lines"))
    tc.malformed_lines(lines).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "split(" not in plan
    tc.ingest_frames(lines).explain()
    filters = [line for line in capsys.readouterr().out.splitlines() if "Filter (" in line]
    assert filters and not any("split(" in line for line in filters)
