"""Journeys with missing values and repeated rows, and how often the tables derived from a stored journey read it."""

from tracelab.operators import journey as jr
from tracelab.operators import throughput as tp

JOURNEY = ("trace_id long, jobid long, tasknum long, src string, dst string, framelen int, "
           "src_timestamp double, dst_timestamp double, dst_framenumber long")
# Transmissions made up for the test: a lost one, one received twice, one without times or addresses.
ROWS = [
    (1, 1, 1, "a", "b", 10, 5.0, None, None),
    (1, 2, 2, "a", "b", 10, 6.0, 6.5, 1),
    (1, 2, 2, "a", "b", 10, 6.0, 7.0, 2),
    (1, 3, 3, None, None, None, None, 8.0, 3),
    (2, 1, 1, "a", "b", 10, None, 9.0, 1),
    (None, 1, 1, "a", "b", 10, 1.0, 2.0, 1),
]


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_points_of_lost_repeated_and_incomplete_transmissions(spark):
    points = jr.paths(spark.createDataFrame(ROWS, JOURNEY))
    assert _sorted(points) == sorted([
        (1, "src: a -> b", 1, 0.0),
        (1, "src: a -> b", 2, 1.0), (1, "dst: a -> b", 2, 1.5),
        (1, "src: a -> b", 2, 1.0), (1, "dst: a -> b", 2, 2.0),
        (1, "src: ->", 3, None), (1, "dst: ->", 3, 3.0),
        (2, "src: a -> b", 1, None), (2, "dst: a -> b", 1, None),
    ], key=repr)


def test_a_stored_journey_is_read_once_where_its_start_is_known(spark, tmp_path, capsys):
    spark.createDataFrame(ROWS, JOURNEY).write.parquet(str(tmp_path / "journey"))
    journey = spark.read.parquet(str(tmp_path / "journey"))
    starts = spark.createDataFrame(jr.trace_start(journey).collect(), "trace_id long, t0 double")
    for derive in (jr.paths, tp.rolling_throughput):
        rows = derive(journey, starts=starts)
        capsys.readouterr()
        rows.explain()
        assert capsys.readouterr().out.count("FileScan") == 1
        assert _sorted(rows) == _sorted(derive(journey)) != []


FRAMES = ("trace_id long, framenumber long, timestamp double, src string, srcport int, dst string, dstport int, "
          "proto int, framelen int, tcpseq long, tcpack long, dsn long, dack long")


def _frame(trace, number, time, dst, dsn):
    return trace, number, time, "a", 1, dst, 2, 6, 10, 7, 8, dsn, 9


# Frames made up for the test: a segment sent again, an exact repeated row, sends without destination, time or trace.
SENT = [
    _frame(1, 1, 5.0, "b", 100), _frame(1, 2, 6.0, "b", 200), _frame(1, 3, 7.0, "b", 100), _frame(1, 3, 7.0, "b", 100),
    _frame(1, 4, 4.0, None, 300), _frame(1, 5, 8.0, None, 100), _frame(1, 6, None, "b", 400),
    _frame(None, 1, 3.0, "b", 100), _frame(None, 2, 2.0, "c", 200), _frame(2, 1, 1.0, "b", None), _frame(3, 1, 1.0, None, 100),
]
RECEIVED = [_frame(1, 1, 5.5, "b", 100), _frame(1, 2, 6.5, "b", 200), _frame(None, 1, 3.5, "b", 100), _frame(1, 3, 9.0, None, 300)]


def test_numbers_of_sends_without_destination_time_or_trace(spark):
    journey = jr.journey(spark.createDataFrame(SENT, FRAMES), spark.createDataFrame(RECEIVED, FRAMES))
    assert _sorted(journey.select("trace_id", "src_framenumber", "jobid", "taskid", "tasknum", "dst_framenumber")) == sorted([
        (1, 4, None, 1, 1, None), (1, 5, None, 2, 2, None),
        (1, 6, 1, 1, 3, None),
        (1, 1, 2, 1, 4, 1), (1, 3, 2, 2, 5, 1), (1, 3, 2, 3, 6, 1),
        (1, 2, 3, 1, 7, 2),
        (None, 2, None, 1, 1, None), (None, 1, None, 2, 2, None),
        (3, 1, None, 1, 1, None),
    ], key=repr)


def test_transmissions_are_read_once_to_number_and_match_them(spark, tmp_path, capsys):
    for name, rows in (("sent", SENT), ("received", RECEIVED)):
        spark.createDataFrame(rows, FRAMES).write.parquet(str(tmp_path / name))
    journey = jr.journey(spark.read.parquet(str(tmp_path / "sent")), spark.read.parquet(str(tmp_path / "received")))
    capsys.readouterr()
    journey.explain()
    assert capsys.readouterr().out.count("FileScan") == 2
