"""Typed frames from capture text.

Capture tools write one text line per frame: tab-separated for the two-ended
and tap captures, blank-separated for the traffic-generator receiver log.
Lines arrive as rows (file, line_no, line), from ``spark.read.text`` over
files or from a table of lines.  Every field of every line is validated,
whatever columns a later query uses, and rejected lines go to a quarantine
with their file and line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelab.functions.ordering import rank_within
from tracelab.functions.text import NULL_TOKEN, NUMBERS, field_value, strip_blanks

# Field layouts of the three capture formats, in file order.
FRAME_FIELDS = [
    ("framenumber", "bigint"), ("timestamp", "double"), ("src", "string"), ("srcport", "int"),
    ("dst", "string"), ("dstport", "int"), ("proto", "int"), ("framelen", "int"),
    ("tcpseq", "int"), ("tcpack", "int"), ("dsn", "bigint"), ("dack", "bigint"),
]
TAP_FIELDS = [
    ("framenumber", "bigint"), ("timestamp", "double"), ("cap", "int"), ("src", "string"),
    ("srcport", "int"), ("dst", "string"), ("dstport", "int"), ("proto", "int"),
    ("framelen", "int"), ("tcpseq", "int"), ("tcpack", "int"),
]
GENERATOR_FIELDS = [
    ("framenumber", "bigint"), ("tx_hour", "int"), ("tx_minute", "int"), ("tx_second", "double"),
    ("rx_hour", "int"), ("rx_minute", "int"), ("rx_second", "double"), ("datasize", "int"),
]
# Fields that must be present on a frame line.
REQUIRED = ("framenumber", "src", "srcport", "dstport")

# File name endings of the formats.
SENDER_SUFFIX = "sender.tsv"
RECEIVER_SUFFIX = "receiver.tsv"
TAP_SUFFIX = "tap.tsv"
GENERATOR_SUFFIX = "itg.log"


def read_capture_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of capture files below ``path`` (a file, folder or glob) as (file, line_no, line).

    line_no is the 1-based position within the file: lines are ordered by
    the start of their file split, then by position within the split, and
    ranked per file with the distributed rank, so a huge file is not numbered
    in one task.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    ranked = rank_within(lines, ["file"], ["_block", "_pos"], "line_no")
    return ranked.select("file", "line_no", "line")


def _tab_line(fields) -> str:
    """Pattern of the well-formed lines of a tab-separated format."""
    parts = []
    for name, typ in fields:
        if typ == "string":  # never the last field
            parts.append(rf"(?!{NULL_TOKEN}\t)[^\t]*" if name in REQUIRED else r"[^\t]*")
        else:
            parts.append(NUMBERS[typ] if name in REQUIRED else f"(?:{NULL_TOKEN}|{NUMBERS[typ]})?")
    return "^" + r"\t".join(parts) + r"\r?\z"


# The well-formed lines of each format. One match validates a line in the filter of
# a scan, where a check of each field would split the line again for every field.
FRAME_LINE = _tab_line(FRAME_FIELDS)
TAP_LINE = _tab_line(TAP_FIELDS)
GENERATOR_LINE = r"^\s*" + r"\s+".join(NUMBERS[typ] for _, typ in GENERATOR_FIELDS) + r"\s*\z"


def _well_formed(pattern: str) -> Column:
    return F.coalesce(F.col("line").rlike(pattern), F.lit(False))


def _with_fields(lines: DataFrame, tokens: Column, fields, pattern: str, empty_is_null: bool = True) -> DataFrame:
    # a token past the end of a short line is null
    values = [field_value(F.get(tokens, i), typ, empty_is_null).alias(name) for i, (name, typ) in enumerate(fields)]
    return lines.select("*", *values, _well_formed(pattern).alias("_ok"))


def _tab_fields(line: Column) -> Column:
    return F.split(F.regexp_replace(line, r"\r\z", ""), "\t", -1)


def parse_frame_lines(lines: DataFrame) -> DataFrame:
    """Sender/receiver capture lines with parsed fields and ``_ok`` (well-formed)."""
    return _with_fields(lines, _tab_fields(F.col("line")), FRAME_FIELDS, FRAME_LINE)


def parse_tap_lines(lines: DataFrame) -> DataFrame:
    """Tap capture lines with parsed fields and ``_ok``."""
    return _with_fields(lines, _tab_fields(F.col("line")), TAP_FIELDS, TAP_LINE)


def parse_generator_lines(lines: DataFrame) -> DataFrame:
    """Generator log lines, blanks trimmed and collapsed, with parsed fields and ``_ok``."""
    tokens = F.split(strip_blanks(F.col("line")), r"\s+", -1)
    return _with_fields(lines, tokens, GENERATOR_FIELDS, GENERATOR_LINE, empty_is_null=False)


def _accepted(parsed: DataFrame, fields) -> DataFrame:
    return parsed.where(F.col("_ok")).select("file", "line_no", *[n for n, _ in fields])


def _suffix(suffixes) -> Column:
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | F.col("file").endswith(s)
    return cond


def ingest_frames(lines: DataFrame) -> DataFrame:
    """Typed frame rows of well-formed lines of sender and receiver capture files."""
    own = lines.where(_suffix([SENDER_SUFFIX, RECEIVER_SUFFIX]))
    return _accepted(parse_frame_lines(own), FRAME_FIELDS)


def ingest_tap(lines: DataFrame) -> DataFrame:
    """Typed tap rows of well-formed lines of tap capture files."""
    own = lines.where(_suffix([TAP_SUFFIX]))
    return _accepted(parse_tap_lines(own), TAP_FIELDS)


def ingest_generator(lines: DataFrame) -> DataFrame:
    """Typed generator-log rows of well-formed lines of generator log files."""
    own = lines.where(_suffix([GENERATOR_SUFFIX]))
    return _accepted(parse_generator_lines(own), GENERATOR_FIELDS)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``kind`` of its file and ``accepted`` by the job owning that kind, in one pass."""
    frames, tap, generator = _suffix([SENDER_SUFFIX, RECEIVER_SUFFIX]), _suffix([TAP_SUFFIX]), _suffix([GENERATOR_SUFFIX])
    accepted = (
        F.when(frames, _well_formed(FRAME_LINE))
        .when(tap, _well_formed(TAP_LINE))
        .when(generator, _well_formed(GENERATOR_LINE))
        .otherwise(False)
    )
    return lines.where(F.col("file").isNotNull()).select(
        "file", "line_no", "line",
        F.when(frames, "frames").when(tap, "tap").when(generator, "generator").alias("kind"),
        accepted.alias("accepted"),
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: lines no ingest job accepts (lines of unknown files included)."""
    return classify_lines(lines).where(~F.col("accepted")).select("file", "line_no", "line")


def capture_file_summary(lines: DataFrame) -> DataFrame:
    """Per file: kind, lines, parsed, blank, comment and malformed counts."""
    c = classify_lines(lines)
    blank = F.col("line").rlike(r"^\s*$")
    comment = F.col("line").startswith("#")
    out = c.groupBy("file").agg(
        F.first("kind").alias("kind"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("accepted"), 1)).alias("parsed"),
        F.count(F.when(blank, 1)).alias("blank"),
        F.count(F.when(comment, 1)).alias("comment"),
    )
    return out.withColumn(
        "malformed", F.col("lines") - F.col("parsed") - F.col("blank") - F.col("comment")
    )


def run_of(file_col: str = "file") -> Column:
    """The run of a capture file: its path up to the last '/'."""
    return F.regexp_extract(F.col(file_col), r"^(.*)/[^/]*$", 1)


def complete_runs(lines: DataFrame) -> DataFrame:
    """The runs that have both a sender and a receiver file, one row each."""
    sides = lines.groupBy(run_of().alias("run")).agg(
        F.bool_or(F.col("file").endswith(SENDER_SUFFIX)).alias("sent"),
        F.bool_or(F.col("file").endswith(RECEIVER_SUFFIX)).alias("received"))
    return sides.where("sent and received").select("run")


def paired_runs(lines: DataFrame, runs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Sender and receiver frames of runs that have both files, keyed by ``run``.

    ``runs`` are the ``complete_runs`` of the lines, if the caller has stored them.
    """
    both = complete_runs(lines) if runs is None else runs
    frames = ingest_frames(lines).withColumn("run", run_of())
    snd = frames.where(F.col("file").endswith(SENDER_SUFFIX))
    rcv = frames.where(F.col("file").endswith(RECEIVER_SUFFIX))
    snd = snd.join(both, "run", "left_semi").drop("file", "line_no")
    rcv = rcv.join(both, "run", "left_semi").drop("file", "line_no")
    return snd, rcv
