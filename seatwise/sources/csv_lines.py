"""Delivered CSV files held line by line: split, bind to headers, type and judge each line.

Input is a DataFrame of (file_name, line_no, line), one row per line of each file,
line 1 being the header. Everything runs as built-in column expressions (regex
field splitting, strict casts), one row at a time, so it parallelises over any
number of files and lines. The header of each file is joined back by file name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise import schemas
from seatwise.functions import csv_fields, read_bigint, read_timestamp

REASON_FIELD_COUNT = "field_count"
REASON_BAD_KEY = "bad_key"
REASON_BAD_VALUE = "bad_value"


def file_kind(file_name) -> Column:
    """'company', 'users' or 'booking' from a ``<folder>/<kind>.csv`` file name."""
    return F.regexp_extract(file_name, r"([^/]+)\.csv$", 1)


def split_lines(lines: DataFrame) -> DataFrame:
    """Data lines (not line 1, not empty) with their fields and their file's header field count.

    Columns: file_name, line_no, line, kind, fields (array<string>), n_fields, n_header.
    n_header is null when the file has no header line.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", F.size(csv_fields(F.col("line"))).alias("n_header")
    )
    data = lines.where((F.col("line_no") != 1) & (F.col("line") != "")).select(
        "file_name", "line_no", "line", file_kind(F.col("file_name")).alias("kind"), csv_fields(F.col("line")).alias("fields")
    )
    return data.withColumn("n_fields", F.size("fields")).join(headers, "file_name", "left")


def bind_fields(split: DataFrame, kind: str) -> DataFrame:
    """Text columns of one file kind, by position: missing trailing fields null, extras dropped."""
    schema = schemas.FILE_KINDS[kind]
    cols = [F.get(F.col("fields"), i).alias(f.name) for i, f in enumerate(schema.fields)]
    return split.where(F.col("kind") == kind).select("file_name", "line_no", *cols)


def type_fields(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Read text columns as the declared types; a field that does not read becomes null."""
    out = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.LongType):
            c = read_bigint(c)
        elif isinstance(f.dataType, T.TimestampType):
            c = read_timestamp(c)
        out.append(c.alias(f.name))
    keep = [c for c in raw.columns if c not in schema.fieldNames()]
    return raw.select(*keep, *out)


def csv_scan_raw(lines: DataFrame, kind: str = "booking") -> DataFrame:
    """(file_name, line_no, <header columns as text>) for the data lines of one file kind."""
    return bind_fields(split_lines(lines), kind)


def csv_scan_typed(lines: DataFrame, kind: str = "booking") -> DataFrame:
    """As ``csv_scan_raw`` with the declared schema applied; unreadable fields become null."""
    return type_fields(csv_scan_raw(lines, kind), schemas.FILE_KINDS[kind])


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def _bad_int(i: int) -> Column:
    return _field(i).isNotNull() & read_bigint(_field(i)).isNull()


def _bad_ts(i: int) -> Column:
    return _field(i).isNotNull() & read_timestamp(_field(i)).isNull()


def _missing_or_bad_int(i: int) -> Column:
    return read_bigint(_field(i)).isNull()


def judge(split: DataFrame) -> DataFrame:
    """Add ``accepted`` and ``reason`` to split lines.

    Reasons, first that applies: 'field_count' when the field count differs from
    the header's; 'bad_key' when a key field (company_id; rn; user_id or
    booking_id) is empty or not an integer; 'bad_value' when another integer or
    timestamp field is present but does not read.
    """
    kind = F.col("kind")
    bad_key = (
        F.when(kind == "company", _missing_or_bad_int(0))
        .when(kind == "users", _missing_or_bad_int(0))
        .when(kind == "booking", _missing_or_bad_int(0) | _missing_or_bad_int(1))
        .otherwise(F.lit(False))
    )
    bad_value = (
        F.when(kind == "company", _bad_ts(2))
        .when(kind == "users", _bad_ts(1) | _bad_int(2))
        .when(kind == "booking", _bad_ts(2) | _bad_ts(5) | _bad_ts(6))
        .otherwise(F.lit(False))
    )
    reason = (
        F.when(F.col("n_header").isNull() | (F.col("n_fields") != F.col("n_header")), F.lit(REASON_FIELD_COUNT))
        .when(bad_key, F.lit(REASON_BAD_KEY))
        .when(bad_value, F.lit(REASON_BAD_VALUE))
    )
    return split.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def judge_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, accepted, reason) for every data line of every file."""
    return judge(split_lines(lines)).select("file_name", "line_no", "accepted", "reason")


def accepted_rows(judged: DataFrame, kind: str) -> DataFrame:
    """Typed rows of one kind's accepted lines, with file_name and line_no."""
    return type_fields(bind_fields(judged.where(F.col("accepted")), kind), schemas.FILE_KINDS[kind])


def quarantine_rows(judged: DataFrame) -> DataFrame:
    """Rejected lines: (file_name, line_no, line, reason)."""
    return judged.where(~F.col("accepted")).select("file_name", "line_no", "line", "reason")
