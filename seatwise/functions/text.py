"""Text expressions: CSV fields, strict number and timestamp reading, flags, names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One CSV field: either a double-quoted run (a doubled quote stands for one quote)
# or anything up to the next comma. Each field follows a comma (the line gets one in front),
# so no match is empty; possessive runs keep long quoted fields off the matcher's stack.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'

# Integer text: optional minus and digits only (the 64-bit range is checked by the cast).
_BIGINT_TEXT = r"^-?[0-9]+$"

# Timestamp text: yyyy-MM-dd HH:mm:ss, optional dot and 1 to 6 fraction digits, ' UTC'.
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})? UTC$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def csv_fields(line) -> Column:
    """Split a CSV line into its fields, as an array of strings.

    Enclosing quotes are removed and a doubled quote inside a quoted field becomes
    one quote. An empty field becomes null. No trimming or case change.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(_CSV_FIELD), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(F.substring(f, 2, 2**31 - 1), '"$', "")
        value = F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(f)
        return F.when(value == "", F.lit(None).cast("string")).otherwise(value)

    return F.transform(raw, unquote)


def valid_bigint(text) -> Column:
    """True when non-null text reads as a 64-bit integer (optional minus, digits)."""
    t = _col(text)
    return t.rlike(_BIGINT_TEXT) & t.try_cast("bigint").isNotNull()


def read_bigint(text) -> Column:
    """The integer a text holds, or null when it does not read strictly."""
    t = _col(text)
    return F.when(t.rlike(_BIGINT_TEXT), t.try_cast("bigint")).cast(T.LongType())


def read_timestamp(text) -> Column:
    """The instant a ``yyyy-MM-dd HH:mm:ss[.f{1,6}] UTC`` text names, else null.

    The explicit zone makes the result independent of the session time zone; the
    cast rejects impossible dates and times such as 2023-02-30 or 24:00:00.
    """
    t = _col(text)
    return F.when(t.rlike(_TIMESTAMP_TEXT), t.try_cast("timestamp")).cast(T.TimestampType())


def valid_timestamp(text) -> Column:
    """True when non-null text reads as a timestamp under ``read_timestamp``."""
    return read_timestamp(text).isNotNull()


def read_flag(text) -> Column:
    """Boolean reading of a demo flag.

    After trimming and ignoring case: true, t, yes, y, 1 read as true; false, f, no,
    n, 0 as false; any other text or null gives null.
    """
    return _col(text).try_cast("boolean")


def confirmed(status) -> Column:
    """A booking status that reads 'confirmed' once blanks are trimmed and case ignored."""
    return F.coalesce(F.lower(F.trim(_col(status))) == "confirmed", F.lit(False))


def normalize_name(name) -> Column:
    """Normal form of a company name for identity matching.

    Surrounding blanks removed, inner blank runs collapsed to one space and full
    Unicode case folding applied (``str.casefold``; Spark's ``lower`` only maps
    case, e.g. it keeps a final sigma and 'ß'). Runs as an Arrow-batched pandas UDF.
    """
    return _casefold(F.trim(F.regexp_replace(_col(name), r"\s+", " ")))


def _casefold_series(s):
    return s.map(lambda v: v.casefold() if isinstance(v, str) else None)


_casefold = F.pandas_udf(_casefold_series, T.StringType())
