"""What the event log holds: the shape of its JSON properties, and paths that many visits share."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATH_TYPES = "path string, type string, value_count long, row_count long"
#: Paths that a task counts before it hands them on.
HELD_PATHS = 100_000
_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _members(pairs: list[tuple[str, object]]) -> dict:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("a member is named twice")
    return members


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def value_types(text: str | None) -> Counter:
    """How often each (path, type) occurs in a text that holds one JSON value.

    A null is ``missing``. Text that is no JSON value, names a member twice or is nested too deeply to
    read (thousands of levels) is ``invalid``.
    """
    if text is None:
        return Counter({("$", "missing"): 1})
    try:
        value = json.loads(text, object_pairs_hook=_members, parse_int=lambda _: 0.0, parse_float=lambda _: 0.0, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return Counter({("$", "invalid"): 1})
    found, open_ = Counter(), [("$", value)]
    while open_:
        path, value = open_.pop()
        found[path, _TYPES[type(value)]] += 1
        if isinstance(value, dict):
            open_.extend((f"{path}.{name}", member) for name, member in value.items())
        elif isinstance(value, list):
            open_.extend((f"{path}[*]", element) for element in value)
    return found


def json_profile(rows: DataFrame, column: str) -> DataFrame:
    """(path, type, value_count, row_count) for everything that the JSON texts of ``column`` hold.

    Each task counts its own rows first, so only one row per path and type is shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, rows = Counter(), Counter()

        def counted() -> pa.RecordBatch:
            keys = list(values)
            columns = [[path for path, _ in keys], [kind for _, kind in keys], [values[k] for k in keys], [rows[k] for k in keys]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.string(), pa.int64(), pa.int64()])], names=["path", "type", "value_count", "row_count"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                found = value_types(text)
                values.update(found)
                rows.update(found.keys())
                if len(values) >= HELD_PATHS:
                    yield counted()
                    values.clear(), rows.clear()
        yield counted()

    counts = rows.select(F.col(column).cast("string")).mapInArrow(count, PATH_TYPES)
    return counts.groupBy("path", "type").agg(F.sum("value_count").alias("value_count"), F.sum("row_count").alias("row_count"))


def visits(events: DataFrame) -> DataFrame:
    """(user_id, day, steps): the event types of each user and calendar day, in order; repeated rows count once."""
    known = events.select("user_id", "ts", "event_id", "event_type").where("user_id is not null and ts is not null and event_type is not null").distinct()
    steps = F.array_sort(F.collect_list(F.struct("ts", "event_id", "event_type")))
    return known.groupBy("user_id", F.to_date("ts").alias("day")).agg(F.transform(steps, lambda step: step["event_type"]).alias("steps"))


def frequent_paths(visits: DataFrame, percent: int = 1) -> DataFrame:
    """(path, visits, visit_share): lists of two or more event types that ``percent`` hundredths of all visits contain in this order."""
    sequences = visits.select(F.transform("steps", lambda step: F.array(step)).alias("sequence")).checkpoint()
    total, longest = sequences.agg(F.count("*"), F.max(F.size("sequence"))).first()
    if not total:
        return visits.select(F.col("steps").alias("path"), F.lit(0).cast("long").alias("visits"), F.lit(0.0).alias("visit_share")).limit(0)
    least = -(-percent * total // 100)
    search = PrefixSpan(minSupport=(least - 0.5) / total, maxPatternLength=longest)  # half a visit less: the product is rounded up
    found = search.findFrequentSequentialPatterns(sequences).where(F.size("sequence") > 1)
    return found.select(F.flatten("sequence").alias("path"), F.col("freq").alias("visits"), (F.col("freq") / total).alias("visit_share"))
