"""The booking fact kept current while bookings and users both arrive as streams, in any order.

Both sources are one streaming query, so a batch may bring rows of either. Three tables hold what has
arrived: the best row of each booking, the best row of each user, and the fact that they make. All lie in
buckets by user. A batch joins only the buckets it touches, so a booking waits in its table until its user
comes, and a better row of a user reaches all bookings made before.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise import schemas
from seatwise.functions import utc_date
from seatwise.operators.cleaning import USER_KEYS, USER_ORDER
from seatwise.operators.star import USER_BOOKINGS, spread_users
from seatwise.streaming.current import CurrentTables
from seatwise.streaming.ingest import StreamPaths, _run, best_booking_rows, best_rows, file_stream

FACT = "user_id bigint, company_id bigint, booking_id bigint, status string, created_date date, booking_start_date date, booking_end_date date"


def join_fact(booking: DataFrame, users: DataFrame, most: int = USER_BOOKINGS) -> DataFrame:
    """Bookings of known users with the user's company, the booking's own status and its UTC dates.

    The bookings of a user with more than ``most`` are joined in several parts.
    """
    booking, employer = spread_users(booking, users.select(F.col("rn").alias("userID"), "company_id"), most)
    employer = employer.withColumnRenamed("userID", "user_id")
    dates = (utc_date("created_at").alias("created_date"), utc_date("booking_start_time").alias("booking_start_date"), utc_date("booking_end_time").alias("booking_end_date"))
    return booking.join(employer, ["user_id", "part"]).select("user_id", "company_id", "booking_id", "status", *dates)


def store_fact_batch(batch: DataFrame, batch_id: int, tables: CurrentTables) -> None:
    """Bring the three tables up to date with a micro-batch of (booking, user) rows, of which one side is null."""
    known = tables.snapshot(before=batch_id)
    batch = batch.persist()
    bucket = tables.bucket(F.coalesce("booking.user_id", "user.rn"))
    touched = [row[0] for row in batch.select(bucket).distinct().collect()]
    after = known | dict.fromkeys(touched, batch_id)

    booking = tables.read("booking", schemas.ddl(schemas.BOOKING), known, touched).unionByName(batch.where("booking is not null").select("booking.*"))
    users = tables.read("users", schemas.ddl(schemas.USERS), known, touched).unionByName(batch.where("user is not null").select("user.*"))
    tables.write("booking", best_booking_rows(booking), "user_id", batch_id)
    tables.write("users", best_rows(users, USER_KEYS, USER_ORDER, schemas.USERS), "rn", batch_id)
    read = lambda name, schema: tables.read(name, schemas.ddl(schema), after, touched)
    tables.write("fact_booking", join_fact(read("booking", schemas.BOOKING), read("users", schemas.USERS)), "user_id", batch_id)
    tables.commit(after, batch_id)
    batch.unpersist()


def stream_fact(spark: SparkSession, booking_source: str, users_source: str, paths: StreamPaths, available_now: bool = True,
                max_files_per_trigger: int | None = None):
    """Stream booking and user Parquet files into table ``fact_booking``, which is current after each batch."""
    booking = file_stream(spark, booking_source, schemas.BOOKING, max_files_per_trigger).where("user_id is not null and booking_id is not null")
    users = file_stream(spark, users_source, schemas.USERS, max_files_per_trigger).where("rn is not null")
    booking = booking.select(F.struct("*").alias("booking"), F.lit(None).cast(schemas.USERS).alias("user"))
    users = users.select(F.lit(None).cast(schemas.BOOKING).alias("booking"), F.struct("*").alias("user"))
    tables = CurrentTables(spark, paths.root)
    writer = booking.unionByName(users).writeStream.option("checkpointLocation", paths.checkpoint)
    return _run(writer.foreachBatch(lambda batch, batch_id: store_fact_batch(batch, batch_id, tables)), available_now)


def current_fact(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The fact as of the last finished micro-batch."""
    return CurrentTables(spark, paths.root).read("fact_booking", FACT)
