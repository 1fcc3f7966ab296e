"""seatwise: desk-booking analytics on Spark.

Profiles and cleans raw booking, user and company exports, models them as a star
schema with a generated calendar, loads that schema into a Parquet store or a JDBC
database, reconciles the load and answers usage questions (active users, time to
first booking, rolling booking counts, no-shows, occupancy and more) as DataFrame
functions and Spark SQL.

Every public function takes and returns DataFrames; nothing collects table data to
the driver. Sub-packages:

* ``functions`` - column expressions (UTC dates, CSV field parsing, flag reading)
* ``sources``   - table loading, CSV lines and files, JDBC, versioned Parquet store
* ``operators`` - cleaning, transforms, star schema, profiling, checks, intervals
* ``plans``     - reports, usage analytics, models and SQL statements
* ``streaming`` - Structured Streaming ingest and validation
* ``jobs``      - one ready-to-run job per question, taking (spark, data_dir)
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
