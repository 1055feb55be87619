"""aerolith: fleet telemetry analytics for unmanned aircraft on Apache Spark.

Raw GPS, state and event messages are validated and decoded, stored as
day-partitioned Parquet, and queried with DataFrame plans: latest position and
state per drone, histories over a time range, fleet metrics per time bucket,
flight analysis and data-quality reports.  Every job is a Spark plan; nothing
is gathered on the driver.
"""

__version__ = "0.1.0"
