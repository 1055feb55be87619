"""Query plans.  Each module holds DataFrame-to-DataFrame functions and, for
each query, a job function ``(spark, folder)`` that reads the stored tables
from ``folder`` and applies the query with its default parameters."""
