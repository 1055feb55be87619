"""Structured Streaming jobs: continuous ingest and live fleet views.

Stateless steps (decoding, alerts) reuse the batch functions unchanged.
Per-key current values are kept in Spark's state store and applied to
versioned tables in ``foreachBatch``, one version per micro-batch, so a
replayed batch rewrites the same version and a restart neither loses nor
duplicates rows.
"""
