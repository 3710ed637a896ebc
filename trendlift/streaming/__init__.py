"""Structured Streaming jobs that update tables as Parquet files arrive in a landing folder.

Each ``start_`` function returns a running query. Its output tables and checkpoint share one
target folder, so restarting with that folder resumes without losing or duplicating rows.
Without an ``interval``, a query processes all available files and then stops.
"""
