"""Shared pieces of the DuckDB check queries kept beside each operator.

The check queries run in DuckDB over the same Parquet tables, registered as
views under their table names.  Instants are compared as UTC wall-clock times.
"""

# Events with ``event_time`` as a UTC wall-clock timestamp.
UTC_EVENTS = "ev AS (SELECT * REPLACE (timezone('UTC', event_time) AS event_time) FROM shop_events)"
