"""Structured Streaming jobs. Their results do not depend on batch boundaries, arrival order or restarts.

Each job has a ``start_`` function that returns the running query, and a ``read_`` function that
returns its result as of the last completed micro-batch, from any session. A job stores its tables and
checkpoint under ``root``, and resumes when restarted with the same ``root``.

Latest risks and daily counts are kept in Spark's state store, and responses go to its file sink. Alerts and exports are
appended as plain Parquet. A replayed micro-batch appends duplicate rows, which are deduplicated on read.

``every`` sets the trigger interval, such as ``"1 minute"``. If it is omitted, the job processes
the data available at startup and then stops.
"""
