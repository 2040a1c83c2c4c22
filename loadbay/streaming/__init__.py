"""File-based streaming loads with exactly-once semantics across restarts and replays.

Each ``start_*`` function takes the source's landing directory, a ``Warehouse`` and a
``Pace``, and returns the running query. Files must be delivered by atomic rename and must
not be modified afterwards.

State is kept in warehouse tables rather than in Spark's state store, so there is no watermark and
late-arriving rows are never dropped.
"""
