"""Load plans: the jobs that write to the warehouse.

Each job takes a source location and a ``Warehouse`` and is safe to rerun. Companion functions
with the signature ``(spark, data_dir)`` run a job on a fresh trial warehouse and return the stored
data. They treat ``data_dir``, which holds the sources and the existing warehouse, as read-only.
"""
