"""Incremental versions of the jobs, fed by files as they land.

``ingest`` appends typed rows and quarantined lines with Spark's exactly-once
file sink.  ``incremental`` keeps derived results (the product, its
statistics, component sizes, distances, landing counts) current with
``foreachBatch``: every micro-batch writes a new committed version of its
state, computed from the last version before it, so a batch replayed after a
stop never counts twice.
"""
