"""Streaming versions of the counting jobs, and search sessions as they close.

The counting jobs combine each micro-batch by key and write it through
``foreachBatch`` as one partition of a table (``plans.incremental``).  A batch
replayed after a failure or restart replaces its partition, so no row is lost or
counted twice.  They set no watermark: late rows count in their own key however
late.  Sessions are kept in Spark's state store until a watermark closes them.
"""
