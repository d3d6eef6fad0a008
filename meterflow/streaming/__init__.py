"""Structured Streaming jobs over telemetry and change streams.

Every job consumes a file stream with a declared schema and does its work in
``foreachBatch``. Each micro-batch writes only under folders named by its
batch id (``batch_id=N`` or ``v=N``), overwriting them, so a batch retried
after a failure replaces its own output and the checkpoint guarantees every
input file is processed by exactly one committed batch. Redelivered readings
are dropped against the ids seen by earlier batches, looked up only in the
event dates present in the batch.
"""
