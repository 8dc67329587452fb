"""Streaming ingest and incrementally maintained reports.

Dump files land in a folder; a file-source stream picks them up in arrival
order (file modification time) and each micro-batch runs a batch function
through ``foreachBatch``.  Every maintained table is partitioned (by hour,
day or page bucket) and a batch rewrites whole partitions with dynamic
overwrite, computed from the batch and the already stored partitions.  So:

* a late file simply rewrites its own hour, however late it lands;
* a re-delivered file replaces the earlier delivery of its hour;
* a batch replayed after a restart rewrites the same partitions with the
  same rows, so nothing is counted twice.

Progress is kept in the checkpoint folder given to each stream; the stream
runs with an ``availableNow`` trigger, processing what has landed and
stopping, which is how a scheduled (e.g. hourly) run uses it.
"""
