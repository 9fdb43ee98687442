"""Structured Streaming jobs: the same operators on live streams, with checkpointed state.

Every sink is idempotent per micro-batch, so a micro-batch replayed after a
restart rewrites exactly what it wrote before and changes nothing:

* append outputs use Spark's file sink (exactly-once through its commit log) or
  write one folder per micro-batch id, replaced on a replay;
* keyed results tables are merge-on-read: micro-batch ``b`` writes only the
  rows it changed, in its own folder; periodic compaction folds them into a
  snapshot, and readers keep the newest row per key.
"""
