"""Structured Streaming jobs.

Each job reads its source with ``readStream`` and applies every micro-batch
in ``foreachBatch``.  A batch's outputs go to folders named by its batch id
and are skipped when already committed, and its reads of earlier state only
look at lower batch ids, so a batch replayed after a failure (Spark re-runs
the same batch id over the same input, as recorded in the checkpoint)
yields the same files: nothing is lost and nothing is applied twice.
"""
