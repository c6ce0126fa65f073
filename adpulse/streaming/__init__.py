"""Structured Streaming jobs.

Every job is built from the batch operators and returns a started
``StreamingQuery``; callers choose the trigger (``processingTime`` in
production, ``availableNow`` to drain what has arrived).  Outputs written
from ``foreachBatch`` go to a new attempt folder of their batch id and
readers take the latest committed attempt, so a batch re-run after a
failure leaves the same result and nothing earlier is removed.
"""
