"""Structured Streaming jobs.

Each ``start_*`` function stores its checkpoint and tables under one folder and resumes from there. Without an
``interval`` it processes all available data and stops; with one it keeps running.

Most results must stay exact for arbitrarily late data, which rules out state that is evicted by a watermark.
State is stored in Parquet tables instead. Writes are idempotent per micro-batch, and a job writes last to the
tables it also reads, so a batch replayed after a restart sees the same state as on its first attempt. Tables
used for key lookups are bucketed by those keys, so that only the micro-batch is shuffled.
"""
