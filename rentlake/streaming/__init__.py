"""Structured Streaming jobs: keyed refreshes, live dashboards, burst alerts and arrival monitors.

Every job reads a folder of delivered Parquet files as a file stream, keeps
its source progress in a checkpoint folder, and writes through
``foreachBatch`` into tables whose updates are deterministic merges, so a
replayed micro-batch changes nothing and a restart resumes where it stopped.
"""
