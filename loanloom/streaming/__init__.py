"""Structured Streaming jobs that incrementally update tables as feed files arrive.

Each job is a class that stores its table and checkpoint in one folder. ``start`` takes streaming DataFrames and returns
the running query, and ``read`` returns the stored table. A job restarted on the same folder resumes from its
checkpoint. Rows can arrive months late, so no job sets a watermark, and state is kept in RocksDB.
"""
