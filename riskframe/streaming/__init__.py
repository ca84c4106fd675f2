"""Structured Streaming jobs that process Parquet files as they arrive in a directory.

Each job stores its table and checkpoint under one `out_dir`. When restarted with the same directory, it resumes
from the checkpoint, and a batch replayed after a crash is applied exactly once.
"""
