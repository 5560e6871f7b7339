"""Structured Streaming versions of the incremental jobs.

Each job reads an inventory table as a stream of Parquet files, keeps its
progress in a checkpoint folder so that a restart resumes where it stopped,
and writes its result so that every micro-batch either is applied once or
not at all. Rows may arrive in any order and arbitrarily late: no watermark
drops them, so state is kept per key for as long as the stream runs.
"""
