"""Structured Streaming jobs that update tables as files arrive.

Each job starts a streaming query and returns it. With a trigger `interval` such as "1 minute", the query runs until
stopped; without one, it processes all available data and terminates. Restarting a job with the same folder resumes
from its checkpoint.

None of the jobs set a watermark. Records arrive days late and clock skew puts some timestamps years in the future,
so any watermark would drop valid rows.
"""
