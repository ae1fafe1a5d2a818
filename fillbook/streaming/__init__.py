"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job takes streaming DataFrames and a dedicated directory for its tables and checkpoint, and
returns the running query. With an ``interval`` such as "15 minutes" it runs until stopped; without
one it processes the available data and terminates. A job restarted with the same directory resumes
from its checkpoint.
"""
