"""Structured Streaming jobs that update results incrementally as files arrive.

Late data is always accepted, so there are no watermarks. State bounded by the catalogue size is kept in
Spark's state store. State that grows with the log is kept in incremental tables, where a micro-batch
rewrites only the affected keys. Each write is committed under its micro-batch ID, so restarting a job
neither loses nor duplicates input.
"""
