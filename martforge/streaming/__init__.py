"""Streaming jobs that update tables incrementally and produce the same results as the batch jobs.

Late data is always accepted, so there are no watermarks. State is kept in Spark's state store or in
files, in which case a micro-batch reads only the files that its rows can affect.
"""
