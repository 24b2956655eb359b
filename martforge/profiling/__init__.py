"""Data profiling of staged tables, used to determine what cleaning they need.

Tables are profiled in full, without sampling or cleaning. Null and NaN count as missing; other values are used as stored.
"""
