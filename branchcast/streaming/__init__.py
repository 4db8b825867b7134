"""Structured Streaming jobs that incrementally update tables as orders, changes and runs arrive.

Orders can arrive weeks before or days after their event time, and none may be dropped. No watermark
suits that, and without one Spark's state store would grow unbounded. Each job therefore keeps its
state in its output table and commits every micro-batch's ID atomically with its rows.
"""
