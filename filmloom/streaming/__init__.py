"""Streaming jobs that update tables incrementally as API pages and polls arrive.

Each job is a ``StreamJob``. Its tables commit the latest micro-batch ID atomically with the data,
so a micro-batch that Spark replays after a restart is not counted twice.
"""
