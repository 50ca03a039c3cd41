"""Structured Streaming jobs that update tables as appointment rows arrive.

Corrections can arrive arbitrarily late, so no watermark is safe and none is used. Stream state is
stored in month-partitioned tables instead of the executors' state store.
"""
