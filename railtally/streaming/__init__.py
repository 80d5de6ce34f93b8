"""Streaming jobs that keep stored tables up to date as polls arrive.

The feed revises its rows, sometimes days later, and polls can be late or duplicated. A watermark
would drop that data, and state would grow unbounded without one, so the streams store their state
in tables partitioned by day. Each micro-batch appends its rows and the results they change, and
partitions are compacted periodically. Every step is idempotent, which turns Spark's at-least-once
batch delivery into effectively exactly-once results.
"""
