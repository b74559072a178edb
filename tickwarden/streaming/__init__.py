"""Streaming jobs over live orders. Each is returned ready to start and maintains one ``live`` table in the lake.

Results are written on every update rather than when their window closes. Progress and state are checkpointed next
to the table, and every sink is idempotent under batch replay, so a job can be stopped and restarted at any time.
Only the sliding-window counts use a watermark. All other results are independent of event lateness and batch boundaries.
"""
