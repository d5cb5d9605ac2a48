"""The reports kept current while input keeps arriving (Structured Streaming).

Every job here takes a streaming DataFrame (or a folder to watch), a
checkpoint location and output folders, and returns the started
``StreamingQuery``.  Results are exactly-once across stops and restarts:
either Spark's file sink log, or outputs written per micro-batch id that a
replayed batch rewrites with the same content.
"""
