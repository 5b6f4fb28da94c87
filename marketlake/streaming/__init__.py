"""Structured Streaming versions of ingestion, cleaning, facts and reports.

Every stream keeps its progress in a checkpoint folder and writes through an
exactly-once sink (the file sink's log, or batch-id-keyed folders replaced on
replay), so a stream can be stopped and restarted at any point without losing
or doubling rows.  Jobs run with ``availableNow``: they process what has
arrived, then stop - the same code runs continuously with a processing-time
trigger.
"""
