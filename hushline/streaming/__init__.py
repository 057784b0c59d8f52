"""Framing of live readings and exactly-once table sinks for ``foreachBatch``."""
