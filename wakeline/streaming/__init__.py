"""Streaming jobs.

These jobs accept arbitrarily late data, so they use no watermarks, and their state would grow without bound
in Spark's state store. They keep it in tables instead, where it is pre-aggregated before shuffling and can be
queried. Results do not depend on micro-batch boundaries or arrival order.
"""
