"""Structured Streaming jobs that keep stored tables up to date.

No job drops late data, and results do not depend on arrival order or micro-batch boundaries.
"""
