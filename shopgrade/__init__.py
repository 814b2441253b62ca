"""Credit scores for a portfolio of online merchants, computed on Spark from raw platform snapshots."""

__version__ = "0.1.0"
