"""Entry points that read and write stored tables: transform, score and refresh."""
