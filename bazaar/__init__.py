"""bazaar: Spark DataFrame and Structured Streaming jobs for a small analytics shop.

Word statistics over a text corpus and over word-count files, retail cleaning,
customer summaries, purchase histories and segments, nested order flattening
and pivots, and watermarked sensor aggregates. Every job is a lazy Spark plan
built from DataFrame operators; see README.md for the catalogue.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "workspace"]
