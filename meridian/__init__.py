"""meridian: Spark jobs for an online shop, its click stream, a crawled text corpus,
chat transcripts and embeddings.

Every job is a function of ``(spark, tables_dir, ...)`` that reads Parquet tables with
declared schemas and returns a DataFrame; jobs that maintain tables also write them.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
