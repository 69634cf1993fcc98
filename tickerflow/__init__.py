"""tickerflow: a PySpark engine for stock-board quotes and financial news.

The package turns raw price-board snapshots into a typed, company-enriched
quote table, maintains the company dimension, ingests and deduplicates news
articles, tags them with the tickers they mention, and derives market and
news analytics from those tables. Every job is a DataFrame plan shared by
batch and Structured Streaming entry points.

Layout:
  functions/  column expressions (number parsing, market time, text)
  sources/    readers and decoders for landed tables, messages and payloads
  operators/  DataFrame -> DataFrame building blocks
  plans/      whole jobs over a table folder, one function per query
  sinks/      idempotent writers (Parquet, JSON lines, search documents)
  streaming/  Structured Streaming versions of the jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]
