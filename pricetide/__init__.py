"""pricetide: monthly price-index ingestion and inflation analytics on Spark.

The package reads long-format and wide-format publisher files and a keyed
JSON event stream, keeps a replay-safe, versioned observation history, and
derives month-over-month and year-over-year inflation, rolling averages,
per-source summaries, top-period reports and chart datasets.

Sub-packages:

- ``functions``: column expressions (label cleaning, date and number
  parsing, record hashing, exact decimal rounding).
- ``sources``: table, landing-folder and message readers.
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: whole jobs that read a table folder and return a result.
- ``streaming``: Structured Streaming jobs built on the same operators.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
