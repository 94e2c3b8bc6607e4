"""tidewire: a news-alert analytics engine on Spark DataFrames.

Feeds become article messages with stable ids, messages land on an
append-only bronze table through a resumable stream, bronze is cleaned and
deduplicated into silver and gold, new articles are enriched by language-model
providers under a daily budget, and dashboard pages are answered from the
tables.  Every step is a function from DataFrames to a DataFrame, so the same
code serves a nightly backfill, a micro-batch stream and an ad-hoc query.
"""

__version__ = "0.1.0"
