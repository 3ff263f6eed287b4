"""A Spark review warehouse that turns raw JSON into curated tables, sentiment scores and topics."""

__version__ = "0.1.0"
