"""Retail metrics on Spark: revenue, member and product analytics for omnichannel retailers."""

__version__ = "0.1.0"
