"""Spark jobs for blockchain account activity, its exports and the tokens minted for them."""

__version__ = "0.1.0"
