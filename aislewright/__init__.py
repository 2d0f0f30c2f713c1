"""Build and maintain a product catalogue from a shop's fetched web pages using Spark."""

__version__ = "0.1.0"
