"""Build, validate and query a star-schema data mart of food products on Spark."""

__version__ = "0.2.0"
