"""Business analytics on Spark: data cleaning, reports, persisted tables, streaming and models."""

__version__ = "0.1.0"
