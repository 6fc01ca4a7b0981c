"""Tallyport turns batches of messy export-trade records into reporting tables on Spark."""

__version__ = "0.1.0"
