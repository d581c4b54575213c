"""Disease-surveillance analytics on Spark: case cleaning, unit-month panels,
outbreak labels, descriptive statistics and early-warning models."""

__version__ = "0.1.0"
