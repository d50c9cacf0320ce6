"""Loan cleaning, credit modelling and request scoring on Apache Spark."""

__version__ = "0.1.0"
