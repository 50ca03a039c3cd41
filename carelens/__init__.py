"""Carelens: a Spark warehouse and analytics library for outpatient scheduling data."""

__version__ = "0.1.0"
