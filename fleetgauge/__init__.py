"""Collect, store and analyse machine metrics with Apache Spark."""

__version__ = "0.1.0"
