"""Crawl, load, model and analyse a training-course catalogue on Apache Spark."""

__version__ = "0.2.0"
