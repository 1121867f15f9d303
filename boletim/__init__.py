"""Spark jobs that load, model, validate and analyse yearly school microdata."""

__version__ = "0.1.0"
