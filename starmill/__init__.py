"""Starmill: load, maintain and analyse a review site's star schema with PySpark."""

__version__ = "0.1.0"
