"""Spark jobs for analyzing sponsors, wages and denials in public work-visa records."""

__version__ = "0.1.0"
