"""marquee: Spark batch jobs that turn landed film catalogue records into a validated store.

The library is a set of column-parameterised ``DataFrame -> DataFrame`` operators
(ingest, clean, derive, validate, merge, report) plus the jobs that compose them.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
