"""TF-IDF document similarity on Apache Spark."""

__version__ = "0.1.0"
