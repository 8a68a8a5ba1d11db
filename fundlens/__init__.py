"""Clean, audit, store and analyse startup funding deals with Apache Spark."""

__version__ = "0.1.0"
