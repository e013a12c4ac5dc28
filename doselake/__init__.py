"""Load, audit and analyse the logs of production-line dosers on Apache Spark."""

__version__ = "0.1.0"
