"""Payment fraud, credit risk, order and queue processing on Apache Spark."""

__version__ = "0.1.0"
