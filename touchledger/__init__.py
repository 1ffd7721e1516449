"""Multi-touch marketing attribution on Spark."""

__version__ = "0.1.0"
