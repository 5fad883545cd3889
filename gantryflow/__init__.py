"""Batch and streaming analysis of roadside-camera readings on Apache Spark."""

__version__ = "0.1.0"
