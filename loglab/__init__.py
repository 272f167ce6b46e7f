"""Spark jobs that turn raw web access logs and lab result sheets into reports."""

__version__ = "0.1.0"
