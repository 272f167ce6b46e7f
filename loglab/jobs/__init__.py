"""Restartable batch jobs. They take DataFrames as sources and table names as targets."""
