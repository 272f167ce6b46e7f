"""Transforms and analyses of web access logs. They take and return DataFrames."""
