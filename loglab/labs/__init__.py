"""Transforms and analyses of lab results and contacts. They take and return DataFrames."""
