"""Whole jobs: each function takes DataFrames (or a folder) and returns the
result DataFrame of one report, table or job run."""
