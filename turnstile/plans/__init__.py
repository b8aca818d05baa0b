"""The jobs, as functions from DataFrames and typed arguments to DataFrames."""
