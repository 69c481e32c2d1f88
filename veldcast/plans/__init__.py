"""Compositions of operators over a data folder, and the warehouse jobs."""
