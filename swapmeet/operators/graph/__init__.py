"""Iterative graph operators. Each iteration runs a few joins and materializes the result to truncate the lineage."""
