"""Taxi trip aggregations: a structured-data workload for comparison with the text jobs."""
