"""Reusable DataFrame operators: profiling, cleaning, ordering, relational, series, statistics, ML."""
