"""Reusable relational operators: as-of cutoffs, horizons, exact ranking, profiling and joins."""
