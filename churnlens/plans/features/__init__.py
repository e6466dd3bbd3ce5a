"""Feature blocks: each returns one row per (cutoff, member) for a calendar of cutoffs."""
