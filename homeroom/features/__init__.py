"""Feature table with one row per student and as-of date, built from the seven source tables."""
