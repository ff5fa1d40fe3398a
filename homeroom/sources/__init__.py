"""Reading the source tables and writing results to shared storage."""
