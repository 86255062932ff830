"""Domain entities derived from the denormalised raw tables and shared by all jobs."""
