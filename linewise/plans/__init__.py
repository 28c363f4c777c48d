"""End-to-end jobs and named queries over the input tables."""
