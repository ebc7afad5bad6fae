"""End-to-end jobs that read input tables and write reports and models."""
