"""Batch jobs: entry points that take input tables and an output folder. Each can be rerun safely."""
