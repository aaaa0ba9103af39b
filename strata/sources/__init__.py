"""Reads and writes at the edges of the jobs."""
