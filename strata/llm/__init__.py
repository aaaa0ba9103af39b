"""Preparing text, pages and vectors for language-model training, as Spark jobs."""
