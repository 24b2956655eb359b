"""Staging-to-clean transformations: one ``DataFrame -> DataFrame`` function per table, and the jobs that run them."""
