"""Shared test utilities: synthetic tables and result comparison helpers."""
