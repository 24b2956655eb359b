"""Shared operator utilities: Arrow batches, hashing, document keys and connected components."""
