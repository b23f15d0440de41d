"""Batch jobs that read from input paths, run the operators and write tables or models."""
