"""Batch jobs that combine the operators and store their results."""
