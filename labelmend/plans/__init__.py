"""Batch jobs that combine operators with their inputs and outputs."""
