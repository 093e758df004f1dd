"""Readers and writers: tables, CSV files, prediction folders and stored models."""
