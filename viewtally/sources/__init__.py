"""Readers and writers of the log, revision and output formats."""
