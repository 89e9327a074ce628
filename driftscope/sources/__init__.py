"""Readers and writers: input tables, result tables, vector stores, message topics and feeds."""
