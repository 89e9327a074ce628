"""Structured Streaming operators, with utilities for running queries and replaying stored logs."""
