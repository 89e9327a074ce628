"""Operators that turn a raw corpus into training data. Nothing else in the library depends on them.

See :mod:`driftscope.llm.queries` for predefined jobs.
"""
