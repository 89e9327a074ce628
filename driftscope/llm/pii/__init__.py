"""PII detection and redaction. The operators are in :mod:`driftscope.llm.pii.detection`."""
