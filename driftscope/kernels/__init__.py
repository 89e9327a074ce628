"""NumPy arithmetic that tasks apply to one bounded chunk of vectors."""
