"""Tokenization and n-gram expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    zip_with,
)

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokens(text: Column | str) -> Column:
    """Lowercase the text and extract all runs of two or more letters, digits or underscores, in order."""
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)


def unigrams_and_bigrams(words: Column) -> Column:
    """Return the unigrams followed by all space-joined bigrams."""
    n_bigrams = greatest(size(words) - 1, lit(0))
    left_words = F.slice(words, 1, n_bigrams)
    right_words = F.slice(words, 2, n_bigrams)
    return concat(
        words,
        zip_with(
            left_words, right_words, lambda left, right: concat_ws(" ", left, right)
        ),
    )
