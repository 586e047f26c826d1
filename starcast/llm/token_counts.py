"""Exact token counts for every prefix of a text, and expressions for querying them.

The counts are an ordinary column. Once it is stored, totals, truncation and token budgets are
built-in expressions over it, so the text is never tokenised again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.kernels.prefix_counter import PrefixCounter, parse_tokenizer_config
from starcast.llm.workers import (
    ModelFile,
    make_column_udf,
    repartition_if_small,
    sanitize_text,
)

PREFIX_COUNTS_COLUMN = "prefix_counts"


def with_prefix_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``prefix_counts``, where zero-based item ``k`` is the token count of the first ``k`` characters.

    Each count matches the ``tokenizers`` library's result for that prefix alone, with no special
    tokens added. Counts are not monotonic, since a whole word often has fewer tokens than its
    prefix. Null or empty text produces ``[0]``. Rows are processed independently, an existing
    ``prefix_counts`` column is replaced, and empty input produces empty output.
    """
    model_file = ModelFile.broadcast(docs.sparkSession, tokenizer_path, PrefixCounter)
    parse_tokenizer_config(model_file.content.value)
    count_udf = make_column_udf(
        docs.sparkSession, lambda: model_file.load().count, "array<int>"
    )
    return repartition_if_small(docs).withColumn(
        PREFIX_COUNTS_COLUMN, count_udf(sanitize_text())
    )


def total_tokens() -> Column:
    """Return the number of tokens in the whole text."""
    return F.element_at(PREFIX_COUNTS_COLUMN, -1).cast("long")


def tokens_in_prefix(characters: Column | int) -> Column:
    """Return the token count of the text truncated to at most the given number of characters."""
    clamped_length = F.least(
        F.greatest(F.lit(characters), F.lit(0)), F.size(PREFIX_COUNTS_COLUMN) - 1
    )
    return F.get(PREFIX_COUNTS_COLUMN, clamped_length.cast("int")).cast("long")


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length of the longest prefix within ``budget`` tokens, or 0 for a negative budget."""
    valid_lengths = F.transform(
        PREFIX_COUNTS_COLUMN, lambda count, length: F.when(count <= budget, length)
    )
    full_length = F.when(total_tokens() <= budget, F.size(PREFIX_COUNTS_COLUMN) - 1)
    return full_length.otherwise(F.zeroifnull(F.array_max(valid_lengths)))


def truncated_text(budget: Column | int) -> Column:
    """Return the longest prefix of the text that has at most ``budget`` tokens."""
    return F.left(sanitize_text(), max_prefix_length(budget))
