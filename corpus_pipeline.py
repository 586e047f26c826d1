"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
three filters preserve the input columns; the last stage returns the sequence segments. Only
``doc_id``, ``text`` and ``lang`` are read, so other columns may have any names and values. Empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from starcast.llm.exact_dedup import drop_exact_duplicates
from starcast.llm.jaccard_join import drop_near_duplicates
from starcast.llm.language_id import LanguageDictionaries, drop_unidentified
from starcast.llm.queries import pack_for_training, read_documents
from starcast.llm.steps import store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language dictionaries on the labelled documents and drop unidentified documents.

    A document is dropped if its text is null, has no letters, or matches two languages about
    equally well. Rows without a ``lang`` are excluded from fitting but still classified; if no row
    is labelled, all are dropped. Long texts are not truncated, and duplicates get the same result.
    """
    return drop_unidentified(docs, LanguageDictionaries.fit(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the longest.

    Full texts are compared, and null, empty and blank texts form one group. Ties are broken by the
    smallest ``doc_id``, nulls last. Identical rows are reduced to exactly one.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by shared five-word shingles and keep the first of each cluster.

    Full texts are compared; a text of fewer than five words is a single shingle. Rows with no words
    or no id never match. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2,048 tokens.

    A null or empty text yields only the end token, and a long text is split into several segments.
    Duplicate rows and rows without an id are packed like any other.
    """
    return pack_for_training(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_copy),
    ("jaccard_join", keep_one_near_copy),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
