"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns, including any extra ones. Handling of null, empty or
very long text, null or duplicate IDs and empty tables is defined by each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.near_copies import drop_near_duplicates
from fundlens.llm.packing import pack_documents
from fundlens.llm.personal_data import fit_span_model, mask_personal_data
from fundlens.llm.queries import (
    END_OF_DOCUMENT_ID,
    TOKENIZER_FILENAME,
    train_severity_model,
)
from fundlens.llm.repeats import remove_duplicate_spans
from fundlens.llm.signatures import MinHash
from fundlens.llm.tokens import resolve_tokenizer_path
from fundlens.llm.toxicity import drop_toxic
from fundlens.sources.scratch import eager_shuffle_cleanup, materialise, release
from fundlens.sources.tables import read_table, spread


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    model = train_severity_model(read_table(spark, sf_dir, "documents"), sf_dir)
    return drop_toxic(spread(docs), model)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents using MinHash on five-word shingles at an 80% similarity threshold."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate spans of at least 200 bytes and drop documents that become empty."""
    return _update_char_counts(remove_duplicate_spans(docs, 200))


def without_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask personal data (PII) by replacing each detected span with a label."""
    return _update_char_counts(mask_personal_data(docs, fit_span_model(docs)))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the segments with their token IDs."""
    return pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), END_OF_DOCUMENT_ID
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_copies),
    ("repeated_passages", without_repeats),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with eager_shuffle_cleanup(spark):
        for _, stage in STAGES:
            previous_docs, docs = docs, materialise(stage(spark, docs, sf_dir))
            release(previous_docs)
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
