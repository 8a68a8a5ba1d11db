"""Queries that run each corpus operator with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.columns import prevent_filter_pushdown
from fundlens.llm import bpe, neighbours, personal_data, toxicity, urls, warc
from fundlens.llm.descent import NNDescentConfig, cluster_embeddings
from fundlens.llm.near_copies import cluster_near_duplicates
from fundlens.llm.packing import pack_documents
from fundlens.llm.repeats import find_duplicate_spans
from fundlens.llm.signatures import MinHash
from fundlens.llm.tokens import resolve_tokenizer_path
from fundlens.sources.scratch import materialise, scratch_path
from fundlens.sources.tables import read_table, spread

TOKENIZER_FILENAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
URL_RULES = (
    (urls.ALLOW, "com", "/"),
    (urls.BLOCK, "example.com", "/en/"),
    (urls.ALLOW, "www.example.com", "/en/"),
    (urls.BLOCK, "net", "/es/"),
    (urls.BLOCK, "net", "/fr/"),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents")).select("doc_id", "text")


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages to WARC files, with duplicates as revisit records, and list the records read back."""
    archive_dir = output or scratch_path(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    page_id = F.col("headers")["warc-page-id"].cast("long")
    records = warc.read_archives(spark, archive_dir).drop("payload", "http_head")
    payload_columns = ("payload_bytes", "payload_digest")
    page_records = materialise(records.withColumn("page_id", page_id))
    return warc.resolve_revisits(page_records, "page_id", *payload_columns).select(
        "page_id",
        *(F.coalesce(f"original.{name}", name).alias(name) for name in payload_columns),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed by the rules for its URL and its aliases."""
    pages = read_table(spark, data_dir, "pages")
    return urls.apply_url_rules(
        pages, urls.create_rule_table(spark, URL_RULES), urls.extract_alias_links(pages)
    )


def near_copy_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on three-word shingles."""
    return cluster_near_duplicates(
        _read_documents(spark, data_dir), MinHash(shingle_words=3, threshold=0.85)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 100 == 0)
    return neighbours.search_index(neighbours.build_index(embeddings), queries)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizers),
    )
    token_ids = F.col("tokens.ids")
    return tokenized.select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def near_copy_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges and cluster within its label, at cosine similarity >= 0.93."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return cluster_embeddings(
        embeddings, NNDescentConfig(threshold=0.93), within="label"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's duplicate spans of at least 200 bytes and hash the remaining text."""
    num_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return find_duplicate_spans(_read_documents(spark, data_dir), 200).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("repeats.kept")).alias("n_removed"),
        F.size("repeats.spans").cast("long").alias("n_spans"),
        F.sha2("repeats.kept", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the position of each document piece in training sequences of up to 4,096 tokens."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizers)
    return pack_documents(
        _read_documents(spark, data_dir), tokenizer_path, END_OF_DOCUMENT_ID
    ).drop("ids")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked ``certain``."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span.kind == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    documents = _read_documents(spark, data_dir)
    with_spans = personal_data.find_personal_data(
        documents, personal_data.fit_span_model(documents)
    )
    certain_spans = F.filter("spans", lambda span: span.certain)
    predicted_spans = F.filter("spans", lambda span: ~span.certain)
    return with_spans.select(
        "doc_id", prevent_filter_pushdown(F.col("spans")).alias("spans")
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.concat(certain_spans, predicted_spans)).alias("spans"),
    )


def train_severity_model(documents: DataFrame, data_dir: str) -> toxicity.SeverityModel:
    """Train a three-grade model (clean, mild, severe) on the toxicity labels in ``data_dir``."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return toxicity.fit_severity(
        documents, labels, grade_column="toxic", split_flagged=2
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, grade, toxicity probability and toxic flag."""
    documents = _read_documents(spark, data_dir)
    return toxicity.score_severity(
        documents, train_severity_model(documents, data_dir)
    ).select(
        "doc_id",
        F.col("severity.expected").alias("expected_severity"),
        "severity.grade",
        "severity.toxic_chance",
        (F.col("severity.toxic_chance") > 0.5).alias("toxic"),
    )
