"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import hashlib
import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations, groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CONFLICTING_COLUMNS = (
    "row",
    "node",
    "rank",
    "count",
    "owner",
    "check",
    "spans",
    "kept",
    "digest",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic random words with negligible overlap between seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdgklmnrsté", k=6)) for _ in range(num_words)
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns that collide with operator column names."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return spark.createDataFrame(table).select("*", *extra_columns).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_dataframe(spark, rows, doc_id=pa.int64(), text=pa.string())


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_dataframe(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float32()),
        label=pa.int32(),
    )


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def find_component_ids(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def find_near_duplicate_groups(
    rows: list[tuple], shingle_size: int, min_jaccard_pct: int
) -> Counter:
    docs = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    docs_with_ids = [doc for doc in docs if doc[0] is not None]
    edges = (
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(docs_with_ids, 2)
        if left
        and 100 * min(len(left), len(right))
        >= min_jaccard_pct * max(len(left), len(right))
        and 100 * (overlap := len(left & right))
        >= min_jaccard_pct * (len(left) + len(right) - overlap)
    )
    component_ids = find_component_ids(dict(docs_with_ids), edges)
    return Counter(
        (key, len(shingle_set), component_ids.get(key), component_ids.get(key) == key)
        for key, shingle_set in docs
    )


def find_repeated_spans(
    texts: list[bytes], window_size: int
) -> list[list[tuple[int, int]]]:
    def iter_windows(text: bytes) -> Iterable[bytes]:
        return (
            text[start : start + window_size]
            for start in range(len(text) - window_size + 1)
        )

    window_counts = Counter(window for text in texts for window in iter_windows(text))
    spans_per_text = []
    for text in texts:
        mask = bytearray(len(text))
        for start, window in enumerate(iter_windows(text)):
            if window_counts[window] > 1:
                mask[start : start + window_size] = b"\x01" * window_size
        spans_per_text.append([match.span() for match in re.finditer(b"\x01+", mask)])
    return spans_per_text


def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def find_validated_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(digits: list[int]) -> bool:
        doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        return (sum(digits[::-2]) + sum(doubled)) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def grouped(rows: Iterable, group_key: str, sort_key: str) -> dict:
    sorted_rows = sorted(rows, key=lambda row: (row[group_key], row[sort_key]))
    return {
        value: list(group)
        for value, group in groupby(sorted_rows, lambda row: row[group_key])
    }


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
