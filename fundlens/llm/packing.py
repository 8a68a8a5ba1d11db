"""Hierarchical packing of documents into training sequences of several context sizes.

Each document is routed to the shortest tier that fits it; oversized documents are first split into
full windows. Tiers are packed from longest to shortest, and remaining space is filled from shorter
tiers: with whole documents while any fit, then with a document prefix. A tier's sequences are then
grouped into steps of similar attention cost and load-balanced across the data-parallel ranks.

Each task packs bounded-size pools from its own partition, so no shuffle is needed. To mix sources
within sequences, repartition the documents first.
"""

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.columns import column
from fundlens.llm.arrays import counts_to_offsets, from_list_array, to_list_array
from fundlens.llm.tasks import Batches, map_batches, sub_batch_slices, utf8_bytes
from fundlens.llm.tokens import (
    ENCODED_BYTES,
    broadcast_definition,
    library_encoder,
    pack_ids,
)

_NUMERIC_COLUMNS = (
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
    "window",
    "step_id",
    "rank",
)


@dataclass(frozen=True)
class PackingConfig:
    """The context sizes to pack for, and the shape of a training step.

    In each step, each of the ``ranks`` workers gets sequences from one tier, with a token budget of
    the longest window. ``pool_tokens`` limits how much a task packs at once, bounding its memory.
    """

    windows: Sequence[int] = (512, 1024, 2048, 4096)
    ranks: int = 8
    pool_tokens: int = 8_000_000

    def __post_init__(self):
        if min(*self.windows, self.ranks) < 1 or list(self.windows) != sorted(
            set(self.windows)
        ):
            raise ValueError(
                "Windows must be positive and ascending, and a step needs a rank"
            )


class Piece(NamedTuple):
    """A slice of ``length`` tokens at ``start`` in a pool's ``document``. Pieces sort by length."""

    length: int
    document: int
    start: int


class PackedSequence(NamedTuple):
    """One training sequence."""

    window: int
    pieces: list[Piece]

    @property
    def cost(self) -> int:
        """The attention cost, assuming pieces do not attend to each other."""
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    layout: PackingConfig = PackingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each and pack them, returning one row per piece.

    ``doc_id``, ``start``, ``length`` and ``doc_tokens`` locate the piece in its document. ``ids``
    holds its tokens, and ``ids_crc32`` their checksum as little-endian 32-bit integers.
    ``sequence_id`` and ``offset`` locate it in a sequence of ``window`` tokens, which is assigned
    to ``step_id`` and ``rank``. Sequence and step ids are unique but not consecutive.

    Every token belongs to exactly one piece, and every sequence is full except the last in a pool,
    which uses the longest window. The last step of each tier in a pool may be incomplete.

    A null or empty text yields only the end token. Every row is packed, even with a null or
    duplicate id. Ties are broken by a row hash, so task retries are deterministic. Other columns
    are ignored, and empty input returns an empty result.
    """
    definition = broadcast_definition(documents.sparkSession, tokenizer_path)
    texts = documents.select(
        column(id_column).cast("long").alias("doc_id"),
        utf8_bytes(text_column).alias("text"),
    )
    schema = (
        ", ".join(f"{name} long" for name in ("doc_id", *_NUMERIC_COLUMNS))
        + ", ids array<int>"
    )
    sorted_by_hash = texts.sortWithinPartitions(F.xxhash64("doc_id", "text"))
    return map_batches(
        sorted_by_hash, partial(_pack_partition, definition, end_id, layout), schema
    )


def assemble_sequences(pieces: DataFrame, padding_id: int) -> DataFrame:
    """Build sequences from ``pack_documents``: ``ids`` padded to the window, and ``piece_lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    token_ids = F.flatten("pieces.ids")
    padding = F.array_repeat(
        F.lit(padding_id), (F.col("window") - F.size(token_ids)).cast("int")
    )
    group_keys = ["sequence_id", "step_id", "rank", "window"]
    return (
        pieces.groupBy(*group_keys)
        .agg(sorted_pieces)
        .select(*group_keys, F.concat(token_ids, padding).alias("ids"), "pieces.length")
        .withColumnRenamed("length", "piece_lengths")
    )


def pack_into_tiers(
    lengths: Sequence[int], windows: Sequence[int]
) -> list[PackedSequence]:
    """Bin-pack documents longest first, filling remaining space with the largest piece that fits."""
    max_window = windows[-1]
    remaining_tokens = sum(lengths)
    pending = sorted(
        Piece(min(max_window, length - start), doc_index, start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, max_window)
    )
    sequences = []
    while remaining_tokens > max_window:
        window = capacity = windows[bisect_left(windows, pending[-1].length)]
        pieces = []
        while capacity:
            num_fitting = bisect_left(pending, (capacity + 1,))
            piece = pending.pop(max(num_fitting - 1, 0))
            if not num_fitting:
                insort(
                    pending,
                    Piece(
                        piece.length - capacity, piece.document, piece.start + capacity
                    ),
                )
                piece = piece._replace(length=capacity)
            pieces.append(piece)
            capacity -= piece.length
        sequences.append(PackedSequence(window, pieces))
        remaining_tokens -= window
    return (
        [*sequences, PackedSequence(max_window, pending[::-1])]
        if pending
        else sequences
    )


def balance_steps(
    sequences: list[PackedSequence], layout: PackingConfig
) -> Iterator[list[tuple[int, PackedSequence]]]:
    """Group sequences of similar cost into steps, yielding lists of (rank, sequence) pairs.

    Within a step, sequences are assigned by descending cost to the least loaded rank with capacity.
    """
    sorted_sequences = sorted(
        sequences, key=lambda seq: (seq.window, seq.cost), reverse=True
    )
    for window, group in groupby(sorted_sequences, key=lambda seq: seq.window):
        tier = list(group)
        slots_per_rank = layout.windows[-1] // window
        for start in range(0, len(tier), slots_per_rank * layout.ranks):
            loads = [0] * layout.ranks
            free_slots = [slots_per_rank] * layout.ranks
            step = []
            for sequence in tier[start : start + slots_per_rank * layout.ranks]:
                rank = min(
                    filter(free_slots.__getitem__, range(layout.ranks)),
                    key=loads.__getitem__,
                )
                loads[rank] += sequence.cost
                free_slots[rank] -= 1
                step.append((rank, sequence))
            yield step


def _iter_document_pools(
    definition: str, end_id: int, pool_tokens: int, batches: Batches
) -> Iterator[list[tuple]]:
    """Yield lists of (document id, token bytes) pairs, each totalling about ``pool_tokens`` tokens."""
    encoder = library_encoder(definition)
    end_bytes = pack_ids([end_id])
    pool, token_count = [], 0
    for batch in batches:
        for batch_slice in sub_batch_slices(batch["text"], ENCODED_BYTES):
            token_ids, offsets = from_list_array(
                encoder.encode(batch["text"][batch_slice].to_pylist())
            )
            for row, doc_id in enumerate(batch["doc_id"][batch_slice].to_pylist()):
                pool.append(
                    (
                        doc_id,
                        token_ids[offsets[row] : offsets[row + 1]].tobytes()
                        + end_bytes,
                    )
                )
                token_count += len(pool[-1][1]) // 4
                if token_count >= pool_tokens:
                    yield pool
                    pool, token_count = [], 0
    yield pool


def _pack_partition(
    definition: Broadcast, end_id: int, layout: PackingConfig, batches: Batches
) -> Batches:
    first_id = TaskContext.get().partitionId() << 32
    sequence_ids = count(first_id)
    step_ids = count(first_id)
    for pool in _iter_document_pools(
        definition.value, end_id, layout.pool_tokens, batches
    ):
        lengths = [len(token_bytes) // 4 for _, token_bytes in pool]
        for step in balance_steps(pack_into_tiers(lengths, layout.windows), layout):
            step_id = next(step_ids)
            doc_ids = []
            numeric_rows = []
            piece_bytes = []
            for rank, sequence in step:
                sequence_id, offset = next(sequence_ids), 0
                for length, doc_index, start in sequence.pieces:
                    doc_id, token_bytes = pool[doc_index]
                    doc_ids.append(doc_id)
                    piece_bytes.append(token_bytes[4 * start : 4 * (start + length)])
                    document_fields = (
                        start,
                        length,
                        zlib.crc32(piece_bytes[-1]),
                        lengths[doc_index],
                    )
                    sequence_fields = (
                        sequence_id,
                        offset,
                        sequence.window,
                        step_id,
                        rank,
                    )
                    numeric_rows.append(document_fields + sequence_fields)
                    offset += length
            columns = dict(
                zip(_NUMERIC_COLUMNS, np.array(numeric_rows).T.copy(), strict=True)
            )
            flat_ids = np.frombuffer(b"".join(piece_bytes), np.int32)
            token_ids = to_list_array(flat_ids, counts_to_offsets(columns["length"]))
            yield pa.record_batch(
                {"doc_id": pa.array(doc_ids, pa.int64()), **columns, "ids": token_ids}
            )
