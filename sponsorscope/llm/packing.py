"""Pack tokenized documents into training sequences with online, bounded-space best-fit bin packing.

Each task keeps a fixed number of sequences open. A piece goes into the best-fitting sequence; if it
fits none, the fullest is emitted to make room. Sequences still open when the tasks finish are repacked
the same way, with fewer tasks in each pass. Only those leftover pieces are shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sponsorscope.errors import InvalidInputError
from sponsorscope.llm.batches import to_record_batch, chunk_by_weight, iter_rows
from sponsorscope.llm.columns import empty_if_null
from sponsorscope.llm.tasks import configure_python_workers
from sponsorscope.llm.tokenization import (
    TOKEN_DTYPE,
    Encoder,
    Vocabulary,
    borrowed_encoder,
)
from sponsorscope.storage.scratch import materialize

_TOKEN_BYTES_PER_BATCH = 1 << 22
_SEQUENCE_BITS = 32
_PACKED_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "is_open": pa.bool_(),
    }
)


class Piece(NamedTuple):
    """A slice of ``length`` token ids from a document, beginning at ``start``."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass(frozen=True)
class PackingConfig:
    """Packing limits: tokens per sequence, open sequences per task, and the fan-in of each merge task."""

    capacity: int = 2048
    open_sequences: int = 128
    merge_width: int = 64

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.open_sequences < 1 or self.merge_width < 2:
            raise InvalidInputError(
                "packing needs room for a token, an open sequence, and two tasks to merge"
            )


def pack_documents(
    docs_df: DataFrame, vocabulary: Vocabulary, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack the documents, returning one row per piece with its position in a sequence.

    The columns are ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens``, the token
    ``ids``, ``sequence_id`` and ``offset``. Only documents longer than a sequence are split. Null or
    empty text produces only the end-of-document token. Every row is packed, including duplicates.
    Sequence ids are unique but not consecutive, and depend on the input partitioning.
    """
    configure_python_workers(docs_df.sparkSession)
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), empty_if_null("text").cast("binary")
    )
    schema = from_arrow_schema(_PACKED_PIECE_SCHEMA)
    packed_df = materialize(
        texts_df.mapInArrow(partial(_pack_texts, vocabulary, packing), schema)
    )
    closed_df = packed_df.limit(0)
    while True:
        open_df = packed_df.where("is_open")
        task_id = F.shiftright("sequence_id", _SEQUENCE_BITS)
        num_open_tasks, max_task_id = packed_df.agg(
            F.count_distinct(F.when(F.col("is_open"), task_id)), F.max(task_id)
        ).first()
        if num_open_tasks <= 1:
            return closed_df.unionByName(packed_df).drop("is_open")
        closed_df = closed_df.unionByName(packed_df.where("NOT is_open"))
        num_merge_tasks = -(-num_open_tasks // packing.merge_width)
        packed_df = materialize(
            open_df.repartition(
                num_merge_tasks,
                F.pmod(F.xxhash64("sequence_id"), F.lit(num_merge_tasks)),
            )
            .select(*Piece._fields)
            .sortWithinPartitions(F.desc("length"), "doc_id", "start")
            .mapInArrow(partial(_merge_leftovers, packing, max_task_id + 1), schema)
        )


def assemble_sequences(
    pieces_df: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with ``sequence_id``, ``n_tokens`` and ``ids``.

    Sequences are padded to ``capacity`` unless their length is a power of two, since those can be batched as is.
    """
    sorted_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(sorted_ids, F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
    )
    num_bytes = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(capacity)
        * TOKEN_DTYPE.itemsize
    )
    return sequences_df.withColumn(
        "ids",
        F.rpad(
            "ids",
            num_bytes.cast("int"),
            F.lit(pad_id.to_bytes(TOKEN_DTYPE.itemsize, "little")),
        ),
    )


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, max_open: int
) -> Iterator[tuple[list[Piece], bool]]:
    """Yield each sequence's pieces and whether it was still open at the end, keeping at most ``max_open`` open at once."""
    open_sequences: list[tuple[int, int, list[Piece]]] = []
    for piece_index, piece in enumerate(pieces):
        best_fit = bisect_left(open_sequences, (piece.length,))
        free_space, _, sequence = (
            open_sequences.pop(best_fit)
            if best_fit < len(open_sequences)
            else (capacity, piece_index, [])
        )
        sequence.append(piece)
        if free_space == piece.length:
            yield sequence, False
            continue
        if len(open_sequences) == max_open:
            yield open_sequences.pop(0)[-1], False
        insort(open_sequences, (free_space - piece.length, piece_index, sequence))
    for *_, sequence in open_sequences:
        yield sequence, True


def _pack_texts(
    vocabulary: Vocabulary, packing: PackingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with borrowed_encoder(vocabulary) as encoder:
        pieces = _tokenize_and_split(iter_rows(batches), encoder, packing.capacity)
        yield from _assign_sequence_ids(
            pack_best_fit(pieces, packing.capacity, packing.open_sequences), 0
        )


def _merge_leftovers(
    packing: PackingConfig, first_task: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Repack leftover pieces from several tasks, longest first, using those tasks' combined open-sequence limit."""
    pieces = map(Piece._make, iter_rows(batches))
    return _assign_sequence_ids(_keep_emptiest_open(pieces, packing), first_task)


def _keep_emptiest_open(
    pieces: Iterable[Piece], packing: PackingConfig
) -> Iterator[tuple[list[Piece], bool]]:
    open_sequences = []
    for sequence, is_open in pack_best_fit(
        pieces, packing.capacity, packing.open_sequences * packing.merge_width
    ):
        if is_open:
            open_sequences.append(sequence)
        else:
            yield sequence, False
    for rank, sequence in enumerate(reversed(open_sequences)):
        yield sequence, rank < packing.open_sequences


def _tokenize_and_split(
    documents: Iterable[tuple], encoder: Encoder, capacity: int
) -> Iterator[Piece]:
    for doc_id, text in documents:
        token_ids = encoder.encode(text)
        num_tokens = len(token_ids) // TOKEN_DTYPE.itemsize
        for start in range(0, num_tokens, capacity):
            piece_bytes = token_ids[
                start * TOKEN_DTYPE.itemsize : (start + capacity) * TOKEN_DTYPE.itemsize
            ]
            yield Piece(
                doc_id,
                start,
                len(piece_bytes) // TOKEN_DTYPE.itemsize,
                num_tokens,
                piece_bytes,
            )


def _assign_sequence_ids(
    sequences: Iterable[tuple[list[Piece], bool]], first_task: int
) -> Iterator[pa.RecordBatch]:
    def generate_rows() -> Iterator[tuple]:
        sequence_ids = count(
            (first_task + TaskContext.get().partitionId()) << _SEQUENCE_BITS
        )
        for sequence_id, (sequence, is_open) in zip(sequence_ids, sequences):
            offset = 0
            for piece in sequence:
                yield *piece, sequence_id, offset, is_open
                offset += piece.length

    for chunk in chunk_by_weight(
        generate_rows(), lambda row: len(row[4]) + 64, _TOKEN_BYTES_PER_BATCH
    ):
        yield to_record_batch(chunk, _PACKED_PIECE_SCHEMA)
