"""Packing of token streams into training sequences of several context sizes.

Documents are routed by length to tiers of 128, 256, 512 and 1024 tokens.
Each tier opens a sequence per document; the gap behind it is filled with
shorter documents, the last of them cut to fit, so sequences are full.  The
sequences of a tier are dealt into step groups of equal token counts.
Packing runs inside each partition of the input, needs no shuffle and holds
a bounded number of tokens.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from veldcast.llm import corpus
from veldcast.llm.encoding import encoder

TIERS = (128, 256, 512, 1024)
END_OF_DOCUMENT = 0
#: Tokens that a task holds back to find documents that fit together.
HELD_TOKENS = 2_000_000
#: Tokens of each step group of a tier.
STEP_TOKENS = 65_536
PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, tier int, step_group long"


class TierPacker:
    """Packs the documents of one partition; sequence ids start at ``first_id``."""

    def __init__(self, first_id: int, tiers: tuple[int, ...] = TIERS, held: int = HELD_TOKENS, step: int = STEP_TOKENS) -> None:
        self.tiers, self.held, self.step = tiers, held, step
        self.first_id = self.next_id = first_id
        self.sequences = dict.fromkeys(tiers, 0)
        self.waiting: list[tuple[int, int, object, int, np.ndarray, int]] = []  # by length
        self.arrivals = self.tokens = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        """Full windows of the longest tier leave at once, the rest waits for partners."""
        longest = self.tiers[-1]
        whole = len(ids) - len(ids) % longest
        for start in range(0, whole, longest):
            self._emit(longest, [(doc_id, start, ids[start : start + longest], len(ids))])
        if whole < len(ids):
            # a copy, so that a long document doesn't stay in memory for its end
            self._wait(doc_id, whole, ids[whole:].copy() if whole else ids, len(ids))
        if self.tokens > self.held:
            self.pack(self.held // 2)

    def _wait(self, doc_id: object, start: int, ids: np.ndarray, total: int) -> None:
        self.arrivals += 1  # keeps the order of equal lengths and spares comparing the rest
        insort(self.waiting, (len(ids), self.arrivals, doc_id, start, ids, total))
        self.tokens += len(ids)

    def pack(self, upto: int = 0) -> None:
        """Build sequences, longest documents first, until at most ``upto`` tokens wait."""
        while self.waiting and self.tokens > upto:
            pieces: list[tuple] = []
            tier = next(t for t in self.tiers if t >= self.waiting[-1][0])
            gap = tier
            while gap and self.waiting:
                fits = bisect_right(self.waiting, gap, key=lambda w: w[0])
                _, _, doc_id, start, ids, total = self.waiting.pop(max(fits - 1, 0))
                self.tokens -= len(ids)
                if len(ids) > gap:  # nothing that waits is short enough: cut the shortest
                    self._wait(doc_id, start + gap, ids[gap:], total)
                    ids = ids[:gap]
                pieces.append((doc_id, start, ids, total))
                gap -= len(ids)
            self._emit(tier, pieces)

    def _emit(self, tier: int, pieces: list[tuple]) -> None:
        group = self.first_id + self.sequences[tier] * tier // self.step
        offset = 0
        for doc_id, start, ids, total in pieces:
            checksum = zlib.crc32(np.ascontiguousarray(ids, "<u4"))
            self.rows.append((doc_id, start, len(ids), checksum, total, self.next_id, offset, tier, group))
            offset += len(ids)
        self.sequences[tier] += 1
        self.next_id += 1

    def take(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


def one_by_one(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of a batch; only one at a time is copied into Python objects."""
    for row in zip(*batch.columns):
        yield tuple(value.as_py() for value in row)


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence.

    A document is its ids and then id 0; a null text counts as empty and is
    that one id.  Every id lies in exactly one piece.  All sequences hold
    exactly their tier's tokens but for the last of each input partition.
    ``step_group`` numbers groups of ``STEP_TOKENS`` tokens within a tier.
    Repeated ``doc_id``s are packed as documents of their own; other columns
    are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        packer = TierPacker(TaskContext.get().partitionId() << 40)
        fields = [tuple(field.split()) for field in PIECE.split(", ")]
        id_type = None

        def packed() -> Iterator[pa.RecordBatch]:
            if rows := packer.take():
                types = [id_type, *(pa.int32() if kind == "int" else pa.int64() for _, kind in fields)]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *(name for name, _ in fields)])

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in one_by_one(batch):
                packer.add(doc_id, np.append(encode(text), np.uint32(END_OF_DOCUMENT)))
            del batch  # before the next one is read
            yield from packed()
        packer.pack()
        yield from packed()

    return corpus.texts(docs).mapInArrow(pack, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {PIECE}")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences of at most 1024 tokens."""
    return pack_documents(corpus.documents(spark, data_dir), corpus.tokenizer_file("byte_bpe_50k.json"))
