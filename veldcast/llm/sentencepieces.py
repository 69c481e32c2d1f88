"""Encoding and decoding with merge-type SentencePiece vocabularies.

Text is merged here by an agenda of adjacent symbol pairs, best score first.
No piece of such a vocabulary holds a space mark after another character, so
a text falls into independent segments (space marks and the word after
them), and each distinct segment is merged once per Python process.  All
newly merged segments of an Arrow batch are checked against the
``sentencepiece`` library in one call.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veldcast.llm import corpus

MARK = "▁"
#: Segments kept in memory by each Python process.
KEPT_SEGMENTS = 800_000


class PieceMerger:
    """Encodes normalised segments of one model file."""

    def __init__(self, path: str) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = range(self.library.get_piece_size())
        special = {i for i in pieces if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)}
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.ids = {self.library.id_to_piece(i): i for i in pieces if i not in special}
        self.cost = {piece: -self.library.get_score(i) for piece, i in self.ids.items()}
        if any(MARK in piece.lstrip(MARK) for piece in self.ids):
            raise ValueError(f"{path} has pieces that span words")
        # a lone mark (a space at the end of a text) is the one segment that the library can't be asked for
        self.lone = {MARK: (str(self.ids[MARK]), (self.ids[MARK],))}
        self.known: dict[str, tuple[str, tuple[int, ...]]] = dict(self.lone)

    def merge(self, segment: str) -> list[int]:
        """The ids of one segment: merge the best-scored adjacent pair, leftmost first among equals, until none is left."""
        symbols: list[str] = list(segment)
        size, rank = len(symbols), self.cost.get
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [(cost, i, i + 1, pair) for i, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if (cost := rank(pair)) is not None]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, pair = heapq.heappop(agenda)
            # a pair is out of date once either side has been merged, or emptied by a merge
            if after[left] != right or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = beyond = after[right]
            after[right] = -1
            if beyond < size:
                before[beyond] = left
                wider = pair + symbols[beyond]
                if (cost := rank(wider)) is not None:
                    heapq.heappush(agenda, (cost, left, beyond, wider))
            if (ahead := before[left]) >= 0:
                wider = symbols[ahead] + pair
                if (cost := rank(wider)) is not None:
                    heapq.heappush(agenda, (cost, ahead, left, wider))
        ids: list[int] = []
        for symbol in symbols:
            if symbol:
                found = self.ids.get(symbol)
                ids += [found] if found is not None else [self.byte_ids[b] for b in symbol.encode()]
        return ids

    def segments(self, text: str) -> list[str]:
        return re.findall(f"{MARK}*[^{MARK}]+|{MARK}+", self.library.normalize(text)) if text else []

    def learn(self, segments: set[str]) -> None:
        """Merge segments that are new and check them against the library."""
        new = [s for s in segments if s not in self.known]
        if len(self.known) + len(new) > KEPT_SEGMENTS:
            self.known = dict(self.lone)
            new = [s for s in segments if s not in self.known]
        # the library puts a space mark before each text, which every segment has already
        expected = self.library.encode([s[1:].replace(MARK, " ") for s in new], num_threads=1) if new else []
        for segment, right in zip(new, expected):
            ids = self.merge(segment)
            if ids != right:
                raise ValueError(f"merging {segment!r} gave {ids}, the sentencepiece library gives {right}")
            self.known[segment] = (",".join(map(str, ids)), tuple(ids))


@lru_cache(maxsize=2)
def merger(path: str) -> PieceMerger:
    """One merger for each model file and Python process."""
    return PieceMerger(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Every document's ids, and the text that decoding them gives.

    Returns ``doc_id``, ``ids`` (decimal ids joined by commas), ``n_tokens``
    and ``decoded``.  ``model`` is a merge-type SentencePiece model file that
    executors can read.  A null text counts as empty: no ids, empty decoded
    text.  Each input row gives one row; other columns are ignored.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merging = merger(model)
        for batch in batches:
            for first in range(0, len(batch), 200):
                part = batch.iloc[first : first + 200]
                segmented = [merging.segments(text) for text in part["text"]]
                merging.learn({s for segments in segmented for s in segments})
                found = [[merging.known[s] for s in segments] for segments in segmented]
                numbers = [list(chain.from_iterable([f[1] for f in row])) for row in found]
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"],
                        "ids": [",".join([f[0] for f in row]) for row in found],
                        "n_tokens": [len(row) for row in numbers],
                        "decoded": merging.library.decode(numbers, num_threads=1),
                    }
                )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids string, n_tokens long, decoded string"
    return corpus.texts(docs).mapInPandas(encode, schema)


def document_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for each row of ``documents``."""
    encoded = encode_pieces(corpus.documents(spark, data_dir), corpus.tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
