"""Byte-level BPE encoding of texts of any length.

A tokenizer file (``tokenizer.json``) with a byte-level BPE model is loaded
into a compact encoder whose ids equal those of the ``tokenizers`` library.
Long texts are encoded in overlapping chunks that are spliced where both
encodings are proven to agree, so memory and time stay in proportion to the
chunk, not to the square of the longest word.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import regex
import tiktoken

#: The split pattern of byte-level BPE pre-tokenisation.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Where every split starts a new piece: white space after anything else, and the end of a run of letters or of digits.
STABLE = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})|(?<=\p{L})(?!\p{L})|(?<=\p{N})(?!\p{N})")
#: White space so long that matching it together with what follows could exhaust the matcher.
LONG_SPACE = regex.compile(r"\p{White_Space}{16384,}")
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 256


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = (b for b in range(256) if b not in set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(shifted)}


class ByteLevelEncoder:
    """Ids of whole texts for one tokenizer file; special strings in a text give their special id."""

    def __init__(self, path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        plain = spec["normalizer"] is None and split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
        if model["type"] != "BPE" or not plain or model.get("ignore_merges"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        alphabet = _byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if any(a >= b for a, b in zip(merged, merged[1:])):
            raise ValueError(f"{path} numbers its merges in another order than it applies them")
        self._encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._byte_length = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self._byte_length[i] = len(token)
        self._special = tuple(special)
        self.chunk, self.overlap = chunk, min(overlap, chunk // 2)

    def _encode(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all")

    def encode(self, text: str) -> np.ndarray:
        """The ids of the whole text, as unsigned 32-bit numbers."""
        if len(text) <= self.chunk:
            return self._encode(text)
        parts, at = [], 0
        for space in LONG_SPACE.finditer(text):
            # the last space belongs to the word after it; a special string, like the end, leaves it to the others
            alone = space.end() == len(text) or text.startswith(self._special, space.end())
            end = space.end() - (not alone)
            piece = self._encoding._core_bpe.encode_single_piece(text[space.start() : end].encode())
            parts += [*self._spliced(text[at : space.start()]), np.asarray(piece, np.uint32)]
            at = end
        return np.concatenate([*parts, *self._spliced(text[at:])])

    def _spliced(self, text: str):
        """Encode chunk after chunk; each splice point is a boundary that no longer context can move.

        At the places of ``STABLE`` a new piece always starts, and what follows
        a piece's start doesn't depend on what is before it.  So where both
        encodings have a token boundary at such a place, the earlier one is
        right up to it and the later one from it on.  An overlap without such
        a place is doubled, at worst until both chunks are encoded as one; then
        the next chunk is as long as all of that, so that one huge word takes
        time in proportion to its length.
        """
        begin, end = 0, self.chunk
        ids, settled = self._encode(text[begin:end]), 0  # settled: bytes of this chunk already given out
        while end < len(text):
            overlap, upto = self.overlap, min(end + max(self.chunk, end - begin), len(text))
            while True:
                start = max(begin, end - overlap)
                later = self._encode(text[start:upto])
                if start == begin:  # no place to splice: this chunk is now part of the later one
                    skipped = settled
                    break
                shift = len(text[begin:start].encode())
                place = self._common_boundary(ids, later, shift, text[start:end], settled)
                if place is not None:
                    ends = np.cumsum(self._byte_length[ids])
                    first = np.searchsorted(ends, settled, side="right")
                    yield ids[first : np.searchsorted(ends, place + shift, side="left") + 1]
                    skipped = place
                    break
                overlap *= 2
            begin, end, ids, settled = start, upto, later, skipped
        ends = np.cumsum(self._byte_length[ids])
        yield ids[np.searchsorted(ends, settled, side="right") :]

    def _common_boundary(self, ids, later, shift, shared: str, settled) -> int | None:
        """A proven splice point, as bytes from the later chunk's start."""
        points = np.frombuffer(shared.encode("utf-32-le"), np.uint32)
        in_bytes = np.cumsum(1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000))
        stable = in_bytes[[place.start() - 1 for place in STABLE.finditer(shared) if 0 < place.start() < len(shared)]]
        ours, theirs = np.cumsum(self._byte_length[ids]) - shift, np.cumsum(self._byte_length[later])
        both = np.intersect1d(np.intersect1d(stable, ours, assume_unique=True), theirs, assume_unique=True)
        both = both[both + shift > settled]
        return int(both[len(both) // 2]) if len(both) else None


@lru_cache(maxsize=4)
def encoder(path: str) -> ByteLevelEncoder:
    """One encoder for each tokenizer file and Python process."""
    return ByteLevelEncoder(path)
