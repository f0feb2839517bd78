"""Tokenizing whole texts by their distinct segments, with the tokenizers library.

A text is cut at boundaries that no token crosses. Most segments, a word with the white space before it,
occur again and again, so each distinct one is encoded once and the results are put together with numpy.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa

from tessera.llm.arrow_text import byte_class, distinct_pieces, text_bytes

ASCII_SPACE = byte_class(b" \t\n\v\f\r")
BATCH_BYTES = 1 << 20
CACHED_SEGMENTS = 1_500_000


def read_vocabulary(spark, path: str) -> bytes:
    """A tokenizer file's bytes, read once on the driver; vocabularies are a few MB."""
    if "://" not in path:
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def segment_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where segments start: at each text's start, and before ASCII white space that follows a visible character.

    A token may begin with white space but never holds it further on, and how a run of white space is split
    depends on what follows it, so the cut must come before the whole run. After characters that could be
    white space outside ASCII no cut is made.
    """
    if not len(data):
        return np.empty(0, np.int64)
    space = ASCII_SPACE[data]
    visible = (data > 0x20) & (data < 0x7F)
    # Two-byte characters from U+00C0 on are visible; the last one of U+0080..U+00BF may be a no-break space.
    visible[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    cut = np.zeros(len(data), bool)
    cut[1:] = space[1:] & visible[:-1]
    starts = offsets[:-1]
    cut[starts[starts < len(data)]] = True
    return np.flatnonzero(cut)


class SegmentEncoder:
    """Encodes batches of texts and remembers the ids of segments it has met, up to a bound."""

    def __init__(self, vocabulary: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}

    def _encode(self, segments: list[bytes]) -> list[bytes]:
        """Encode new segments in batches of about equal size in bytes, and remember them."""
        if len(self.known) + len(segments) > CACHED_SEGMENTS:
            self.known.clear()
        ids, first, held = [], 0, 0
        for i, segment in enumerate(segments):
            held += len(segment)
            if held >= BATCH_BYTES or i == len(segments) - 1:
                batch = [s.decode() for s in segments[first : i + 1]]
                ids += [array("I", c.ids).tobytes() for c in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)]
                first, held = i + 1, 0
        self.known.update(zip(segments, ids))
        return ids

    def segments(self, column: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Ids of the distinct segments, which of them follow one another, and where each text's segments start."""
        data, offsets = text_bytes(column)
        starts = segment_starts(data, offsets)
        distinct, which = distinct_pieces(data, np.diff(np.append(starts, len(data))))
        distinct = distinct.to_pylist()
        ids = [self.known.get(s) for s in distinct]
        new = [i for i, found in enumerate(ids) if found is None]
        for i, found in zip(new, self._encode([distinct[i] for i in new])):
            ids[i] = found
        return ids, which, np.searchsorted(starts, offsets)


_ENCODERS: dict[int, SegmentEncoder] = {}


def encoder(vocabulary: bytes) -> SegmentEncoder:
    """The worker process's encoder for a vocabulary, shared by the tasks it runs."""
    key = hash(vocabulary)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = SegmentEncoder(vocabulary)
    return _ENCODERS[key]
