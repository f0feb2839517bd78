"""SentencePiece encoding and decoding of BPE models, by matching the vocabulary against a suffix array.

The distinct words of a batch are written one after another and their suffixes sorted. A binary search for every
piece gives the range of suffixes that begin with it, which is all places where it occurs: the edges of the word
lattice. For a unigram model the edges would be relaxed in order of position. In a BPE model the best path isn't the
one with the best sum of scores: edges are relaxed in order of merge rank, then position, and one is taken if it
joins exactly two symbols at that moment. A piece can only be built from pieces of earlier rank, so one pass is enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.llm.arrow_text import distinct_pieces, ragged_take, slices_by_bytes, text_bytes
from tessera.llm.tokenizers import read_vocabulary

SPACE = "▁".encode()
# Stands for the space mark inside this module; no UTF-8 text holds this byte.
MARK = 0xFF
CACHED_WORDS = 250_000
# Sorting suffixes takes some hundred bytes of memory per byte of new words.
SLICE_BYTES = 3 << 19
SLICE_IDS = 1 << 18


def words_of_keys(data: np.ndarray, count: int) -> list[np.ndarray]:
    """For each place in ``data``, the next ``8 * count`` bytes as ``count`` big-endian numbers, zeros after the end."""
    padded = np.concatenate([data, np.zeros(8 * count + 8, np.uint8)]).astype(np.uint64)
    key = np.zeros(len(padded) - 8, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i : len(padded) - 8 + i]
    return [key[8 * i : 8 * i + len(data)] for i in range(count)]


class PieceCoder:
    """Encodes and decodes with one model; remembers the ids of words it has met, up to a bound."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        get, n = self.model, self.model.vocab_size()
        self.byte_ids = np.full(256, -1, np.int32)
        self.surface, pieces = [], []
        for i in range(n):
            text = get.id_to_piece(i)
            if get.is_byte(i):
                self.byte_ids[int(text[3:5], 16)] = i
                self.surface.append(bytes([int(text[3:5], 16)]))
            elif get.is_control(i) or get.is_unknown(i) or get.is_unused(i):
                self.surface.append(b"")
            else:
                self.surface.append(text.replace("▁", " ").encode())
                pieces.append((-get.get_score(i), i, text.encode().replace(SPACE, bytes([MARK]))))
        if self.byte_ids.min() < 0:
            raise ValueError("the model has no byte pieces to fall back to")
        if any(MARK in p.lstrip(bytes([MARK])) for _, _, p in pieces):
            raise ValueError("pieces of the model reach from one word into the next")
        pieces.sort()
        self.ids = np.array([i for _, i, _ in pieces], np.int32)
        self.sizes = np.array([len(p) for _, _, p in pieces])
        self.single = np.array([len(p.replace(bytes([MARK]), b" ").decode()) == 1 for _, _, p in pieces])
        # Runs of spaces share the lowest score; among equals position decides, so they are merged by themselves.
        scores = [s for s, _, _ in pieces]
        self.tied = ~self.single & (np.array(scores) == scores[-1])
        if len(set(s for s, one in zip(scores, self.single) if not one)) + max(0, int(self.tied.sum()) - 1) < int((~self.single).sum()):
            raise ValueError("pieces above the last rank share a score")
        self.tied_ids = {p: i for (_, i, p), tied in zip(pieces, self.tied) if tied}
        width = -(-int(self.sizes.max()) // 8)
        self.low = self._keys([p for _, _, p in pieces], width, b"\0")
        self.high = self._keys([p for _, _, p in pieces], width, b"\xff")
        self.surfaces = pa.array(self.surface, pa.large_binary())
        self.known: dict[bytes, bytes] = {}

    @staticmethod
    def _keys(pieces: list[bytes], width: int, fill: bytes) -> list[np.ndarray]:
        rows = np.frombuffer(b"".join(p.ljust(8 * width, fill) for p in pieces), ">u8").reshape(-1, width)
        return [rows[:, i].astype(np.uint64) for i in range(width)]

    @staticmethod
    def _search(keys: list[np.ndarray], wanted: list[np.ndarray], after: bool) -> np.ndarray:
        """For every wanted key at once, how many of the sorted ``keys`` are smaller, or not greater if ``after``."""
        first, last = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(keys[0]), np.int64)
        while (open_ := first < last).any():
            middle = np.minimum((first + last) // 2, len(keys[0]) - 1)
            below, equal = np.zeros(len(first), bool), np.ones(len(first), bool)
            for k, w in zip(keys, wanted):
                below |= equal & (k[middle] < w)
                equal &= k[middle] == w
            below |= equal & after
            first, last = np.where(open_ & below, middle + 1, first), np.where(open_ & ~below, middle, last)
        return first

    def encode_words(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that lie one after another in ``data``, and how many each word has."""
        keys = words_of_keys(data, len(self.low))
        suffixes = np.lexsort(keys[::-1])
        keys = [k[suffixes] for k in keys]
        first, last = self._search(keys, self.low, False), self._search(keys, self.high, True)
        room = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(data))  # bytes left in the word
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        alive = np.zeros(len(data) + 1, bool)
        alive[starts] = True
        follows = np.full(len(data) + 1, len(data) + 1, np.int64)
        follows[starts] = np.append(starts[1:], len(data))
        token = np.full(len(data), -1, np.int32)
        found = last > first
        for n in np.flatnonzero(found & self.single):
            token[suffixes[first[n] : last[n]]] = self.ids[n]
        for n in np.flatnonzero(found & ~self.single & ~self.tied):
            places, size = suffixes[first[n] : last[n]], self.sizes[n]
            middle = follows[places]
            places = places[alive[places] & (middle < places + size) & (follows[np.minimum(middle, len(data))] == places + size) & (room[places] >= size)]
            if not len(places):
                continue
            places = self._apart(np.sort(places), size)
            alive[follows[places]] = False
            follows[places] = places + size
            token[places] = self.ids[n]
        for n in np.flatnonzero(found & self.tied):
            for word in np.unique(np.searchsorted(ends, suffixes[first[n] : last[n]], side="right")).tolist():
                self._merge_tied(data, int(ends[word - 1]) if word else 0, int(ends[word]), alive, follows, token)
        at = np.flatnonzero(alive[:-1])
        counts = np.where(token[at] < 0, follows[at] - at, 1)
        ids = np.repeat(token[at], counts)
        missing = ids < 0
        ids[missing] = self.byte_ids[data[ragged_take(at, counts)[missing]]]
        total = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(total[np.searchsorted(at, ends)], prepend=0)

    def _merge_tied(self, data: np.ndarray, start: int, end: int, alive: np.ndarray, follows: np.ndarray, token: np.ndarray) -> None:
        """Merge pieces that share the last rank in one word: always the leftmost pair, which a merge may have made."""
        symbols = [start + int(i) for i in np.flatnonzero(alive[start:end])] + [end]
        i, text = 0, data[start:end].tobytes()
        while i < len(symbols) - 2:
            joined = self.tied_ids.get(text[symbols[i] - start : symbols[i + 2] - start])
            if joined is None:
                i += 1
                continue
            alive[symbols.pop(i + 1)] = False
            follows[symbols[i]], token[symbols[i]] = symbols[i + 1], joined
            i = max(0, i - 1)

    @staticmethod
    def _apart(places: np.ndarray, size: int) -> np.ndarray:
        """Of places that overlap, the first, then the next one free, as merges go from left to right."""
        close = np.diff(places) < size
        if not close.any():
            return places
        kept = np.ones(len(places), bool)
        chained = np.flatnonzero(np.append(False, close))
        end = -1
        for i in chained.tolist():
            if kept[i - 1]:
                end = places[i - 1] + size
            kept[i] = places[i] >= end
        return places[kept]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each has."""
        plain = [self.model.normalize(t).encode().replace(SPACE, bytes([MARK])) if t else b"" for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(p) for p in plain])]).astype(np.int64)
        data = np.frombuffer(b"".join(plain), np.uint8)
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        cut = np.append(True, (data[1:] == MARK) & (data[:-1] != MARK))
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        distinct, which = distinct_pieces(data, np.diff(np.append(starts, len(data))))
        distinct = distinct.to_pylist()
        ids = [self.known.get(w) for w in distinct]
        new = [i for i, found in enumerate(ids) if found is None]
        if new:
            if len(self.known) + len(new) > CACHED_WORDS:
                self.known.clear()
            words = [distinct[i] for i in new]
            coded, counts = self.encode_words(np.frombuffer(b"".join(words), np.uint8), np.cumsum([len(w) for w in words]))
            raw, ends = coded.tobytes(), (4 * np.cumsum(counts)).tolist()
            for i, w, a, b in zip(new, words, [0, *ends], ends):
                ids[i] = self.known[w] = raw[a:b]
        counts = np.array([len(i) // 4 for i in ids], np.int64)
        pool = np.frombuffer(b"".join(ids), np.int32)
        out = pool[ragged_take((np.cumsum(counts) - counts)[which], counts[which])]
        total = np.concatenate([[0], np.cumsum(counts[which])])
        return out, np.diff(total[np.searchsorted(starts, offsets)])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Texts of runs of ``counts`` ids. Bytes that aren't UTF-8 become U+FFFD."""
        data, offsets = text_bytes(self.surfaces.take(pa.array(ids)))
        ends = offsets[np.concatenate([[0], np.cumsum(counts)])].tolist()
        # The space that encoding puts before a text goes again.
        return [data[a:b].tobytes().decode(errors="replace").removeprefix(" ") for a, b in zip(ends, ends[1:])]


_CODERS: dict[int, PieceCoder] = {}


def piece_coder(model: bytes) -> PieceCoder:
    """The worker process's coder for a model, shared by the tasks it runs."""
    if hash(model) not in _CODERS:
        _CODERS.clear()
        _CODERS[hash(model)] = PieceCoder(model)
    return _CODERS[hash(model)]


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``piece_ids``, the ids of every whole text without begin and end marks.

    A null or empty text has an empty array. Repeated rows are encoded each, an empty table gives an empty result,
    and other columns of ``docs`` play no part.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_vocabulary(docs.sparkSession, model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(model.value)
        for batch in batches:
            for rows in slices_by_bytes(batch, "_text", SLICE_BYTES):
                ids, counts = coder.encode(rows.column("_text").to_pylist())
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([rows.column("_id"), pa.ListArray.from_arrays(ends, ids)], names=[id_col, "piece_ids"])
        # Workers live on and serve other stages; they needn't hold this one's words.
        coder.known.clear()
        pa.default_memory_pool().release_unused()

    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("piece_ids", T.ArrayType(T.IntegerType())),
    ])
    return docs.select(docs[id_col].alias("_id"), docs[text_col].alias("_text")).mapInArrow(run, schema)


def slices_by_ids(batch: pa.RecordBatch, ids_col: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``SLICE_IDS`` ids, one row at least."""
    total = np.cumsum(batch.column(ids_col).value_lengths().fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        done = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, done + SLICE_IDS, side="right")))
        yield batch.slice(first, last - first)
        first = last


def decode_pieces(encoded: DataFrame, model_file: str, ids_col: str = "piece_ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with ``text_col``, the text that its array of ids stands for; null and empty arrays give empty text."""
    model = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(encoded.sparkSession, model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(model.value)
        for batch in batches:
            for rows in slices_by_ids(batch, ids_col):
                ids = rows.column(ids_col)
                counts = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                texts = coder.decode(ids.flatten().to_numpy(zero_copy_only=False), counts)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], names=[*rows.schema.names, text_col])
        pa.default_memory_pool().release_unused()

    schema = T.StructType([*encoded.schema.fields, T.StructField(text_col, T.StringType())])
    return encoded.mapInArrow(run, schema)
