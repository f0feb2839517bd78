"""Range asymmetric numeral system for token ids, vectorised over lanes.

A group of ids shares one static frequency table. It is cut into blocks of equal length that don't depend on
each other; each block interleaves ``LANES`` coder states, and all of them move in one numpy step. Every
``CHECKPOINT`` steps a block notes its states and its place in the stream. A reader may start at any of these
checkpoints, and :func:`decode` does so at all of them at once.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LANES = 128
BLOCK_IDS = 1 << 17
CHECKPOINT = 256
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)


@dataclass
class Coded:
    """A coded group. ``places`` and ``states`` hold one row per block and checkpoint; ``checksums`` one per block."""

    n_ids: int
    symbols: np.ndarray
    frequencies: np.ndarray
    steps: int
    words: np.ndarray
    places: np.ndarray
    states: np.ndarray
    checksums: np.ndarray


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Distinct ids, each id's index among them, frequencies that add up to ``2**bits`` with none zero, and ``bits``."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    index = np.zeros(len(counts), np.int64)
    index[symbols] = np.arange(len(symbols))
    bits = max(16, int(len(symbols)).bit_length() + 2)
    share = counts[symbols]
    freq = np.maximum(1, share * (1 << bits) // share.sum())
    excess = int(freq.sum()) - (1 << bits)
    if excess < 0:
        freq[np.argmax(freq)] -= excess
    while excess > 0:
        # Rounding rare ids up to one took too much; frequent ones give it back in proportion.
        spare = freq - 1
        take = np.minimum(spare, np.maximum(1, spare * excess // max(1, int(spare.sum()))))
        order = np.argsort(-spare, kind="stable")
        given = np.minimum(np.cumsum(take[order]), excess)
        freq[order] -= np.diff(given, prepend=0)
        excess -= int(given[-1])
    return symbols, index[ids], freq, bits


def encode(ids: np.ndarray) -> Coded:
    """Code a group of one id or more."""
    symbols, coded, freq, bits = frequency_table(ids)
    start = np.cumsum(freq) - freq
    blocks = -(-len(ids) // BLOCK_IDS)
    steps = -(-len(ids) // (blocks * LANES))
    padded = np.full(blocks * steps * LANES, np.argmax(freq), np.int64)
    padded[: len(ids)] = coded
    rows = padded.reshape(blocks, steps, LANES).transpose(1, 0, 2).reshape(steps, blocks * LANES)
    freq64, start64, shift = freq.astype(np.uint64), start.astype(np.uint64), np.uint64(bits)
    room = np.uint64(63 - bits)
    state = np.full(blocks * LANES, LOW, np.uint64)
    out = np.empty((steps, blocks * LANES), np.uint32)
    full = np.empty((steps, blocks * LANES), bool)
    kept = []
    for t in range(steps - 1, -1, -1):
        f = freq64[rows[t]]
        over = state >= f << room
        out[t], full[t] = state & np.uint64(0xFFFFFFFF), over
        state = np.where(over, state >> WORD, state)
        quotient = state // f
        state = (quotient << shift) + (state - quotient * f) + start64[rows[t]]
        if t % CHECKPOINT == 0:
            kept.append(state.reshape(blocks, LANES))
    full = full.reshape(steps, blocks, LANES).transpose(1, 0, 2)
    words = out.reshape(steps, blocks, LANES).transpose(1, 0, 2)[full]
    per_step = full.sum(2).ravel()
    places = (np.cumsum(per_step) - per_step).reshape(blocks, steps)[:, ::CHECKPOINT]
    checksums = [zlib.crc32(ids[i * steps * LANES : (i + 1) * steps * LANES].astype("<u4").tobytes()) for i in range(blocks)]
    return Coded(len(ids), symbols, freq, steps, words, places, np.stack(kept[::-1], 1), np.array(checksums, np.int64))


def decode(group: Coded) -> np.ndarray:
    """The ids of a group. Raises ValueError if a block doesn't match its checksum."""
    freq, start = group.frequencies.astype(np.uint64), (np.cumsum(group.frequencies) - group.frequencies).astype(np.uint64)
    bits = int(group.frequencies.sum()).bit_length() - 1
    symbol_at = np.repeat(np.arange(len(freq)), group.frequencies)
    shift, mask = np.uint64(bits), np.uint64((1 << bits) - 1)
    blocks, segments = group.places.shape
    # Segments of the same checkpoint lie together, so that those of the shorter last one can be left out at its end.
    state = group.states.transpose(1, 0, 2).reshape(segments * blocks, LANES).copy()
    place = group.places.T.ravel().copy()
    words = np.append(group.words, np.zeros(LANES, np.uint32)).astype(np.uint64)
    found = np.zeros((CHECKPOINT, segments * blocks, LANES), np.int64)
    last = group.steps - (segments - 1) * CHECKPOINT
    for t in range(min(CHECKPOINT, group.steps)):
        live = segments * blocks if t < last else (segments - 1) * blocks
        x = state[:live]
        slot = x & mask
        symbol = symbol_at[slot.astype(np.int64)]
        found[t, :live] = symbol
        x = freq[symbol] * (x >> shift) + slot - start[symbol]
        low = x < LOW
        rank = np.cumsum(low, axis=1)
        at = np.minimum(place[:live, None] + rank - 1, len(words) - 1)
        state[:live] = np.where(low, (x << WORD) | words[at], x)
        place[:live] += rank[:, -1]
    ids = found.reshape(CHECKPOINT, segments, blocks, LANES).transpose(2, 1, 0, 3).reshape(blocks, segments * CHECKPOINT, LANES)
    ids = group.symbols[ids[:, : group.steps].ravel()[: group.n_ids]].astype(np.uint32)
    size = group.steps * LANES
    for i, checksum in enumerate(group.checksums):
        if zlib.crc32(ids[i * size : (i + 1) * size].astype("<u4").tobytes()) != checksum:
            raise ValueError(f"block {i} does not match its checksum")
    return ids
