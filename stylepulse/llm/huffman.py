"""Canonical Huffman codes of limited length for token ids, for whole arrays at once.

Codes are at most ``max_length`` bits long, so one table look-up decodes an id.
An encoded block has a checkpoint, a bit offset, every ``STRIDE`` ids: decoding
runs from all checkpoints of many blocks side by side.
"""

from __future__ import annotations

import numpy as np

#: Ids between two checkpoints.
STRIDE = 64


def code_lengths(counts: np.ndarray, max_length: int = 16) -> np.ndarray:
    """Optimal code lengths under the limit, by package-merge; 0 for ids that do not occur."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    n = len(used)
    if n < 2:
        lengths[used] = 1
        return lengths
    max_length = max(max_length, int(n - 1).bit_length())
    order = used[np.argsort(counts[used], kind="stable")]
    single = counts[order].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(max_length):
        both = np.concatenate([single, packages])
        ranked = np.argsort(both, kind="stable")
        levels.append(ranked < n)
        merged = both[ranked]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * n - 2
    for is_single in reversed(levels):
        singles = int(is_single[:take].sum())
        lengths[order[:singles]] += 1
        take = 2 * (take - singles)
    return lengths


class HuffmanCode:
    """Encodes and decodes blocks of ids with the canonical code of the given lengths."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths.astype(np.int64)
        self._width = int(lengths.max(initial=1))
        by_code = np.lexsort((np.arange(len(lengths)), lengths))
        by_code = by_code[lengths[by_code] > 0]
        spans = np.int64(1) << (self._width - self._lengths[by_code])
        firsts = np.cumsum(spans) - spans
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[by_code] = (firsts >> (self._width - self._lengths[by_code])).astype(np.uint64)
        self._id_at = np.zeros(1 << self._width, np.uint32)
        self._length_at = np.ones(1 << self._width, np.int64)
        filled = int(spans.sum())
        self._id_at[:filled] = np.repeat(by_code, spans)
        self._length_at[:filled] = np.repeat(self._lengths[by_code], spans)

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """Payload and checkpoints (32-bit offsets) of consecutive blocks with the given numbers of ids."""
        lengths = self._lengths[ids]
        ends = np.append(0, np.cumsum(lengths))
        first = np.append(0, np.cumsum(sizes))
        bits = ends[first[1:]] - ends[first[:-1]]
        words = (bits + 63) // 64  # every block starts on a word
        base = np.append(0, np.cumsum(words))
        at = ends[:-1] + np.repeat(base[:-1] * 64 - ends[first[:-1]], sizes)
        word, room = at >> 6, 64 - (at & 63) - lengths
        codes = self._codes[ids]
        out = np.zeros(int(base[-1]) + 1, np.uint64)
        if len(ids):
            inside = np.where(room >= 0, codes << np.maximum(room, 0).astype(np.uint64), codes >> np.maximum(-room, 0).astype(np.uint64))
            begins = np.flatnonzero(np.diff(word, prepend=-1))
            out[word[begins]] = np.bitwise_or.reduceat(inside, begins)
            over = np.flatnonzero(room < 0)  # at most one code runs over the end of a word
            out[word[over] + 1] |= codes[over] << (64 + room[over]).astype(np.uint64)
        data = out.astype(">u8").tobytes()
        offsets = (at - np.repeat(base[:-1] * 64, sizes)).astype("<u4")
        payloads = [data[8 * a : 8 * b] for a, b in zip(base[:-1].tolist(), base[1:].tolist(), strict=True)]
        marks = [offsets[a:b:STRIDE].tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
        return payloads, marks

    def decode(self, payloads: list[bytes], marks: list[bytes], sizes: np.ndarray) -> np.ndarray:
        """The ids of all blocks, one after another."""
        first = np.append(0, np.cumsum(sizes))
        out = np.zeros(int(first[-1]), np.uint32)
        data = np.frombuffer(b"".join(payloads) + bytes(8), np.uint8).astype(np.uint64)
        windows = data[:-4] << np.uint64(32) | data[1:-3] << np.uint64(24) | data[2:-2] << np.uint64(16) | data[3:-1] << np.uint64(8) | data[4:]
        base = np.append(0, np.cumsum([len(p) for p in payloads]))[:-1] * 8
        lanes = (sizes + STRIDE - 1) // STRIDE
        nth = np.arange(int(lanes.sum())) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = np.frombuffer(b"".join(marks), "<u4").astype(np.int64) + np.repeat(base, lanes)
        to = np.repeat(first[:-1], lanes) + nth * STRIDE
        left = np.minimum(np.repeat(sizes, lanes) - nth * STRIDE, STRIDE)
        order = np.argsort(-left, kind="stable")
        at, to, left = at[order], to[order], left[order]
        mask, width = np.uint64((1 << self._width) - 1), 40 - self._width
        for step in range(int(left.max(initial=0))):
            running = int(np.searchsorted(-left, -step, side="left"))  # lanes with more than `step` ids
            here = at[:running]
            code = (windows[here >> 3] >> (width - (here & 7)).astype(np.uint64)) & mask
            out[to[:running] + step] = self._id_at[code]
            here += self._length_at[code]
        return out
