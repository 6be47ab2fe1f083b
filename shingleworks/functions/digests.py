"""MD5 MinHash values of string sets, computed with NumPy on whole Arrow columns.

Each distinct string of a block of sets is digested once per seed, however many
sets hold it, and thousands of strings go through each MD5 step together.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_STRINGS = 1 << 20
BATCH = 1 << 14
LONGEST = 55  # bytes that fit one MD5 block with their length
_START = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
_ADDED = [int(abs(math.sin(i + 1)) * 2**32) for i in range(64)]
_TURNS = [7, 12, 17, 22] * 4 + [5, 9, 14, 20] * 4 + [4, 11, 16, 23] * 4 + [6, 10, 15, 21] * 4
_WORDS = [i if i < 16 else (5 * i + 1) % 16 if i < 32 else (3 * i + 5) % 16 if i < 48 else 7 * i % 16 for i in range(64)]


def md5_blocks(words: np.ndarray) -> np.ndarray:
    """The digests of padded one-block messages; column i of the ``16 x n`` words is message i, as in the ``4 x n`` result."""
    a, b, c, d = (np.full(words.shape[1], x, np.uint32) for x in _START)
    for i in range(64):
        if i < 16:
            f = d ^ (b & (c ^ d))
        elif i < 32:
            f = c ^ (d & (b ^ c))
        elif i < 48:
            f = b ^ c ^ d
        else:
            f = c ^ (b | ~d)
        f += a
        f += words[_WORDS[i]]
        f += np.uint32(_ADDED[i])
        a, b, c, d = d, b + (f << np.uint32(_TURNS[i]) | f >> np.uint32(32 - _TURNS[i])), b, c
    return np.stack([a, b, c, d]) + np.array(_START, np.uint32)[:, None]


def prefixed_md5(strings: pa.Array, prefixes: list[bytes]) -> np.ndarray:
    """MD5 of each prefix before each string: ``prefixes x strings x 2`` numbers that sort like the digests' hex digits."""
    out = np.empty((len(prefixes), len(strings), 2), np.uint64)
    raw = strings.cast(pa.large_binary())
    sizes = pc.binary_length(raw).to_numpy(zero_copy_only=False)
    short = sizes <= LONGEST - max(map(len, prefixes))
    for at in np.flatnonzero(~short).tolist():
        for k, prefix in enumerate(prefixes):
            out[k, at] = np.frombuffer(hashlib.md5(prefix + raw[at].as_py(), usedforsecurity=False).digest(), ">u8")
    for rows in np.split(np.flatnonzero(short), range(BATCH, int(short.sum()), BATCH)):
        data = np.frombuffer(b"".join(raw.take(pa.array(rows)).to_pylist()), np.uint8)
        for width in {len(p) for p in prefixes}:
            ends = width + sizes[rows]
            place = np.arange(64)
            message = np.zeros((len(rows), 64), np.uint8)
            message[(place >= width) & (place < ends[:, None])] = data
            message[np.arange(len(rows)), ends] = 0x80
            words = np.ascontiguousarray(message.view("<u4").T)
            words[14] = 8 * ends
            letters = words.view(np.uint8).reshape(16, len(rows), 4)
            for k, prefix in enumerate(prefixes):
                if len(prefix) == width:
                    for i, letter in enumerate(prefix):
                        letters[i // 4, :, i % 4] = letter
                    found = md5_blocks(words).byteswap().astype(np.uint64)
                    out[k, rows] = (found[::2] << np.uint64(32) | found[1::2]).T
    return out


def smallest_digests(sets: pa.Array, prefixes: list[bytes]) -> pa.Array:
    """For each list of strings, the smallest MD5 of each prefix before any of them, in hex; an empty or null list gives null."""
    sizes = pc.fill_null(pc.list_value_length(sets), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    strings = sets.flatten()
    done, parts = 0, []
    while done < len(sets):
        base = int(ends[done - 1]) if done else 0
        until = max(done + 1, int(np.searchsorted(ends, base + BLOCK_STRINGS, "right")))
        held = strings.slice(base, int(ends[until - 1]) - base).dictionary_encode()
        filled = sizes[done:until] > 0
        starts = (ends[done:until] - sizes[done:until] - base)[filled]
        least = np.zeros((until - done, len(prefixes), 2), ">u8")
        if len(starts):
            which = held.indices.to_numpy()
            for k, digests in enumerate(prefixed_md5(held.dictionary, prefixes)):
                high, low = digests[which, 0], digests[which, 1]
                first = np.minimum.reduceat(high, starts)
                low[high != np.repeat(first, sizes[done:until][filled])] = np.iinfo(np.uint64).max
                least[filled, k] = np.stack([first, np.minimum.reduceat(low, starts)], 1)
        digits = pa.StringArray.from_buffers(
            least.size // 2, pa.py_buffer(np.arange(0, 16 * least.size + 1, 32, dtype=np.int32)), pa.py_buffer(least.tobytes().hex().encode()))
        offsets = np.arange(0, least.size // 2 + 1, len(prefixes), dtype=np.int32)
        parts.append(pa.ListArray.from_arrays(pa.array(offsets), digits, mask=pa.array(~filled)))
        done = until
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.string()))
