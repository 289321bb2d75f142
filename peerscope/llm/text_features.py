"""Hashed letter and word features of texts, computed on byte arrays."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

from peerscope.llm.common import utf8

#: Byte table for letter features: A-Z in lower case, other ASCII that is no letter as a blank.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32
                for b in range(256))

#: Bytes handled at a time.
BYTES_AT_ONCE = 1 << 20


def runs(texts: list[str | None], size: int = BYTES_AT_ONCE) -> Iterator[tuple[int, list[bytes]]]:
    """(first text, UTF-8 texts with letters only) in runs of about ``size`` bytes."""
    part: list[bytes] = []
    first = held = 0
    for i, text in enumerate(texts):
        part.append(utf8(text).translate(LETTERS))
        held += len(part[-1]) + 1
        if held >= size or i == len(texts) - 1:
            yield first, part
            part, first, held = [], i + 1, 0


def letter_grams(texts: list[str | None], width: int, longest: int = 3) -> np.ndarray:
    """Unit vectors of root shares of hashed byte n-grams (lengths 1 to ``longest``), one row a
    text; a text without letters is zero."""
    out = np.zeros((len(texts), width), dtype=np.float32)
    for first, part in runs(texts):
        data = np.frombuffer(b" " + b" ".join(part) + b" ", dtype=np.uint8).astype(np.uint32)
        sizes = np.fromiter(map(len, part), np.int64, len(part)) + 1
        owner = np.repeat(np.arange(len(part)), sizes)
        code = np.zeros(len(owner), dtype=np.uint32)
        counts = np.zeros(len(part) * width)
        for n in range(1, longest + 1):
            code = code * np.uint32(257) + data[n - 1:n - 1 + len(owner)] if n - 1 + len(owner) <= len(
                data) else code[:len(data) - n + 1] * np.uint32(257) + data[n - 1:]
            kept = data[:len(code)] != 32 if n == 1 else slice(None)
            slot = (code * np.uint32(2654435761) >> np.uint32(12)).astype(np.int64) % width
            counts += np.bincount((owner[:len(code)] * width + slot)[kept], minlength=len(counts))
        part_rows = np.sqrt(counts.reshape(len(part), width))
        blank = np.array([not p.strip() for p in part])
        part_rows[blank] = 0
        norm = np.sqrt((part_rows ** 2).sum(1, keepdims=True))
        out[first:first + len(part)] = part_rows / np.maximum(norm, 1e-9)
    return out


def word_slots(word: bytes, width: int) -> list[int]:
    """Hashed features of a word: itself, its beginnings of four and five bytes, its ending."""
    crc = zlib.crc32
    return [crc(word) % width, crc(word[:4], 1) % width, crc(word[:5], 2) % width,
            crc(word[-4:], 3) % width]
