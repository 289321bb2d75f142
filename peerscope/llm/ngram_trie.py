"""A compact n-gram trie: Elias-Fano sequences and quantised log probabilities.

Each level holds the n-grams of one length, sorted by context and last symbol. A monotone
sequence of pointers says where a context's successors begin. Their symbols are stored
relative to the context, each context going on where the one before it ended, which makes the
whole level one more monotone sequence; a successor is looked up there by its high bits.
Levels lie one after another in a single buffer that can be memory-mapped.
"""

from __future__ import annotations

import json
import mmap
import tempfile

import numpy as np

#: Log probabilities are kept in thousandths; back-off weights are shifted to stay positive.
STEPS, SHIFT = 1000.0, 8.0

WORD = np.uint64(64)


def _pack_low(values: np.ndarray, bits: int) -> np.ndarray:
    """``bits`` low bits of each value, one after another in 64-bit words."""
    out = np.zeros(len(values) * bits // 64 + 2, dtype=np.uint64)
    if bits:
        low = values & np.uint64((1 << bits) - 1)
        at = np.arange(len(values), dtype=np.uint64) * np.uint64(bits)
        word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        np.bitwise_or.at(out, word, low << shift)
        over = shift + np.uint64(bits) > WORD
        np.bitwise_or.at(out, word[over] + 1, low[over] >> (WORD - shift[over]))
    return out


def encode_monotone(values: np.ndarray) -> dict[str, np.ndarray]:
    """Elias-Fano code of non-decreasing integers: low bits packed, high bits in unary."""
    values = values.astype(np.uint64)
    top = int(values[-1]) + 1 if len(values) else 1
    bits = max(0, (top // max(1, len(values))).bit_length() - 1)
    high = values >> np.uint64(bits)
    place = high.astype(np.int64) + np.arange(len(values))
    unary = np.zeros((len(values) + (top >> bits) + 2) // 64 + 1, dtype=np.uint64)
    np.bitwise_or.at(unary, place >> 6, np.uint64(1) << (place & 63).astype(np.uint64))
    ones = np.concatenate([[0], np.cumsum(np.bitwise_count(unary), dtype=np.int64)])[:-1]
    return {"bits": np.array([bits, len(values)]), "low": _pack_low(values, bits), "unary": unary,
            "ones": ones.astype(np.uint32), "zeros": (64 * np.arange(len(unary)) - ones).astype(np.uint32)}


class Monotone:
    """Random access to, and search in, a sequence made by :func:`encode_monotone`."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.bits, self.size = map(int, arrays["bits"])
        self.low, self.unary = arrays["low"], arrays["unary"]
        self.before = {1: arrays["ones"], 0: arrays["zeros"]}

    def _select(self, rank: np.ndarray, bit: int) -> np.ndarray:
        """Place of the ``rank``-th one or zero of the unary part."""
        before = self.before[bit]
        word = np.searchsorted(before, rank.astype(np.uint32), "right") - 1
        left = rank - before[word]
        bits = self.unary[word] if bit else ~self.unary[word]
        place = np.zeros(len(rank), dtype=np.uint64)
        for width in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(bits >> place & np.uint64((1 << width) - 1)).astype(np.int64)
            beyond = left >= count
            left = left - count * beyond
            place += beyond.astype(np.uint64) * np.uint64(width)
        return word * 64 + place.astype(np.int64)

    def _low(self, i: np.ndarray) -> np.ndarray:
        if not self.bits:
            return np.zeros(len(i), dtype=np.uint64)
        at = i.astype(np.uint64) * np.uint64(self.bits)
        word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        value = self.low[word] >> shift
        over = shift + np.uint64(self.bits) > WORD
        value[over] |= self.low[word[over] + 1] << (WORD - shift[over])
        return value & np.uint64((1 << self.bits) - 1)

    def get(self, i: np.ndarray) -> np.ndarray:
        high = (self._select(i, 1) - i).astype(np.uint64)
        return (high << np.uint64(self.bits) | self._low(i)).astype(np.int64)

    def find(self, value: np.ndarray) -> np.ndarray:
        """Index of each value, or of the next larger one with the same high bits, or -1."""
        value = value.astype(np.uint64)
        high = (value >> np.uint64(self.bits)).astype(np.int64)
        low = value & np.uint64((1 << self.bits) - 1)
        inside = high < 64 * len(self.unary) - self.size - 1
        inside &= high < int(self.before[0][-1]) + 64 - int(np.bitwise_count(self.unary[-1]))
        at = np.full(len(value), -1, dtype=np.int64)
        h = high[inside]
        begin = np.where(h > 0, self._select(np.maximum(h - 1, 0), 0) - h + 1, 0)
        end = self._select(h, 0) - h
        low, rows = low[inside], np.flatnonzero(inside)
        while len(rows):
            live = begin < end
            rows, begin, end, low = rows[live], begin[live], end[live], low[live]
            here = self._low(begin)
            hit = here == low
            at[rows[hit]] = begin[hit]
            on = here < low
            rows, begin, end, low = rows[on], begin[on] + 1, end[on], low[on]
        return at


def pack_arrays(arrays: dict[str, np.ndarray]) -> bytes:
    """Arrays in one buffer behind a header that lists them; each starts at a multiple of 8."""
    listed, parts, at = [], [], 0
    for name, array in arrays.items():
        data = np.ascontiguousarray(array).tobytes()
        listed.append([name, array.dtype.str, len(array), at])
        parts.append(data + bytes(-len(data) % 8))
        at += len(parts[-1])
    head = json.dumps(listed).encode()
    head += b" " * (-len(head) % 8)
    return len(head).to_bytes(8, "little") + head + b"".join(parts)


def map_arrays(data: bytes) -> dict[str, np.ndarray]:
    """The arrays of :func:`pack_arrays`, memory-mapped from an unnamed temporary file."""
    with tempfile.TemporaryFile() as file:
        file.write(data)
        file.flush()
        view = mmap.mmap(file.fileno(), len(data), access=mmap.ACCESS_READ)
    size = int.from_bytes(view[:8], "little")
    return {name: np.frombuffer(view, kind, length, 8 + size + at)
            for name, kind, length, at in json.loads(view[8:8 + size])}


def build_trie(levels: list[tuple[np.ndarray, np.ndarray]], symbols: int, added: float = 0.0,
               discount: float = 0.75) -> bytes:
    """Trie of smoothed probabilities from n-gram counts.

    ``levels[k]`` has the sorted codes and the counts of the n-grams of k + 1 symbols; a code
    reads the symbols as digits of base ``symbols``. Level 0 lists every symbol. An n-gram's
    context and its ending must be listed too. ``added`` is added to each single count;
    longer n-grams are discounted and what that frees goes to the shorter context.
    """
    codes, counts = levels[0][0].astype(np.int64), levels[0][1] + added
    chance = counts / max(counts.sum(), 1e-300)
    out = {"meta": np.array([len(levels), symbols]), "p0": _quantise(chance)}
    for k in range(1, len(levels)):
        code, count = levels[k][0].astype(np.int64), levels[k][1].astype(np.float64)
        parent = np.searchsorted(codes, code // symbols)
        ending = np.searchsorted(codes, code % symbols ** k)
        now = np.maximum(count - discount, 1e-3) / np.maximum(counts[parent], count)
        used = np.bincount(parent, now, len(codes))
        lower = np.bincount(parent, chance[ending], len(codes))
        back = np.maximum(1 - used, 1e-6) / np.maximum(1 - lower, 1e-6)
        children = np.bincount(parent, minlength=len(codes))
        weight = np.clip(np.round((SHIFT - np.log10(back)) * STEPS), 1, 65535)
        out[f"back{k - 1}"] = np.where(children > 0, weight, 0).astype(np.uint16)
        symbol = code % symbols
        out |= _linked(k, parent, symbol, len(codes))
        out[f"p{k}"] = _quantise(now)
        out[f"ends{k}"] = np.bincount(symbol, minlength=symbols) > 0
        codes, counts, chance = code, count, now
    return pack_arrays(out)


def _linked(level: int, parent: np.ndarray, symbol: np.ndarray, contexts: int) -> dict[str, np.ndarray]:
    """The pointers and successors of one level; nodes are sorted by ``parent`` and ``symbol``."""
    children = np.bincount(parent, minlength=contexts)
    starts = np.concatenate([[0], np.cumsum(children)])
    last = np.zeros(contexts, dtype=np.int64)
    last[children > 0] = symbol[starts[1:][children > 0] - 1] + 1
    base = np.cumsum(last) - last
    parts = {"to": encode_monotone(starts), "in": encode_monotone(base[parent] + symbol)}
    return {f"{name}{level}.{part}": a for name, x in parts.items() for part, a in x.items()}


def build_value_trie(grams: list[tuple[np.ndarray, ...]], values: list[np.ndarray]) -> bytes:
    """Trie with a value for each n-gram. ``grams[k]`` has the n-grams of k + 2 words as that many
    columns of 64-bit word hashes, ``values[k]`` their values; each context must be listed too."""
    words = np.unique(np.concatenate([column for level in grams for column in level]))
    size = len(words)
    out = {"words": words, "meta": np.array([1 + sum(len(v) > 0 for v in values), size])}
    codes: list[np.ndarray] = []
    contexts = size
    for k, (level, value) in enumerate(zip(grams, values, strict=True), 1):
        if not len(value):
            break
        ids = [np.searchsorted(words, column) for column in level]
        parent = ids[0]
        for known, symbol in zip(codes, ids[1:-1], strict=True):
            parent = np.searchsorted(known, parent * size + symbol)
        order = np.argsort(code := parent * size + ids[-1])
        out |= _linked(k, parent[order], ids[-1][order], contexts)
        out[f"book{k}"], out[f"v{k}"] = _coded(value[order])
        codes.append(code[order])
        contexts = len(code)
    return pack_arrays(out)


def _coded(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Up to 65,536 of the values, spread evenly over their ranks, and for each value the place of
    the nearest one. NaN, for an n-gram without a value, is the last."""
    ranked = np.sort(values[~np.isnan(values)])
    places = np.linspace(0, len(ranked) - 1, min(len(ranked), 65535)).round().astype(np.int64)
    book = np.unique(ranked[places].astype(np.float32))
    code = np.searchsorted((book[1:] + book[:-1]) / 2, values)
    return np.append(book, np.float32(np.nan)), np.where(np.isnan(values), len(book), code).astype(np.uint16)


def _quantise(chance: np.ndarray) -> np.ndarray:
    return np.clip(np.round(-np.log10(np.maximum(chance, 1e-60)) * STEPS), 0, 65535).astype(np.uint16)


class NgramTrie:
    """Scores symbol sequences with a trie made by :func:`build_trie`."""

    def __init__(self, data: bytes):
        self.arrays = map_arrays(data)
        self.levels, self.symbols = map(int, self.arrays["meta"])

        def sequence(name: str) -> Monotone:
            return Monotone({k.split(".")[1]: a for k, a in self.arrays.items()
                             if k.startswith(name + ".")})

        self.pointers = [sequence(f"to{k}") for k in range(1, self.levels)]
        self.successors = [sequence(f"in{k}") for k in range(1, self.levels)]

    def _child(self, level: int, context: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Node of ``symbol`` after ``context``, or -1; equal questions are asked once."""
        asked, back = np.unique(context * self.symbols + symbol, return_inverse=True)
        context, symbol = asked // self.symbols, asked % self.symbols
        first = np.flatnonzero(np.diff(context, prepend=-1))  # each context is looked up once
        begin, end = (self.pointers[level - 1].get(context[first] + i) for i in (0, 1))
        inner = self.successors[level - 1]
        base = np.where(begin > 0, inner.get(np.maximum(begin - 1, 0)) + 1, 0)
        times = np.diff(first, append=len(context))
        begin, end, base = (np.repeat(x, times) for x in (begin, end, base))
        at = inner.find(base + symbol)
        return np.where((at >= begin) & (at < end), at, -1)[back]

    def score(self, symbols: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Log10 probability of each symbol after those before it; ``place`` is its place in
        its own sequence, so contexts don't reach across sequences."""
        symbols = symbols.astype(np.int64)
        out = self.arrays["p0"][symbols] / -STEPS
        node = symbols
        for k in range(1, self.levels):
            back, chance = self.arrays[f"back{k - 1}"], self.arrays[f"p{k}"]
            context = np.concatenate([[-1], node[:-1]])
            context[place < k] = -1
            rows = np.flatnonzero(context >= 0)
            rows = rows[back[context[rows]] > 0]
            node = np.full(len(symbols), -1, dtype=np.int64)
            if not len(rows):
                break
            found = np.full(len(rows), -1, dtype=np.int64)
            ends = self.arrays[f"ends{k}"][symbols[rows]]  # others end no n-gram of this length
            found[ends] = self._child(k, context[rows[ends]], symbols[rows[ends]])
            node[rows] = found
            seen = found >= 0
            out[rows] += np.where(seen, 0.0, SHIFT - back[context[rows]] / STEPS)
            out[rows[seen]] = chance[found[seen]] / -STEPS
        return out

    def symbols_of(self, words: np.ndarray) -> np.ndarray:
        """The trie's numbers of word hashes, -1 for words it doesn't have."""
        known = self.arrays["words"]
        at = np.minimum(np.searchsorted(known, words), len(known) - 1)
        return np.where(known[at] == words, at, -1)

    def values(self, *symbols: np.ndarray) -> np.ndarray:
        """Values of each row's n-grams of two words, three and so on, all from the first column
        on, or NaN; for a trie made by :func:`build_value_trie`."""
        out = np.full((len(symbols) - 1, len(symbols[0])), np.nan)
        rows = np.flatnonzero(symbols[0] >= 0)
        node = symbols[0][rows]
        for k, column in enumerate(symbols[1:self.levels], 1):
            known = column[rows] >= 0
            rows, node = rows[known], node[known]
            if not len(rows):
                break
            node = self._child(k, node, column[rows])
            rows, node = rows[node >= 0], node[node >= 0]
            out[k - 1, rows] = self.arrays[f"book{k}"][self.arrays[f"v{k}"][node]]
        return out
