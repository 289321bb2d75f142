"""Near-duplicate documents by SimHash, linked through the anchors of a covering code.

Six views of a fingerprint, each three of six blocks of its bits, are chosen so that of
two fingerprints with at most four differing bits some view differs in at most one bit.
The anchors of a view are the words of the 31-bit Hamming code, whose balls of radius one
cover every word. A fingerprint goes to every anchor within the covering radius plus that
one bit, so two such fingerprints meet at an anchor, where all bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.llm.common import ASCII_LOWER, read_table, utf8
from peerscope.llm.components import connected_components
from peerscope.session import cut_lineage

#: Bits of the six blocks of a fingerprint, and the blocks of each view.
BLOCKS = (11, 11, 11, 11, 10, 10)
VIEWS = ((0, 1, 2), (0, 1, 3), (0, 4, 5), (1, 4, 5), (2, 3, 4), (2, 3, 5))
COVERED_BITS = 4

#: Length of the Hamming code and its parity checks: check k covers the places whose
#: number has bit k.
CODE = 31
CHECKS = [sum(1 << (p - 1) for p in range(1, CODE + 1) if p >> k & 1) for k in range(5)]
FLIP = np.array([0, *(1 << (p - 1) for p in range(1, CODE + 1))], dtype=np.uint64)

#: Shingles hashed at a time, and rows of one anchor compared in one task at a time.
SHINGLES_AT_ONCE = 1 << 16
ANCHOR_ROWS = 1 << 15


def simhash(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles (seed 42); a bit is set if more than half
    of the shingle hashes have it. No words: zero; fewer words than a shingle: all of them."""
    words = utf8(text).translate(ASCII_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(size + 1) - 1
    begin = (end - size)[:max(1, len(words) - shingle + 1)].tolist()
    end = end[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(begin), SHINGLES_AT_ONCE):
        stop = at + SHINGLES_AT_ONCE
        hashes = np.array([digest(joined[i:j], 42) for i, j in
                           zip(begin[at:stop], end[at:stop], strict=True)], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(begin)).view("<u8")[0])


def _signed(value: np.ndarray) -> np.ndarray:
    return value.astype(np.uint64).view(np.int64)


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, row) pairs: every anchor of every view that a fingerprint goes to."""
    at = np.cumsum((0, *BLOCKS))
    keys, rows = [], []
    everyone = np.arange(len(prints))
    for number, view in enumerate(VIEWS):
        word, width = np.zeros(len(prints), dtype=np.uint64), 0
        for block in view:
            part = prints >> np.uint64(at[block]) & np.uint64((1 << BLOCKS[block]) - 1)
            word |= part << np.uint64(width)
            width += BLOCKS[block]
        rest = word >> np.uint64(CODE)
        word &= np.uint64((1 << CODE) - 1)
        syndrome = np.zeros(len(prints), dtype=np.int64)
        for k, check in enumerate(CHECKS):
            syndrome |= (np.bitwise_count(word & np.uint64(check)).astype(np.int64) & 1) << k
        label = np.uint64(number << 40)
        nearest = word ^ FLIP[syndrome]
        high = label | rest << np.uint64(CODE)
        keys.append(high | nearest)
        rows.append(everyone)
        for bit in range(width - CODE):  # the bits that the code does not reach
            keys.append((high ^ np.uint64(1 << (CODE + bit))) | nearest)
            rows.append(everyone)
        for one in range(1, CODE + 1):  # two flips that lead to a code word
            other = syndrome ^ one
            two = (syndrome != 0) & (one < other)
            keys.append(high[two] | word[two] ^ FLIP[one] ^ FLIP[other[two]])
            rows.append(everyone[two])
    return np.concatenate(keys), np.concatenate(rows)


def _fingerprint_batches(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle) for t in batch.column(1)],
                             dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_signed(found))],
                                             names=["doc_id", "print"])
    return run


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, print`` of every document; the fingerprint is a signed 64-bit integer."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _fingerprint_batches(shingle), "doc_id long, print long")


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for at in range(0, len(prints), 1 << 15):
            part = prints[at:at + (1 << 15)]
            key, row = anchors(part)
            yield pa.RecordBatch.from_arrays([pa.array(_signed(key)), pa.array(_signed(part[row]))],
                                             names=["anchor", "print"])


def star_links(group: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what ``bits`` differing bits join within each run of equal ``group``.

    Row i is compared with row i + 1, i + 2 and so on while the group lasts. Links found
    are folded into a smallest-row label, so that a dense group yields one link a row.
    """
    label = np.arange(len(prints))
    step, alive = 1, np.arange(len(prints))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    waiting = 0

    def fold() -> None:
        a = np.concatenate([x for x, _ in found])
        b = np.concatenate([x for _, x in found])
        while True:
            low = np.minimum(label[a], label[b])
            if (low == label[a]).all() and (low == label[b]).all():
                break
            np.minimum.at(label, label[a], low)
            np.minimum.at(label, label[b], low)
            while (label != label[label]).any():
                label[:] = label[label]
        found.clear()

    while len(alive):
        alive = alive[alive + step < len(prints)]
        alive = alive[group[alive] == group[alive + step]]
        near = alive[np.bitwise_count(prints[alive] ^ prints[alive + step]) <= bits]
        if len(near):
            found.append((near, near + step))
            waiting += len(near)
        if waiting > 1 << 20:
            fold()
            waiting = 0
        step += 1
    if found:
        fold()
    row = np.flatnonzero(label != np.arange(len(label)))
    return prints[row], prints[label[row]]


def _compare(bits: int, most: int):
    """Compare the rows of each anchor; rows arrive sorted by anchor.

    An anchor with more than ``most`` rows is compared block by block; its rows are also
    passed on with their block's number, for the comparison of different blocks. No block has
    more than ``most`` rows, so two of them always fit a comparison of twice that size.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(key, prints):
            a, b = star_links(key, prints, bits)
            none = pa.nulls(len(a), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(_signed(a)), pa.array(_signed(b)), none,
                                               none], names=names)

        def passed_on(key, prints, block):
            return pa.RecordBatch.from_arrays(
                [pa.array(_signed(prints)), pa.nulls(len(prints), pa.int64()), pa.array(key),
                 pa.array(np.full(len(prints), block))], names=names)

        names = ["a", "b", "anchor", "block"]
        key, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        block = 0  # of the anchor that the waiting rows begin with
        for batch in batches:
            key = np.concatenate([key, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            while len(key):
                first = int(np.searchsorted(key, key[0], "right"))  # where the first group ends
                last = int(np.searchsorted(key, key[-1]))  # where the open group begins
                if first > most and (block or not last):
                    yield links(key[:most], prints[:most])
                    yield passed_on(key[:most], prints[:most], block)
                    key, prints, block = key[most:], prints[most:], block + 1
                elif last:
                    if block:
                        yield passed_on(key[:first], prints[:first], block)
                        block = 0
                    yield links(key[:last], prints[:last])
                    key, prints = key[last:], prints[last:]
                else:
                    break
        if len(key):
            if block:
                yield passed_on(key, prints, block)
            yield links(key, prints)
    return run


def near_links(prints: DataFrame, bits: int, anchor_rows: int = ANCHOR_ROWS) -> DataFrame:
    """``a, b``: links that join what ``bits`` or fewer differing bits join, for distinct
    fingerprints in column ``print``. A dense group gives about one link for each member
    and anchor, never all its pairs."""
    if bits > COVERED_BITS:
        raise ValueError(f"the anchors cover up to {COVERED_BITS} differing bits")
    sent = prints.select("print").mapInArrow(_spread, "anchor long, print long")
    schema = "a long, b long, anchor long, block long"
    found = cut_lineage(sent.repartition("anchor").sortWithinPartitions("anchor")
                        .mapInArrow(_compare(bits, anchor_rows), schema))
    links = found.where(F.col("anchor").isNull()).select("a", "b")
    blocks = found.where(F.col("anchor").isNotNull()).select("anchor", "block", "a")
    if blocks.isEmpty():
        return links
    last = blocks.groupBy("anchor").agg(F.max("block").alias("last"))
    pairs = (blocks.join(last, "anchor")
             .select("a", "anchor", "block", F.explode(F.sequence(F.lit(0), "last")).alias("other"))
             .where(F.col("block") != F.col("other"))
             .select(F.xxhash64("anchor", F.least("block", "other"),
                                F.greatest("block", "other")).alias("anchor"),
                     F.col("a").alias("print")))
    across = (pairs.repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(_compare(bits, 2 * anchor_rows + 1), schema))
    return links.union(across.where(F.col("anchor").isNull()).select("a", "b"))


def near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = 4,
                    anchor_rows: int = ANCHOR_ROWS) -> DataFrame:
    """``doc_id, print, component_id`` for every document; the component is named by its
    smallest document id.

    Equal fingerprints are one node, so copies cost nothing. Missing, empty and blank texts
    have fingerprint zero and belong together. A missing document id takes part but names no
    component unless no other id is there; repeated rows stay repeated; other columns are
    ignored; an empty table gives no rows.
    """
    found = cut_lineage(fingerprints(docs, shingle))
    nodes = found.groupBy("print").agg(F.min("doc_id").alias("first"))
    joined = connected_components(near_links(nodes, bits, anchor_rows))
    nodes = nodes.join(joined, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    names = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    named = nodes.select("print", "root").join(names, "root").select("print", "component_id")
    return found.join(named, "print").select("doc_id", "print", "component_id")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document: four-word shingles, at most four bits."""
    return near_duplicates(read_table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
