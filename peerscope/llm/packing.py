"""Packing documents into training sequences by power-of-two decomposition.

Each document's tokens are cut into pieces whose lengths are powers of two: as many
pieces of the longest length as fit, then the binary digits of the rest. Every piece is
a sequence of its own, and sequences of one length share a bucket, so a trainer draws
batches of equal shape, no sequence crosses a document border and nothing is padded.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.llm.common import read_table

#: Bits of a sequence id below the bucket number.
BUCKET_SHIFT = 59

#: Token bytes gathered before a batch of pieces is handed back to Spark.
BATCH_BYTES = 16 << 20

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("doc_tokens", pa.int64()), ("ids", pa.binary())])


#: Token ids that an encoder remembers, and the longest text that it remembers them for.
REMEMBERED, LONGEST = 1_000_000, 48


class ChunkIds(dict):
    """Token ids of short texts that follow ``lead``, found when first asked for.

    A byte-level pre-tokenizer always cuts between a letter or digit and a punctuation mark, and
    on both sides of a lone line break. So a new chunk is put together from its word and the rest,
    and most new chunks need no tokenizer. When it is full, the older half is forgotten.
    """

    def __init__(self, tokenizer, lead: str, bare: ChunkIds | None = None, most: int = REMEMBERED):
        super().__init__()
        self.tokenizer, self.lead, self.most = tokenizer, lead, most
        self.bare = self if bare is None else bare

    def __missing__(self, chunk: str) -> bytes:
        word = chunk.rstrip(string.punctuation)
        head, _, tail = chunk.partition("\n")
        if word != chunk and word[-1:].isalnum():
            ids = self[word] + self.bare[chunk[len(word):]]
        elif head and tail and not head[-1].isspace() and not tail[0].isspace():
            ids = self[head] + self.bare["\n"] + self.bare[tail]
        else:
            ids = encode(self.tokenizer, self.lead + chunk)
        if len(chunk) <= LONGEST:
            if len(self) >= self.most:
                for old in list(islice(self, self.most // 2 + 1)):
                    del self[old]
            self[chunk] = ids
        return ids


def encode(tokenizer, text: str) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


class CachedEncoder:
    """Token ids of whole texts, remembering those of short chunks.

    The pre-tokenizer never joins a space that is followed by text to what stands before it, so
    a text can be cut there. Texts in which a space stands inside a longer run of white space,
    or which hold a special token's text, are encoded whole.
    """

    INSIDE_RUN = r" (?<=\s )(?:\s|\Z)"

    def __init__(self, tokenizer_path: str, most: int = REMEMBERED):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join([self.INSIDE_RUN, *special]))
        self.first = ChunkIds(self.tokenizer, "", most=most)
        self.spaced = ChunkIds(self.tokenizer, " ", self.first, most)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if self.whole.search(text):
            return encode(self.tokenizer, text)
        first, *rest = text.split(" ")
        return self.first[first] + b"".join(map(self.spaced.__getitem__, rest))


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_path: str) -> CachedEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return CachedEncoder(tokenizer_path)


def binary_pieces(tokens: int, longest: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: whole runs of ``longest``, then the
    binary digits of the rest from the largest down."""
    pieces = [(at, longest) for at in range(0, tokens - longest + 1, longest)]
    at = len(pieces) * longest
    while at < tokens:
        length = 1 << ((tokens - at).bit_length() - 1)
        pieces.append((at, length))
        at += length
    return pieces


def _cutter(tokenizer_path: str, longest: int,
            end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_path)
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py() or "") + end
                total, doc = len(ids) // 4, doc_id.as_py()
                for start, length in binary_pieces(total, longest):
                    rows.append((doc, start, length, total, ids[4 * start:4 * (start + length)]))
                size += len(ids)
                if size >= BATCH_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
        if rows:
            yield _batch(rows)

    return cut


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t.type) for c, t in zip(zip(*rows, strict=True), PIECES, strict=True)],
        schema=PIECES)


def pack_documents(docs: DataFrame, tokenizer_path: str, longest: int = 2048, end_id: int = 1,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per sequence: ``doc_id, start, length, doc_tokens, ids, bucket, sequence_id,
    offset``.

    ``ids`` holds the sequence's tokens as little-endian unsigned 32-bit integers and
    ``bucket`` the exponent of its length. Sequence ids of one bucket form one range, so
    sorting by id lines up sequences of equal length. ``longest`` must be a power of two.

    The work is one pass over the texts without a shuffle; a long document only makes more
    pieces. A missing or empty text yields the end token alone, a missing id stays missing,
    a repeated row is packed again, other columns are ignored and an empty table gives no
    rows.
    """
    if longest < 1 or longest & (longest - 1) or longest >= 1 << 15:
        raise ValueError("longest must be a power of two up to 16384")
    pieces = (docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string"))
              .mapInArrow(_cutter(tokenizer_path, longest, end_id),
                          "doc_id long, start long, length long, doc_tokens long, ids binary"))
    bucket = F.round(F.log2(F.col("length"))).cast("int")
    return (pieces.withColumn("bucket", bucket)
            .withColumn("sequence_id", F.shiftleft(F.col("bucket").cast("long"), BUCKET_SHIFT)
                        + F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences as Parquet with one folder per length bucket. Tasks first swap rows, so that
    a bucket gets few files, and a large one several."""
    sequences.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)


def packed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into sequences of at most 2048 tokens, with a checksum of each
    sequence's ids. The tokenizer's folder is named by ``TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_documents(read_table(spark, root, "documents"), tokenizer)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "bucket")
