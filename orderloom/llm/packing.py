"""Packing tokenized documents into training sequences of a fixed length.

Only documents longer than a sequence are cut. Full pieces fill a sequence each; the last
pieces are packed by the sum-of-squares rule: each goes where the squared counts of open
sequences per remaining gap become smallest, which keeps gaps of all sizes in stock and so
leaves few of them at the end.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from orderloom.llm.words import SPACED, blocks, find_words

SEQUENCE_TOKENS = 2048
# Documents whose last pieces are packed together. A group costs a task one small row for each.
GROUP_DOCS = 200_000
# Distinct units, or chunks not made of them, whose ids a worker remembers before it starts over.
REMEMBERED_CHUNKS = 1_000_000


def _byte_names() -> dict[int, str]:
    """How a byte-level vocabulary spells the characters U+0000 to U+00FF: printable bytes
    stand for themselves, the others for U+0100 onwards."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    name = {b: chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)}
    return {c: "".join(name[b] for b in chr(c).encode()) for c in range(256)}


# The vocabulary's own split of text into units: contractions, words, digits, punctuation.
_UNITS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_BYTE_NAMES = _byte_names()


class Encoder:
    """Token ids of whole texts as little-endian unsigned 32-bit integers.

    The vocabulary lower-cases, drops white space and never joins text across it, so each
    distinct chunk between white space is encoded once in a block of texts. Chunks of printable
    Latin letters are put together from units, whose ids are remembered; most such chunks never
    come back, so they are not. Other chunks are remembered whole.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = tuple(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text; a null text has none."""
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known = {}
        words = find_words(texts, SPACED)
        _, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
        distinct = [self._chunk(words.data[a:b].tobytes().decode())
                    for a, b in zip(words.start[first].tolist(), words.stop[first].tolist())]
        sizes = np.array([len(ids) // 4 for ids in distinct], dtype=np.int64)
        starts = np.cumsum(sizes) - sizes
        pool = np.frombuffer(b"".join(distinct), dtype="<u4")
        taken = sizes[which]
        ends = np.concatenate([[0], np.cumsum(taken)])
        ids = pool[np.repeat(starts[which] - ends[:-1], taken) + np.arange(ends[-1])].tobytes()
        cuts = (4 * ends[words.bounds]).tolist()
        out = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
        for token in self.special:
            # A special token counts only in its own letter case, which the hashes ignore.
            for i in np.flatnonzero(pc.match_substring(texts, token, ignore_case=True).fill_null(False)):
                coded = self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids
                out[i] = np.array(coded, dtype="<u4").tobytes()
        return out

    def _chunk(self, chunk: str) -> bytes:
        ids = self.known.get(chunk)
        if ids is not None:
            return ids
        if chunk.isprintable() and (chunk.isascii() or max(chunk) <= "\xff"):
            return b"".join(map(self._unit, _UNITS.findall(chunk.lower())))
        ids = self.known[chunk] = np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return ids

    def _unit(self, unit: str) -> bytes:
        ids = self.known.get(unit)
        if ids is None:
            tokens = self.tokenizer.model.tokenize(unit.translate(_BYTE_NAMES))
            ids = self.known[unit] = b"".join(token.id.to_bytes(4, "little") for token in tokens)
        return ids


@lru_cache(maxsize=1)
def encoder_of(tokenizer_json: str) -> Encoder:
    """The encoder of this worker process, kept from task to task."""
    return Encoder(tokenizer_json)


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or else in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


_PIECE = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


def cut_pieces(docs: DataFrame, tokenizer_path: str, text_col: str = "text",
               capacity: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """``docs`` with one row per piece: ``piece``, ``start``, ``length`` and ``ids_crc32``."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(file.read())

    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(ids: bytes) -> list[dict]:
        total = len(ids) // 4
        return [{"piece": k, "start": start, "length": min(capacity, total - start),
                 "ids_crc32": zlib.crc32(ids[4 * start:4 * (start + capacity)])}
                for k, start in enumerate(range(0, total, capacity))]

    @F.arrow_udf("array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_of(tokenizer_json.value)
        for texts in batches:
            cuts = []
            for first, after in blocks(texts):
                cuts += [cut(ids + end) for ids in encoder.encode(texts.slice(first, after - first))]
            yield pa.array(cuts, pa.list_(_PIECE))

    kept = [c for c in docs.columns if c != text_col]
    return docs.select(*kept, F.explode(encoded(F.col(text_col))).alias("p")).select(*kept, "p.*")


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item, placed in the given order.

    Putting an item of size s into a bin with gap g turns a gap g into a gap g - s; the change
    in the sum of squared counts is 2 * (count[g - s] - count[g] + 1), where full bins and the
    endless stock of empty ones do not count.
    """
    count = np.zeros(capacity + 1, dtype=np.int64)
    of_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        rest, gaps = count[:capacity - size + 1], count[size:]
        change = 2 * (rest - gaps + 1)
        change[0] = 1 - 2 * gaps[0]
        change[gaps == 0] = np.iinfo(np.int64).max
        change[-1] = 2 * rest[-1] + 1 if size < capacity else 0
        after = int(np.argmin(change))
        gap = after + size
        if gap == capacity:
            box, used = used, used + 1
        else:
            box = of_gap[gap].pop()
            count[gap] -= 1
        bins[i], offsets[i] = box, capacity - gap
        if after:
            of_gap[after].append(box)
            count[after] += 1
    return bins, offsets


def fill_sequences(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of every item. The longest items go first; sequences that came out
    full stay, and the items of the others are placed again while that still fills some."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    left, used = np.argsort(-lengths, kind="stable"), 0
    while len(left):
        box, offset = sum_of_squares(lengths[left], capacity)
        bins[left], offsets[left] = used + box, offset
        full = np.bincount(box, lengths[left]) == capacity
        if not full.any():
            break
        renumber = np.cumsum(full) - 1
        done = full[box]
        bins[left[done]] = used + renumber[box[done]]
        used += int(full.sum())
        left = left[~done]
        left = left[np.argsort(-lengths[left], kind="stable")]
    return bins, offsets


def pack_pieces(pieces: DataFrame, groups: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed in ``groups`` independent groups.

    Pieces are dealt to groups by a hash of their values, so groups are even whatever the
    documents; each group leaves at most a few sequences with room.
    """
    fields = [f for f in pieces.schema.fields if f.name not in ("sequence_id", "offset")]
    schema = StructType([*fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        bins, offsets = fill_sequences(rows["length"].to_numpy(), capacity)
        return rows.drop_columns("group_").append_column("sequence_id", pa.array(bins * groups + key[0].as_py())) \
            .append_column("offset", pa.array(offsets))

    dealt = pieces.select(*[f.name for f in fields]).withColumn(
        "group_", F.pmod(F.xxhash64(*[f.name for f in fields]), F.lit(groups)))
    return dealt.groupBy("group_").applyInArrow(pack, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = SEQUENCE_TOKENS, end_id: int = 0, group_docs: int = GROUP_DOCS) -> DataFrame:
    """Every document's pieces and their place in a training sequence.

    Each document is its token ids and ``end_id``; one longer than ``capacity`` is cut into
    pieces of that length and a rest. A null text counts as empty, repeated rows are packed as
    often as they occur, and an empty table gives an empty result. One row per piece: the id,
    ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    """
    groups = -(-docs.count() // group_docs) or 1
    pieces = cut_pieces(docs.select(id_col, text_col), tokenizer_path, text_col, capacity, end_id)
    return pack_pieces(pieces, groups, capacity)
