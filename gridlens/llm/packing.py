"""Pack tokenised documents into fixed-length training sequences.

Documents become token ids with an end token; only those longer than a sequence
are cut. Pieces of equal length are interchangeable, so the packing is planned
on the number of pieces of each length, which is bounded by the sequence length
however large the corpus is: a sequence is filled greedily with the longest
pieces that fit, then its smallest piece is replaced by two unpacked ones where
they fill the gap more tightly. The plan is applied to as many sequences as the
counts allow, and each piece finds its place by its number within its length.

Defined cases: a null text is empty and has the end token alone; equal texts
are packed separately; an empty table gives an empty result. Other columns are
ignored.
"""

from __future__ import annotations

import functools
import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from gridlens.llm import tables
from gridlens.llm.numbering import number_rows

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
# Chunks of text whose ids a task remembers, so that frequent ones are encoded once.
REMEMBERED_CHUNKS = 250_000
SEPARATOR = "\x01"
TEXT_BYTES_AT_ONCE = 4_000_000
PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64()), ("part", pa.int32()), ("part_number", pa.int64())])


def ends_in_letter(word: str) -> bool:
    """Whether ``word`` still ends in a letter as the tokenizer sees it; some letters become a letter and a mark."""
    return word.isascii() or unicodedata.normalize("NFC", word).lower()[-1].isalpha()


class ChunkEncoder:
    """Ids of whole texts by way of their space-separated chunks.

    The tokenizer never joins symbols across white space, nor letters with
    punctuation, so a text's ids are the ids of its chunks in order, and a word
    that ends in a letter has, with a closing mark, the ids of both. Letter case doesn't matter either.
    Unknown chunks are encoded together, set apart by a control character.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        (self.mark,) = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        self.closing = {c: self._ids(c) for c in ".,"}
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def learn(self, chunks: set[str]) -> None:
        """Add the ids of ``chunks`` to the known ones."""
        known, older = self.known, self.older
        derived, plain = [], set()
        for chunk in chunks:
            if chunk in older:
                known[chunk] = older[chunk]
                continue
            stem, close = chunk[:-1], chunk[-1]
            if close not in ".," or not stem.isalpha() or not ends_in_letter(stem):
                stem, close = chunk, ""
            if stem.isascii() and "<" not in stem:
                stem = stem.lower()
            if stem is not chunk:
                derived.append((chunk, stem, close))
            if stem not in known:
                if SEPARATOR in stem or "<|" in stem:
                    known[stem] = self._ids(stem)
                else:
                    plain.add(stem)
        order = list(plain)
        groups = [order[at:at + 100] for at in range(0, len(order), 100)]
        joined = [f" {SEPARATOR} ".join(group) for group in groups]
        for group, encoded in zip(groups, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False), strict=True):
            ids = np.array(encoded.ids, "<u4")
            raw, begin = ids.tobytes(), 0
            for stem, end in zip(group, [*np.flatnonzero(ids == self.mark).tolist(), len(ids)], strict=True):
                known[stem] = raw[4 * begin:4 * end]
                begin = end + 1
        for chunk, stem, close in derived:
            known[chunk] = known[stem] + self.closing[close] if close else known[stem]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text; no text may be null."""
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < len(texts):  # a few million characters at a time
            end = max(begin + 1, int(np.searchsorted(sizes, (sizes[begin - 1] if begin else 0) + TEXT_BYTES_AT_ONCE)))
            yield from self._encode(texts.slice(begin, end - begin))
            begin = end

    def _encode(self, texts: pa.Array) -> Iterator[bytes]:
        chunks = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        numbered = chunks.flatten().dictionary_encode()
        distinct = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED_CHUNKS:
            # Chunks not met again since the last time are forgotten.
            self.known, self.older = {"": b""}, self.known
        self.learn({c for c in distinct if c not in self.known})
        each = [self.known[c] for c in distinct]
        ids = np.frombuffer(b"".join(each), "<u4")
        length = np.fromiter(map(len, each), "i8", len(each)) // 4
        first = np.cumsum(length) - length
        which = numbered.indices.to_numpy()
        counts = length[which]
        ends = np.append(0, np.cumsum(counts))
        ids = ids[np.repeat(first[which] - ends[:-1], counts) + np.arange(ends[-1])]
        of_text = ends[chunks.offsets.to_numpy() - chunks.offsets[0].as_py()]
        for begin, end in zip(of_text[:-1].tolist(), of_text[1:].tolist(), strict=True):
            yield ids[begin:end].tobytes()


@functools.lru_cache(maxsize=1)
def shared_encoder(tokenizer_file: str) -> ChunkEncoder:
    """One encoder for all tasks that a Python worker runs, so that each task knows the chunks of those before it."""
    return ChunkEncoder(tokenizer_file)


def cut(size: int, limit: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document of ``size`` tokens."""
    return [(at, min(limit, size - at)) for at in range(0, size, limit)]


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of every document with the checksum of their ids, numbered by length within each task as ``number_rows`` needs it."""
    end = np.array([END_TOKEN], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file)
        part, seen = TaskContext.get().partitionId(), [0] * (limit + 1)
        for batch in batches:
            rows = []
            texts = pc.fill_null(batch["text"].cast(pa.large_string()), "")
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(texts), strict=True):
                ids += end
                for k, (start, length) in enumerate(cut(len(ids) // 4, limit)):
                    rows.append((doc_id, k, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), part, seen[length]))
                    seen[length] += 1
            columns = zip(*rows, strict=True) if rows else [[]] * len(PIECES)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, PIECES.types, strict=True)], schema=PIECES)

    return docs.select("doc_id", "text").mapInArrow(pieces, from_arrow_schema(PIECES))


def plan_sequences(counts: dict[int, int], limit: int = SEQUENCE_TOKENS) -> list[tuple[list[int], int]]:
    """Lengths to put together and how many sequences to fill alike, using up ``counts``."""
    left = np.zeros(limit + 1, "i8")
    for length, n in counts.items():
        left[length] = n
    plan = []
    while (lengths := np.flatnonzero(left)).size:
        taken = np.zeros(limit + 1, "i8")
        chosen, gap = [], limit

        def longest(room: int) -> int:
            fits = lengths[:np.searchsorted(lengths, room, "right")]
            free = np.flatnonzero(left[fits] > taken[fits])
            return int(fits[free[-1]]) if free.size else 0

        while gap and (length := longest(gap)):
            chosen.append(length)
            taken[length] += 1
            gap -= length
        if gap and len(chosen) > 1:
            small = chosen[-1]
            free = left - taken
            some = lengths[(free[lengths] > 0) & (lengths < small + gap)]
            if some.size:
                # The longest free partner of each length that still fits beside it.
                at = np.searchsorted(some, small + gap - some, "right") - 1
                partner = np.where(at >= 0, some[at], 0)
                same = (partner == some) & (free[some] < 2)
                partner = np.where(same, np.where(at >= 1, some[np.maximum(at - 1, 0)], 0), partner)
                both = np.where(partner > 0, some + partner, 0)
                best = int(both.argmax())
                if both[best] > small:
                    chosen[-1:] = [int(some[best]), int(partner[best])]
        used, copies = np.unique(chosen, return_counts=True)
        times = int((left[used] // copies).min())
        left[used] -= copies * times
        plan.append((chosen, times))
    return plan


def pack(docs: DataFrame, tokenizer_file: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece with its ``sequence_id`` and ``offset`` in it."""
    pieces = tables.Scratch(docs.sparkSession, "packing").keep(tokenised_pieces(docs, tokenizer_file, limit))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``limit`` rows
    places: dict[int, list[tuple[int, int, int]]] = {}
    numbered = dict.fromkeys(counts, 0)
    sequence = 0
    for chosen, times in plan_sequences(counts, limit):
        offset = 0
        for length in chosen:
            places.setdefault(length, []).append((numbered[length], sequence, offset))
            numbered[length] += times
            offset += length
        sequence += times
    table = {length: np.array(rows, "i8").T for length, rows in places.items()}

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            number, length = batch.pop("number").to_numpy(), batch["length"].to_numpy()
            sequences, offsets = np.zeros(len(batch), "i8"), np.zeros(len(batch), "i8")
            order = np.argsort(length, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else []:
                first, sequence_id, offset = table[int(length[rows[0]])]
                at = np.searchsorted(first, number[rows], "right") - 1
                sequences[rows], offsets[rows] = sequence_id[at] + number[rows] - first[at], offset[at]
            yield batch.assign(sequence_id=sequences, offset=offsets)

    return number_rows(pieces, "length").select("doc_id", "piece", "start", "length", "ids_crc32", "number").mapInPandas(
        placed, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")


def sequence_packing_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every landed document; the tokenizer's folder defaults to $TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(tables.read(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
