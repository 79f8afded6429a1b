"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into pieces (roughly words) and each piece is merged on its own.
The merge loop holds a word as two contiguous arrays: the ids of its parts and
the merge rank of each adjacent pair.  It repeatedly scans the ranks for the
minimum, joins that pair, and refreshes the two ranks beside it.  Words of
similar length are stacked as the rows of one matrix, so numpy makes each step
for thousands of words at once.  Pieces beyond ``SCAN_LIMIT`` bytes use a heap
with the same order of merges, so a long run without spaces stays cheap.

Vocabularies are read from the JSON files of public byte-level tokenizers, at a
path the caller gives.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow_text import text_slices, with_columns
from quarry.session import ship_package

SCAN_LIMIT = 64
CACHED_PIECES = 250_000
NO_MERGE = np.iinfo(np.int32).max
LETTER, NUMBER, SPACE = (regex.compile(p) for p in (r"\p{L}", r"\p{N}", r"\s"))


# how byte-level tokenizers of this family cut text before merging
PIECES = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# the same for texts without UNUSUAL characters, for the standard library's faster engine
PLAIN_PIECES = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")


@cache
def unusual_characters() -> re.Pattern:
    """Finds the characters that the two engines put in different classes, and all beyond U+FFFF."""
    differ = []
    for c in map(chr, [*range(0xD800), *range(0xE000, 0x10000)]):
        plain = "N" if c.isdecimal() else "L" if c.isalnum() else "S" if c.isspace() else ""
        exact = "L" if LETTER.match(c) else "N" if NUMBER.match(c) else "S" if SPACE.match(c) else ""
        if plain != exact:
            differ.append(re.escape(c))
    return re.compile(f"[{''.join(differ)}\U00010000-\U0010ffff]")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Ids, merges and special tokens of one byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        symbols = byte_symbols()
        ids = spec["model"]["vocab"]
        self.tokens: dict[int, bytes] = {i: bytes(symbols[c] for c in token) for token, i in ids.items()}
        self.byte_ids = [0] * 256
        for symbol, byte in symbols.items():
            self.byte_ids[byte] = ids[symbol]
        # (left id, right id) -> (rank, id of the joined token)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges.setdefault((ids[left], ids[right]), (rank, ids[left + right]))
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.tokens |= {i: content.encode() for content, i in self.special.items()}

        keys = np.array([left << 32 | right for left, right in self.merges], dtype=np.int64)
        order = np.argsort(keys)
        self.pairs = keys[order]
        self.pair_ranks = np.array([rank for rank, _ in self.merges.values()], dtype=np.int32)[order]
        self.joined = np.zeros(len(keys) and max(r for r, _ in self.merges.values()) + 1, dtype=np.int32)
        for rank, joined in self.merges.values():
            self.joined[rank] = joined

        all_bytes = np.array(self.byte_ids, dtype=np.int32)
        self.byte_ranks = self.ranks(np.repeat(all_bytes, 256), np.tile(all_bytes, 256)).reshape(256, 256)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair; ``NO_MERGE`` where there is none or a part is missing (-1)."""
        key = left.astype(np.int64) << 32 | right.astype(np.int64)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.pair_ranks[at], NO_MERGE)

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, packed as 32-bit integers."""
        found: list = [None] * len(words)
        lengths = np.array([len(w) for w in words])
        for low, high in ((0, 6), (6, 10), (10, 16), (16, 32), (32, SCAN_LIMIT)):
            rows = np.flatnonzero((lengths > low) & (lengths <= high))
            if len(rows):
                self._merge_rows(words, rows, lengths[rows], high, found)
        for i in np.flatnonzero(lengths > SCAN_LIMIT):
            found[i] = np.array(self._merge_long([self.byte_ids[b] for b in words[i]]), dtype=np.int32).tobytes()
        return found

    def _merge_rows(self, words: list, rows: np.ndarray, sizes: np.ndarray, width: int, found: list) -> None:
        data = np.frombuffer(b"".join(words[i].ljust(width, b"\0") for i in rows), dtype=np.uint8).reshape(-1, width)
        parts = np.array(self.byte_ids, dtype=np.int32)[data]
        parts[np.arange(width) >= sizes[:, None]] = -1
        ranks = np.full(parts.shape, NO_MERGE, dtype=np.int32)
        ranks[:, :-1] = self.byte_ranks[data[:, :-1], data[:, 1:]]
        ranks[np.arange(1, width + 1) >= sizes[:, None]] = NO_MERGE
        while len(rows):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            done = lowest == NO_MERGE
            if done.any():
                for i, ids, n in zip(rows[done], parts[done], (parts[done] >= 0).sum(axis=1)):
                    found[i] = ids[:n].tobytes()
                rows, parts, ranks, at, lowest = (x[~done] for x in (rows, parts, ranks, at, lowest))
                if not len(rows):
                    return
            each = np.arange(len(rows))
            # delete the boundary: what lies right of the joined pair moves up by one
            columns = np.arange(parts.shape[1] - 1)
            source = columns + (columns > at[:, None])
            parts[each, at] = self.joined[lowest]
            parts = np.take_along_axis(parts, source, axis=1)
            ranks = np.take_along_axis(ranks, columns + (columns >= at[:, None]), axis=1)
            after = np.minimum(at + 1, parts.shape[1] - 1)
            right = np.where(at + 1 < parts.shape[1], parts[each, after], -1)
            ranks[each, np.minimum(at, ranks.shape[1] - 1)] = self.ranks(parts[each, at], right)
            inner = at > 0
            ranks[each[inner], at[inner] - 1] = self.ranks(parts[each, at - 1], parts[each, at])[inner]

    def token_bytes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Length and start of each id's bytes in one array of all tokens."""
        tokens = [self.tokens.get(i, b"") for i in range(max(self.tokens) + 1)]
        sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        return sizes, np.cumsum(sizes) - sizes, np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def _merge_long(self, parts: list) -> list[int]:
        after = [*range(1, len(parts)), None]
        before = [None, *range(len(parts) - 1)]
        queue = []

        def offer(left, right):
            if left is not None and right is not None and (found := self.merges.get((parts[left], parts[right]))):
                heapq.heappush(queue, (found[0], left, right, parts[left], parts[right], found[1]))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while queue:
            _, left, right, a, b, joined = heapq.heappop(queue)
            if parts[left] != a or parts[right] != b or after[left] != right:
                continue  # one of the two has been merged since
            parts[left], parts[right] = joined, None
            after[left] = after[right]
            if after[left] is not None:
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [p for p in parts if p is not None]


class Encoder:
    """Encodes texts in batches and remembers the ids of recent pieces.

    Natural text repeats most of its words; at most about ``CACHED_PIECES``
    are kept from one batch to the next.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {t: np.int32(i).tobytes() for t, i in vocabulary.special.items()}
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None

    def pieces(self, text: str) -> list[str]:
        cut = (PIECES if unusual_characters().search(text) else PLAIN_PIECES).findall
        if self.special is None or not self.special.search(text):
            return cut(text)
        pieces, start = [], 0
        for found in self.special.finditer(text):
            pieces += [*cut(text[start : found.start()]), found[0]]
            start = found.end()
        return pieces + cut(text[start:])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, packed as 32-bit integers."""
        pieces = [self.pieces(t) if t else [] for t in texts]
        if len(self.known) > CACHED_PIECES:
            self.known = {t: np.int32(i).tobytes() for t, i in self.vocabulary.special.items()}
        new = list(set().union(*pieces).difference(self.known))
        self.known.update(zip(new, self.vocabulary.merge_words([p.encode() for p in new])))
        return [b"".join(map(self.known.__getitem__, p)) for p in pieces]


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """Add ``tokens`` (array of ids) for the whole text of every row.

    Special tokens written out in a text become their ids.  Null and empty
    texts give an empty array.  A column already called ``tokens`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary)  # a few MB, fixed by the vocabulary file
    at = docs.columns.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in text_slices(batches, at):
            packed = encoder.encode(batch.column(at).to_pylist())
            offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
            ids = pa.array(np.frombuffer(b"".join(packed), dtype=np.int32))
            yield with_columns(batch, {tokens: pa.ListArray.from_arrays(pa.array(offsets), ids)})

    kept = [f"`{c}` {t}" for c, t in docs.dtypes if c != tokens]
    return docs.mapInArrow(encode, ", ".join([*kept, f"`{tokens}` array<int>"]))


def decode_tokens(docs: DataFrame, vocabulary: Vocabulary, tokens: str = "tokens", text: str = "decoded") -> DataFrame:
    """Add ``decoded``, the text that an array of token ids stands for.

    Special tokens are written out.  Bytes that are not valid UTF-8 become
    U+FFFD; null and empty arrays give an empty text; null or unknown ids are an error.
    The token column is dropped.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary)
    at = docs.columns.index(tokens)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, starts, data = shared.value.token_bytes()
        for batch in text_slices(batches, at, size=500_000):
            values = batch.column(at)
            ids = values.flatten().to_numpy()
            size = sizes[ids]
            ends = np.cumsum(size)
            joined = data[np.repeat(starts[ids] - ends + size, size) + np.arange(size.sum())].tobytes()
            counts = np.asarray(pc.fill_null(pc.list_value_length(values), 0))
            cuts = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
            texts = [joined[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]
            yield with_columns(batch, {text: pa.array(texts, pa.string())}, drop=tokens)

    kept = [f"`{c}` {t}" for c, t in docs.dtypes if c not in (tokens, text)]
    return docs.mapInArrow(decode, ", ".join([*kept, f"`{text}` string"]))


def token_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Token count and digests of ids and decoded text, to compare encodings.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``; ids are hashed as
    decimal numbers joined by commas.
    """
    encoded = encode_texts(docs.select("doc_id", "text"), vocabulary).select(
        "doc_id",
        "tokens",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
    )
    return decode_tokens(encoded, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )
