"""Packing tokenised documents into sequences of a fixed length with little padding.

Shortest-pack-first over the length histogram: lengths are placed longest first, each into the
packs with most room left, by updating how often every packing pattern occurs.  Only the
histogram is packed, so the work does not grow with the number of documents; documents then
find their place by their rank among the pieces of their length.
"""

from __future__ import annotations

import heapq
import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brewlake.llm.common import settled, shuffle_partitions

#: Bytes of words and ids that a worker remembers; beyond, it forgets words not met lately.  Each entry takes about ENTRY more.
REMEMBERED_BYTES = 64_000_000
ENTRY = 180
MARKS = b".,!?:;*$&#%"
#: A single mark between a letter and white space.  Setting it apart changes no token, and leaves fewer words to remember.
MARK_BEHIND = re.compile(rb"([.,!?:;])(?<=[a-z].)(?=\s)")
#: Letters of Western European languages.  None combines with another into a new one.
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha())
PLAIN = re.compile(f"[{LETTERS}]+").fullmatch
PIECE = "length int, ids_crc32 long, doc_tokens long"


class WordTokenizer:
    """Encodes word by word and remembers what it has seen.

    For tokenizers that ignore case, drop white space, and part letters from punctuation.  A text that holds a
    special token's string gets that token there, and is encoded as a whole.  Texts are UTF-8; ids come as
    little-endian unsigned 32-bit integers.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.letters = self.read_letters()
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}  # known before the last time that ``known`` was full
        self.held = 0  # bytes that ``known`` takes

    def pieces(self, text: str) -> list[str]:
        """What the model gets to see of a text, which the tokenizer first normalises and parts."""
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)] if self.tokenizer.pre_tokenizer else [normal]

    def read_letters(self) -> dict[int, str]:
        """What the model gets to see of each letter in ``LETTERS``; empty if words of them aren't read letter by letter."""
        letters = {ord(c): "".join(self.pieces(c)) for c in LETTERS}
        return letters if self.pieces(LETTERS) == [LETTERS.translate(letters)] else {}

    def remember(self, word: bytes, ids: bytes) -> None:
        self.known[word] = ids
        self.held += len(word) + len(ids) + ENTRY

    def learn(self, words: set[bytes]) -> None:
        """Encode new words: those of plain letters by the model alone, all others by the whole tokenizer."""
        texts = [word.decode() for word in words]
        plain = list(filter(PLAIN, texts)) if self.letters else []
        for text, piece in zip(plain, " ".join(plain).translate(self.letters).split(" ") if plain else (), strict=True):
            found = [token.id for token in self.model.tokenize(piece)]
            self.remember(text.encode(), struct.pack(f"<{len(found)}I", *found))
        others = [text for text in texts if not PLAIN(text)] if plain else texts
        # Small letters may spell a special token that the text does not hold.
        self.tokenizer.encode_special_tokens = True
        for text, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.remember(text.encode(), struct.pack(f"<{len(found)}I", *found.ids))

    def recall(self, words: set[bytes]) -> set[bytes]:
        """The words that are not known; those known earlier are remembered anew."""
        new = words.difference(self.known)
        again = [word for word in new if word in self.older]
        for word in again:
            self.remember(word, self.older.pop(word))
        return new.difference(again)

    def encode(self, text: bytes) -> bytes:
        if any(token in text for token in self.special):
            self.tokenizer.encode_special_tokens = False
            ids = self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        words = MARK_BEHIND.sub(rb" \1", text.lower()).split()
        if self.held > REMEMBERED_BYTES // 2:
            self.known, self.older, self.held = {}, self.known, 0
        new = self.recall(set(words))
        if new:
            # Marks behind a letter are parted from it, so both are encoded by themselves.
            marked = {w: (bare, w[len(bare):]) for w in new if (bare := w.rstrip(MARKS)) != w and bare[-1:].isalpha()}
            self.learn(self.recall(new.difference(marked).union(*marked.values())))
            for w, (bare, marks) in marked.items():
                self.remember(w, self.known[bare] + self.known[marks])
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer, kept from task to task with the words it knows."""
    return WordTokenizer(definition)


def cut_documents(
    docs: DataFrame, definition: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Tokenise each text, add ``end_id``, and cut it into pieces of ``capacity`` ids and a rest.

    Returns ``id_col``, ``start``, ``length``, ``ids_crc32`` (of the piece's ids) and ``doc_tokens``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
        tokenizer = word_tokenizer(shared.value)
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"], strict=True):
                ids = tokenizer.encode(text) + end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at : at + 4 * capacity]
                    rows.append((key, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            yield pd.DataFrame(rows, columns=["id", "start", "length", "ids_crc32", "doc_tokens"])

    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    pieces = texts.mapInPandas(cut, f"id string, start long, {PIECE}")
    return pieces.select(F.col("id").cast("long").alias(id_col), "start", "length", "ids_crc32", "doc_tokens")


def pack_histogram(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths that fit ``capacity`` together, with how many sequences follow each."""
    room = [(0, ())]  # a heap of (minus the space left, pattern); the first entry only marks the end
    packs: dict[tuple[int, ...], int] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            space, pattern = room[0]
            if -space >= length:
                take = min(left, packs[pattern])
                packs[pattern] -= take
                if not packs[pattern]:
                    del packs[pattern]
                    heapq.heappop(room)
            else:  # no pack has room, so new ones are opened
                space, pattern, take = -capacity, (), left
            larger = (*pattern, length)
            if larger not in packs:
                heapq.heappush(room, (space + length, larger))
            packs[larger] = packs.get(larger, 0) + take
            left -= take
    return list(packs.items())


def places(patterns: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """Where the pieces of each length go: runs of ranks that fill one slot of one pattern."""
    rows, used, sequence = [], {}, 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + count
            offset += length
        sequence += count
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"], dtype="int64").sort_values(["length", "rank"])


def pack_pieces(pieces: DataFrame, capacity: int, id_col: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` ids."""
    histogram = pieces.groupBy("length").count().collect()  # at most ``capacity`` rows
    slots = places(pack_histogram({r["length"]: r["count"] for r in histogram}, capacity))
    # Length and rank in one number, so that one search finds the run of ranks.
    begins = (slots["length"].to_numpy() << 48) + slots["rank"].to_numpy()
    table = pieces.sparkSession.sparkContext.broadcast((begins, slots["sequence"].to_numpy(), slots["offset"].to_numpy()))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        begins, sequence, offset = table.value
        key = (length.to_numpy(np.int64) << 48) + rank.to_numpy(np.int64)
        at = np.searchsorted(begins, key, side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + key - begins[at], "offset": offset[at]})

    # A length that many pieces share is ranked in parts: first within the part, then behind the others.
    part = F.pmod(F.xxhash64(id_col, "start"), F.lit(shuffle_partitions(pieces)))
    parted = pieces.withColumn("part", part)
    sizes = parted.groupBy("length", "part").count()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy(id_col, "start")) - 1
    ranked = parted.withColumn("own", own).join(before, ["length", "part"])
    placed = ranked.withColumn("place", place("length", F.col("before") + F.col("own")))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(
    docs: DataFrame, definition: str, capacity: int = 4096, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``definition`` is the JSON text of a tokenizer whose tokens never cross a space.  Each text is
    followed by ``end_id``; a null text counts as empty and so is that one token.  Documents longer
    than a sequence are cut.  Returns one row per piece: ``id_col``, ``start`` (the ids before it in its
    document), ``length``, ``ids_crc32`` (to verify the piece when its ids are written), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence.  Repeated rows are packed each.  An empty table
    gives an empty result.
    """
    return pack_pieces(settled(cut_documents(docs, definition, capacity, end_id, id_col, text_col)), capacity, id_col)
