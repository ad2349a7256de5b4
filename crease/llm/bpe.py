"""Byte-level BPE: texts to token ids and ids back to the same bytes.

The `tokenizers` library merges the pieces of a text.  Byte-level vocabularies
write every byte as a printable character; the table here maps one to the
other, so a file of byte ranks becomes a model of that library, and ids become
bytes again even where a token holds part of a character.
"""

from __future__ import annotations

import array
import base64
import functools
import itertools
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crease.llm.common import text_blocks

# White space as Unicode's White_Space property has it.
_SPACE = r"\t-\r \x85\xa0  -     　"
# The split pattern of the rank files: contractions, then runs of letters,
# numbers or other characters with the space before them, then white space.
SPLIT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
                      rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# Pieces whose ids a task remembers before it starts anew, and bytes of text that
# are in work at a time.  They bound a task's memory and change no result.
REMEMBERED = 500_000
BYTES_AT_ONCE = 1 << 20


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it is
    printable in Latin-1, else the next free one from 256 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    free = itertools.count(256)
    return [chr(b) if b in printable else chr(next(free)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a file of lines of base64 and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def parts_merged(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two tokens that merging by rank joins last to make ``token``."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pairs = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        best = min(pairs)
        if best >= ranks[token]:
            return None
        at = pairs.index(best)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


def library_model(ranks: dict[bytes, int]) -> str:
    """A rank file's vocabulary as a model of the `tokenizers` library, in JSON.

    The model takes pieces that are already split and written in these characters."""
    characters = byte_characters()
    written_as = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.get):
        parts = parts_merged(token, ranks) if len(token) > 1 else None
        if parts:
            merges.append([written_as[parts[0]], written_as[parts[1]]])
    return json.dumps({
        "version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None,
        "pre_tokenizer": None, "post_processor": None, "decoder": None,
        "model": {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None,
                  "end_of_word_suffix": None, "fuse_unk": False, "byte_fallback": False, "ignore_merges": True,
                  "vocab": {written_as[token]: rank for token, rank in ranks.items()}, "merges": merges}})


class PieceEncoder:
    """Encodes texts piece by piece and remembers the pieces it has seen.

    Ids are kept as 32-bit numbers in bytes, a fraction of what Python numbers take."""

    def __init__(self, model: str):
        self.tokenize = Tokenizer.from_str(model).model.tokenize
        self.characters = dict(enumerate(byte_characters()))
        self.seen: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        pieces = [SPLIT.findall(text) for text in texts]
        if len(self.seen) > REMEMBERED:
            self.seen = {}
        new = set(itertools.filterfalse(self.seen.__contains__, itertools.chain.from_iterable(pieces)))
        for piece in new:
            as_characters = piece.encode().decode("latin-1").translate(self.characters)
            self.seen[piece] = array.array("i", [token.id for token in self.tokenize(as_characters)]).tobytes()
        ids = self.seen.__getitem__
        return [b"".join(map(ids, found)) for found in pieces]


@functools.lru_cache(1)
def piece_encoder(model: str) -> PieceEncoder:
    """The encoder of a model, kept for the tasks that a worker gets next."""
    return PieceEncoder(model)


def _encoded_blocks(batches: Iterable[pa.RecordBatch], encoder: PieceEncoder
                    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list[bytes]]]:
    """Rows, the bounds of their texts in bytes, and the packed ids of each text."""
    for rows, data, bounds in text_blocks(batches, limit=BYTES_AT_ONCE):
        text = data.tobytes()
        yield rows, bounds, encoder.encode([text[a:b].decode() for a, b in zip(bounds.tolist(), bounds[1:].tolist())])


def encoded(docs: DataFrame, ranks_path: str, with_starts: bool = False) -> DataFrame:
    """Token ids of every whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``ids`` and, if asked for, ``starts`` (the byte of the
    text at which each token starts).  A null text counts as empty and has no tokens; rows
    may repeat; further columns play no part.  The rank file is read here and
    travels with the tasks.
    """
    ranks = read_ranks(ranks_path)
    model = library_model(ranks)
    lengths = np.zeros(max(ranks.values()) + 1, np.int32)
    lengths[list(ranks.values())] = [len(token) for token in ranks]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for rows, bounds, ids in _encoded_blocks(batches, encoder):
            flat = np.frombuffer(b"".join(ids), np.int32)
            ends = (np.cumsum([0, *map(len, ids)]) // flat.itemsize).astype(np.int32)
            columns = {"doc_id": rows.column(0), "ids": pa.ListArray.from_arrays(ends, flat)}
            if with_starts:
                starts = np.cumsum(lengths[flat]) - lengths[flat] - np.repeat(bounds[:-1], np.diff(ends))
                columns["starts"] = pa.ListArray.from_arrays(ends, starts.astype(np.int32))
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, ids array<int>" + ", starts array<int>" * with_starts)


def decoded(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Turn ``ids`` back into bytes: adds ``decoded``, binary.

    A token may end inside a character, so bytes are joined before anything
    reads them as text.  Null ids give null, no ids give no bytes.  Spark's own
    functions do it, over the vocabulary in hexadecimal digits.
    """
    by_id = {rank: token.hex() for token, rank in read_ranks(ranks_path).items()}
    vocabulary = F.split(F.lit(",".join(by_id.get(i, "") for i in range(max(by_id) + 1))), ",")
    digits = F.array_join(F.transform("ids", lambda i: F.get(vocabulary, i)), "")
    return tokens.withColumn("decoded", F.unhex(digits))


def digested(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Add to ``ids`` their number and digests that prove the round trip:
    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by spaces) and
    ``decoded_sha256`` (of the bytes that the ids stand for).

    Ids go straight from the encoder into the digests; they are stored nowhere in between."""
    return decoded(tokens, ranks_path).select(
        *tokens.columns, F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text of ``docs`` and decode its ids.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by spaces) and ``decoded_sha256`` (of the bytes that the ids stand for).
    Odd rows count as in ``encoded``.
    """
    return digested(encoded(docs, ranks_path, with_starts=True), ranks_path).drop("ids", "starts")
