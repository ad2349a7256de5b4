"""Token counts by finite-state machines compiled from a BPE vocabulary.

Two deterministic machines count tokens without making them.  The first reads
character classes and says where the pieces of a text begin.  It has a dozen
states, so a long run of characters is cut into chunks, each chunk's map from
every start state to its end state is found on its own, and a parallel prefix
scan composes the maps.  The second reads the bytes of a piece; each of its
transitions carries how many tokens more the piece then has.  Its states are
compiled from the merges when a piece first needs them.
"""

from __future__ import annotations

import functools
import itertools
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from crease.llm.bpe import _SPACE, byte_characters
from crease.llm.common import text_blocks

# Characters of a chunk whose state map is found on its own.
CHUNK = 256
# Pieces and transitions that a task remembers before it starts anew, and bytes
# of text in work at a time.
REMEMBERED = 500_000
BYTES_AT_ONCE = 1 << 20

# Classes of characters.  Letters that may end a contraction have their own.
LETTER, STMD, E, L, R, V, NUMBER, BLANK, SPACE, OTHER, QUOTE, END = range(12)
# States: what the piece that is being read is so far.
(NEW, LETTERS, NUMBERS, OTHERS, ONE_BLANK, SPACES_BLANK, ONE_SPACE, SPACES_SPACE,
 QUOTED, QUOTED_R, QUOTED_V, QUOTED_L) = range(12)
# What a transition says: a piece begins here, or began one character before.
HERE, BEFORE = 1, 2


def _split_step(state: int, kind: int) -> tuple[int, int]:
    """Next state and where pieces begin, for a character of this class."""
    if kind == END:
        return NEW, HERE | (BEFORE if state in (QUOTED_R, QUOTED_V, QUOTED_L) else 0)
    space, letter = kind in (BLANK, SPACE), kind <= V
    if state in (QUOTED_R, QUOTED_V, QUOTED_L):
        if (state, kind) in ((QUOTED_R, E), (QUOTED_V, E), (QUOTED_L, L)):
            return NEW, 0
        after, begins = _split_step(LETTERS, kind)
        return after, begins | BEFORE
    if state == QUOTED and letter and kind not in (LETTER, E):
        return {STMD: NEW, R: QUOTED_R, V: QUOTED_V, L: QUOTED_L}[kind], 0
    run = LETTERS if letter else NUMBERS if kind == NUMBER else OTHERS
    if state in (ONE_BLANK, SPACES_BLANK, ONE_SPACE, SPACES_SPACE):
        if space:
            return (SPACES_BLANK if kind == BLANK else SPACES_SPACE), 0
        begins = BEFORE if state in (SPACES_BLANK, SPACES_SPACE) else 0
        if state in (ONE_BLANK, SPACES_BLANK):
            return run, begins
        return (QUOTED if kind == QUOTE else run), begins | HERE
    if space:
        return (ONE_BLANK if kind == BLANK else ONE_SPACE), HERE
    if state == run or state == QUOTED and run == OTHERS:
        return run, 0
    return (QUOTED if kind == QUOTE else run), HERE


_STEPS = [[_split_step(state, kind) for kind in range(12)] for state in range(12)]
_NEXT = np.array([[s for s, _ in row] for row in _STEPS], np.uint8).ravel()
_BEGINS = np.array([[b for _, b in row] for row in _STEPS], np.uint8).ravel()


@functools.cache
def character_classes() -> np.ndarray:
    """The class of every code point; the one after the last ends a text."""
    every = "".join(map(chr, itertools.chain(range(0xD800), [32] * 0x800, range(0xE000, 0x110000))))
    classes = np.full(0x110001, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (f"[{_SPACE}]+", SPACE)):
        for found in regex.finditer(pattern, every):
            classes[found.start():found.end()] = kind
    for characters, kind in (("stmd", STMD), ("e", E), ("l", L), ("r", R), ("v", V), (" ", BLANK), ("'", QUOTE)):
        classes[[ord(c) for c in characters]] = kind
    classes[0x110000] = END
    return classes


def piece_starts(classes: np.ndarray) -> np.ndarray:
    """Where pieces begin in a row of character classes that ends each text with END."""
    chunks = -(-len(classes) // CHUNK)
    padded = np.full(chunks * CHUNK, END, np.uint8)
    padded[:len(classes)] = classes
    columns = np.ascontiguousarray(padded.reshape(chunks, CHUNK).T)

    maps = np.tile(np.arange(12, dtype=np.uint8), (chunks, 1))
    for column in columns:
        maps = _NEXT[maps * np.uint8(12) + column[:, None]]
    # Parallel prefix scan: after each step a map covers twice as many chunks.
    reach = 1
    while reach < chunks:
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].astype(np.intp), axis=1)
        reach *= 2
    state = np.full(chunks, NEW, np.uint8)
    state[1:] = maps[:-1, NEW]

    begins = np.empty((CHUNK, chunks), np.uint8)
    for number, column in enumerate(columns):
        step = state * np.uint8(12) + column
        begins[number] = _BEGINS[step]
        state = _NEXT[step]
    begins = np.ascontiguousarray(begins.T).ravel()[:len(classes)]
    starts = (begins & HERE).astype(bool)
    starts[:-1] |= (begins[1:] & BEFORE).astype(bool)
    return np.flatnonzero(starts)


class PieceCounter:
    """Machine over the bytes of a piece whose transitions count tokens.

    The tokens of a text's beginning are those of a shorter beginning and one
    token more, and two tokens can stand side by side if merging never joins
    across them.  So the last tokens at the places from which a longer token
    could still start are all that a state has to know.
    """

    def __init__(self, merges: Iterable[tuple[bytes, bytes]]):
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in reversed(self.ranks)}
        self.tokens = self.parts.keys() | {bytes([b]) for b in range(256)}
        self.prefixes = {token[:n] for token in self.tokens for n in range(len(token))}
        self.beside = functools.lru_cache(REMEMBERED)(self._beside)
        self.forget()

    def forget(self) -> None:
        self.steps: dict[int, tuple[int, int]] = {}
        self.states = [(b"", ((b"", 0),))]
        self.numbers = {self.states[0]: 0}

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int, int]]:
        """Tokens at one edge of ``token`` while it is merged, with the ranks at
        which each appears and is merged away."""
        edge, gone = [], len(self.ranks)
        while True:
            pair = self.parts.get(token)
            made = self.ranks[pair] if pair else -1
            edge.append((token, made, gone))
            if not pair:
                return edge
            token, gone = pair[side], made

    def _beside(self, left: bytes, right: bytes) -> bool:
        """Whether merging leaves the two tokens apart."""
        return not left or not any(
            made_a < gone_b and made_b < gone_a and (rank := self.ranks.get((a, b))) is not None
            and rank < gone_a and rank <= gone_b
            for a, made_a, gone_a in self._edge(left, 1) for b, made_b, gone_b in self._edge(right, 0))

    def _compiled(self, state: int, byte: int) -> tuple[int, int]:
        ending, window = self.states[state]
        ending += bytes([byte])
        at = next(k for k in range(len(ending)) if ending[k:] in self.tokens and self.beside(window[k][0], ending[k:]))
        count = window[at][1] + 1
        window += ((ending[at:], count),)
        keep = next(k for k in range(len(ending) + 1) if ending[k:] in self.prefixes)
        key = (ending[keep:], tuple((token, n - count) for token, n in window[keep:]))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
        return self.numbers[key], count

    def count(self, piece: bytes) -> int:
        state = total = 0
        steps = self.steps
        for byte in piece:
            step = steps.get(state << 8 | byte)
            if step is None:
                step = steps[state << 8 | byte] = self._compiled(state, byte)
            state = step[0]
            total += step[1]
        return total


def vocabulary(path: str) -> tuple[tuple[tuple[bytes, bytes], ...], tuple[str, ...]]:
    """Merges, as bytes, and special strings of a byte-level BPE file in JSON."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    byte_of = {character: byte for byte, character in enumerate(byte_characters())}
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"])
    merges = tuple((bytes(map(byte_of.get, a)), bytes(map(byte_of.get, b))) for a, b in pairs)
    return merges, tuple(token["content"] for token in model["added_tokens"])


class TextCounter:
    """Counts tokens of texts with both machines, and remembers pieces."""

    def __init__(self, merges: Iterable[tuple[bytes, bytes]], special: Iterable[str]):
        self.pieces = PieceCounter(merges)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.seen: dict[str, int] = {}

    def counts(self, texts: list[str]) -> np.ndarray:
        parts, owners, extra = texts, np.arange(len(texts)), np.zeros(len(texts), np.int64)
        if self.special and any(self.special.search(text) for text in texts):
            # A special string is one token and ends the text before it.
            split = [self.special.split(text) for text in texts]
            extra = np.array([len(s) - 1 for s in split], np.int64)
            parts, owners = list(itertools.chain.from_iterable(split)), np.repeat(owners, extra + 1)
        lengths = np.array([len(part) + 1 for part in parts], np.int64)
        ends = np.cumsum(lengths) - 1
        joined = "\0".join(parts) + "\0"
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).copy()
        points[ends] = 0x110000
        starts = piece_starts(character_classes()[points])
        cuts = starts.tolist()
        pieces = [joined[a:b] for a, b in zip(cuts, [*cuts[1:], len(joined)])]
        if len(self.seen) > REMEMBERED:
            self.seen = {}
        if len(self.pieces.steps) > 2 * REMEMBERED:
            self.pieces.forget()
        for piece in set(pieces) - self.seen.keys():
            self.seen[piece] = self.pieces.count(piece.encode())
        tokens = np.fromiter(map(self.seen.__getitem__, pieces), np.int64, len(pieces))
        text = np.searchsorted(ends, starts)
        tokens[starts == ends[text]] = 0
        return extra + np.bincount(owners[text], tokens, minlength=len(texts)).astype(np.int64)


@functools.lru_cache(1)
def text_counter(merges: tuple[tuple[bytes, bytes], ...], special: tuple[str, ...]) -> TextCounter:
    """The counter of a vocabulary, kept for the tasks that a worker gets next."""
    return TextCounter(merges, special)


def token_counts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Tokens of every whole text of ``docs`` (``doc_id``, ``text``).

    The vocabulary is a byte-level BPE file of the `tokenizers` library; special
    strings inside a text count as one token, as that library has it by default.
    Returns ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row.  A null text
    counts as empty and has none; rows may repeat; further columns play no part.
    """
    merges, special = vocabulary(vocabulary_path)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = text_counter(merges, special)
        for rows, data, bounds in text_blocks(batches, limit=BYTES_AT_ONCE):
            whole = data.tobytes()
            counts = counter.counts([whole[a:b].decode() for a, b in zip(bounds.tolist(), bounds[1:].tolist())])
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(np.diff(bounds)), pa.array(counts)],
                                             ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
