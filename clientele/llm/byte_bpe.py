"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

Texts are cut into pieces without a regular expression.  Every code point gets
a symbol that holds its class and what little look-ahead the split rules need.
Each symbol is a transition function over seven parser states.  Composing
functions is associative and they generate a small monoid, so a blocked scan
over composition-table look-ups gives the state before every character of a
batch at once.  The pieces then go through pair merging, with a cache.

The split rules are those of the common 50k-token byte-level vocabularies:
contractions ('s 't 'm 'd 're 've 'll), runs of letters, of numbers and of other
characters, each with an optional leading space, and white space of which the
last character stays apart when text follows.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from clientele.llm.common import lean

LETTER, NUMBER, SPACE, OTHER = 0, 1, 2, 3
# Unicode White_Space code points.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Parser states before a character.
FRESH, PREFIXED, IN_LETTERS, IN_NUMBERS, IN_OTHERS, ONE_LEFT, TWO_LEFT = range(7)
STATES = 7
# Symbols: letter, number, other, apostrophe of a contraction with one or two
# letters, last white space before text (a plain space, or another), first
# and later white space of a run.
(S_LETTER, S_NUMBER, S_OTHER, S_SHORT, S_LONG, S_JOIN, S_LAST, S_FIRST, S_MORE) = range(9)
SYMBOLS = 9
CACHE_ENTRIES = 250_000
SHORT_PIECE = 64
NO_RANK = 1 << 40
BLOCK = 256


@lru_cache(maxsize=1)
def codepoint_classes() -> np.ndarray:
    """Class (letter, number, white space, other) of every code point."""
    by_category = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((by_category.get(unicodedata.category(chr(c))[0], OTHER)
                         for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
    table[WHITE_SPACE] = SPACE
    return table


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """Next state, and whether a piece starts at this character."""
    if symbol in (S_JOIN, S_LAST, S_FIRST):
        return (PREFIXED if symbol == S_JOIN else FRESH), True
    if symbol == S_MORE:
        return FRESH, False
    if state in (ONE_LEFT, TWO_LEFT):
        return (FRESH if state == ONE_LEFT else ONE_LEFT), False
    run = {S_LETTER: IN_LETTERS, S_NUMBER: IN_NUMBERS}.get(symbol, IN_OTHERS)
    if state in (PREFIXED, run):
        return run, False
    return {S_SHORT: ONE_LEFT, S_LONG: TWO_LEFT}.get(symbol, run), True


@lru_cache(maxsize=1)
def _monoid():
    """Composition table and values of all functions that symbols generate.

    Symbols from ``SYMBOLS`` on begin a text: they ignore the state before.
    """
    base = [tuple(_step(s, x)[0] for s in range(STATES)) for x in range(SYMBOLS)]
    base += [(f[FRESH],) * STATES for f in base]
    known = {f: i for i, f in enumerate(dict.fromkeys(base))}
    grown = list(known)
    for f in grown:
        for g in dict.fromkeys(base):
            h = tuple(g[s] for s in f)
            if h not in known:
                known[h] = len(known)
                grown.append(h)
    compose = np.array([[known[tuple(g[s] for s in f)] for g in grown] for f in grown], np.int32)
    of_symbol = np.array([known[f] for f in base], np.int32)
    starts = np.array([[_step(s, x)[1] for x in range(SYMBOLS)] for s in range(STATES)])
    return compose.ravel(), np.array(grown, np.uint8), of_symbol, starts


def _states_before(functions: np.ndarray) -> np.ndarray:
    """Parser state before each position, by a blocked scan of compositions."""
    compose, results, _, _ = _monoid()
    n, size = len(functions), len(results)
    rows = -(-n // BLOCK)
    padded = np.zeros(rows * BLOCK, np.int32)
    padded[:n] = functions
    grid = np.ascontiguousarray(padded.reshape(rows, BLOCK).T)
    for j in range(1, BLOCK):
        grid[j] = compose[grid[j - 1] * size + grid[j]]
    entry = np.zeros(rows, np.uint8)               # state at the start of each block
    state = FRESH
    for row, total in enumerate(grid[-1].tolist()):
        entry[row] = state
        state = int(results[total, state])
    after = results[grid, entry[None, :]].T.ravel()[:n]
    return np.concatenate([np.array([FRESH], np.uint8), after[:-1]])


def piece_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Mask of the code points at which a piece begins.

    ``codes`` holds the code points of non-empty texts one after another and
    ``text_starts`` the index of the first one of each.
    """
    n = len(codes)
    kinds = codepoint_classes()[codes]
    first = np.zeros(n + 2, bool)
    first[text_starts] = True
    first[n:] = True
    space = kinds == SPACE
    next_code = np.append(codes[1:], [0, 0]).astype(np.uint32)
    same_1 = ~first[1:n + 1]                       # the next character is of the same text
    same_2 = same_1 & ~first[2:n + 2]
    text_follows = same_1 & np.append(~space[1:], False)
    more_space = np.append(False, space[:-1]) & ~first[:n]

    symbols = np.array([S_LETTER, S_NUMBER, S_MORE, S_OTHER], np.uint8)[kinds]
    symbols[space & ~more_space] = S_FIRST
    last = space & text_follows
    symbols[last] = np.where(codes[last] == 0x20, S_JOIN, S_LAST)
    quote = np.flatnonzero((codes == 0x27) & same_1)
    one, two = next_code[quote], next_code[quote + 1]
    letter = lambda code, chars: np.isin(code, [ord(c) for c in chars])
    symbols[quote[letter(one, "stmd")]] = S_SHORT
    long_form = (letter(one, "rv") & letter(two, "e")) | (letter(one, "l") & letter(two, "l"))
    symbols[quote[long_form & same_2[quote]]] = S_LONG

    _, _, of_symbol, starts = _monoid()
    states = _states_before(of_symbol[symbols + SYMBOLS * first[:n]])
    return starts[states, symbols] | first[:n]


class Encoder(dict):
    """Maps a piece to its token ids (packed little-endian), merging on first use."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: bytes) -> bytes:
        ids = np.array([self.ranks[part] for part in merge_pairs(piece, self.ranks)], "<u4")
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        if len(piece) <= 256:
            self[piece] = ids.tobytes()
        return ids.tobytes()


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Merge the adjacent pair of lowest rank (leftmost first) until none is left.

    Candidates of a long piece wait in a heap, so n bytes take n log n steps; for
    a short one, a scan of its pairs is quicker.
    """
    if piece in ranks:
        return [piece]
    n = len(piece)
    if n <= SHORT_PIECE:
        cuts = list(range(n + 1))
        pairs = [ranks.get(piece[i:i + 2], NO_RANK) for i in range(n - 1)]
        while pairs and (lowest := min(pairs)) != NO_RANK:
            i = pairs.index(lowest)
            del cuts[i + 1], pairs[i]
            if i < len(pairs):
                pairs[i] = ranks.get(piece[cuts[i]:cuts[i + 2]], NO_RANK)
            if i:
                pairs[i - 1] = ranks.get(piece[cuts[i - 1]:cuts[i + 1]], NO_RANK)
        return [piece[i:j] for i, j in zip(cuts, cuts[1:])]
    ends = list(range(1, n + 1))                   # end of the part that begins at i
    before = list(range(-1, n - 1))
    alive = [True] * n
    heap = [(rank, i, i + 2) for i in range(n - 1)
            if (rank := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, end = heapq.heappop(heap)
        middle = ends[i]
        if not alive[i] or middle >= n or ends[middle] != end:
            continue
        alive[middle] = False
        ends[i] = end
        if end < n:
            before[end] = i
            if (rank := ranks.get(piece[i:ends[end]])) is not None:
                heapq.heappush(heap, (rank, i, ends[end]))
        if before[i] >= 0 and (rank := ranks.get(piece[before[i]:end])) is not None:
            heapq.heappush(heap, (rank, before[i], end))
    return [piece[i:ends[i]] for i in range(n) if alive[i]]


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Vocabulary from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in lines.splitlines() if line)}


def encode_texts(texts: list, encoder: Encoder, chunk_chars: int = 1 << 18):
    """Yield (UTF-8 bytes, packed ids, piece end offsets) of each text, in order.

    Texts are scanned together up to ``chunk_chars`` characters, so memory
    follows the chunk or the longest single text.
    """
    chunk, size = [], 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if chunk and size + len(text) > chunk_chars:
            yield from _encode_chunk(chunk, encoder)
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    yield from _encode_chunk(chunk, encoder)


def _encode_chunk(texts: list[str], encoder: Encoder):
    lengths = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(lengths)
    joined = "".join(texts)
    data = joined.encode("utf-8")
    if not joined:
        yield from ((b"", b"", np.zeros(0, np.int64)) for _ in texts)
        return
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    starts = np.flatnonzero(piece_starts(codes, (ends - lengths)[lengths > 0]))
    width = (1 + (codes >= 0x80).astype(np.int8) + (codes >= 0x800) + (codes >= 0x10000))
    offsets = np.concatenate([[0], np.cumsum(width, dtype=np.int64)])
    cuts = offsets[np.append(starts, len(codes))]
    first_piece = np.searchsorted(starts, ends - lengths)
    last_piece = np.searchsorted(starts, ends)
    bounds = cuts.tolist()
    for a, b, start in zip(first_piece.tolist(), last_piece.tolist(),
                           offsets[ends - lengths].tolist()):
        if a == b:
            yield b"", b"", np.zeros(0, np.int64)
            continue
        marks = bounds[a:b + 1]
        pieces = [data[i:j] for i, j in zip(marks, marks[1:])]
        yield data[start:marks[-1]], b"".join(map(encoder.__getitem__, pieces)), cuts[a + 1:b + 1] - start


def decode_ids(packed: bytes, vocabulary: list[bytes]) -> bytes:
    """Bytes that packed little-endian ids stand for."""
    return b"".join(map(vocabulary.__getitem__, np.frombuffer(packed, "<u4").tolist()))


ENCODED_SCHEMA = "doc_id long, n_tokens long, ids binary, piece_ends array<long>"
DIGEST_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


@lru_cache(maxsize=1)
def _vocabulary(lines: bytes) -> tuple[dict[bytes, int], list[bytes]]:
    ranks = parse_ranks(lines)
    vocabulary = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        vocabulary[rank] = token
    return ranks, vocabulary


def encode(docs: DataFrame, rank_lines: bytes) -> DataFrame:
    """Token ids of every text: doc_id, n_tokens, ids, piece_ends.

    ``ids`` packs them as little-endian unsigned 32-bit integers and
    ``piece_ends`` holds the byte offset at which each pre-token ends.  A null or
    empty text has no ids.  Repeated rows are encoded each, ids may be null,
    and other columns are ignored.
    """
    lines = docs.sparkSession.sparkContext.broadcast(rank_lines)

    def run(batches):
        encoder = Encoder(_vocabulary(lines.value)[0])     # its cache ends with the task
        for batch in batches:
            coded = [(len(ids) // 4, ids, ends)
                     for _, ids, ends in encode_texts(batch["text"].tolist(), encoder)]
            yield pd.DataFrame(coded, columns=["n_tokens", "ids", "piece_ends"]).assign(
                doc_id=batch["doc_id"].astype("Int64").values)

    return docs.select("doc_id", "text").mapInPandas(lean(run), ENCODED_SCHEMA)


def round_trip_digests(docs: DataFrame, rank_lines: bytes) -> DataFrame:
    """Encode every text, decode its ids, and return digests of both.

    Rows as in :func:`encode`; ids and decoded bytes never leave the task.
    """
    lines = docs.sparkSession.sparkContext.broadcast(rank_lines)

    def run(batches):
        ranks, vocabulary = _vocabulary(lines.value)
        encoder = Encoder(ranks)
        for batch in batches:
            rows = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                     hashlib.sha256(decode_ids(ids, vocabulary)).hexdigest())
                    for _, ids, _ in encode_texts(batch["text"].tolist(), encoder)]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"]).assign(
                doc_id=batch["doc_id"].astype("Int64").values)

    return docs.select("doc_id", "text").mapInPandas(lean(run), DIGEST_SCHEMA)
