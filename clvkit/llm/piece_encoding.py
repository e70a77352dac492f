"""Exact encoding and decoding with merge-type piece vocabularies.

A merge vocabulary joins neighbouring symbols in order of their score.  The
result is also the only sequence of pieces in which every two neighbours, merged
again from single characters, come back as the same two pieces.  The encoder
looks for that sequence from the left: an Aho-Corasick automaton runs over the
text and gives its longest pieces one after the other.  A piece that does not fit
its left neighbour is shortened, and the automaton starts again behind it.
Positions from which no sequence fits are marked so that they are never tried twice.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvkit.llm.tables import read_table
from clvkit.llm.word_cache import WORD_GAP, WordCache

SPACE = "▁"  # stands for a space inside pieces
MAX_PAIRS = 400_000
WINDOW = 256  # characters that the automaton gets at once; it copies them at every start


class PieceEncoder:
    """Encodes and decodes with one vocabulary file, without its library's encoder.

    The vocabulary must keep spaces at the start of pieces and know every
    character of its pieces; characters that it lacks become byte pieces.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_file=path)
        size = vocabulary.get_piece_size()
        self.pieces = [vocabulary.id_to_piece(i) for i in range(size)]
        self._unknown = vocabulary.unk_id()
        self._control = {i for i in range(size) if vocabulary.is_control(i)}
        self._byte_of = {i: int(self.pieces[i][1:-1], 16) for i in range(size) if vocabulary.is_byte(i)}
        self._byte_id = {b: i for i, b in self._byte_of.items()}
        skipped = self._control | self._byte_of.keys() | {self._unknown}
        self._last_special = max(skipped)
        self._ids = {p: i for i, p in enumerate(self.pieces) if i not in skipped}
        self._order = {p: -vocabulary.get_score(i) for p, i in self._ids.items()}
        if any(SPACE in p.lstrip(SPACE) for p in self._ids):
            raise ValueError("pieces with a space after other characters are not supported")
        self._letters = {p for p in self._ids if len(p) == 1}
        if not self._letters.issuperset("".join(self._ids)):
            raise ValueError("a piece holds a character that is no piece itself")
        if len(self._byte_id) != 256:
            raise ValueError("the vocabulary has no byte pieces for unknown characters")
        self._halves: dict[str, tuple[str, str]] = {}
        reachable = {p: p for p in self._ids if self._merge(p) == [p]}
        self._shorter = {
            p: next((reachable[p[:k]] for k in range(len(p) - 1, 0, -1) if p[:k] in reachable), None)
            for p in reachable
        }
        self._automaton = ahocorasick.Automaton()
        for piece in reachable:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._longest = max(map(len, reachable))
        self._after: dict[tuple[str, str], str | None] = {}
        self._unlisted = re.compile(f"([^{re.escape(''.join(self._letters))}])")

    def _merge(self, text: str) -> list[str]:
        """Merge single characters in order of score, leftmost first; for short strings."""
        parts, order = list(text), self._order
        halves = ("", "")
        while len(parts) > 1:
            ranks = [order.get(a + b, float("inf")) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == float("inf"):
                break
            at = ranks.index(best)
            halves = (parts[at], parts[at + 1])
            parts[at : at + 2] = ["".join(halves)]
        if len(parts) == 1:
            self._halves[text] = halves
        return parts

    def _fit(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` again gives the same two pieces.

        Undoes the merges next to the border, latest first.  The pieces do not fit
        if some merge across the border would have come before the one undone.
        Pieces of several spaces have no order among themselves: merge those anew.
        """
        if SPACE * 2 in left or SPACE * 2 in right or right[0] == SPACE:
            return self._merge(left + right) == [left, right]
        order = self._order
        undone, undone_left = float("inf"), True
        while True:
            across = order.get(left + right)
            if across is not None and (across < undone or (across == undone and not undone_left)):
                return False
            whole_left, whole_right = len(left) == 1, len(right) == 1
            if whole_left and whole_right:
                return True
            undone_left = whole_right or (not whole_left and order[left] > order[right])
            if undone_left:
                undone, left = order[left], self._halves[left][1]
            else:
                undone, right = order[right], self._halves[right][0]

    def _longest_after(self, left: str, piece: str | None) -> str | None:
        """The longest start of ``piece``, itself included, that fits after ``left``."""
        if len(self._after) >= MAX_PAIRS:
            self._after.clear()
        start = piece
        while start is not None and left and not self._fit(left, start):
            start = self._shorter[start]
        self._after[left, piece] = start
        return start

    def _longest_from(self, text: str, at: int) -> Iterator[tuple[int, str]]:
        """Last position and text of each longest piece from ``at`` on, window by window."""
        while at < len(text):
            start, whole = at, at + WINDOW >= len(text)
            for end, piece in self._automaton.iter_long(text[start : start + WINDOW]):
                if not whole and at - start > WINDOW - self._longest:
                    break  # a longer piece may reach beyond the window
                at = start + end + 1
                yield at - 1, piece

    def _search(self, text: str) -> list[str]:
        """The pieces of a text whose characters are all known."""
        after, longest_after = self._after, self._longest_after
        longest_from = self._automaton.iter_long if len(text) <= WINDOW else self._longest_from
        found: list[str] = []
        failed: set[int] = set()
        at, left, size = 0, "", len(text)
        while at < size:
            # The automaton runs on for as long as its longest pieces fit.
            for end, longest in longest_from(text, at):
                try:
                    piece = after[left, longest]
                except KeyError:
                    piece = longest_after(left, longest)
                if piece is not longest or (failed and end + 1 in failed):
                    at = end + 1 - len(longest)
                    break
                found.append(longest)
                left = longest
            else:
                break
            while piece is None or at + len(piece) in failed:
                if piece is None:  # nothing fits from here: return to the piece before
                    failed.add(at)
                    piece = found.pop()
                    at -= len(piece)
                    left = found[-1] if found else ""
                piece = self._shorter[piece]
                if piece is not None:
                    try:
                        piece = after[left, piece]
                    except KeyError:
                        piece = longest_after(left, piece)
            found.append(piece)
            at, left = at + len(piece), piece
        return found

    def encode_word(self, text: str) -> list[int]:
        """Ids of a text that starts with its space sign."""
        known, *others = self._unlisted.split(text)
        ids = [self._ids[p] for p in self._search(known)]
        for letter, known in zip(others[::2], others[1::2]):
            ids += [self._byte_id[b] for b in letter.encode()]
            ids += [self._ids[p] for p in self._search(known)]
        return ids

    @staticmethod
    def words(text: str) -> list[str]:
        """Parts of a text that encode on their own, each without its first space."""
        text = text.replace(SPACE, " ")
        if "  " in text or text.startswith(" "):
            return WORD_GAP.split(text)
        return text.split(" ") if text else []

    def encode(self, text: str) -> list[int]:
        return [i for w in self.words(text) for i in self.encode_word((" " + w).replace(" ", SPACE))]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; the space that encoding puts in front is dropped."""
        text = self.decode_inner(ids)
        first = next((self.pieces[i] for i in ids if i not in self._control), "")
        return text[1:] if first.startswith(SPACE) else text

    def decode_inner(self, ids: list[int]) -> str:
        if min(ids, default=0) > self._last_special:
            return "".join([self.pieces[i] for i in ids]).replace(SPACE, " ")
        parts: list[str] = []
        raw = bytearray()
        for i in [*ids, -1]:
            if i in self._byte_of:
                raw.append(self._byte_of[i])
                continue
            if raw:
                parts.append(_lenient(bytes(raw)))
                raw.clear()
            if i >= 0 and i not in self._control:
                parts.append(" ⁇ " if i == self._unknown else self.pieces[i])
        return "".join(parts).replace(SPACE, " ")


def _lenient(raw: bytes) -> str:
    """UTF-8 text in which each byte that belongs to no character is U+FFFD."""
    try:
        return raw.decode()
    except UnicodeDecodeError as error:
        start = error.start
        return raw[:start].decode() + "�" + _lenient(raw[start + 1 :])


@lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[PieceEncoder, WordCache]:
    encoder = PieceEncoder(path)
    decimal = [str(i) for i in range(len(encoder.pieces))]

    def both_ways(words: list[str]) -> Iterator[tuple[str, str]]:
        for word in words:
            ids = encoder.encode_word((" " + word).replace(" ", SPACE))
            yield ",".join([decimal[i] for i in ids]), encoder.decode_inner(ids)

    # Running text keeps bringing new words; with half the room a third more are encoded again.
    return encoder, WordCache(both_ways, limit=600_000)


def encode_and_decode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Digests of each text's ids and of the text decoded from them.

    One row per input row: doc_id, n_tokens, ids_sha256 (decimal ids joined by
    commas) and decoded_sha256.  Null texts count as empty and have no ids.
    Repeated rows and null ids stay, other columns are dropped.
    """

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, cache = _encoder(vocabulary_path)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = cache.results(encoder.words(text))
                ids = ",".join([i for i, _ in found])
                decoded = [d for _, d in found]
                rows.append(
                    (
                        ids.count(",") + 1 if ids else 0,
                        hashlib.sha256(ids.encode()).hexdigest(),
                        hashlib.sha256("".join(decoded)[1:].encode()).hexdigest(),
                    )
                )
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            yield out.assign(doc_id=batch["doc_id"].array)[
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            ]

    # As text, ids of any size survive next to null ones.
    texts = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    encoded = texts.mapInPandas(digests, "doc_id string, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return encoded.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of all documents and their way back to text, as digests."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_and_decode(read_table(spark, folder, "documents"), path)
