"""Encode texts into the pieces of a byte-pair model, and back, by weighted transduction.

Three transducers are composed with the input: the normaliser (spaces become a visible
mark, one is put in front), the pieces with their ids, and the byte fallback for
characters without a piece. The result is a lattice of pieces over the characters,
whose shortest path in the tropical semiring is the encoding. Weights stand on pairs
of neighbouring pieces: zero if the model leaves the two apart when it merges their
joint characters, else infinite. A sequence in which all pairs are left apart is the
one that merging the whole text gives, so exactly one path has a finite weight.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from array import array
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from veritab.llm.common import table, with_text_columns

MODEL = "piece_bpe_32k.model"
MARK = "▁"
# Words and pairs that a task remembers; forgetting costs time only.
REMEMBERED = 200_000


# Models that this process has received, so that its tasks share one and what it remembers.
_RECEIVED: dict[str, PieceTransducer] = {}


def _receive(name: str, *parts) -> PieceTransducer:
    if name not in _RECEIVED:
        _RECEIVED[name] = PieceTransducer(name, *parts)
    return _RECEIVED[name]


@dataclass
class PieceTransducer:
    """The compiled model: ids and merge scores of the pieces, and the ids of the 256 bytes. ``name`` is its file's digest."""

    name: str
    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    size: int
    trie: dict = field(default_factory=dict)
    greedy: ahocorasick.Automaton = field(default_factory=ahocorasick.Automaton)
    words: dict[str, array] = field(default_factory=dict)
    older: dict[str, array] = field(default_factory=dict)
    pairs: dict[tuple[str, str], bool] = field(default_factory=dict)
    built: dict[str, tuple | None] = field(default_factory=dict)
    shorter: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.surface = [b""] * self.size
        for piece, number in self.ids.items():
            self.surface[number] = piece.replace(MARK, " ").encode()
        for byte, number in enumerate(self.byte_ids):
            self.surface[number] = bytes([byte])
        # No piece goes on after a mark that follows another character, nor over a line end
        # that no piece has; so the text is cut there and equal parts are encoded once.
        if any(MARK in piece.lstrip(MARK) for piece in self.ids):
            raise ValueError("the model has pieces that reach over a space")
        alone = "" if any("\n" in piece for piece in self.ids) else "\n"
        self.part = re.compile(f"{MARK}+[^{MARK}{alone}]*|[^{MARK}{alone}]+|\n")

    def add_arcs(self) -> None:
        """Compile what encoding needs; decoding does without."""
        for piece in self.ids:
            node = self.trie
            for char in piece:
                node = node.setdefault(char, {})
            node[""] = piece
            self.greedy.add_word(piece, piece)
            # The next shorter piece that it begins with.
            if before := next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), None):
                self.shorter[piece] = before
        self.greedy.make_automaton()

    def __reduce__(self):
        return _receive, (self.name, self.ids, self.scores, self.byte_ids, self.size)

    def merges(self, piece: str) -> tuple[list[float], list[str], list[str]] | None:
        """Scores of the merges that build a piece, best first, and its first and last part before each and after all.

        None for a piece that merging its characters does not give.
        """
        if piece not in self.built:
            parts, scores = [*piece], []
            first, last = [parts[0]], [parts[-1]]
            while len(parts) > 1:
                joined = [self.scores.get(a + b, -math.inf) for a, b in zip(parts, parts[1:], strict=False)]
                best = max(joined)
                if best == -math.inf:
                    break
                at = joined.index(best)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                scores.append(best)
                first.append(parts[0])
                last.append(parts[-1])
            self.built[piece] = ([*scores, -math.inf], first, last) if len(parts) == 1 else None
        return self.built[piece]

    def left_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces, best score first, ends in just these two.

        Until a merge reaches over the border, each piece builds up as it does alone.
        """
        one, two = self.merges(left), self.merges(right)
        if one is None or two is None:
            return False
        (left_scores, _, edges), (right_scores, starts, _) = one, two
        i = j = 0
        while True:
            over = self.scores.get(edges[i] + starts[j])
            # Of equal scores, the leftmost merge comes first.
            if over is not None and left_scores[i] < over >= right_scores[j]:
                return False
            if left_scores[i] == right_scores[j] == -math.inf:
                return True
            if left_scores[i] >= right_scores[j]:
                i += 1
            else:
                j += 1

    def apart(self, left: str, right: str) -> bool:
        if (known := self.pairs.get((left, right))) is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            known = self.pairs[left, right] = self.left_apart(left, right)
        return known

    def longest(self, word: str, start: int) -> str:
        """The longest piece at ``start``, or the character itself if it has none."""
        node, found = self.trie, word[start]
        for char in word[start:]:
            node = node.get(char)
            if node is None:
                break
            found = node.get("", found)
        return found

    def shortest_path(self, word: str) -> array:
        """Ids along the only path of finite weight through the lattice of ``word``.

        The path is followed by the longest arcs first. A position that no finite path
        leaves is closed, since it is reached by one path only; so each is left once.
        """
        size, start, path, known, pairs, shorter = len(word), 0, [], self.ids, self.pairs, self.shorter
        piece: str | None = ""
        guess = [found for _, found in self.greedy.iter_long(word)]
        if sum(map(len, guess)) == size:  # every character has a piece: go as far as the longest arcs lead
            before = ""
            for piece in guess:
                if start:
                    if (apart := pairs.get((before, piece))) is None:
                        apart = self.apart(before, piece)
                    if not apart:
                        piece = shorter.get(piece)
                        break
                path.append(piece)
                start += len(piece)
                before = piece
            else:
                return array("i", [known[piece] for piece in path])
        else:
            piece = self.longest(word, 0)
        open_ = bytearray(b"\1") * (size + 1)
        while start < size:
            while piece is not None:
                if open_[start + len(piece)]:
                    if not path or (before := path[-1]) not in known or piece not in known:
                        break  # nothing merges with a character that has no piece
                    if (apart := pairs.get((before, piece))) is None:
                        apart = self.apart(before, piece)
                    if apart:
                        break
                piece = shorter.get(piece)
            if piece is not None:
                path.append(piece)
                start += len(piece)
                piece = self.longest(word, start) if start < size else None
            else:
                open_[start] = 0
                last = path.pop()
                start -= len(last)
                piece = shorter.get(last)
        out = array("i")
        for piece in path:
            number = known.get(piece)
            if number is None:  # byte fallback
                out.extend([self.byte_ids[byte] for byte in piece.encode("utf-8", "replace")])
            else:
                out.append(number)
        return out

    def encode(self, text: str) -> array:
        out = array("i")
        if text:
            if not self.trie:
                self.add_arcs()
            words = self.words
            for word in self.part.findall(MARK + text.replace(" ", MARK)):
                path = words.get(word)
                if path is None:
                    path = self.older.get(word)
                    if path is None:
                        path = self.shortest_path(word)
                    if len(words) >= REMEMBERED:  # frequent words come back from the older half
                        self.older, self.words = words, {}
                        words = self.words
                    if len(word) <= 64:
                        words[word] = path
                out.extend(path)
        return out

    def decode(self, ids: array | list[int]) -> str:
        surface = self.surface
        joined = b"".join([surface[number] for number in ids])
        return (joined[1:] if joined[:1] == b" " else joined).decode("utf-8", "replace")


def compile_model(path: str | None = None) -> PieceTransducer:
    """Read a SentencePiece byte-pair model with byte fallback; by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.

    The file is read where this is called; tasks get the compiled model. Models that
    rewrite characters, or that choose pieces by other means than merging, are refused.
    """
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        data = file.read()
    model.ParseFromString(data)
    rules = model.normalizer_spec
    plain = not rules.precompiled_charsmap and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
    if model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or not plain:
        raise ValueError("only byte-pair models with byte fallback and without character rules can be compiled")
    normal, byte = 1, 6  # types of pieces in the model file
    ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == normal}
    scores = {p.piece: p.score for p in model.pieces if p.type == normal}
    name = hashlib.sha256(data).hexdigest()
    return PieceTransducer(name, ids, scores, [i for i, p in enumerate(model.pieces) if p.type == byte], len(model.pieces))


def with_pieces(df: DataFrame, model: PieceTransducer, decoded: bool = False) -> DataFrame:
    """Append ``pieces``, the ids of the whole ``text``. A null text has null, an empty one an empty list.

    With ``decoded``, the text that the ids give back is appended too, as ``with_decoded`` would do.
    """

    def run(texts: pa.Array) -> list[pa.Array]:
        flat, ends, missing, back = array("i"), array("i", [0]), [], []
        for text in texts.to_pylist():
            missing.append(text is None)
            ids = model.encode(text or "")
            flat.extend(ids)
            ends.append(len(flat))
            if decoded:
                back.append(None if text is None else model.decode(ids))
        values = pa.Array.from_buffers(pa.int32(), len(flat), [None, pa.py_buffer(flat)])
        offsets = pa.Array.from_buffers(pa.int32(), len(ends), [None, pa.py_buffer(ends)])
        pieces = pa.ListArray.from_arrays(offsets, values, mask=pa.array(missing, pa.bool_()))
        return [pieces, pa.array(back, pa.string())] if decoded else [pieces]

    return with_text_columns(df, "pieces array<int>" + ", decoded string" * decoded, run)


def with_decoded(df: DataFrame, model: PieceTransducer) -> DataFrame:
    """Append ``decoded``, the text of ``pieces``. It equals the encoded text, save that the mark U+2581 becomes a space."""

    def run(pieces: pa.Array) -> list[pa.Array]:
        ends, values = pieces.offsets.to_numpy(), pieces.values.to_numpy()
        known = pieces.is_valid().to_pylist()
        texts = [model.decode(values[a:b].tolist()) if ok else None for a, b, ok in zip(ends, ends[1:], known, strict=False)]
        return [pa.array(texts, pa.string())]

    return with_text_columns(df, "decoded string", run, text="pieces")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of all ``documents`` and the texts decoded from them."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return with_pieces(documents, compile_model(), decoded=True).drop("text")
