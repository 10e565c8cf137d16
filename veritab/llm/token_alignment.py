"""Alignment of the tokens that two tokenizers cut the same texts into.

Where a token of each tokenizer ends at the same byte, a group ends and the two tokens
are linked. A byte range of a text yields a fragment: the open start of a group, the
closed groups, and the open end of the next. Fragments join associatively, so very
long texts are cut into ranges, aligned by many tasks and joined pairwise.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritab.llm.common import shared_folder, stored, table, text_slices

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How byte-level tokenizers cut texts into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Code points of a byte range. Longer texts are cut.
RANGE = 1 << 18
FAN_IN = 8
# At a single space between letters or digits, both tokenizers start anew.
_CUT = re.compile(r"[^\W_](?= [^\W_])")


@dataclass(frozen=True)
class Fragment:
    """Aligned tokens of a byte range, as text: ids with commas between, the two sides with ``|``, groups with ``;``.

    ``head`` holds the ids up to the first common end, ``groups`` what is closed after
    it, and ``tail`` the ids behind the last one. Without a common end, all are ``head``.
    """

    head: tuple[str, str] = ("", "")
    closed: bool = False
    groups: str = ""
    tail: tuple[str, str] = ("", "")

    def __add__(self, after: Fragment) -> Fragment:
        open_end = self.tail if self.closed else self.head
        between = tuple(",".join(filter(None, ids)) for ids in zip(open_end, after.head, strict=True))
        if not self.closed:
            return Fragment(between, after.closed, after.groups, after.tail)
        if not after.closed:
            return Fragment(self.head, True, self.groups, between)
        return Fragment(self.head, True, ";".join(filter(None, (self.groups, "|".join(between), after.groups))), after.tail)

    def text(self) -> str:
        """All groups of a whole text."""
        return ";".join(filter(None, ("|".join(self.head), self.groups)))


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level tokenizer and a SentencePiece model, as the contents of their files, so that tasks need no files."""

    first: bytes
    second: bytes

    @property
    def tools(self) -> Tools:
        return _tools(self.first, self.second)


class Tools:
    """The tokenizers at work in a task, and the bytes and written forms of their tokens."""

    def __init__(self, first: bytes, second: bytes) -> None:
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.plain = Tokenizer.from_buffer(first)
        self.plain.encode_special_tokens = True
        vocabulary = json.loads(first)["model"]["vocab"]
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {t["content"] for t in json.loads(first)["added_tokens"]}
        tokens = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items() if token not in special}
        self.fast = tiktoken.Encoding("pair", pat_str=WORDS, mergeable_ranks={t: i for i, t in tokens.items()}, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=second)
        count = self.pieces.get_piece_size()
        surfaces = []
        for i in range(count):
            piece = self.pieces.id_to_piece(i)
            normal = not (self.pieces.is_control(i) or self.pieces.is_unknown(i))
            surfaces.append(bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode() * normal)
        self.bytes = [pa.array([tokens.get(i, b"") for i in range(max(vocabulary.values()) + 1)], pa.binary()), pa.array(surfaces, pa.binary())]
        self.sizes = [pc.binary_length(b).to_numpy().astype(np.int64) for b in self.bytes]
        # Each id followed by a comma, and by what closes its side of a group.
        self.written = [
            pa.array([f"{i}{end}" for end in (",", close) for i in range(len(b))], pa.large_string()) for b, close in zip(self.bytes, "|;", strict=True)
        ]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers for a text with a space in front."""
        # The fast encoder cannot take white space of millions of characters.
        ids = self.fast.encode_ordinary(text) if len(text) <= 2 * RANGE else self.plain.encode(text, add_special_tokens=False).ids
        return np.array(ids, np.int64), np.array(self.pieces.encode(text[1:]), np.int64)

    def lossless(self, text: str, ids: tuple[np.ndarray, np.ndarray]) -> bool:
        """Whether the bytes of both token sequences are those of the text."""
        data = pa.py_buffer(text.encode())
        for known, sizes, own in zip(self.bytes, self.sizes, ids, strict=True):
            if sizes[own].sum() != data.size or data.size and not known.take(pa.array(own)).buffers()[2].slice(0, data.size).equals(data):
                return False
        return True


@lru_cache(maxsize=2)
def _tools(first: bytes, second: bytes) -> Tools:
    return Tools(first, second)


def read_tokenizers(folder: str | None = None) -> TokenizerPair:
    """Read ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` from ``folder``, by default ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    contents = []
    for name in (BYTE_LEVEL, PIECES):
        with open(os.path.join(folder, name), "rb") as file:
            contents.append(file.read())
    return TokenizerPair(*contents)


def common_ends(ends: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places of the tokens of each side that end where one of the other side ends."""
    return np.intersect1d(*ends, assume_unique=True, return_indices=True)[1:]


def write_groups(tools: Tools, ids: tuple[np.ndarray, np.ndarray], last: tuple[np.ndarray, np.ndarray]) -> tuple[bytes, np.ndarray]:
    """Write closed groups one after the other, each with ``;`` behind it, and say where each ends.

    ``last`` holds the places of the last token of each group on both sides.
    """
    counts = [np.diff(places, prepend=-1) for places in last]
    order, codes = [], []
    for side in (0, 1):
        group = np.repeat(np.arange(len(last[side])), counts[side])
        other = np.cumsum(counts[1 - side])
        ahead = np.r_[0, other][group + side]  # tokens of the other side written before
        order.append(np.arange(len(group)) + ahead)
        closing = np.zeros(len(group), np.int64)
        closing[last[side]] = len(tools.bytes[side])
        codes.append(ids[side][: len(group)] + closing)
    mixed = np.zeros(len(order[0]) + len(order[1]), np.int64)
    mixed[order[0]], mixed[order[1]] = codes[0], codes[1] + len(tools.written[0])
    text = pa.concat_arrays(tools.written).take(pa.array(mixed))
    ends = np.frombuffer(text.buffers()[1], np.int64)[1 : len(mixed) + 1][order[1][last[1]]]
    return text.buffers()[2].to_pybytes()[: ends[-1]], ends


def fragment(tools: Tools, ids: tuple[np.ndarray, np.ndarray], ends: tuple[np.ndarray, np.ndarray]) -> Fragment:
    """The fragment of tokens that follow each other, given the bytes at which they end."""
    last = common_ends(ends)
    if not len(last[0]):
        return Fragment(tuple(",".join(map(str, own)) for own in ids))
    head = tuple(",".join(map(str, own[: at[0] + 1])) for own, at in zip(ids, last, strict=True))
    tail = tuple(",".join(map(str, own[at[-1] + 1 :])) for own, at in zip(ids, last, strict=True))
    inner = tuple(own[at[0] + 1 : at[-1] + 1] for own, at in zip(ids, last, strict=True))
    written = write_groups(tools, inner, tuple(at[1:] - at[0] - 1 for at in last))[0] if len(last[0]) > 1 else b""
    return Fragment(head, True, written[:-1].decode(), tail)


def ranges(text: str, size: int = RANGE) -> Iterator[tuple[str, int, int]]:
    """Cut a text that starts with a space into ranges of ``size`` characters: what to encode, bytes to skip, and bytes to keep.

    What is encoded reaches to the next places at which both tokenizers start anew, so
    tokens at the edges are those of the whole text. A range without such a place grows
    to the next one.
    """
    start, cut = 0, 0
    while start < len(text):
        end = min(start + size, len(text))
        found = _CUT.search(text, end - 1) if end < len(text) else None
        stop = found.end() if found else len(text)
        back = text.rfind(" ", start + 1, end + 1)
        while back > start and not _CUT.match(text, back - 1):
            back = text.rfind(" ", start + 1, back)
        if back <= start and end < len(text):
            end = back = stop
        yield text[cut:stop], len(text[cut:start].encode()), len(text[start:end].encode())
        start, cut = end, back


def _distinct_links(links: np.ndarray, row: np.ndarray, rows: int) -> list[pa.Array]:
    """The different links of each row and how often each occurs there."""
    keys, times = np.unique((row << 40) | links, return_counts=True)
    offsets = pa.array(np.searchsorted(keys, np.arange(rows + 1) << 40), pa.int32())
    return [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in (keys & ((1 << 40) - 1), times.astype(np.int32))]


_FIGURES = "n_a long, n_b long, n_links long, links array<long>, times array<int>"


def _whole(pair: TokenizerPair, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align texts that are short enough to be handled whole. All texts of a batch are one long sequence of bytes."""
    tools = pair.tools
    for batch in text_slices(batches):
        texts = [" " + text if text else "" for text in batch["text"].to_pylist()]
        encoded = [tools.encode(text) if text else (np.zeros(0, np.int64),) * 2 for text in texts]
        encoded = [ids if tools.lossless(text, ids) else (ids[0][:0], ids[1][:0]) for text, ids in zip(texts, encoded, strict=True)]
        ids = tuple(np.concatenate([own[side] for own in encoded]) for side in (0, 1))
        counts = [np.array([len(own[side]) for own in encoded]) for side in (0, 1)]
        last = common_ends(tuple(np.cumsum(size[own]) for size, own in zip(tools.sizes, ids, strict=True)))
        row = np.repeat(np.arange(len(texts)), counts[0])[last[0]]
        written, ends = write_groups(tools, ids, last) if len(row) else (b"", np.zeros(0, np.int64))
        each = np.bincount(row, minlength=len(texts))
        stops = np.r_[0, ends][np.r_[0, np.cumsum(each)]]
        digests = [hashlib.sha256(written[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(stops, stops[1:], strict=False)]
        links = ids[0][last[0]] * len(tools.bytes[1]) + ids[1][last[1]]
        columns = [batch["doc_id"], *map(pa.array, (*counts, each)), *_distinct_links(links, row, len(texts)), pa.array(digests)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_links", "links", "times", "groups_sha256"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        for row, text in zip(batch["row"], batch["text"], strict=True):
            for part, (stretch, skip, keep) in enumerate(ranges(" " + text.as_py())):
                yield pa.RecordBatch.from_pylist([{"row": row.as_py(), "part": part, "text": stretch, "skip": skip, "keep": keep}])


_FRAGMENT = "row long, part long, head_a string, head_b string, closed boolean, groups string, tail_a string, tail_b string"


def _fields(found: Fragment) -> dict:
    (head_a, head_b), (tail_a, tail_b) = found.head, found.tail
    return {"head_a": head_a, "head_b": head_b, "closed": found.closed, "groups": found.groups, "tail_a": tail_a, "tail_b": tail_b}


def _partly(pair: TokenizerPair, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align one byte range of a text at a time."""
    tools = pair.tools
    for batch in text_slices(batches):
        for own in batch.to_pylist():
            ids = tools.encode(own["text"])
            ends = [np.cumsum(size[side]) for size, side in zip(tools.sizes, ids, strict=True)]
            inside = [(e > own["skip"]) & (e <= own["skip"] + own["keep"]) for e in ends]
            lossless = tools.lossless(own["text"], ids)
            ids = tuple(side[kept] for side, kept in zip(ids, inside, strict=True))
            ends = tuple(e[kept] for e, kept in zip(ends, inside, strict=True))
            last = common_ends(ends) if lossless else (np.zeros(0, int),) * 2
            links, times = np.unique(ids[0][last[0]] * len(tools.bytes[1]) + ids[1][last[1]], return_counts=True)
            figures = {"n_a": len(ids[0]), "n_b": len(ids[1]), "n_links": len(last[0]), "links": links.tolist(), "times": times.tolist()}
            found = _fields(fragment(tools, ids, ends) if lossless else Fragment())
            batch = pa.RecordBatch.from_pylist([{"row": own["row"], "part": own["part"], **found, "lossless": lossless, **figures}])
            types = {"links": pa.list_(pa.int64()), "times": pa.list_(pa.int32())}
            yield pa.RecordBatch.from_arrays([batch[n].cast(types.get(n, batch[n].type)) for n in batch.schema.names], batch.schema.names)


def _join_neighbours(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("part")
    parts = [Fragment((r.head_a, r.head_b), r.closed, r.groups, (r.tail_a, r.tail_b)) for r in rows.itertuples()]
    return pd.DataFrame([{"row": rows["row"].iloc[0], "part": rows["part"].iloc[0] // FAN_IN, **_fields(reduce(Fragment.__add__, parts))}])


def joined_fragments(fragments: DataFrame) -> DataFrame:
    """Join the fragments of each text, a few neighbours at a time, until one is left: ``row`` and ``groups_sha256``."""
    most = fragments.agg(F.max("part")).first()[0] or 0
    while most:
        fragments = fragments.groupBy("row", F.floor(F.col("part") / FAN_IN)).applyInPandas(_join_neighbours, _FRAGMENT)
        most //= FAN_IN
    first = F.concat_ws("|", "head_a", "head_b")
    text = F.when(F.col("groups") == "", first).otherwise(F.concat_ws(";", first, "groups"))
    return fragments.select("row", F.sha2(text.cast("binary"), 256).alias("groups_sha256"))


def _counted(codes: np.ndarray, counts: np.ndarray, width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each row by how often the corpus holds them."""
    best = np.zeros(width, np.int64)
    np.maximum.at(best, codes % width, counts)
    for batch in batches:
        links, times = batch["links"].flatten().to_numpy(), batch["times"].flatten().to_numpy()
        row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["links"]).to_numpy())
        often = counts[np.searchsorted(codes, links)] if len(links) else links
        sums = [np.zeros(batch.num_rows, np.int64) for _ in range(2)]
        np.add.at(sums[0], row, times * (often == best[links % width]))
        np.add.at(sums[1], row, times * often)
        kept = [n for n in batch.schema.names if n not in ("links", "times")]
        yield pa.RecordBatch.from_arrays([*(batch[n] for n in kept), *map(pa.array, sums)], [*kept, "n_best", "count_sum"])


def aligned_texts(df: DataFrame, pair: TokenizerPair, longest: int = RANGE) -> DataFrame:
    """Align both token sequences of each ``text`` and weigh the links by how often the corpus has them.

    Returns one row per row of ``df``: ``doc_id``; the numbers of tokens ``n_a`` and
    ``n_b``, of ``n_groups`` and of ``n_links``; ``n_best``, the links than which their
    second token has no more frequent one; ``count_sum``, the corpus counts of all links
    added up; and ``groups_sha256``, a digest of the groups as ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that the tokens do not give back exactly, has zeros
    and an empty digest, and adds nothing to the counts. Repeated rows and ids count as
    texts of their own; other columns are ignored.
    """
    spark, width = df.sparkSession, len(pair.tools.bytes[1])
    long_text = F.coalesce(F.length("text") > longest, F.lit(False))
    folder = f"{shared_folder(spark)}/links-{uuid.uuid4()}"
    short = df.where(~long_text).select("doc_id", "text")
    short.mapInArrow(lambda rows: _whole(pair, rows), f"doc_id {short.schema['doc_id'].dataType.simpleString()}, {_FIGURES}, groups_sha256 string").write.option(
        "compression", "zstd"
    ).parquet(f"{folder}/whole")
    whole = spark.read.parquet(f"{folder}/whole")
    # Only long texts move to other tasks, in ranges.
    rows = stored(df.where(long_text).select("doc_id", "text", F.monotonically_increasing_id().alias("row")))
    cut = rows.select("row", "text").mapInArrow(_cut, "row long, part long, text string, skip long, keep long")
    parts = stored(cut.repartition("row", "part").mapInArrow(lambda rows: _partly(pair, rows), f"{_FRAGMENT}, lossless boolean, {_FIGURES}"))
    sound = parts.groupBy("row").agg(F.every("lossless").alias("sound")).where("sound").select("row")
    parts = parts.join(sound, "row")
    pairs = whole.select("links", "times").union(parts.select("links", "times"))
    counts = pairs.select(F.explode(F.arrays_zip("links", "times")).alias("link")).groupBy("link.links").agg(F.sum("link.times").alias("n"))
    # Of two linked tokens, one ends with the other, so there are fewer pairs than the vocabularies have bytes.
    found = counts.orderBy("links").toArrow()
    codes, often = (found[c].to_numpy().astype(np.int64) for c in ("links", "n"))

    def weighed(rows: DataFrame, kept: str) -> DataFrame:
        return rows.mapInArrow(lambda batches: _counted(codes, often, width, batches), f"{kept}, n_best long, count_sum long")

    sums = ["n_a", "n_b", "n_links", "n_best", "count_sum"]
    figures = weighed(parts.select("row", "n_a", "n_b", "n_links", "links", "times"), "row long, n_a long, n_b long, n_links long")
    figures = figures.groupBy("row").agg(*(F.sum(c).alias(c) for c in sums))
    digests = joined_fragments(parts.select([f.split()[0] for f in _FRAGMENT.split(", ")]))
    cut_texts = rows.select("doc_id", "row").join(figures.join(digests, "row"), "row", "left")
    kept = f"doc_id {whole.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, n_links long, groups_sha256 string"
    both = weighed(whole.select("doc_id", "n_a", "n_b", "n_links", "groups_sha256", "links", "times"), kept).unionByName(cut_texts.drop("row"))
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in sums]
    return both.select("doc_id", *numbers[:2], numbers[2].alias("n_groups"), *numbers[2:], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Both token sequences of all ``documents``, aligned."""
    return aligned_texts(table(spark, folder, "documents"), read_tokenizers())
