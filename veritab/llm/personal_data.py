"""Personal data in texts: fixed patterns, extended by a skip-chain conditional random field.

Patterns find addresses, numbers and accounts in standard form. The random field then
labels what the patterns leave open: numbers in an odd form, and words that repeat part
of a match. Neighbouring tokens share a potential, and so do equal ones anywhere in
the same text, so that a value is labelled alike wherever it occurs.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritab.llm.common import picked, table, with_text_columns

KINDS = ("email", "ip", "card", "phone")
# Texts that the random field is learned from, at most.
SAMPLE = 10_000
# An open token is reported when its label is at least this likely.
CERTAIN = 0.9

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can only begin where a run of digits begins; saying so keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_WORD = re.compile(r"[A-Za-z0-9._%+-]++")
_EDGES = "\"'`()[]{}<>,;:!?.*#$&%|"
_RUNS = re.compile(r"[A-Za-z]+|[0-9]+|[^A-Za-z0-9]+")
_SHAPES = 1 << 14


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(int(d) for d in digits[::-2])) % 10 == 0


def pattern_spans(text: str) -> list[list[tuple[int, int]]]:
    """Start and end of the leftmost non-overlapping matches, one list per kind."""
    emails, floor, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in _LOCAL:
            start -= 1
        floor = at + 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            emails.append((start, domain.end()))
            floor = domain.end()
        at = text.find("@", floor)
    if not _MARKED.search(text):
        return [emails, [], [], []]
    ips = [m.span() for m in _IP.finditer(text) if all(len(p := x.lstrip("0")) < 4 and int(p or 0) < 256 for x in m[0].split("."))]
    cards = []
    for match in _CARD.finditer(text):
        if 16 <= match.end() - match.start() <= 37:
            digits = match[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                cards.append(match.span())
    phones = [m.span() for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15] if "+" in text else []
    return [emails, ips, cards, phones]


def _shape(token: str) -> int:
    """Number of the token's form: runs of letters, and of digits with their length, between other characters."""
    runs = _RUNS.findall(token[:64])
    form = "".join("a" if x[0].isalpha() else f"{min(len(x), 20)}" if x[0].isdigit() else x for x in runs)
    return zlib.crc32(form.encode()) % _SHAPES


@dataclass
class Tokens:
    """Open and matched tokens of one or more texts, as nodes of the random field."""

    text: list[int]
    span: list[tuple[int, int]]
    shape: list[int]  # -1: the form says nothing (a word that repeats part of a match)
    label: list[int]  # 0: no match, else the kind's number from 1
    near: list[tuple[int, int]]
    equal: list[tuple[int, int]]


def add_tokens(nodes: Tokens, number: int, text: str, base: list[list[tuple[int, int]]]) -> None:
    found = [(m.start(), m.end(), True) for m in _TOKEN.finditer(text)] if _MARKED.search(text) else []
    names = {name for start, end in base[0] if len(name := text[start:end].partition("@")[0].lower()) > 4}
    if names:
        known = [start for start, _, _ in found]
        for m in _WORD.finditer(text):
            if m[0].strip(".").lower() in names:
                at = bisect_right(known, m.start()) - 1
                if at < 0 or found[at][1] <= m.start():
                    found.append((m.start(), m.end(), False))
        found.sort()
    starts = [[start for start, _ in spans] for spans in base]
    last_end, seen = -9, {}
    for start, end, marked in found:
        token = text[start:end]
        start += len(token) - len(token.lstrip(_EDGES))
        core = token.strip(_EDGES)
        end = start + len(core)
        if not core:
            continue
        label = 0
        for kind, spans in enumerate(base):
            at = bisect_right(starts[kind], end - 1) - 1
            if at >= 0 and spans[at][1] > start:
                label = kind + 1
                break
        node = len(nodes.text)
        nodes.text.append(number)
        nodes.span.append((start, end))
        nodes.shape.append(_shape(core) if marked else -1)
        nodes.label.append(label)
        if start - last_end < 6 and text[last_end:start].count(" ") < 3:
            nodes.near.append((node - 1, node))
        last_end = end
        digits = "".join(c for c in core if c in "0123456789")
        key = core.partition("@")[0].strip(".").lower() if "@" in core or not marked else digits if len(digits) > 6 else ""
        if len(key) > 4:
            if key in seen:  # each repeat is tied to the one before it
                nodes.equal.append((seen[key], node))
            seen[key] = node


def no_tokens() -> Tokens:
    return Tokens([], [], [], [], [], [])


@dataclass(frozen=True)
class RandomField:
    """Log potentials: of a form and a label, and of the labels of neighbouring and of equal tokens."""

    form: np.ndarray
    near: np.ndarray
    equal: np.ndarray


def learn_field(rows: list[tuple[int, list[int], list[int], int, int]], steps: int = 300) -> RandomField:
    """Maximise the pseudo-likelihood of counted cases: form, label counts of both kinds of neighbours, label, count."""
    labels = len(KINDS) + 1
    # Before any case is seen, equal tokens are expected to share a label.
    form, near, equal = np.zeros((_SHAPES, labels)), np.zeros((labels, labels)), 4 * np.eye(labels)
    if not rows:
        return RandomField(form, near, equal)
    shape, beside, alike, label, often = (np.array(x) for x in zip(*rows, strict=True))
    weight = often / often.sum()
    target = np.eye(labels)[label]
    start = [x.copy() for x in (form, near, equal)]
    memory = [np.full_like(x, 1e-8) for x in start]
    for _ in range(steps):
        score = form[shape] + beside @ near + alike @ equal
        chance = np.exp(score - score.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        miss = (target - chance) * weight[:, None]
        by_form = np.zeros_like(form)
        np.add.at(by_form, shape, miss)
        slopes = (by_form, beside.T @ miss, alike.T @ miss)
        for values, slope, seen, before in zip((form, near, equal), slopes, memory, start, strict=True):
            slope = slope - 1e-6 * (values - before)
            slope = (slope + slope.T) / 2 if values is not form else slope  # a pair has no direction
            seen += slope**2
            values += 0.5 * slope / np.sqrt(seen)
    return RandomField(form, near, equal)


def label_chances(nodes: Tokens, field: RandomField, rounds: int = 12) -> np.ndarray:
    """Label probabilities of every token by loopy sum-product messages; matched tokens keep their label."""
    shape, label = np.array(nodes.shape), np.array(nodes.label)
    own = np.where(shape[:, None] >= 0, field.form[shape], 0.0)
    own[label > 0] = -30
    own[label > 0, label[label > 0]] = 0
    edges = np.array([*nodes.near, *nodes.equal], np.int64).reshape(-1, 2)
    tie = np.where(np.arange(len(edges))[:, None, None] < len(nodes.near), field.near, field.equal)
    source, target = np.r_[edges[:, 0], edges[:, 1]], np.r_[edges[:, 1], edges[:, 0]]
    tie, back = np.concatenate([tie, tie]), np.r_[np.arange(len(edges)) + len(edges), np.arange(len(edges))]
    message = np.zeros((len(source), own.shape[1]))
    belief = own.copy()
    for _ in range(rounds if len(edges) else 0):
        inner = (belief[source] - message[back])[:, :, None] + tie
        top = inner.max(1)
        sent = top + np.log(np.exp(inner - top[:, None]).sum(1))
        message = 0.5 * message + 0.5 * (sent - sent.max(1, keepdims=True))
        belief = own.copy()
        np.add.at(belief, target, message)
    chance = np.exp(belief - belief.max(1, keepdims=True))
    return chance / chance.sum(1, keepdims=True)


def find_spans(texts: list[str | None], field: RandomField) -> list[tuple[list, list]]:
    """Per text, the spans of the patterns and all spans, as sorted (kind number, start, end)."""
    nodes, found = no_tokens(), []
    for number, text in enumerate(texts):
        base = pattern_spans(text or "")
        add_tokens(nodes, number, text or "", base)
        spans = [(kind, start, end) for kind, matches in enumerate(base) for start, end in matches]
        found.append((spans, list(spans)))
    if nodes.text:
        chance = label_chances(nodes, field)
        sure = (chance.argmax(1) > 0) & (chance.max(1) >= CERTAIN) & (np.array(nodes.label) == 0)
        for node in np.flatnonzero(sure):
            found[nodes.text[node]][1].append((int(chance[node].argmax()) - 1, *nodes.span[node]))
    return [(base, sorted(spans)) for base, spans in found]


def _cases(texts: pa.Array) -> list[pa.Array]:
    """What the random field learns from: per text, form, neighbouring labels and label of each token."""
    out, labels = [], len(KINDS) + 1
    for text in texts.to_pylist():
        nodes = no_tokens()
        add_tokens(nodes, 0, text or "", pattern_spans(text or ""))
        sides = []
        for edges in (nodes.near, nodes.equal):
            counts = [[0] * labels for _ in nodes.text]
            for a, b in edges:
                if nodes.shape[a] >= 0 and nodes.shape[b] >= 0:
                    counts[a][nodes.label[b]] += 1
                    counts[b][nodes.label[a]] += 1
            sides.append(counts)
        cases = zip(nodes.shape, *sides, nodes.label, strict=True)
        out.append([{"form": f, "near": n, "equal": e, "label": k} for f, n, e, k in cases if f >= 0])
    return [pa.array(out, pa.list_(pa.struct([("form", pa.int32()), ("near", pa.list_(pa.int32())), ("equal", pa.list_(pa.int32())), ("label", pa.int32())])))]


def learn_personal_data(df: DataFrame, most: int = SAMPLE) -> RandomField:
    """Learn the random field from the pattern matches in at most ``most`` texts.

    Equal cases are counted by Spark; forms and labels are limited in number, and so is what is collected.
    """
    texts = df.select("doc_id", "text").join(F.broadcast(picked(df, "doc_id", most)), "doc_id")
    cases = with_text_columns(texts, "cases array<struct<form:int,near:array<int>,equal:array<int>,label:int>>", _cases)
    counted = cases.select(F.explode("cases").alias("c")).groupBy("c.form", "c.near", "c.equal", "c.label").count()
    return learn_field(sorted(tuple(row) for row in counted.collect()))


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def with_personal_data(df: DataFrame, field: RandomField) -> DataFrame:
    """Append what each whole ``text`` holds: matches per kind, a digest of them, and all spans.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count pattern matches, and
    ``base_sha256`` is the digest of their list. ``spans`` lists these and what the
    random field adds, as ``kind:start:end`` in code points with an exclusive end. A
    null text counts as empty.
    """

    def run(texts: pa.Array) -> list[pa.Array]:
        found = find_spans(texts.to_pylist(), field)
        counts = np.zeros((len(found), len(KINDS)), np.int64)
        for row, (base, _) in enumerate(found):
            for kind, _, _ in base:
                counts[row, kind] += 1
        digests = [hashlib.sha256(_written(base).encode()).hexdigest() for base, _ in found]
        return [*(pa.array(x) for x in counts.T), pa.array(digests, pa.string()), pa.array([_written(x) for _, x in found], pa.string())]

    return with_text_columns(df, "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string", run)


def mask_personal_data(df: DataFrame, field: RandomField) -> DataFrame:
    """Replace each span in ``text`` by the name of its kind in angle brackets; overlapping spans become one."""

    def run(texts: pa.Array) -> list[pa.Array]:
        out, values = [], texts.to_pylist()
        for text, (_, spans) in zip(values, find_spans(values, field), strict=True):
            parts, at = [], 0
            for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
                if start >= at:
                    parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
                at = max(at, end)
            out.append("".join([*parts, text[at:]]) if parts else text)
        return [pa.array(out, pa.string())]

    masked = with_text_columns(df, "_masked string", run)
    return masked.withColumn("text", F.col("_masked")).drop("_masked")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each of the ``documents``."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return with_personal_data(documents, learn_personal_data(documents))
