"""Aligned tokens against a plain walk over both sequences. Texts are made up for the tests."""

import hashlib
import os
from collections import Counter
from functools import reduce

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from veritab.llm.token_alignment import Fragment, aligned_texts, fragment, ranges, read_tokenizers


@pytest.fixture(scope="module")
def pair():
    return read_tokenizers()


@pytest.fixture(scope="module")
def libraries():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def plain_groups(pair, libraries, text):
    """Groups of both id lists by walking to the next common end, or none if the tokens do not give the text back."""
    if not text:
        return []
    sides = [libraries[0].encode(" " + text, add_special_tokens=False).ids, libraries[1].encode(text)]
    surfaces = [[pair.tools.bytes[side][i].as_py() for i in ids] for side, ids in enumerate(sides)]
    if any(b"".join(s) != (" " + text).encode() for s in surfaces):
        return []
    groups, at, ends = [], [0, 0], [0, 0]
    while at[0] < len(sides[0]):
        group = ([], [])
        while not group[0] or ends[0] != ends[1]:
            side = 0 if ends[0] <= ends[1] else 1
            group[side].append(sides[side][at[side]])
            ends[side] += len(surfaces[side][at[side]])
            at[side] += 1
        groups.append(group)
    return groups


def plain_rows(pair, libraries, texts):
    found = [plain_groups(pair, libraries, text) for text in texts]
    counts = Counter((a[-1], b[-1]) for groups in found for a, b in groups)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    for groups in found:
        links = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        yield (
            *(sum(len(g[side]) for g in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[link] == best[link[1]] for link in links),
            sum(counts[link] for link in links),
            hashlib.sha256(text.encode()).hexdigest() if text else "",
        )


ODD = [None, "", " ", "a", "yes <|endoftext|> </s> no", "a▁b", "  two  spaces ", "日本語 текст é😀", "\x00\n\t", "the the the", "it's 12,345.67!", "x" * 3000]


def test_equals_a_plain_walk(spark, pair, libraries, sf0001):
    given_texts = [r.text for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("text").limit(60).collect()]
    texts = ODD + given_texts + ODD
    df = spark.createDataFrame([(i if i % 7 else None, text, i) for i, text in enumerate(texts)], "doc_id long, text string, n_a long")
    expected = sorted(((i if i % 7 else -1), *row) for i, row in enumerate(plain_rows(pair, libraries, texts)))
    for longest in (1 << 18, 900):  # with the second, most texts are cut and joined again
        rows = aligned_texts(df, pair, longest).fillna(-1, "doc_id").collect()
        assert sorted(tuple(r) for r in rows) == expected
    assert aligned_texts(df.limit(0), pair).count() == 0


PARTS = st.sampled_from(["a", "the", " ", " ", "  ", "\n", "é", "日本", "1", "_", "ing", "'s", ".", "qzx", "😀"])


@settings(max_examples=300, deadline=None)
@given(st.lists(PARTS, max_size=40).map("".join), st.integers(1, 9), st.randoms())
def test_ranges_join_to_the_whole(pair, libraries, text, size, dice):
    tools, parts = pair.tools, []
    for stretch, skip, keep in ranges(" " + text, size):
        ids = tools.encode(stretch)
        ends = [np.cumsum(s[i]) for s, i in zip(tools.sizes, ids, strict=True)]
        inside = [(e > skip) & (e <= skip + keep) for e in ends]
        parts.append(fragment(tools, *(tuple(v[k] for v, k in zip(values, inside, strict=True)) for values in (ids, ends))))
    groups = plain_groups(pair, libraries, text) or [(list(map(int, tools.encode(" ")[0])), [])]
    expected = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
    assert reduce(Fragment.__add__, parts).text() == expected
    while len(parts) > 1:  # joined in any order
        at = dice.randrange(len(parts) - 1)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    assert parts[0].text() == expected


def test_unbroken_long_texts(spark, pair):
    texts = ["a" * 600_000, " " * 700_000 + "b", "word and " * 90_000]
    rows = aligned_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), pair).orderBy("doc_id").collect()
    assert all(r.n_groups > 0 and len(r.groups_sha256) == 64 for r in rows)
