"""Token alignment against a plain version that compares byte offsets, on small texts made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from viewscope.llm import token_alignment
from viewscope.llm.token_alignment import TokenizerFiles, align_tokens, coalesce, encode_both

COLUMNS = "doc_id n_a n_b n_groups n_links n_best count_sum groups".split()


def _texts() -> list[str | None]:
    pick = random.Random(3)
    words = "the tokenization Straße naïve <|endoftext|> <0x41> 12345 :-) 漢字 ééé 😀 don't\tUNBELIEVABLE".split(" ")
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 40))) for _ in range(60)]
    return [*texts, texts[0], None, "", " ", "\n\n  x  ", "a" * 3000, "qzx" * 400, "has ▁ mark", "\x00\x01", *texts[:3]]


@pytest.fixture(scope="module")
def files() -> TokenizerFiles:
    return TokenizerFiles.read()


def _plain(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = {i: c for c, i in token_alignment._byte_letters().items()}
    byte_of = {c: i for i, c in letters.items()}
    docs = []
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        spelled_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
        names = [b.id_to_piece(i) for i in ids_b]
        spelled_b = [bytes([int(n[3:5], 16)]) if b.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(ids_b, names)]
        whole = text and b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode()
        groups = []
        if whole:
            ends = [set(np.cumsum([len(t) for t in side]).tolist()) for side in (spelled_a, spelled_b)]
            cuts = sorted(ends[0] & ends[1])
            groups = [([], []) for _ in cuts]
            for number, (ids, spelled) in enumerate(((ids_a, spelled_a), (ids_b, spelled_b))):
                for i, end in zip(ids, np.cumsum([len(t) for t in spelled])):
                    groups[int(np.searchsorted(cuts, end))][number].append(i)
        docs.append(groups)
    count = Counter(pair for groups in docs for pair in {(x, y) for g in groups for x in g[0] for y in g[1]})
    most: dict = {}
    for (x, _), n in count.items():
        most[x] = max(most.get(x, 0), n)
    out = []
    for i, groups in enumerate(docs):
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        n_a, n_b = (sum(len(g[side]) for g in groups) for side in (0, 1))
        out.append((i, n_a, n_b, len(groups), len(links), sum(count[p] == most[p[0]] for p in links), sum(count[p] for p in links), text))
    return out


def test_alignment_matches_byte_offsets(spark, files, monkeypatch):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, groups string, n int").repartition(3)
    found = sorted(tuple(r) for r in align_tokens(docs, files).select(*COLUMNS).collect())
    assert found == _plain(texts)
    assert found[texts.index("has ▁ mark")][1:] == (0, 0, 0, 0, 0, 0, "")


def test_repeated_and_empty_tables(spark, files):
    docs = spark.createDataFrame([(1, "same words"), (1, "same words"), (None, "other")], "doc_id long, text string")
    found = align_tokens(docs, files).collect()
    assert len(found) == 3 and {r.count_sum for r in found if r.doc_id} == {2 * r.n_links for r in found if r.doc_id}
    assert align_tokens(docs.where("false"), files).count() == 0


def test_groups_end_where_both_sides_end():
    pick = np.random.default_rng(1)
    for _ in range(200):
        total = int(pick.integers(1, 40))
        sides = [np.diff(np.unique([0, total, *pick.integers(0, total, 8)])) for _ in range(2)]
        common = np.intersect1d(*(np.cumsum(s) for s in sides))
        for sizes, group in zip(sides, coalesce(*sides)):
            assert group.tolist() == np.searchsorted(common, np.cumsum(sizes)).tolist()


def test_both_libraries_merge_alike(files):
    # Every letter of the first planes beside others: the ids must be those of the file's own tokenizer.
    texts = [f"a{chr(c)}b {chr(c)}{chr(c)} 1{chr(c)}" for c in range(1, 0x3000)]
    tokenizer = Tokenizer.from_str(files.byte_level_json)
    tokenizer.encode_special_tokens = True
    wanted = [x.ids for x in tokenizer.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
    encode = token_alignment._sides(files)[0].encode
    assert encode(texts) == wanted
    assert encode_both([None, ""], files)[0][1].tolist() == [0, 0]
