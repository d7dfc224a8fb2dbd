"""Language models against a plain version, and accuracy on held-out texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from viewscope.llm.language_id import ORDER, CharacterModel, Settings, identify_languages, letter_codes, ngrams

SYLLABLES = {"aa": "the and ing tion er".split(), "bb": "ção não que os".split(), "cc": "ich der ung sch ö".split()}


def _text(language: str, seed: int, n: int) -> str:
    pick = random.Random(f"{language}{seed}")
    return " ".join("".join(pick.choices(SYLLABLES[language], k=pick.randint(1, 4))) for _ in range(n)).capitalize() + "."


class PlainModel:
    """Interpolated Kneser-Ney over strings, as in the textbooks."""

    def __init__(self, grams: list[str]):
        self.counts = {ORDER: Counter(grams)}
        for order in range(ORDER - 1, 0, -1):
            self.counts[order] = Counter(g[1:] for g in self.counts[order + 1])
        self.discount = {}
        for order, counts in self.counts.items():
            once, twice = (sum(n == k for n in counts.values()) for k in (1, 2))
            self.discount[order] = once / (once + 2 * twice) if once else 0.5
        self.after = {k: defaultdict(list) for k in self.counts}
        for order, counts in self.counts.items():
            for gram, n in counts.items():
                self.after[order][gram[:-1]].append(n)

    def chance(self, gram: str) -> float:
        if not gram:
            return 1 / 4096
        order, after = len(gram), self.after[len(gram)][gram[:-1]]
        if not after:
            return self.chance(gram[1:])
        d = self.discount[order]
        return (max(0, self.counts[order][gram] - d) + d * len(after) * self.chance(gram[1:])) / sum(after)


def test_model_matches_the_textbook():
    codes = letter_codes()
    learned, other = _text("aa", 1, 300), _text("bb", 1, 40) + " the andes"
    spell = lambda keys: ["".join(chr(k >> 12 * i & 4095) for i in reversed(range(ORDER))) for k in keys.tolist()]
    keys, _ = ngrams(pa.array([learned]), codes)
    plain = PlainModel(spell(keys))
    model = CharacterModel.of(*np.unique(keys, return_counts=True))
    asked, _ = ngrams(pa.array([learned, other]), codes)
    assert np.allclose(model.chance(asked), [plain.chance(g) for g in spell(asked)])
    # All letters that may follow a context share one unit of probability.
    context = int(keys[50]) >> 12 << 12
    assert np.isclose(model.chance(context | np.arange(4096)).sum(), 1)


def test_ngrams_stay_inside_their_text():
    keys, cuts = ngrams(pa.array(["Ab, c!", None, "12", "é", ""]), letter_codes())
    a, b, c, e = map(ord, "abcé")
    join = lambda *x: sum(v << 12 * i for i, v in enumerate(reversed(x)))
    assert keys.tolist() == [join(a), join(a, b), join(a, b, 0), join(a, b, 0, c), join(b, 0, c, 0), join(e)]
    assert cuts.tolist() == [0, 5, 5, 5, 6, 6]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, _text(name, i, 1 + i % 30), name, "x") for i in range(600) for name in (list(SYLLABLES)[i % 3],)]
    rows += [(600, None, "aa", None), (601, "123 !?", "aa", None), (602, "", None, None), (603, _text("bb", 9, 20), None, None), (None, _text("cc", 9, 20), "cc", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, language string").repartition(3)


def test_held_out_texts(docs):
    found = {r.doc_id: r for r in identify_languages(docs, F.col("doc_id") % 5 > 0).collect()}
    held_out = [i for i in range(600) if i % 5 == 0]
    assert len(found) == 605
    assert sum(found[i].language == list(SYLLABLES)[i % 3] for i in held_out) >= 0.97 * len(held_out)
    assert all((found[i].language, found[i].probability, found[i].rejected) == ("und", 0, True) for i in (600, 601, 602))
    assert found[603].language == "bb" and found[None].language == "cc"
    assert all(0 <= r.probability <= 1 for r in found.values())


def test_probability_follows_the_evidence(spark, docs):
    asked = spark.createDataFrame([(1, "zzz", None), (2, _text("aa", 5, 50), None)], "doc_id long, text string, lang string")
    both = docs.select("doc_id", "text", "lang").withColumn("doc_id", F.col("doc_id") + 10).union(asked)
    found = {r.doc_id: r for r in identify_languages(both, F.col("doc_id") > 9).where("doc_id < 9").collect()}
    assert found[1].probability < found[2].probability and not found[2].rejected


def test_little_to_learn_from(docs):
    assert {r.language for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}
    one = identify_languages(docs, F.col("lang") == "aa", Settings(fit_bytes=2000))
    assert {r.language for r in one.collect()} == {"und", "aa"}
    assert identify_languages(docs.where("false"), F.lit(True)).count() == 0
