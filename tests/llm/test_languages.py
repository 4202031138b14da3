"""The field against summing over all ways to label, and languages of texts it has not seen.  The languages are made up."""

import itertools
import random

import numpy as np

from slocast.llm import languages

SOUNDS = {"aa": ("bakuzo", "aou"), "bb": ("plimské", "ieé"), "cc": ("дружбан", "ауо"), "d'": ("wrthgnz", "yw")}


def say(rng, lang, n):
    hard, soft = SOUNDS[lang]
    return " ".join("".join(rng.choice(hard) + rng.choice(soft) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_forward_backward():
    rng = np.random.default_rng(1)
    scores, change, lengths = rng.normal(0, 3, (4, 5, 3)), rng.normal(0, 2, (3, 3)), np.array([4, 1, 3, 2, 4])
    found, pairs, total = languages.chances(scores, change, lengths)
    together = np.zeros((3, 3))
    for i, n in enumerate(lengths):
        mass, words, follows = 0.0, np.zeros((n, 3)), np.zeros((3, 3))
        for way in itertools.product(range(3), repeat=int(n)):
            p = np.exp(sum(scores[t, i, y] for t, y in enumerate(way)) + sum(change[a, b] for a, b in zip(way, way[1:])))
            mass += p
            words[range(n), way] += p
            for a, b in zip(way, way[1:]):
                follows[a, b] += p
        assert np.allclose(found[:n, i], words / mass) and np.isclose(total[i], np.log(mass))
        together += follows / mass
    assert np.allclose(pairs, together)


def test_held_out_and_mixed_texts(spark):
    rng = random.Random(5)
    docs = [(i, say(rng, lang, rng.choice([5, 40, 300])), lang) for i, lang in enumerate(list(SOUNDS) * 60)]
    odd = [(None, None, "aa"), (1000, "", "bb"), (1001, "12 34 !", "cc"), (1002, "x" * 300000, None)]
    df = spark.createDataFrame(docs + odd, "doc_id bigint, text string, lang string").repartition(4)
    model = languages.fit(df)
    assert model.languages == sorted(SOUNDS)
    new = [(i, say(rng, lang, n), lang) for i, (lang, n) in enumerate(itertools.product(SOUNDS, [3, 20, 5000]))]
    mixed = [(100, " ".join([say(rng, "aa", 30), say(rng, "cc", 50), say(rng, "bb", 20)]), "cc")]
    asked = spark.createDataFrame(new + mixed + odd, "language int, text string, lang string")
    got = languages.identify(asked, model, name="found").collect()
    assert got[0].asDict().keys() == {"language", "text", "lang", "found"}
    for r in got[:len(new) + 1]:
        assert r.found.value == r.lang and 0.4 < r.found.score <= 1
        assert sum(x.n_words for x in r.found.runs) == len(r.text.split())
    runs = [(x.language, x.n_words) for x in got[len(new)].found.runs]
    assert [x for x, _ in runs] == ["aa", "cc", "bb"] and all(abs(n - m) <= 2 for (_, n), m in zip(runs, (30, 50, 20)))
    assert [(r.found.value, r.found.score) for r in got[-4:-1]] == [("und", 0.0)] * 3
    assert got[-4].found.runs == [] and got[-1].found.value in SOUNDS


def test_nothing_learnt(spark):
    df = spark.createDataFrame([(1, "some words", None)], "doc_id int, text string, lang string")
    found = languages.identify(df, languages.fit(df)).first().language
    assert (found.value, found.score) == ("und", 0.0)
    one = languages.fit(spark.createDataFrame([(1, "some words", "en")], df.schema))
    assert languages.identify(df, one).first().language.value == "en"
