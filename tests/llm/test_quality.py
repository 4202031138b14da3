"""Quality rules against a plain count, and the classifier on texts it has not seen.  The texts are made up."""

import random
import re
from collections import Counter

from slocast.llm import quality_model, quality_rules


def prose(rng, n):
    common, rare = ["the", "of", "and", "to", "in"], [a + b + c for a in "bcdfgst" for b in "aeiou" for c in
                                                          ("le", "un", "rin", "st", "uch", "d", "mp")]
    return " ".join(rng.choice(common if rng.random() < 0.4 else rare) for _ in range(n)).capitalize() + ".\n"


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    often = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {k for i in range(len(words) - 2) if often[tuple(words[i:i + 3])] > 1 for k in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def corpus():
    rng = random.Random(1)
    rows = [(i, prose(rng, rng.randint(60, 400)), "en" if i % 9 else None, 1) for i in range(300)]
    junk = [lambda: " | ".join(prose(rng, 1).strip() for _ in range(120)), lambda: prose(rng, 90).upper().replace(" ", "!! "),
            lambda: prose(rng, 90).replace(" ", "%%% ")]
    return rows + [(1000 + i, rng.choice(junk)(), "en", 0) for i in range(60)]


def test_counts_and_verdicts(spark):
    rows = corpus()
    odd = [(2000, None, "en", 1), (2001, "", None, 1), (2002, "é" * 100000, "xx", 1), (2003, "a b c\n" * 30 + " \n\n", "en", 1),
           (2004, "x\n x\nx\n|", "en", 1), (2005, "a b a b a b a", "en", 1), rows[0]]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string, quality int").repartition(4)
    got = quality_rules.measure_quality(docs, quality_rules.language_references(docs))
    got = got.withColumn("kept", quality_rules.is_prose(got["quality"])).collect()
    labels = {r[0]: r[3] for r in rows}
    assert len(got) == len(rows) + len(odd)
    for r in got:
        assert tuple(r["quality"])[:5] == plain(r.text)
        assert r.kept == (labels.get(r.doc_id) == 1 and r["quality"].n_words >= 50), r
    assert quality_rules.language_references(docs.limit(0)) == []


def test_rare_languages(spark):
    def cyrillic(i):
        return prose(random.Random(i), 250).translate(str.maketrans("abcdefghilmnoprstu", "абцдефгхилмнопрсту"))

    # "ru" has enough text for a reference, yet less than a thousandth of all words; "bg" has too little.
    large = [(i, prose(random.Random(i), 40000), "en") for i in range(400)]
    junk = [(5000, prose(random.Random(0), 200).upper().replace(" ", "!! "), "ru")]
    rare = [(1000 + i, cyrillic(i), "ru") for i in range(60)] + [(2000, cyrillic(99), "bg"), (2001, "а б в " * 50, "bg")]
    docs = spark.createDataFrame(large + rare + junk, "doc_id bigint, text string, lang string").repartition(8)
    languages = quality_rules.language_references(docs)
    assert [x.name for x in languages] == ["en", "ru"]
    measured = quality_rules.measure_quality(docs.where("doc_id >= 1000"), languages)
    kept = {r.doc_id for r in measured.where(quality_rules.is_prose(measured["quality"])).collect()}
    assert kept == {r[0] for r in rare} - {2001}


def test_classifier_on_unseen_texts(spark):
    docs = spark.createDataFrame(corpus(), "doc_id bigint, text string, lang string, label int")
    model = quality_model.fit(docs.where("doc_id % 3 > 0"))
    odd = spark.createDataFrame([(5000, None, None, None), (5001, "", None, None), (5002, "x" * 200000, None, None)], docs.schema)
    got = quality_model.score(docs.where("doc_id % 3 = 0").union(odd), model).collect()
    assert all((r.score.value >= 0.7) == (r.label == 1) for r in got if r.doc_id < 5000)
    assert all(0 <= r.score.value <= 1 for r in got)


def test_labels_join_documents_with_the_same_columns(spark):
    docs = spark.createDataFrame([(1, "a", 7), (2, "b", 7), (None, "c", 7)], "doc_id bigint, text string, label int")
    labels = spark.createDataFrame([(1, 0, "x"), (1, 1, "y"), (None, 1, "z"), (3, 1, "z")], "doc_id bigint, label int, text string")
    assert sorted(map(tuple, quality_model.with_labels(docs, labels).collect())) == [(1, "a", 0), (1, "a", 1)]


def test_classifier_without_both_classes(spark):
    docs = spark.createDataFrame([(1, "a b c", 1), (2, None, 0)], "doc_id bigint, text string, label int")
    assert quality_model.score(docs, quality_model.fit(docs)).first().score.value > 0.9
    assert abs(quality_model.score(docs, quality_model.fit(docs.limit(0))).first().score.value - 0.5) < 1e-9
