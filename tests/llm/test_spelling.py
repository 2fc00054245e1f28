"""Spelling variants against a comparison of all words with all others.  The words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from fleetlake.llm.spelling import near_words, spelling_variants


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character leads from a to b."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and (a[at:] == b[at + 1 :] or (len(a) == len(b) and a[at + 1 :] == b[at + 1 :]))


def made_up_texts() -> list[str | None]:
    draw = random.Random(11)
    letters = "aabnÀé"
    words = {"".join(draw.choices(letters, k=draw.randint(6, 9))) for _ in range(60)}
    for word in list(words):
        at = draw.randrange(len(word))
        words |= {word[:at] + word[at + 1 :], word[:at] + word[at] + word[at:], word[:at] + "x" + word[at + 1 :]}
    words |= {"ha" * n + "h" * odd for n in range(12, 24) for odd in (0, 1)} | {"b" * 31 + "c", "b" * 32 + "c", "c" + "b" * 33}
    counts = {word: draw.choice([1, 2, 3, 30, 400]) for word in sorted(words)}
    text = [word if draw.random() < 0.5 else word.replace("a", "A") for word, n in counts.items() for _ in range(n)]
    draw.shuffle(text)
    return [" ".join(text[:5000]), "-".join(text[5000:6000]), "–".join(text[6000:]), None, "", "123 中文 !"]


def test_variants_equal_a_comparison_of_all_pairs(spark):
    texts = made_up_texts()
    found = spelling_variants(spark.createDataFrame([(text, "clash", 1) for text in texts], "text string, word string, n int").repartition(3)).collect()
    runs = (re.sub("[A-Z]", lambda m: m.group().lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {word: n for word, n in Counter(runs).items() if n >= 2 and len(word) >= 7}
    forms, expected = {}, []
    links = {word: [other for other in words if near(word, other)] for word in words}
    for word, n in words.items():
        best = min(links[word], key=lambda other: (-words[other], other), default=None)
        if best and words[best] >= 10 * n:
            forms[word] = best
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        expected.append((word, forms.get(word), root, n, len(links[word]), words.get(forms.get(word))))
    assert sorted(map(tuple, found)) == sorted(expected)
    assert any(len(word) > 32 and links[word] for word in words) and len(forms) > 5


def test_texts_without_words_give_an_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("",), ("short",)], "text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_the_plan_of_all_pairs_does_not_grow_with_the_length_of_words(spark):
    words = spark.createDataFrame([("a" * 20, 2), ("a" * 21, 3), ("b" * 9, 5)], "word string, n bigint")
    pairs = near_words(words)
    assert pairs.collect() == [("a" * 20, 2, "a" * 21, 3)]
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
