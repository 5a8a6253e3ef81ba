"""Spelling variants against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from segscope.llm.spelling import spelling_variants


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def expected(texts: list[str | None]) -> set[tuple]:
    lower = str.maketrans({chr(k): chr(k + 32) for k in range(ord("A"), ord("Z") + 1)})
    counts = Counter(word.translate(lower) for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in counts if one_letter_apart(word, other)] for word in counts}
    best = {word: min(others, key=lambda x: (-counts[x], x)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if counts[other] >= 2 * counts[word]}
    out = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        out.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return out


def made_up_texts() -> list[str | None]:
    rng = random.Random(1)
    words = ["lantern", "lanterns", "École", "garçon", "aaaaaa", "aaaaa", "harbor", "ÀÉÎÕÜ", "tiny", "winter"]
    texts: list[str | None] = [None, "", " \n", "a" * 3000, "xĀy 5 ça-va"]
    for _ in range(300):
        line = []
        for _ in range(12):
            word = rng.choice(words)
            at = rng.randrange(len(word))
            line.append(rng.choice([word, word, word.upper(), word[:at] + word[at + 1 :], word[:at] + rng.choice("abéz") + word[at:]]))
        texts.append(rng.choice([" ", "-", ", "]).join(line))
    return texts + texts[-5:]


@pytest.mark.parametrize("filter_bytes", [64_000_000, 64])
def test_variants_match_brute_force(spark, filter_bytes):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, text, "clash", k) for k, text in enumerate(texts)], "doc_id long, text string, word string, n long")
    found = spelling_variants(docs.repartition(3), filter_bytes=filter_bytes)
    assert {tuple(row) for row in found.collect()} == expected(texts)


def test_no_texts_have_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
