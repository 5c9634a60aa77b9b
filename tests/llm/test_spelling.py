"""Spelling variants against comparing all words. All words are made up."""

import random
import re
from collections import Counter

import pytest

from bayledger.llm import spelling


def apart_by_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_hand(occurrences, least=3, times=2):
    counts = {w: n for w, n in Counter(occurrences).items() if w and len(w) >= 5 and n >= least}
    near = {w: [v for v in counts if apart_by_one(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v.encode()), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None
    root = lambda w: root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def rows(spark, words):
    return spark.createDataFrame([(w, "x") for w in words], "word string, near string").repartition(3)


@pytest.mark.parametrize("seed, letters, length", [(1, "ab", 8), (2, "abcd", 7), (3, "aé", 12), (4, "abcdefghij", 6)])
def test_forms_are_found_as_by_comparing_all_words(spark, seed, letters, length):
    draw = random.Random(seed)
    words = ["".join(draw.choice(letters) for _ in range(draw.randrange(4, length))) for _ in range(250)]
    for word in draw.sample(words, 60):
        at = draw.randrange(len(word))
        words += [word[:at] + word[at + 1:], word[:at] + draw.choice(letters) + word[at:], word[:at] + "z" + word[at + 1:]]
    words = [w for w in words for _ in range(draw.choice([1, 2, 3, 5, 8, 20]))] + [None] * 5 + [""] * 5
    found = [tuple(r) for r in spelling.spelling_variants(rows(spark, words)).collect()]
    assert len(found) == len(set(found)) and set(found) == by_hand(words)


def test_forms_lead_to_the_last_word(spark):
    # Each word differs from the one before by one letter and is twice as common.
    chain = ["aaaaaaaa", "baaaaaaa", "bbaaaaaa", "bbbaaaaa", "bbbbaaaa", "bbbbbaaa"]
    words = [w for i, w in enumerate(chain) for _ in range(3 * 2 ** i)]
    found = {r.word: r for r in spelling.spelling_variants(rows(spark, words)).collect()}
    assert {r.root for r in found.values()} == {chain[-1]} and found[chain[0]].form == chain[1]


def test_words_are_runs_of_letters(spark):
    texts = [None, "", "Éa_b×c÷D ЖЗ Ωmega 😀x\x00Yž-ÿÀ", "One two,three\nFOUR5five", "...", "ẞtraße İstanbul"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lower = lambda run: "".join(c.lower() if c.isascii() else c for c in run)
    want = Counter((i, lower(run)) for i, t in enumerate(texts) for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert Counter(map(tuple, spelling.words_of(docs).collect())) == want


def test_no_words_have_no_variants(spark):
    assert spelling.spelling_variants(rows(spark, ["once"]).limit(0)).collect() == []
    assert spelling.spelling_variants(rows(spark, ["single"] * 3)).collect() == [("single", None, "single", 3, 0, None)]


@pytest.mark.parametrize("wrong", [{"least_length": 4}, {"times": 1}])
def test_settings_that_would_lose_pairs_are_refused(spark, wrong):
    with pytest.raises(ValueError):
        spelling.spelling_variants(rows(spark, ["word"]), **wrong)
