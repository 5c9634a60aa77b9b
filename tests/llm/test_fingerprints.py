"""Fingerprints against votes counted one by one, and the search against comparing all pairs. All texts are made up."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from bayledger.llm import fingerprints as fp

TEXTS = [None, "", " \n\t", "one", "One", " two  words\n", "zwei Wörter über\x00Straße", "same " * 300, "a b " * 50, " ".join(f"w{i}" for i in range(3000))]


def hashed(*words):
    value = 42
    for word in words:
        value = xxhash.xxh64_intdigest(word.encode(), value)
    return value


def by_hand(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    votes = [0] * 64
    for pair in zip(words, [*words[1:], None]):
        pair = [w for w in pair if w is not None]
        for n in range(64):
            votes[n] += (1 if hashed(*pair) >> n & 1 else -1) * sum(map(len, pair))
    return fp.signed(sum(1 << n for n in range(64) if votes[n] > 0))


def test_every_term_votes_by_its_length(spark):
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(TEXTS)], "doc_id long, text string, hash string, total long")
    found = {r.doc_id: r.fingerprint for r in fp.fingerprints(docs).collect()}
    assert found == {i: by_hand(t) for i, t in enumerate(TEXTS)}
    again = {r.doc_id: r.fingerprint for r in fp.fingerprints(docs.unionAll(docs)).collect()}
    assert again == found
    assert fp.fingerprints(docs.limit(0)).count() == 0


def test_texts_with_more_in_common_are_more_alike(spark):
    draw = random.Random(3)
    text = [f"{draw.choice('bcdfg')}{draw.randrange(9000)}" for _ in range(400)]
    rows = [(n, " ".join(text[:400 - n] + [f"other{i}" for i in range(n)])) for n in (0, 20, 120, 400)]
    found = dict(fp.fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    pairs = spark.createDataFrame([(n, found[0], found[n]) for n in found], "n long, a long, b long")
    like = dict(pairs.select("n", fp.likeness(F.col("a"), F.col("b"))).collect())
    assert like[0] == 1 and like[0] > like[20] > like[120] > like[400] and like[20] > 0.8 and like[400] < 0.4


@pytest.mark.parametrize("radius, blocks", [(0, 4), (1, 3), (3, 6), (5, 7)])
def test_the_search_finds_what_comparing_all_pairs_finds(spark, radius, blocks):
    draw = random.Random(radius)
    base = [draw.getrandbits(64) for _ in range(20)] + [0, (1 << 64) - 1]
    values = [fp.signed(b ^ sum(1 << n for n in draw.sample(range(64), flips))) for b in base for flips in (0, 0, 1, 2, 3, 4, 5, 6)]
    rows = spark.createDataFrame(list(enumerate([*values, None])), "doc_id long, fingerprint long")
    found = fp.close_fingerprints(rows.where("doc_id % 3 = 0"), rows, radius, blocks).collect()
    apart = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count()
    want = {(a, b, apart(a, b)) for a in values[::3] for b in values if apart(a, b) <= radius}
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    counts = dict(fp.count_close(rows.where("doc_id % 3 = 0"), rows, radius).collect())
    for i in range(0, len(values), 3):
        assert counts[i] == sum(apart(values[i], b) <= radius for b in values) - 1


def test_a_radius_needs_more_blocks(spark):
    rows = spark.createDataFrame([(1, 1)], "doc_id long, fingerprint long")
    with pytest.raises(ValueError):
        fp.close_fingerprints(rows, rows, 4, 4)
