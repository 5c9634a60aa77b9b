"""Groups the spelling variants of words in a corpus.

Two words are near when they differ in exactly one character. Pivotal grams
find such pairs without comparing all words. Bigrams are ordered from rare to
common, and each word is indexed by its first few. One edit cannot touch both
of two disjoint bigrams, so a word is looked up by two of its own, its pivots.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from bayledger.llm.common import saved

#: Everything but A-Z, a-z and À-ÿ. Java takes ten times as long for the same set written as what it leaves out.
BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\xBF\x{100}-\x{10FFFF}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Bigrams that index a word. One edit touches at most two, so three would do; more leave a choice of pivots that
#: stand further inside the word, so that more letters must agree.
PREFIX = 7
#: Every further letter that must agree leaves about one in so many words.
SPREAD = 6


def words_of(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every run of the letters A-Z, a-z and À-ÿ in the whole texts, A-Z in lower case, in no order. A null text has none."""
    runs = docs.select("doc_id", F.explode(F.split("text", BETWEEN)).alias("word")).where("word <> ''")
    # Most words have no capitals, which is quicker to see than to translate.
    return runs.withColumn("word", F.when(F.lower("word") == F.col("word"), F.col("word")).otherwise(F.translate("word", UPPER, LOWER)))


def pivots(grams: list[dict], length: int) -> tuple[int, int]:
    """Positions of two disjoint bigrams, the cheapest to look up, by dynamic programming over their positions.

    The first is looked up with all letters before it, the second with all
    letters after it, so each costs less the further it is from that end.
    """
    grams = sorted(grams, key=lambda g: g["at"])
    before = [(g["df"] / SPREAD ** g["at"], g["at"]) for g in grams]
    after = [(g["df"] / SPREAD ** (length - 2 - g["at"]), g["at"]) for g in grams]
    cheapest, chosen, ready = (float("inf"), -1), (float("inf"), -1, -1), 0
    for cost, at in after:
        while before[ready][1] <= at - 2:
            cheapest = min(cheapest, before[ready])
            ready += 1
        chosen = min(chosen, (cheapest[0] + cost, cheapest[1], at))
    return chosen[1:]


def with_pivots(words: DataFrame) -> DataFrame:
    """(word, n, length, first, second, indexed): each word's pivots and the positions of its rarest bigrams."""
    each = words.select("word", "n", F.char_length("word").alias("length"), F.posexplode(F.transform(
        F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))).alias("at", "gram"))
    grams = each.join(each.groupBy("gram").agg(F.count("*").alias("df")), "gram")
    ordered = grams.groupBy("word", "n", "length").agg(F.sort_array(F.collect_list(F.struct("df", "gram", "at"))).alias("grams"))
    # Occurrences of one bigram stand or fall together, or the order would not decide between two words.
    last = F.get("grams", F.least(F.size("grams"), F.lit(PREFIX)) - 1)
    prefix = F.filter("grams", lambda g: F.struct(g["df"], g["gram"]) <= F.struct(last["df"], last["gram"]))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pivots(grams, length) for grams, length in zip(batch["grams"].to_pylist(), batch["length"].to_pylist())]
            yield pa.RecordBatch.from_pydict({
                "word": batch["word"], "n": batch["n"], "length": batch["length"], "first": pa.array([a for a, _ in found], pa.int32()),
                "second": pa.array([b for _, b in found], pa.int32()),
                "indexed": pa.array([[g["at"] for g in grams] for grams in batch["grams"].to_pylist()], pa.list_(pa.int32()))})

    return ordered.select("word", "n", "length", prefix.alias("grams")).mapInArrow(
        choose, "word string, n long, length int, first int, second int, indexed array<int>")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): all pairs of `words` (word, n), both ways, that differ by one inserted, deleted or replaced character.

    Words must be distinct and have 5 characters or more. What lies before the
    edit, or after it, agrees in both words. So a bigram is looked up together
    with its word's beginning or end, which also fixes its position.
    """
    placed = saved(with_pivots(words))

    def start(at: Column) -> Column:
        return F.substring("word", F.lit(1), at + 2)

    def end(at: Column) -> Column:
        return F.substring("word", at + 1, F.col("length"))

    def key(side: str, length: Column, part: Column) -> Column:
        return F.struct(F.lit(side).alias("side"), length.alias("size"), part.alias("part"))

    index = placed.select(F.col("word").alias("other"), F.col("n").alias("other_n"), "length", "word", F.explode("indexed").alias("at")).select(
        "other", "other_n", F.explode(F.array(key("start", F.col("length"), start(F.col("at"))), key("end", F.col("length"), end(F.col("at"))))).alias("key"))
    lookups = placed.select("word", "n", F.explode(F.array(*[
        key(side, F.col("length") + change, part) for change in (-1, 0, 1)
        for side, part in (("start", start(F.col("first"))), ("end", end(F.col("second"))))])).alias("key"))
    found = (lookups.select("word", "n", "key.*").join(index.select("other", "other_n", "key.*"), ["side", "size", "part"])
             .where((F.col("word") != F.col("other")) & (F.levenshtein("word", "other", 1) == 1)))
    return found.select(F.explode(F.array(
        F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")),
        F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))).alias("pair")).select("pair.*").distinct()


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following `forms` (word, form) ends. Each round doubles how far every word has followed them."""
    reached = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = saved(reached.join(further, "root", "left"))
        if moved.where("further is not null").isEmpty():
            return reached
        reached = moved.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(occurrences: DataFrame, least_length: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of column `word` that occurs `least_count` times or more.

    `n` counts the word's rows and `n_near` its near words. `form` is the near
    word of largest n, the smallest in code point order of several, if it
    occurs at least `times` as often as the word; `root` is the last word that
    forms lead to, or the word itself. Null words and words under
    `least_length` characters, which must be 5 or more, are left out.
    """
    if least_length < 5:
        raise ValueError("words must have 5 characters or more")
    if times < 2:
        raise ValueError("a form must occur at least twice as often, or forms could lead in a circle")
    words = saved(occurrences.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
                  .where(F.col("n") >= least_count))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    common = -F.col("best.rank") >= F.col("n") * times
    found = saved(words.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.rank")).alias("form_n")))
    return found.join(roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
