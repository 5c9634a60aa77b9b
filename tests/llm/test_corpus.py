"""Corpus operators against brute-force versions, exact round trips and odd rows. All texts are made up for the tests."""

import gzip
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bayledger.llm import (components, decontamination, exact_dedup, line_dedup, near_duplicates, pseudonyms, quality, source_mix,
                           substring_dedup, toxicity, web_archive)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, seed long, hashes string"


def words(n, seed):
    draw = random.Random(seed)
    return [f"{draw.choice('bcdfg')}{draw.randrange(400)}é" for _ in range(n)]


def odd_texts():
    base = words(300, 1)
    near = base[:150] + ["changed"] + base[151:]
    return [None, "", " \n\t", "one", "One", "two words", " ".join(base), " ".join(base), " ".join(near), " ".join(base[100:180]),
            "\n".join(["A shared line here", "x", " a SHARED line here\t", "own line number 1"]), "a shared line here\nx\n",
            "\n".join(" ".join(words(8, i % 7)) for i in range(2000)), "same " * 200, "same " * 100 + "end", "a\x00b " * 60]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with null columns and columns whose names the operators use themselves."""
    rows = [(i * 3, t, None, [None, "a", "b"][i % 3], None, i, "x") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(4)


def texts(docs):
    return sorted((r.doc_id, (r.text or "")) for r in docs.collect())


def rows_of(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_passages_are_cut_as_by_comparing_all_windows(docs):
    found, first, width = rows_of(substring_dedup.remove_repeated_passages(docs, 20)), {}, 20
    cut = {i: t.encode().split() for i, t in texts(docs)}
    for i, w in cut.items():
        for k in range(len(w) - width + 1):
            first.setdefault(tuple(w[k:k + width]), i)
    for i, w in cut.items():
        gone = {j for k in range(len(w) - width + 1) if first[tuple(w[k:k + width])] < i for j in range(k, k + width)}
        assert (found[i].n_words, found[i].n_removed) == (len(w), len(gone))
        assert found[i].kept == b" ".join(x for j, x in enumerate(w) if j not in gone).decode()
        assert sum(b - a for a, b in zip(found[i].starts, found[i].ends)) == len(gone)


def test_a_passage_of_many_documents_is_spread_over_tasks(spark):
    passage, setting = " ".join(words(20, 9)), "spark.sql.adaptive.coalescePartitions.enabled"
    docs = spark.createDataFrame([(i, passage) for i in range(400)], "doc_id long, text string").repartition(2)
    spark.conf.set(setting, "false")
    try:
        found = substring_dedup.repeated_windows(docs, 20).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset(setting)
    assert {r.doc_id for r in found} == set(range(1, 400)) and len({r.task for r in found}) > 4


@pytest.mark.parametrize("most", [1, 2])
def test_lines_are_dropped_as_by_looking_each_up(docs, most):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(line_dedup.BLANKS))
    holders = {}
    for i, t in texts(docs):
        for line in t.split("\n"):
            holders.setdefault(key(line), set()).add(i)
    found = rows_of(line_dedup.drop_repeated_lines(docs, max_documents=most))
    for i, t in texts(docs):
        kept = [x for x in t.split("\n") if len(key(x)) < 10 or len(holders[key(x)]) <= most or min(holders[key(x)]) == i]
        assert (found[i].kept, found[i].n_lines, found[i].n_dropped) == ("\n".join(kept), len(t.split("\n")), len(t.split("\n")) - len(kept))


def test_exact_copies_keep_the_largest_id(spark, docs):
    long = "y" * 5000
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate([long, long + "a", long + "a", long + "b", "z" * 64, "z" * 64, "z" * 65])],
                                 "doc_id long, text string")
    docs = docs.select("doc_id", "text").unionAll(more)
    groups = {}
    for i, t in texts(docs):
        groups.setdefault(t, []).append(i)
    found = rows_of(exact_dedup.mark_duplicates(docs))
    assert len(found) == docs.count()
    for ids in groups.values():
        assert all((found[i].keep_id, found[i].group_size, found[i].kept) == (max(ids), len(ids), i == max(ids)) for i in ids)


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80)])
def test_near_duplicate_groups_match_comparing_all_pairs(spark, docs, n, percent):
    base = words(120, 5)
    varied = [(2000 + i, " ".join(w if random.Random(i * 1000 + j).random() > 0.02 else f"new{i}" for j, w in enumerate(base))) for i in range(60)]
    docs = docs.select("doc_id", "text").unionAll(spark.createDataFrame(varied, "doc_id long, text string"))
    sets = {}
    for i, t in texts(docs):
        w = t.encode().lower().split()
        sets[i] = {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and both * 100 >= percent * (len(sets[a]) + len(sets[b]) - both):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group) and _ > 5:
            break
    found = rows_of(near_duplicates.near_duplicate_groups(docs, n, percent))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_benchmark_items_are_found_with_replaced_words_only_where_they_are(spark):
    items = [words(40, 100 + i) for i in range(5)]
    items_df = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(7, None), (None, "x"), (8, "too short")],
                                     "item_id long, text string")
    changed = [w if j % 9 else "other" for j, w in enumerate(items[1])]
    docs = spark.createDataFrame([
        (1, " ".join(words(100, 1) + items[0] + words(50, 2))), (2, " ".join(words(30, 3) + changed)), (3, " ".join(words(300, 4))),
        (4, " ".join(w.upper() + "!" for w in items[2][10:30])), (5, None), (6, ""), (7, " ".join(items[3][:8]))], "doc_id long, text string")
    found = decontamination.contaminated(docs, items_df).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 0), (2, 1), (4, 2)]
    assert next((r.start, r.end) for r in found if r.doc_id == 1) == (100, 140)


def test_benchmark_items_are_found_whichever_words_are_replaced(spark):
    items = {13: words(13, 200), 12: words(12, 201)}
    gone = [(13, set(pair)) for pair in itertools.combinations(range(13), 2)] + [(12, {i}) for i in range(12)]
    docs = [(k, " ".join(words(20, 300 + k) + [f"new{j}" if j in out else w for j, w in enumerate(items[n])] + words(20, 500 + k)))
            for k, (n, out) in enumerate(gone)]
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                         spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.matches) for r in found.collect()) == [(k, n, 11) for k, (n, _) in enumerate(gone)]


def test_short_benchmark_items_are_found_only_whole(spark):
    items = {n: words(n, 600 + n) for n in range(4, 12)}
    docs = [(n, " ".join(words(30, n) + w + words(30, 50 + n))) for n, w in items.items()]
    docs += [(100 + n, " ".join(w).upper() + "?") for n, w in items.items()]
    docs += [(200 + n, " ".join(words(30, n) + w[:-1] + ["new"] + words(30, 50 + n))) for n, w in items.items()]
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                         spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == [(n, n, n, 30, 30 + n) for n in range(5, 12)] + [(100 + n, n, n, 0, n) for n in range(5, 12)]


def test_repetitive_texts_match_repetitive_benchmark_items(spark):
    found = decontamination.contaminated(spark.createDataFrame([(1, "ha " * 20_000), (2, "ha " * 9 + "a b c d e f")], "doc_id long, text string"),
                                         spark.createDataFrame([(5, "ha " * 20)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.matches) for r in found) == [(1, 5, 13)]


def test_sources_reach_their_targets(spark, docs):
    many = spark.range(3000).selectExpr("id as doc_id", "repeat('w ', cast(id % 40 as int)) as text",
                                        "case when id % 3 = 0 then 'hot' when id % 50 = 1 then null else concat('s', id % 5) end as source")
    found = source_mix.training_positions(many)
    totals = found.join(many, "doc_id").groupBy("source").agg(
        F.first("target").alias("target"), F.first("source_size").alias("size"), F.sum(F.col("size") * F.size("positions")).alias("taken")).collect()
    total = sum(r["size"] for r in totals)
    assert sum(r.target for r in totals) == pytest.approx(1.5 * total)
    assert all(abs(r.taken - r.target) <= 40 and r.target <= 2 * r["size"] for r in totals)
    assert sorted(map(str, found.collect())) == sorted(map(str, source_mix.training_positions(many.repartition(7)).collect()))
    ordered = [r.position for r in source_mix.training_order(docs).collect()]
    assert ordered == sorted(ordered) and all(0 <= x <= 1 for x in ordered)


def test_source_mix_comes_in_training_order(spark):
    found = source_mix.source_mix(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001").collect()
    order = [(r.positions[0] if r.positions else 2, r.doc_id) for r in found]
    assert order == sorted(order) and order[0][0] < 1


def test_payloads_with_record_lines_survive_archives(spark, tmp_path):
    # A payload that holds a whole made-up record.
    fake = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(1, "u", fake * 3 + "é" * 80), (2, None, None), (3, "a b", "x" * 200), (4, "u", "x" * 200), (5, "u", "x" * 50), (6, "u", "x" * 50),
             (7, "é", "WARC/1.1\r\n"), (8, "u", fake), (9, "u", fake * 3 + "é" * 80), (10, "u", "\r\n\r\n"), (11, "u", "\x00é\r\n")]
    for parts in (1, 4):
        found = rows_of(web_archive.pages_through_archives(
            spark.createDataFrame(pages, "page_id long, url string, html string").repartition(parts), str(tmp_path / str(parts))), "page_id")
        assert len(found) == len(pages)
        for i, _, html in pages:
            payload, first = (html or "").encode(), {4: 3, 9: 1}.get(i)
            assert tuple(found[i])[1:] == (len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if first else "response", first)


def test_archives_of_the_older_version_are_read(spark, tmp_path):
    # Made-up records; the first payload holds a line that starts no record.
    payloads = [b"one WARC/1.0\r\n two", b"", "é".encode() * 90]
    records = [b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:%d>\r\nContent-Length: %d\r\n\r\nHTTP/1.1 200 OK\r\n\r\n%s\r\n\r\n"
               % (i, len(p) + 19, p) for i, p in enumerate(payloads)]
    (tmp_path / "old.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    found = rows_of(web_archive.read_archives(spark, str(tmp_path), version="1.0"), "record_id")
    assert {k: (r.payload_bytes, r.payload_digest) for k, r in found.items()} == {
        f"<urn:page:{i}>": (len(p), hashlib.sha256(p).hexdigest()) for i, p in enumerate(payloads)}


def test_pages_without_id_keep_their_own_and_later_records(spark, tmp_path):
    pages = [(None, "u", "first"), (1, "u", "x" * 200), (None, "u", "x" * 200), (None, "u", "y" * 200), (None, "u", "y" * 200), (2, "u", "last")]
    found = web_archive.pages_through_archives(
        spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "pages")).collect()
    digest = lambda html: hashlib.sha256(html.encode()).hexdigest()
    wanted = [(i, len(html), digest(html), *(("revisit", 1) if i is None and html[0] == "x" else ("response", None))) for i, _, html in pages]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, wanted))


def test_pseudonyms_keep_format_and_links(spark):
    # Numbers and addresses made up for the test; 4111111111111111 has a valid check digit.
    text = "é 4111111111111111, +1 (017) 555-7713 jo.34@mail7.example.com 97.51.17.173 2024-02-29 31/12/1999 v1.2 a-b 12\n"
    rows = [(1, text), (2, "again 4111111111111111 and 4111111111111112"), (3, None), (4, ""), (5, "nothing 2024 here")]
    found = rows_of(pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "key"))
    luhn = lambda s: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(s))) % 10
    cards = [found[2].text.split()[1], found[2].text.split()[3]]
    assert cards[0] in found[1].text and "4111111111111111" not in found[1].text and luhn(cards[0]) == 0 and luhn(cards[1]) == luhn("4111111111111112")
    shape = lambda s: "".join("9" if c.isdigit() else "a" if c.isascii() and c.isalpha() else c for c in s)
    assert found[1].n_replaced == 6 and shape(found[1].text.replace(found[1].text.split()[6], "")) == shape(text.replace("97.51.17.173", ""))
    assert [found[i].text for i in (3, 4, 5)] == [None, "", "nothing 2024 here"] and found[3].n_replaced == 0


def test_values_without_adjacent_digits_are_replaced_alike_everywhere(spark):
    # Addresses, card number and key made up for the test.
    values = ["8.8.8.8", "4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1", "4-1-1-1-1-1-1-1-1-1-1-1-1-1-1-1", "a1b2c3d4e5f6a7b8c9d0e1f2a3b4c5d6", "jo@example.com"]
    rows = [(i, f"see {v}") for i, v in enumerate(values)] + [(10 + i, f"see {v}, 12") for i, v in enumerate(values)]
    found = rows_of(pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "key"))
    for i, v in enumerate(values):
        assert found[i].n_replaced == 1 and v not in found[i].text and found[10 + i].text == found[i].text + ", 12"


@pytest.mark.parametrize(("value", "form"), [
    # Numbers and dates made up for the test.
    ("555-123-4567", r"5\d\d-\d{3}-\d{4}"), ("555.123.4567", r"5\d\d\.\d{3}\.\d{4}"), ("555 123 4567", r"5\d\d \d{3} \d{4}"),
    ("0171 2345678", r"0\d{3} \d{7}"), ("020 7946 0958", r"0\d\d \d{4} \d{4}"), ("01 23 45 67 89", r"0\d( \d\d){4}"),
    ("12/25/1984", r"(0[1-9]|1[0-2])/(1[3-9]|2\d|3[01])/(19|20|21)\d\d")])
def test_national_phones_and_month_first_dates_keep_their_form(spark, value, form):
    rows = [(1, f"on {value}."), (2, f"{value} {value}, 8 times"), (3, "4111 1111 1111 1111 and 123-456-7890-123")]
    found = rows_of(pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "key"))
    new = found[1].text[3:-1]
    assert new != value and re.fullmatch(form, new) and found[1].n_replaced == 1
    assert value not in found[2].text and found[3].n_replaced == 2
    if value in ("555-123-4567", "0171 2345678", "12/25/1984"):
        assert found[2].text == f"{new} {new}, 8 times"


def test_month_first_dates_are_permuted_one_to_one(spark):
    days = spark.range(3000).select(F.date_format(F.date_add(F.lit("1984-01-01").cast("date"), F.col("id").cast("int")), "MM/dd/yyyy").alias("day"))
    found = days.where("substring(day, 4, 2) > '12'").select("day", pseudonyms.permute_date(F.col("day"), "k").alias("new")).collect()
    assert len({r.new for r in found}) == len(found) > 1500 and all(r.new[3:5] > "12" for r in found)


def test_number_permutations_are_one_to_one(spark):
    ids = spark.range(5000)
    pairs = ids.select(pseudonyms.permute_pair(F.floor(F.col("id") / 229), F.col("id") % 229, pseudonyms.DAY_FACTORS, "k").alias("p"))
    assert pairs.distinct().count() == 5000
    codes = ids.select(pseudonyms.permute_text(F.lpad(F.col("id").cast("string"), 5, "0"), "k").alias("p"))
    assert codes.distinct().count() == 5000


def test_pseudonyms_depend_on_the_configured_key(spark):
    folder, setting = f"{os.environ['TEST_DATA_DIR']}/sf0.001", "spark.bayledger.pseudonyms.key"
    texts = lambda: [r.text for r in pseudonyms.private_data(spark, folder).orderBy("doc_id").collect()]
    try:
        spark.conf.set(setting, "one")
        first = texts()
        assert first == texts()
        spark.conf.set(setting, "two")
        assert first != texts()
    finally:
        spark.conf.unset(setting)
    assert texts() != texts()


def test_long_texts_are_scored_block_by_block(monkeypatch):
    model = quality.AttentionModel()
    texts = [("Some words, 12 of them!\n" * n).encode() for n in (0, 1, 40, 3000)] + [b"x" * 801, b"y" * 800]
    bags = [quality.passages(t) for t in texts]
    whole = [float(model.forward(bag, np.array([0]))["score"][0]) for bag in bags]
    for block in (2, 5, 2500):
        monkeypatch.setattr(quality, "BLOCK", block * quality.PASSAGE)
        assert model.scores(texts) == pytest.approx(whole, abs=1e-5)
    assert len(model.scores([])) == 0


@pytest.mark.parametrize(("score", "label", "least"), [(toxicity.toxicity_scores, "toxic", 0.7), (quality.quality_scores, "quality", 0.9)])
def test_classifiers_rank_held_out_documents(spark, score, label, least):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    found = score(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    good, bad = ([r.score for r in found if r[label] == k] for k in (1, 0))
    assert sum((a > b) + (a == b) / 2 for a in good for b in bad) / len(good) / len(bad) >= least


def test_classifiers_score_odd_texts_and_single_classes(spark, docs):
    labels = spark.createDataFrame([(i * 3, i % 2, i % 2) for i in range(16)], "doc_id long, quality int, toxic int")
    for score in (toxicity.score_toxicity, quality.score_quality):
        for known in (labels, labels.where("toxic = 1"), labels.limit(0)):
            found = score(docs, known).collect()
            assert len(found) == 16 and all(0 <= r.score <= 1 for r in found)
            assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % (3 if score is toxicity.score_toxicity else 5) ==
                                      (1 if score is toxicity.score_toxicity else 0)) for r in found)


def test_empty_tables_give_empty_results(spark, docs, tmp_path):
    none, items = docs.limit(0), spark.createDataFrame([], "item_id long, text string")
    results = [substring_dedup.remove_repeated_passages(none), line_dedup.drop_repeated_lines(none), exact_dedup.mark_duplicates(none),
               near_duplicates.near_duplicate_groups(none), source_mix.training_order(none), decontamination.contaminated(none, items),
               decontamination.contaminated(docs, items), pseudonyms.pseudonymise(none, "k"),
               web_archive.pages_through_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))]
    assert all(r.isEmpty() for r in results)


def test_pipeline_stages_keep_columns_and_clean_documents(spark, docs):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = docs.withColumns({"score": F.lit(1), "predicted": F.lit("x"), "held_out": F.lit(None).cast("string"), "document": F.lit(2)})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert kept.where("doc_id = 36").count() == 1, name
    assert corpus_pipeline.run(spark, folder).count() > 100


def test_components_of_chains_stars_and_repeated_links_take_few_rounds(spark, monkeypatch):
    order = random.Random(3).sample(range(1000, 1400), 400)
    links = [*zip(order, order[1:]), *((5000, i) for i in range(1, 300)), *((400, i) for i in range(401, 600)), (7, 7), (5000, 1)]
    group = {x: x for link in links for x in link}
    for _ in range(400):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    stored = []
    monkeypatch.setattr(components, "saved", lambda df: stored.append(1) or df.checkpoint())
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == sorted((x, least) for x, least in group.items() if x != least)
    assert len(stored) <= 24


def test_size_estimates_stay_small_however_many_rounds_a_component_takes(spark):
    """Spark multiplies the estimates of joined tables; over many rounds the number itself once filled the driver's memory."""
    chain = [(i, i + 1) for i in range(400)]
    found = components.connected_components(spark.createDataFrame(chain, "a long, b long"))
    assert {(r["node"], r["component"]) for r in found.collect()} == {(i, 0) for i in range(1, 401)}
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 80
