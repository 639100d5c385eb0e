"""Document operators against brute force, on small rows that the tests make up."""

import itertools
import math
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from crashlens.llm import decontaminate, mixing, near_duplicates, quality_rules, sharding, token_counts, token_files
from crashlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, row string"


def made_up(n=60, seed=0):
    """Invented documents: distinct texts, near and exact copies, blanks, nulls and a long text."""
    rng = random.Random(seed)
    words = ["w%d" % i for i in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(30, 120))) for _ in range(n // 3)]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}", "x") for i, t in enumerate(base)]
    rows += [(100 + i, t + " end", "en", "s0", None) for i, t in enumerate(base)]
    rows += [(200 + i, t, "de", "s1", None) for i, t in enumerate(base[:10])]
    long = " ".join(rng.choices(words, k=70_000))
    rows += [(300, "", None, None, None), (301, None, None, None, None), (302, " \n\t", "fr", "s2", None), (303, "A b", "fr", "s2", None)]
    return rows + [(304, long, "en", "s0", None), (305, "a  B\n", "fr", "s2", None), rows[0], (None, base[1], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(3).cache()


def slow_fingerprint(text, shingle):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark, docs):
    rows = [r for r in docs.collect()]
    prints = [slow_fingerprint(r.text, 4) if r.doc_id != 304 else near_duplicates.fingerprint(r.text, 4) % 2**64 for r in rows]
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if bin(prints[i] ^ prints[j]).count("1") <= 4 and group[i] != group[j]:
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = [new if g == old else g for g in group]
    least = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    expected = sorted(((r.doc_id, p, least[g]) for r, p, g in zip(rows, prints, group)), key=str)
    found = near_duplicates.near_duplicates(docs, 4, 4).collect()
    assert sorted(((r.doc_id, r.print % 2**64, r.component_id) for r in found), key=str) == expected
    kept = near_duplicates.drop_near_duplicates(docs, 4, 4)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(least.values()))
    assert near_duplicates.near_duplicates(docs.limit(0), 4, 4).count() == 0


def test_large_cells_are_split_without_losing_links(spark):
    rng = np.random.default_rng(1)
    center = int(rng.integers(1 << 62))
    prints = {center ^ sum(1 << int(b) for b in rng.choice(62, k, replace=False)) for k in (1, 2, 3) for _ in range(60)}
    prints = sorted(prints | {int(x) for x in rng.integers(1 << 62, size=200)})
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    links = near_duplicates.similar_prints(table, 4, cell_rows=32)
    found = {r.node: r.component for r in connected_components(links).collect()}
    values = np.array(prints, np.uint64)
    a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= 4)
    roots = near_duplicates._roots(np.arange(len(values)), a, b)
    assert [found.get(p, p) for p in prints] == [int(values[r]) for r in roots]


def test_components_of_chain_star_and_repeats(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2), (500, 500)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_quality_measures_and_verdicts(spark):
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(30)), "en", "s", None) for i in range(1200)]
    rows += [(2000 + i, " ".join(f"w{i}y{k}###" for k in range(30)), "en", "s", None) for i in range(200)]
    rows += [(5000, "a b c d e f a b c d e f g h\nx\nx", None, None, None), (5001, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.where("doc_id < 5000").selectExpr("doc_id", "int(doc_id < 2000) quality")
    found = {r.id: r for r in quality_rules.document_verdicts(docs, labels).collect()}
    text = rows[-2][1]
    words, places = text.split(), defaultdict(list)
    for i in range(len(words) - 4):
        places[tuple(words[i : i + 5])].append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
    r = found[5000]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (16, 16, 0, 1, len(repeated))
    assert r.base_failed and not r.kept and found[5001].n_words == 0 and not found[5001].kept
    assert all(found[i].kept for i in range(1200)) and not any(found[2000 + i].kept for i in range(200))
    kept = quality_rules.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 1200
    assert quality_rules.keep_good_documents(docs, labels.limit(0)).count() == 1400


def test_rules_that_do_not_separate_the_labels_reject_nothing(spark):
    marks = {i: "###" for i in range(4)} | {1200: "#"}  # four good texts have more symbols than the only such bad one
    rows = [(i, " ".join(f"w{i}x{k}{marks.get(i, '')}" for k in range(30)), "en", "s", None) for i in range(1400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.selectExpr("doc_id", "int(doc_id < 1200) quality")
    assert quality_rules.keep_good_documents(docs, labels).count() == 1400


def test_copies_of_a_labelled_text_are_one_trial(spark):
    """Twenty good texts with sixty copies each prove no more than twenty texts."""
    rows = [(i, " ".join(f"w{i % 20}x{k}" for k in range(30)), "en", "s", None) for i in range(1200)]
    rows += [(2000 + i, " ".join(f"w{i}y{k}###" for k in range(30)), "en", "s", None) for i in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert quality_rules.keep_good_documents(docs, docs.selectExpr("doc_id", "int(doc_id < 2000) quality")).count() == 1400


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10), (3, 400), (30, 5000), (5, 5), (0, 1), (900, 100_000)]
    table = spark.createDataFrame(cases, "k long, n long")
    found = table.select("k", "n", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.01).alias("p")).collect()
    for r in found:
        log_terms = [
            math.lgamma(r.n + 1) - math.lgamma(i + 1) - math.lgamma(r.n - i + 1) + i * math.log(0.01) + (r.n - i) * math.log(0.99)
            for i in range(r.k + 1)
        ]
        assert r.p == pytest.approx(1.0 if r.k >= r.n * 0.01 else math.fsum(map(math.exp, log_terms)), rel=1e-7)


@pytest.mark.parametrize("n", [0, 1, 2, 17, 100])
def test_shards_are_even_gapless_and_reproducible(spark, n):
    rows = spark.range(n).select((F.col("id") % 60).alias("doc_id"), F.lit(1).alias("number"), F.lit("a").alias("shard"))
    found = sharding.shuffle_into_shards(rows, 4, seed=3).collect()
    assert sorted((r.slot * 4 + r.shard) for r in found) == list(range(n))
    again = sharding.shuffle_into_shards(rows.repartition(5), 4, seed=3).collect()
    assert sorted(found) == sorted(again)


def test_permutation_is_one_to_one(spark):
    for n in (1, 5, 64, 1000):
        places = spark.range(n).select(sharding.permuted(F.col("id"), n, 7).alias("p")).collect()
        assert sorted(r.p for r in places) == list(range(n))


def test_budgets_move_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000)], "level0 string, level1 string, tokens long")
    weights = {("a",): 0.5, ("b",): 0.5, ("a", "x"): 0.5, ("a", "y"): 0.5}
    found = mixing.leaf_budgets(leaves, ["level0", "level1"], weights, 400, 1.0, 2).collect()
    assert {(r.level0, r.level1): round(r.budget, 6) for r in found} == {("a", "x"): 20, ("a", "y"): 180, ("b", "x"): 200}
    found = mixing.leaf_budgets(leaves, ["level0", "level1"], {("a",): 0.9, ("b",): 0.1}, 3000, 1.0, 2).collect()
    assert sum(r.budget for r in found if r.level0 == "a") == pytest.approx(2020)
    assert sum(r.budget for r in found) == pytest.approx(3000)


def test_mixture_takes_prefixes_within_budget(spark, docs):
    mixed = mixing.mix(docs, ["lang", "source"], {("en",): 0.5, ("de",): 0.3}, max_epochs=3)
    rows = mixed.select("row.*", "tokens", "copies").toPandas()
    assert len(rows) == docs.count() and rows["copies"].between(0, 3).all()
    assert (rows.tokens * rows["copies"]).sum() <= rows.tokens.sum()
    assert mixing.mix(docs.limit(0), ["lang"], {}).count() == 0


def test_no_source_passes_its_budget(spark):
    """Every number of one-token documents from 1 to 130, each number a language with one source."""
    rows = [(1000 * n + i, "ab", "en", f"s{n}") for n in range(1, 131) for i in range(n)]
    one = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for weights in ({("en",): 0.5, ("de",): 0.18}, {}):
        mixed = mixing.mix(one, ["lang", "source"], weights)
        taken = {r[0]: r[1] for r in mixed.groupBy("row.source").agg(F.sum(F.col("tokens") * F.col("copies"))).collect()}
        room = mixing.leaf_budgets(
            one.groupBy("lang", "source").agg(F.count("*").alias("tokens")), ["lang", "source"], weights, None, 0.7, 2
        )
        for r in room.collect():
            assert r.budget - 1 - 1e-6 <= taken[r.source] <= r.budget + 1e-6
    for n in (54, 55):
        alone = mixing.mix(one.where(f"source = 's{n}'"), ["lang", "source"], {("en",): 0.5, ("de",): 0.18, ("fr",): 0.18, ("es",): 0.12})
        assert alone.agg(F.sum(F.col("tokens") * F.col("copies"))).first()[0] in (n - 1, n)


def test_leaks_are_found_through_edits(spark, docs):
    rng = random.Random(5)
    item = [f"item{k}" for k in range(40)]
    edited = [w if k % 9 else "changed" for k, w in enumerate(item)]
    frame = [f"f{k}" for k in range(300)]
    leaky = [(900, " ".join(frame[:100] + item + frame[:50]), None, None, None), (901, " ".join(frame + edited), None, None, None)]
    leaky += [(902, " ".join(item[:6] + frame), None, None, None), (903, " ".join(rng.sample(item, 40)), None, None, None)]
    leaky += [(None, "Item0, " + ", ".join(item[1:]), None, None, None)]
    corpus = docs.union(spark.createDataFrame(leaky, SCHEMA))
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontaminate.find_leaks(corpus, benchmark).collect()}
    assert set(found) == {(900, 1), (901, 1), (None, 1)} and found[900, 1] == 1 > found[901, 1] > 0.7
    left = decontaminate.drop_leaks(corpus, benchmark)
    assert left.columns == corpus.columns and left.count() == corpus.count() - 3
    assert decontaminate.drop_leaks(corpus, benchmark.limit(0)).count() == corpus.count()


def test_edited_copies_are_found_however_many_there_are(spark):
    item = [f"item{k}" for k in range(1, 21)]
    edited = " ".join(w if k not in (4, 8, 13, 17) else "changed" for k, w in enumerate(item, 1))  # one run of four words is left
    rows = [(i, f"{edited} other{i}" if i < 70 else edited, None, None, None) for i in range(140)]
    rows += [(200 + i, " ".join(item[8:12] + [f"x{i}y{k}" for k in range(40)]), None, None, None) for i in range(70)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert sorted((r.doc_id, r.score) for r in found) == [(i, pytest.approx(0.7)) for i in range(140)]


def test_copies_without_four_unchanged_words_in_a_row_are_found(spark):
    item = [f"item{k}" for k in range(1, 21)]
    rows = [(n, " ".join(w if k % n else "changed" for k, w in enumerate(item, 1)), None, None, None) for n in (3, 4)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.score for r in decontaminate.find_leaks(spark.createDataFrame(rows, SCHEMA), benchmark).collect()}
    assert found == {3: pytest.approx(0.55), 4: pytest.approx(0.65)}


def test_leaks_equal_aligning_all_pairs(spark):
    """Items edited at random by changing, inserting and deleting words, among texts that all hold a stock phrase."""
    rng = random.Random(11)
    stock = "as a matter of fact it is one of the most".split()
    items = [[rng.choice(stock) if rng.random() < 0.3 else f"w{rng.randrange(400)}" for _ in range(rng.randint(8, 40))] for _ in range(25)]
    items += [items[0], stock[:9] + ["w1", "w2"]]

    def edited(words, rate):
        kept = []
        for word in words:
            edit = rng.random() / rate
            kept += [word] if edit > 1 else [f"x{rng.randrange(99)}"] if edit < 0.34 else [word, f"x{rng.randrange(99)}"] if edit < 0.67 else []
        return kept

    noise = lambda: [f"w{rng.randrange(400)}" for _ in range(rng.randint(0, 60))]
    texts = [noise() + stock + edited(rng.choice(items), rng.choice([0.1, 0.3, 0.5, 0.7])) + noise() for _ in range(300)]
    texts += [[w for pair in zip(items[1], ["x"] * 50) for w in pair], [w for k, w in enumerate(items[2]) if k % 3], texts[0]]
    expected = {}
    for (d, text), (i, item) in itertools.product(enumerate(texts), enumerate(items)):
        score = decontaminate.alignment_score(item, text)
        if score >= 0.5:
            expected[d, i] = score
    rows = [(d, " ".join(text), None, None, None) for d, text in enumerate(texts)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontaminate.find_leaks(spark.createDataFrame(rows, SCHEMA), benchmark).collect()}
    assert len(expected) > 150 and found == expected


def test_words_are_runs_of_letters_and_digits():
    rng = random.Random(4)
    for kinds in (["a", "É", "ß", "9", "²", "字", "_", "-", "\n", "\x1f", "\xa0", "’", "\u0301", "İ"], [chr(k) for k in range(1, 0xD800)]):
        for _ in range(200):
            text = "".join(rng.choices(kinds, k=rng.randint(0, 80)))
            words, pairs, places = decontaminate.words_and_pairs(text)
            assert words == decontaminate.WORD.findall(text.lower()) and len(pairs) == len(places)


def test_short_items_must_be_copied_whole(spark):
    texts = ["So: one two three four five six!", "one two three four x six", "Yes", "yes and no", "a b c", "x a b c", "", None]
    rows = [(i, text, None, None, None) for i, text in enumerate(texts)]
    items = [(1, "one two three four five"), (2, "yes"), (3, "A, b, c"), (4, ""), (5, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.score) for r in found} == {(0, 1, 1.0), (2, 2, 1.0), (4, 3, 1.0)}


def test_alignment_equals_plain_smith_waterman():
    rng = random.Random(2)
    for _ in range(30):
        a, b = rng.choices("abcd", k=rng.randint(1, 12)), rng.choices("abcd", k=rng.randint(1, 15))
        h = defaultdict(int)
        for i, j in itertools.product(range(len(a)), range(len(b))):
            h[i, j] = max(0, h[i - 1, j - 1] + (2 if a[i] == b[j] else -1), h[i - 1, j] - 1, h[i, j - 1] - 1)
        assert decontaminate.alignment_score(a, b) == max(h.values()) / (2 * len(a))


def test_unigram_counts_equal_the_best_of_all_segmentations(spark):
    pieces = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.1, "▁ab": -3.9, "ba": -4.0, "bab": -5.0, "▁a": -4.5}
    counter = token_counts.TokenCounter(pieces)

    def best(word):
        found = [(0.0, 0)] + [(-math.inf, 0)] * len(word)
        for end in range(1, len(word) + 1):
            options = [(found[end - 1][0] + counter.unknown, found[end - 1][1] + len(word[end - 1].encode()))]
            options += [(found[s][0] + pieces[word[s:end]], found[s][1] + 1) for s in range(end) if word[s:end] in pieces]
            found[end] = max(options, key=lambda o: o[0])
        return found[-1][1]

    texts = ["".join(random.Random(i).choices("ab é", k=12)) for i in range(50)] + ["", None]
    expected = [sum(best(w) for w in token_counts.PRE_TOKEN.findall("▁" + t.replace(" ", "▁"))) if t else 0 for t in texts]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    assert [r.n_tokens for r in token_counts.count_tokens(table, pieces).orderBy("doc_id").collect()] == expected


def test_token_files_round_trip(spark, docs, scratch):
    from tokenizers import Tokenizer

    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    odd = [" lead", "a  b", "a \n  b\n\n c ", "it's  <|endoftext|> é　x", "\t\t", "x " * 5, "word, word. (word) it's, 5% é! é²,"]
    rows = docs.where("doc_id <> 304").union(spark.createDataFrame([(1000 + i, t, None, None, None) for i, t in enumerate(odd)], SCHEMA))
    token_files.write_token_files(rows, tokenizer_file, f"{scratch}/ids")
    found = token_files.read_token_files(spark, f"{scratch}/ids").orderBy("start").collect()
    texts = defaultdict(list)
    for r in rows.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
        texts[r.doc_id].append(zlib.crc32(np.array(ids, "<u4").tobytes()))
    assert [r.id for r in found] == sorted((r.doc_id for r in rows.collect()), key=lambda i: -1 if i is None else i)
    assert all(r.ids_crc32 in texts[r.id] for r in found)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1].tolist()]


def test_reader_decompresses_only_wanted_documents_and_checks_them(tmp_path):
    path, raw = tmp_path / "a.zst", [np.arange(n, dtype="<u4").tobytes() for n in (5, 0, 9)]
    with open(path, "wb") as out:
        assert token_files.write_documents(out, zip([3, None, 8], raw)) == (3, 14)
    with open(path, "rb") as file:
        assert list(token_files.read_documents(file)) == list(zip([3, None, 8], raw))
        assert list(token_files.read_documents(file, {8})) == [(8, raw[2])]
    data = bytearray(path.read_bytes())
    data[10] ^= 1  # damage the first frame
    path.write_bytes(data)
    with open(path, "rb") as file:
        assert list(token_files.read_documents(file, {8})) == [(8, raw[2])]
        with pytest.raises(Exception):
            list(token_files.read_documents(file, {3}))
