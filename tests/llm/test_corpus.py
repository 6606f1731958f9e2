"""Corpus operators against brute force, exact round trips and held-out labels, on small rows made up for the tests."""

import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm import decontamination, language_model, main_text, packing, quality, quotes, similar_sets, toxicity, url_rules, warc
from paddock.llm.language_model import ClassModel

SCHEMA = "doc_id long, text string, source string, kept string"


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(f"w{int(r.paretovariate(0.7)) % 900}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, near and exact copies, repeated rows, nulls, blanks, ties, and a column that operators also use."""
    rows = [(i, prose(i, 40 + i), f"s{i % 3}", "x") for i in range(30)]
    rows += [(100 + i, rows[i][1] + " more words", "s0", "x") for i in range(5)] + [(200, rows[0][1], None, None), (200, rows[0][1], None, None)]
    rows += [(300, None, "s1", "x"), (301, "", "s1", "x"), (302, " \n\t", "s1", "x"), (None, "one two", "s1", "x"), (303, "One two", None, "x"), (304, prose(7, 3000), "s2", "x")]
    return spark.createDataFrame(rows, SCHEMA)


def test_quality_measures_equal_brute_force(spark, docs):
    for r in quality.judged(docs).select("doc.text", "n_words", "n_repeat_words").collect():
        words = (r.text or "").split()
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(covered))
    assert quality.keep_good_documents(docs).columns == docs.columns


def test_a_document_is_judged_alike_in_small_and_large_domains(spark):
    symbols = prose(1, 60) + " #" * 40
    rows = [(i, prose(i, 40), "large" if i % 20 else "small") for i in range(2000)] + [(5000, symbols, "large"), (5001, symbols, "small")]
    kept = quality.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted(r.doc_id for r in kept.where("doc_id >= 1900").collect()) == list(range(1900, 2000))


def test_address_rules_and_patterns(spark):
    urls = ["http://A.example.org/es/1", "http://a.example.org/en/12?x", "https://com/de/", "https://x.com/fr/a", "http://b.net/", "http://ads-x.net/a", None, "no", "http://a.org"]
    rules = url_rules.rule_table(spark, url_rules.ADDRESS_RULES, url_rules.PATTERN_RULES)
    found = {r.page.url: (r.rule, r.verdict) for r in url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()}
    assert found == {
        urls[0]: ("example.org/es/", "block"), urls[1]: ("example.org/en/1", "block"), urls[2]: ("com/de/", "block"), urls[3]: ("com/fr/", "allow"),
        urls[4]: (None, "allow"), urls[5]: (None, "block"), None: (None, "allow"), "no": (None, "allow"), urls[8]: (None, "allow"),
    }


def test_near_copy_groups_equal_brute_force(spark, docs):
    rows = docs.select("doc_id", "text").collect()
    words = [(r.text or "").lower().split() for r in rows]
    sets = [{tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set() for w in words]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    expected = Counter((r.doc_id, len(s), least[g]) for r, s, g in zip(rows, sets, group))
    found = similar_sets.with_components(docs.select("doc_id", "text")).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, found)) == expected
    kept = similar_sets.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_frequent_shingles_do_not_change_groups(spark, docs, monkeypatch):
    plain = Counter(map(tuple, similar_sets.with_components(docs.select("doc_id", "text")).select("doc_id", "component_id").collect()))
    monkeypatch.setattr(similar_sets, "FREQUENT_FROM", 2)
    often = Counter(map(tuple, similar_sets.with_components(docs.select("doc_id", "text")).select("doc_id", "component_id").collect()))
    monkeypatch.setattr(similar_sets, "PAIRED", 0)
    monkeypatch.setattr(similar_sets, "BLOCK_ROWS", 3)
    monkeypatch.setattr(similar_sets, "TRIED", 1)
    in_blocks = Counter(map(tuple, similar_sets.with_components(docs.select("doc_id", "text")).select("doc_id", "component_id").collect()))
    assert plain == often == in_blocks


def test_blocks_connect_what_is_linked():
    r = np.random.default_rng(5)
    for _ in range(50):
        sets = [np.unique(r.choice(12, r.integers(5, 12))) for _ in range(14)]
        block = pd.DataFrame({"row": range(14), "first": [i < 6 for i in range(14)], "own": sets})
        linked = {(a, b) for a in range(6) for b in range(6, 14) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 75 * len(np.union1d(sets[a], sets[b]))}
        assert groups_of(14, similar_sets.block_links(block).itertuples(index=False)) == groups_of(14, linked)


def groups_of(n, links):
    group = list(range(n))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return group


def test_reworded_and_embedded_items_are_found(spark):
    items = [prose(1000 + i, 30) + ". The answer is number " + str(i) for i in range(20)]
    reworded = items[4].split()
    reworded[5:8] = ["other", "words", "here"]
    texts = [prose(i, 300) for i in range(40)] + [prose(50, 100) + " " + items[3] + " " + prose(51, 100), " ".join(reworded), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (99, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(40, 3), (41, 4)}
    assert decontamination.drop_contaminated(docs, benchmark).count() == len(texts) - 2


def test_items_that_many_documents_hold_are_found(spark):
    """An item in a third of the rows, in copies and in different texts, and a table of three rows."""
    item = prose(2000, 30) + ". The answer is number seven"
    held = [f"{prose(i // 2, 80)} {item} {prose(60 + i // 2, 80)}" for i in range(20)]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    for texts, n in ((held + [prose(100 + i, 200) for i in range(40)], 20), ([held[0], prose(100, 200), prose(101, 200)], 1)):
        found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), benchmark)
        assert {r.doc_id for r in found.collect()} == set(range(n))


def test_items_are_found_beside_stretches_that_repeat_their_words(spark):
    words = [f"rare{i}" if i % 2 == 0 else f"w{i}" for i in range(32)]
    reworded = " ".join("other" if i % 5 == 2 else w for i, w in enumerate(words))
    texts = [f"{prose(1, 90)} {reworded} {prose(2, 90)} {' '.join(words[:6:2] * 12)} {prose(3, 90)}"] + [prose(100 + i, 200) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    assert [r.doc_id for r in decontamination.find_leaks(docs, benchmark).collect()] == [0]


def test_packing_covers_all_tokens_without_gaps(spark, docs):
    rows = packing.pack(docs, packing.read_vocabulary()).collect()
    assert sum(r.piece == 0 for r in rows) == docs.count()
    by_sequence = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert by_sequence.get(r.sequence_id, 0) == r.offset
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 1024
    assert len(by_sequence) <= sum(r.length for r in rows) // 1024 + 2


def test_tokens_equal_the_tokenizers_own():
    encoder = packing.Encoder(packing.read_vocabulary())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("a b", " a", "a  b\n c", "it's <|endoftext|>", "a <|endoftext|> b", "x<|endoftext|>  <|endoftext|>\n", "\t x", "é 日本 9!", "\u00a0a \u00a0 b"):
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.ids(text) == b"".join(i.to_bytes(4, "little") for i in ids), text


def test_fetched_words_take_little_memory(spark):
    words = spark.range(200_000).select((F.col("id") * 1_000_003).alias("word"), F.col("id").alias("n"), F.lit(7).alias("kind"))
    tracemalloc.start()
    found = language_model.arrays(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50 * 200_000
    assert (np.sort(found["word"]) == np.arange(200_000) * 1_000_003).all() and (found["kind"] == 7).all()
    assert len(language_model.arrays(words.where("n < 0"))["word"]) == 0


def test_language_model_beats_word_frequencies_on_unseen_text(spark):
    """Every second word is one of another kind, which word frequencies can't tell."""
    ordered = lambda i: " ".join(f"{w} x{w[-1]}" for w in prose(i, 200).split())
    texts = spark.createDataFrame([(i, ordered(i)) for i in range(60)] + [(60, None), (60, None)], "doc_id long, text string")
    model = ClassModel(texts.where("doc_id < 50 or text is null"))
    rows = model.score(texts.where("doc_id >= 50")).collect()
    assert len(rows) == 12 and sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert all(r.n_tokens == 1 for r in rows if r.doc_id == 60)


def test_words_outside_the_core_have_classes(spark, monkeypatch):
    """Words of two kinds alternate. Scores don't depend on how many words the tasks hold."""
    r = random.Random(4)
    texts = [" ".join(f"{'ab'[j % 2]}{min(int(r.paretovariate(0.4)), 10**6) % 1500}" for j in range(400)) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(language_model, "CLUSTERED_WORDS", 100)
    model = ClassModel(docs)
    often = model.words.where("n >= 5")
    assert often.count() > 700 and often.where(F.col("kind") == model.rare_kind).count() == 0
    whole = {r.doc_id: r.score for r in model.score(docs).collect()}
    monkeypatch.setattr(language_model, "KNOWN_WORDS", 150)
    assert {r.doc_id: r.score for r in ClassModel(docs).score(docs).collect()} == pytest.approx(whole)
    assert language_model.class_number(10**6) > language_model.class_number(10**5)


def test_archives_give_back_every_page(spark, scratch):
    pages = spark.createDataFrame([(2, "http://a b/", "<p>é</p>\r\n\r\nx"), (1, None, "<p>é</p>\r\n\r\nx"), (3, "u", None), (None, "v", ""), (4, "w", "y" * 100_000)], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/whole")
    index = warc.normalise_archives(spark, f"{scratch}/whole", f"{scratch}/members")
    rows = {r.record_id: r for r in warc.read_archives(spark, f"{scratch}/members/archives").collect()}
    assert index.count() == len(rows) == 5
    assert rows["urn:page:1"].payload.decode() == "<p>é</p>\r\n\r\nx" and rows["urn:page:2"].refers_to == "urn:page:1"
    assert rows["urn:page:4"].payload_bytes == 100_000 and rows["urn:page:none"].refers_to == "urn:page:3"


def test_minimum_cut_is_minimal():
    r = random.Random(3)
    for _ in range(300):
        n = r.randint(1, 7)
        scores = [r.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, r.uniform(0, 2)) for a in range(n) for b in range(a) if r.random() < 0.5]
        cost = lambda k: sum(abs(s) for s, x in zip(scores, k) if (s > 0) != bool(x)) + sum(w for a, b, w in edges if bool(k[a]) != bool(k[b]))
        assert cost(main_text.minimum_cut(scores, edges)) == pytest.approx(min(cost([m >> i & 1 for i in range(n)]) for m in range(1 << n)))


def test_main_text_leaves_boilerplate_out():
    page = """<html><nav><a href=x>Menu</a></nav><div class="cookie-notice">We use cookies.</div><article><h1>A title</h1><p>First &amp; <b>long</b>
      paragraph with some words.<p>Second one.</p><form>Name <input></form></article><script>var a = "<p>no</p>";</script>
      <div id="comments"><p>A reader's comment that is rather long, with full stops.</p></div><footer>&copy; us</footer></html>"""
    assert main_text.main_text(page) == "A title\n\nFirst & long paragraph with some words.\n\nSecond one."
    assert main_text.main_text(None) == main_text.main_text("") == ""


def test_names_of_wrappers_do_not_hide_the_article():
    """The comment is made up for the test."""
    long = "A paragraph of the article, which goes on for a while and has more than a few words in it, so that it is text by itself."
    comments = '<div id="comments"><ol class="comment-list"><li class="comment"><article class="comment-body"><p>I read it all, and I liked it.</p></article></ol></div>'
    ad = '<div class="ad">Buy it now, it is cheap.</div>'
    for wrapper in ("has-sidebar", "content-sidebar-wrap", "header-fixed"):
        for inner in ("article", "main", "div"):
            page = f'<div class="{wrapper}"><{inner}><p>{long}</p><p>{long}</p>{ad}<p>{long}</p></{inner}>{comments}</div>'
            assert main_text.main_text(page) == "\n\n".join([long] * 3), (wrapper, inner)


def test_text_after_an_empty_drawing_is_kept():
    page = '<article><p>Before the icon.</p><svg class="icon"/><p>After the icon.</p><svg><text>No</text></svg><p>At the end.</p></article>'
    assert main_text.main_text(page) == "Before the icon.\n\nAfter the icon.\n\nAt the end."


def test_quotations_lead_to_their_messages(spark):
    first, second = "Shall we meet on Monday?\n\nI am free.", "Yes, at ten."
    third = f"Fine.\n\n> {second}\n>\n> > Shall we meet\n> > on Monday?"
    rows = [(1, 0, "a", first), (1, 1, "b", f"{second}\n> I am free."), (1, 2, "a", third), (1, 3, "b", None), (None, 0, "a", "x")]
    found = {(r.conv_id, r.turn): (r.reply_to, r.depth, r.text) for r in quotes.reply_ordered(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert found == {(1, 0): (None, 0, first), (1, 1): (0, 1, second), (1, 2): (1, 2, "Fine."), (1, 3): (None, 0, ""), (None, 0): (None, 0, "x")}


def test_replies_are_followed_to_the_start_of_the_thread(spark):
    """Mails made up for the test. Each quotes one message at most, but the last one also shows what the silent one before it answers."""
    rows = [(1, 1, "Who comes?"), (1, 2, "I do.\n> Who comes?"), (1, 3, "Good.\n> I do."), (1, 4, "Not me.\n> Who comes?"), (1, 5, "See you."), (1, 6, "Bye.\n> See you.\n> > Good.")]
    mails = spark.createDataFrame([(c, t, "a", x) for c, t, x in rows], "conv_id long, turn long, role string, text string")
    assert [(r.turn, r.reply_to, r.depth) for r in quotes.reply_ordered(mails).collect()] == [(1, None, 0), (2, 1, 1), (3, 2, 2), (5, 3, 3), (6, 5, 4), (4, 1, 1)]


def test_toxic_words_are_learned(spark):
    """The insults are made-up words."""
    r = random.Random(1)
    rows = [(i, prose(5000 + i, 60) + (f" you {r.choice(['grumpfel', 'zonkerei'])}{r.choice('abc')} " * 2 if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.fitted_model(table.select("doc_id", "text"), table.select("doc_id", "toxic")).score(table)
    unseen = scored.where(toxicity.held_out(F.col("doc.doc_id"))).select("doc.toxic", "score").collect()
    assert sum((x.score >= 0.7) == bool(x.toxic) for x in unseen) >= 0.95 * len(unseen)
    assert toxicity.fitted_model(table.limit(0), table.limit(0)).score(table.limit(3)).count() == 3


def test_words_disguised_at_their_ends_are_found(spark):
    """The insults are made-up words."""
    texts = spark.createDataFrame([(0, "you $onkel"), (1, "you grumpa$$ and zonk!"), (2, "you sonkel!"), (3, "all is well!")], "i long, text string")
    found = texts.select("i", toxicity.feature_column([" grumpass ", " sonkel", " zonk "], F.col("text")).alias("f")).select("i", "f.obfuscated").collect()
    assert dict(map(tuple, found)) == {0: 1, 1: 1, 2: 0, 3: 0}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert quality.keep_good_documents(none).count() == 0
    assert similar_sets.keep_one_of_each(none).count() == 0
    assert packing.pack(none, packing.read_vocabulary()).count() == 0
    assert decontamination.find_leaks(none, spark.createDataFrame([(1, "a b c d e")], "item_id long, text string")).count() == 0
    assert ClassModel(none).score(none).count() == 0
    assert url_rules.judge_urls(pages, url_rules.rule_table(spark, [("org/", "allow")], [])).count() == 0


def test_short_items_match_only_word_for_word(spark):
    texts = [f"{prose(i, 60)} and of the to be {prose(50 + i, 60)}" for i in range(20)] + [f"{prose(90, 60)} the capital of Peru is Lima {prose(91, 60)}", f"{prose(92, 60)} Peru the Lima is of capital {prose(93, 60)}"]
    benchmark = spark.createDataFrame([(1, "the"), (2, "of and to"), (3, "The capital of Peru is Lima")], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), benchmark)
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(20, 3)]
    assert decontamination.find_leaks(found.selectExpr("doc_id", "'a b' text"), benchmark.limit(0)).count() == 0


def test_word_frequency_scores_equal_plain_counts(spark, docs):
    tokens = lambda text: [w.translate({c: c + 32 for c in range(65, 91)}) for w in (text or "").translate({c: " " for c in range(9, 14)}).split(" ") if w] + [None]
    rows = docs.select("doc_id", "text").collect()
    counts = Counter(t for r in rows for t in tokens(r.text))
    total = sum(counts.values())
    expected = sorted((r.doc_id or -1, sum(np.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens(r.text))) for r in rows)
    found = sorted((r.doc_id or -1, r.base_score) for r in ClassModel(docs).score(docs).collect())
    assert np.allclose(np.array(found, float), np.array(expected, float))


def test_forms_around_a_page_open_heads_and_titles_in_headers():
    text = "<p>The river rose by two metres in a single night, and nobody had seen it coming.</p>" * 2
    plain = main_text.main_text(f"<body><div>{text}</div></body>")
    assert plain.count("river") == 2
    page = f"<form id=page><nav><a href=x>Home</a></nav><div>{text}</div><form><p>Your name, please, and your address.</p></form></form>"
    assert main_text.main_text(page) == plain
    assert main_text.main_text(f"<html><head><title>x</title><meta charset=utf-8><body><div>{text}</div>") == plain
    assert main_text.main_text(f"<header class='site'><h1>The Daily</h1></header><header class='entry-header'><h1>High water</h1></header><div>{text}</div>") == f"High water\n\n{plain}"


def test_a_repeated_reply_links_to_its_latest_use(spark):
    """Mails made up for the test."""
    rows = [(1, "Tea?"), (2, "Yes.\n> Tea?"), (3, "Cake?\n> Yes."), (4, "Yes.\n> Cake?"), (5, "Great.\n> Yes."), (5000, "Really?\n> Yes.")]
    mails = spark.createDataFrame([(1, t, "a", x) for t, x in rows], "conv_id long, turn long, role string, text string")
    assert {r.turn: r.reply_to for r in quotes.reply_ordered(mails).collect()} == {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 5000: 4}
