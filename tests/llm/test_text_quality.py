"""Quality rules, languages, benchmark leaks, pseudonyms and archives on made-up rows."""

import base64
import hashlib
import random
import re
import zipfile
from collections import Counter

from loomstar.llm import benchmark_templates, languages, pseudonyms, quality_rules, web_archives

DRAW = random.Random(8)


def test_statistics_equal_plain_counts(spark):
    texts = [None, "", " \n\t ", "a b c a b c", "x\n\nx\nx y # | < > &", *(" ".join(DRAW.choice("ab") for _ in range(n)) for n in (3, 5, 60, 700))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality_rules.judge_documents(docs, quality_rules.DecisionList()).collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {j for i, w in enumerate(windows) if Counter(windows)[w] > 1 for j in (i, i + 1, i + 2)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        counts = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == counts
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) == (not row["kept"])


def test_learned_rules_separate_labels(spark):
    word = lambda: "".join(DRAW.choice("abcdefghij") for _ in range(5))
    good = [" ".join(word() for _ in range(80)) for _ in range(90)]
    poor = [" ".join(word() + "#" for _ in range(80)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(good + poor)] + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 90)) for i in range(150)] + [(999, 0), (5, None), (None, 1)], "doc_id long, quality int")
    rules = quality_rules.learn_rules(quality_rules.labelled_statistics(docs, labels))
    assert {r["doc_id"] for r in quality_rules.keep_good_documents(docs, rules).collect()} == set(range(90))
    assert quality_rules.learn_rules(quality_rules.labelled_statistics(docs, labels.limit(0))).rules == []


def test_languages(spark):
    # Two invented languages with their own syllables.
    text = lambda parts: " ".join("".join(DRAW.choice(parts) for _ in range(3)) for _ in range(30))
    one, two = ["ka", "lo", "mi"], ["sch", "ung", "er"]
    rows = [(i, text(one if i % 2 else two), "one" if i % 2 else "two") for i in range(60)]
    names, prototypes = languages.train_prototypes(spark.createDataFrame([*rows, (1, None, "one"), (2, "x", None)], "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(0, text(two)), (1, text(one)), (2, None), (3, " 12 !"), (4, "")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in languages.predict_languages(docs, names, prototypes).collect()}
    assert [found[i]["lang_pred"] for i in range(5)] == ["two", "one", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_languages_of_other_scripts(spark):
    # Invented languages: two of Greek letters and two of Cyrillic ones, with different syllables.
    parts = {"g1": ["κα", "λο", "μι"], "g2": ["ρε", "συ", "τω"], "c1": ["жа", "бо", "ки"], "c2": ["ле", "шу", "ны"]}
    text = lambda lang: " ".join("".join(DRAW.choice(parts[lang]) for _ in range(3)) for _ in range(12))
    table = lambda: spark.createDataFrame([(text(lang), lang) for lang in parts for _ in range(20)], "text string, lang string")
    found = languages.predict_languages(table(), *languages.train_prototypes(table())).collect()
    assert len(found) == 80 and all(r["lang_pred"] == r["lang"] for r in found)


def test_benchmark_questions(spark):
    ask = "If {0} has {1} apples and {0} buys {2} {3} more of pears from the shop then how many fruits are there"
    bench = spark.createDataFrame([(7, ask.format("Tom", 5, 3, "kg")), (8, None), (9, "short")], "item_id long, text string")
    texts = [
        ask.format("Tom", 5, 3, "kg"), "Intro. " + ask.format("Mary", 81, 4, "miles") + " And more.",
        ask.format("Tom", 5, 3, "kg").replace("Tom buys", "Ann buys"), "Nothing of the sort stands here at all", None, "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in benchmark_templates.find_questions(docs, bench).collect()) == [(0, 7), (1, 7)]
    assert sorted(r["doc_id"] for r in benchmark_templates.without_questions(docs, bench).collect()) == [2, 3, 4, 5]
    assert benchmark_templates.without_questions(docs, bench.limit(0)).count() == 6


def test_one_clashing_slot_costs_only_its_windows(spark):
    plain = lambda: " ".join("".join(DRAW.choice("abcdefgh") for _ in range(6)) for _ in range(12))
    asked = " ".join(f"{plain()} Tom" for _ in range(6)) + f" {plain()} 12 {plain()} 7 {plain()}"
    first, numbers = asked.replace("Tom", "Ann", 1), asked.replace(" 12 ", " 4 ").replace(" 7 ", " 4 ")
    mixed = asked.replace("Tom", "Ann", 3)  # three of each, so no window with the name counts
    docs = spark.createDataFrame([(0, first), (1, numbers), (2, mixed)], "doc_id long, text string")
    found = benchmark_templates.find_questions(docs, spark.createDataFrame([(5, asked)], "item_id long, text string")).collect()
    windows = len(asked.split()) - 4
    assert sorted((r["doc_id"], round(r["share"] * windows)) for r in found) == [(0, windows - 5), (1, windows - 10)]


def test_copies_of_questions_with_few_plain_words(spark):
    asked = ["What is 12 + 7 * 3 - 4?", "Why so?", "Name", "How many apples fell down?", None, "?!"]
    texts = [*(f'Intro "{a}" and more ?!' for a in asked[:4]), "What is 12 * 7 + 3 - 4?", "Why", "so?", "Intro", None, *asked[:4]]
    bench = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(tuple(r) for r in benchmark_templates.find_questions(docs, bench).collect())
    assert found == [*((i, i, 1.0) for i in range(4)), *((i + 9, i, 1.0) for i in range(4))]


def test_pseudonyms(spark):
    # Invented personal data; the card numbers are public test numbers.
    texts = ["a.b9@x.org and a.b9@x.org", "4111-1111-1111-1111", "4111 1111 1111 1112", "10.0.0.1, v1.2.3.4.5", "2024-02-29 2023-02-29", "+1 (663) 555-6869", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in pseudonyms.pseudonymize_documents(docs, "k").collect()}
    assert out[0] != texts[0] and len(set(out[0].split(" and "))) == 1 and re.fullmatch(r"[a-z]\.[a-z]\d@x\.org", out[0].split()[0])
    digits = [int(c) for c in reversed(out[1].replace("-", ""))]
    assert re.fullmatch(r"4\d{3}(-\d{4}){3}", out[1]) and out[1] != texts[1]
    assert sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert out[2] == texts[2] and out[3].endswith("v1.2.3.4.5") and out[3] != texts[3]
    assert re.fullmatch(r"\d{4}-\d\d-\d\d 2023-02-29", out[4]) and out[4] != texts[4]
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", out[5]) and out[6] is None and out[7] == ""


def test_cards_next_to_other_numbers(spark):
    # Public test numbers of cards, with made-up numbers around them.
    card, spaced, short = "4111111111111111", "4111 1111 1111 1111", "3782 822463 10005"
    texts = [f"{card} 25", f"12 {card}", f"1234 {spaced}", f"{spaced} 25", f"7 {short} 9", f"12-{card}", f"{card} 555-123-4567", f"{card} {card}", "1234 4111 1111 1111 1112"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in pseudonyms.pseudonymize_documents(docs, "k").collect()}
    hidden = pseudonyms.pseudonymize_documents(spark.createDataFrame([(card,), (spaced,), (short,), ("555-123-4567",)], "text string"), "k")
    card, spaced, short, phone = (r["text"] for r in hidden.collect())
    assert [out[i] for i in range(9)] == [
        f"{card} 25", f"12 {card}", f"1234 {spaced}", f"{spaced} 25", f"7 {short} 9", f"12-{card}", f"{card} {phone}", f"{card} {card}", texts[8]
    ]


def test_archives(spark, tmp_path):
    pages = [(3, "http://a/é", "<p>ä</p>"), (1, None, "<p>ä</p>"), (2, "u", None), (4, "u", ""), (4, "u", ""), (None, "n", "x"), (5, "v", "y" * 70_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    written = web_archives.write_packages(web_archives.with_revisits(table), f"file://{tmp_path}/zip").cache()
    rows = web_archives.read_packages(written).collect()
    first = {}
    for page, _, html in pages:
        if page is not None:
            first[html or ""] = min(first.get(html or "", page), page)
    expected = []
    for page, url, html in pages:
        payload, least = (html or "").encode(), first.get(html or "", page)
        kind = "response" if page == least else "revisit"
        expected.append((page, url or "", kind, least if kind == "revisit" else None, base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)))
    assert sorted(map(str, (tuple(r)[:6] for r in rows))) == sorted(map(str, expected))
    for row in written.collect():
        assert zipfile.ZipFile(row["package"].removeprefix("file://")).testzip() is None


def test_pseudonyms_in_very_long_values(spark):
    # Made-up addresses whose domains have far more parts than any real one.
    texts = ["x@a" + ".a" * 20_000, "x@" + "a" * 50_000, "see x@a.b. Then y@c.d", "1" * 40_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in pseudonyms.pseudonymize_documents(docs, "k").collect()}
    assert found[0] != texts[0] and found[0][1:] == texts[0][1:]
    assert found[1] == texts[1] and found[3] == texts[3]
    assert found[2][5:11] == "@a.b. " and found[2][-4:] == "@c.d"
