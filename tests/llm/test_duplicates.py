"""Duplicate search against brute force over every pair or every string. All texts are made up."""

import hashlib
import random
import re

import numpy as np

from loomstar.llm import near_duplicates, repeated_bytes

DRAW = random.Random(5)
WORDS = ["".join(DRAW.choice("abcdefgh") for _ in range(DRAW.randint(2, 7))) for _ in range(900)]


def _text(n):
    return " ".join(DRAW.choice(WORDS) for _ in range(n))


def _edited(text, edits):
    words = text.split()
    for _ in range(edits):
        words[DRAW.randrange(len(words))] = DRAW.choice(WORDS)
    return " ".join(words)


def _documents():
    base = [_text(120) for _ in range(6)]
    family = [_edited(base[0], DRAW.randint(1, 5)) for _ in range(60)]
    near = [_edited(b, DRAW.randint(1, 9)) for b in base for _ in range(4)]
    texts = [*base, *family, *near, base[1], base[1].upper(), None, "", " \n ", "one", "One", "one two", "two one", _text(3000)]
    return [*((i, t) for i, t in enumerate(texts)), (3, base[3]), (None, base[2])]


def _groups(rows, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({*zip(words, words[1:], strict=False)} if len(words) > 1 else {tuple(words)} if words else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (doc, _), x in zip(rows, label, strict=True):
        if doc is not None:
            least[x] = min(least.get(x, doc), doc)
    return sorted((str(doc), len(s), least.get(x)) for (doc, _), s, x in zip(rows, sets, label, strict=True))


def test_groups_equal_brute_force(spark, monkeypatch):
    rows = _documents()
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, node int")
    for small in (near_duplicates.SMALL_NODE, 4):  # with 4, the family of copies is a large node
        monkeypatch.setattr(near_duplicates, "SMALL_NODE", small)
        found = near_duplicates.near_duplicate_groups(docs, shingle_words=2).collect()
        assert sorted((str(r["doc_id"]), r["n_shingles"], r["component_id"]) for r in found) == _groups(rows, 80)


def test_family_of_pairs_below_the_limit(spark, monkeypatch):
    # Made-up texts that differ from one base by five words each: few pairs reach 80 %, all come close.
    base = _text(110)
    rows = [(i, _edited(base, 5)) for i in range(300)]
    written, keep = [], near_duplicates.cut_lineage

    def counted(df):
        kept = keep(df)
        written.append(kept.count())
        return kept

    monkeypatch.setattr(near_duplicates, "cut_lineage", counted)
    monkeypatch.setattr(near_duplicates, "HELD_SHINGLES", 9000, raising=False)
    monkeypatch.setattr(near_duplicates, "PASSING_SHINGLES", 9000, raising=False)
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], r["component_id"]) for r in found) == _groups(rows, 80)
    # A document has up to 72 paths, but isn't written once for each of the 299 others.
    assert max(written) < 72 * len(rows)


def test_a_family_takes_each_tree_once(spark):
    # Made-up near copies of one text, and as many others that share only a passage with each other.
    base, passage = _text(200), _text(60)
    rows = [(i, _edited(base, 3) if i % 2 else f"{passage} {_text(140)}") for i in range(200)]
    sketches = near_duplicates.sketch_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5).cache()
    _, large = near_duplicates.descend_trees(sketches, 80)
    copies = large.join(sketches.filter("doc_id % 2 = 1").select("node"), "node", "left_semi").groupBy("node").count().collect()
    assert len(copies) > 80 and max(r["count"] for r in copies) <= near_duplicates.TREES


def test_texts_stay_in_place_when_copies_are_dropped(spark, capsys):
    docs = spark.createDataFrame([(1, _copied := _text(90)), (2, _copied), (3, _text(90))], "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        near_duplicates.without_near_duplicates(docs).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_one_of_each_group_stays(spark):
    docs = spark.createDataFrame([(1, _long := _text(90)), (2, _long), (3, _text(90)), (3, "x"), (4, None)], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in near_duplicates.without_near_duplicates(docs).collect()) == [1, 3, 4]
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_matching_suffixes():
    data = bytes(DRAW.choice(b"abc") for _ in range(80))
    data += b"\xff" + data[10:60] + b"x" + data[5:30]
    same = lambda i, j: next((k for k in range(len(data)) if max(i, j) + k >= len(data) or data[i + k] != data[j + k]), 0)
    expected = [max(same(i, j) for j in range(len(data)) if i != j) for i in range(len(data))]
    assert repeated_bytes.matching_suffixes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_matches_longer_than_a_stretch():
    # Near copies that differ at the front and at the back in turn, so matches run on into the next copy.
    draw = random.Random(0)
    core = [draw.choice(b"abcdefgh") for _ in range(672)]
    data = b""
    for low, high in [(0, 170), (480, 672)] * 30:
        changed = {draw.randrange(low, high): draw.choice(b"uvwxyz") for _ in range(2)}
        data += bytes(changed.get(i, c) for i, c in enumerate(core)) + b"\xff"
    length, seen = repeated_bytes.LENGTH, {}
    for i in range(len(data) - length + 1):
        seen.setdefault(data[i : i + length], []).append(i)
    expected = {i for places in seen.values() if len(places) > 1 for i in places}
    found = repeated_bytes.matching_suffixes(np.frombuffer(data, np.uint8))
    assert set(np.flatnonzero(found >= length).tolist()) == expected


def test_repeated_bytes_equal_brute_force(spark, monkeypatch):
    shared, copy = _text(120), _text(400)
    texts = [_text(60) + shared + _text(50), _text(9) + shared, shared[3:] + "é" * 300, copy, copy, _edited(copy, 3), "ab" * 500, None, "", "short"]
    length, seen = repeated_bytes.LENGTH, {}
    raw = [(t or "").encode() for t in texts]
    for b in raw:
        for i in range(len(b) - length + 1):
            seen[b[i : i + length]] = seen.get(b[i : i + length], 0) + 1
    expected = []
    for i, b in enumerate(raw):
        gone = {k for s in range(len(b) - length + 1) if seen[b[s : s + length]] > 1 for k in range(s, s + length)}
        kept = bytes(c for k, c in enumerate(b) if k not in gone)
        expected.append((i, len(b), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest(), kept))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for limit in (repeated_bytes.INDEXED_PIECES, 1):  # with 1, all pieces are cut down to single strings
        monkeypatch.setattr(repeated_bytes, "INDEXED_PIECES", limit)
        assert sorted((*r[:5], bytes(r[5])) for r in repeated_bytes.remove_repeated_bytes(docs).collect()) == expected


def _alike(one, other):
    """The words of one in runs of 50 that have a run of other with 41 of 46 shingles in common."""
    own, theirs = ([tuple(w[i : i + 5]) for i in range(len(w) - 4)] for w in (one, other))
    if len(set(own) & set(theirs)) < 41:
        return set()
    runs = [set(theirs[i : i + 46]) for i in range(len(theirs) - 45)]
    begins = [i for i in range(len(own) - 45) if any(len(run.intersection(own[i : i + 46])) >= 41 for run in runs)]
    return {k for i in begins for k in range(i, i + 50)}
