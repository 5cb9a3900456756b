"""Document operators against brute-force versions on small texts that the tests make up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quillstat.llm import near_duplicates, repeated_passages
from quillstat.llm.components import connected_components
from quillstat.llm.fingerprints import edit_sensitivity, fingerprint_documents
from quillstat.llm.fuzzy_lines import remove_repeated_lines
from quillstat.llm.key_filter import split_by_keys
from quillstat.llm.quality_rules import Rule, judge_quality, learn_rules, text_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, component_id string, kept string, id string, n_removed string"


def _corpus(seed: int = 1) -> list[tuple[int, str | None]]:
    """Made-up texts: copies, edited copies, shared passages, repeats inside a text, and odd ones."""
    r = random.Random(seed)
    words = [f"{a}{b}{c}" for a in "bdfgkl" for b in "aeiou" for c in ("n", "r", "st", "é")]

    def text(n: int) -> list[str]:
        return r.choices(words, k=n)

    passage, base, out = text(60), text(150), []
    for _ in range(12):
        out.append(text(r.randint(1, 200)))
    for k in (0, 0, 1, 2, 3, 4, 6, 12):
        copy = list(base)
        for _ in range(k):
            copy[r.randrange(len(copy))] = "changed" + str(r.random())
        out.append(copy)
    for _ in range(4):
        out.append(text(30) + passage + text(20))
    out += [text(3) * 40, ["a", "b"] * 60, ["a", "b"] * 55]
    texts: list[str | None] = [" ".join(x) for x in out] + [None, "", " \t\n ", "One", "one", "x\xa0y z\x0bq"]
    r.shuffle(texts)
    return [(7 * i - 20, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def corpus(spark):
    rows = _corpus()
    # The other columns have names that the operators use themselves.
    return rows, spark.createDataFrame([(i, t, "c", "k", "i", "n") for i, t in rows], SCHEMA)


def _shingles(text: str | None) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicate_groups(corpus, percent):
    rows, docs = corpus
    sets = {i: _shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r[0]: r[1:] for r in near_duplicates.near_duplicate_groups(docs, percent=percent).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_link_to_a_less_likely_member_of_a_group():
    """Made-up sets: by MinHash the first member of the other group looks closest, but only the second one is similar enough."""
    one = np.arange(100, dtype=np.uint64)
    grams = [one, np.r_[one[:80], one[:20] + np.uint64(1000)], np.r_[one[:95], one[:5] + np.uint64(2000)], np.arange(5000, 5100, dtype=np.uint64)]
    likely = np.ones((4, near_duplicates._HASHES), np.uint32)
    likely[2, 0], likely[3] = 7, 9
    table = pa.table({"low": [0] * 4, "high": [0] * 4, "own": [0] * 4, "id": [4, 1, 2, 3], "component": [4, 1, 1, 3],
                      "signature": [s.tobytes() for s in likely], "grams": [np.sort(g).tobytes() for g in grams]})
    assert near_duplicates._across_groups(85)(table).to_pylist() == [{"a": 2, "b": 4}]


@pytest.mark.parametrize(("partitions", "block", "paired"), [(4, 1000, 32), (40, 90, 32), (4, 1000, 500)])
def test_links_among_many_texts_from_one_template(spark, monkeypatch, partitions, block, paired):
    """Invented texts that differ in a few places, so that most pairs are just too different and few are linked."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block)
    monkeypatch.setattr(near_duplicates, "PAIRED_SETS", paired)
    if paired >= 500:
        def no_copies(table: pa.Table) -> pa.Table:
            raise AssertionError("the sets of a small bucket were copied to one task")
        monkeypatch.setattr(near_duplicates, "_across_groups", lambda percent: no_copies)
    r = random.Random(5)
    template = [f"word{i}" for i in range(200)]
    texts = []
    for _ in range(500):
        words = list(template)
        for at in r.sample(range(0, 200, 20), 5):
            words[at] = f"slot{r.randrange(12)}"
        texts.append(" ".join(words))
    sets = [_shingles(t) for t in texts]
    group = list(range(500))

    def root(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for a in range(500):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    want = {i: root(i) for i in range(500)}
    assert 50 < len(set(want.values())) < 500
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(partitions)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = {x["doc_id"]: x["component_id"] for x in near_duplicates.near_duplicate_groups(docs, percent=85).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == want


@pytest.mark.parametrize("documents_per_task", [20_000, 2])
def test_repeated_passages(corpus, monkeypatch, documents_per_task):
    monkeypatch.setattr(repeated_passages, "GROUP_DOCUMENTS", documents_per_task)
    rows, docs = corpus
    words = {i: WORD.findall(t or "") for i, t in rows}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k:k + 50]), i)
    want = {}
    for i, w in words.items():
        gone = {p for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for p in range(k, k + 50)}
        want[i] = (len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone))
    assert {r[0]: tuple(r[1:]) for r in repeated_passages.remove_repeated_passages(docs).collect()} == want


def test_texts_without_candidates_are_dropped_before_the_shuffle(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "cut_lineage", lambda df: df)
    texts = spark.createDataFrame([(1, "one two"), (1, "one three"), (2, None), (3, "four")], "id long, text string")
    wanted = spark.createDataFrame([(1,), (1,), (2,), (9,)], "id long")
    full = near_duplicates._full_sets_of(wanted, texts)
    plan = full._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftSemi") < plan.index("getbit")
    assert sorted((r["id"], len(r["grams"])) for r in full.collect()) == [(1, 8), (1, 8), (2, 0)]


def test_near_duplicates_with_repeated_and_null_ids_and_texts(spark):
    one, two = (" ".join(f"{w}{i}" for i in range(60)) for w in "ab")
    rows = [(4, one), (4, one), (2, one + " more"), (7, two), (None, two), (5, None), (5, None), (6, " "), (None, None)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, got)) == Counter([(4, 56, 2, False)] * 2 + [(2, 57, 2, True), (7, 56, 7, True), (5, 0, 5, True), (5, 0, 5, True), (6, 0, 6, True)])


def test_quality_counts_and_verdict(corpus):
    rows, docs = corpus

    def counts(text: str | None) -> tuple:
        text = text or ""
        w = WORD.findall(text)
        seen = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        repeated = {p for i in range(len(w) - 7) if seen[tuple(w[i:i + 8])] > 1 for p in range(i, i + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        return len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated)

    got = text_counts(docs).select("doc_id", "counts.n_words", "counts.word_chars", "counts.n_dup_lines", "counts.n_repeat_words").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {i: counts(t) for i, t in rows}
    judged = judge_quality(docs, [Rule((("n_words", True, 100.0),))]).select("doc_id", "base_failed", "kept").collect()
    for i, failed, kept in judged:
        n, _, _, repeated = counts(dict(rows)[i])
        assert failed == (n < 20 or 100 * repeated > 30 * n) and kept == (not failed and n <= 100)


def test_rules_find_planted_thresholds():
    import numpy as np

    rng = np.random.default_rng(3)
    x = {"a": rng.random(3000), "b": rng.random(3000), "noise": rng.random(3000)}
    bad = ((x["a"] > 0.75) & (x["b"] > 0.5)) | (x["b"] < 0.125)
    rules = learn_rules(x, bad)
    caught = np.zeros(3000, dtype=bool)
    for rule in rules:
        caught |= rule.covers(x)
    assert (caught & bad).sum() > 0.9 * bad.sum() and (caught & ~bad).sum() < 0.01 * (~bad).sum()
    assert learn_rules({"a": np.zeros(0)}, np.zeros(0, dtype=bool)) == []


def test_fingerprints(corpus):
    rows, docs = corpus
    ordered = sorted((i, t or "") for i, t in rows)
    got = {r["doc_id"]: r for r in edit_sensitivity(docs).collect()}
    for k, (i, text) in enumerate(ordered):
        after = ordered[(k + 1) % len(ordered)][1]
        cut = len(text) // 4
        assert got[i]["n_chars"] == len(text) and got[i]["edited_text"] == text[:len(text) - cut] + after[:cut]
        assert 0 <= got[i]["near_next"] <= 1 and (got[i]["near_next"] == 1 or text != after)
    long = [got[i]["near_edited"] for i, t in ordered if len(set(t.split())) > 50]
    assert min(long) > 0.4
    prints: dict[str, set] = {}
    for r in fingerprint_documents(docs).collect():
        prints.setdefault(r["text"] or "", set()).add(r["fingerprint"])
    assert all(len(p) == 1 for p in prints.values())


def test_repeated_lines(spark):
    long = "the mill by the river stood still until the evening shift came back from the flooded road to the old bridge"
    rows = [(3, f"{long}\nonly here\n\n12"), (1, f"First line\n{long}."), (2, f"FIRST line\nother\nother\n{long.replace('evening', 'evenings')}"), (4, None), (5, ""), (None, long)]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (f"First line\n{long}.", 0), 2: ("other", 3), 3: ("only here\n\n12", 1), 4: (None, 0), 5: ("", 0), None: (long, 0)}


def test_lines_that_differ_in_numbers_marks_or_symbols_stay(spark):
    lines = ["Revenue 2019: 4.1", "Revenue 2020: 5.3", "Step 1", "Step 2", "किला", "कुला", "Oslo 5", "Oslo -5", "a < b", "a > b",
             "the mean revenue of all regions in the north was 41 million", "the mean revenue of all regions in the north was 42 million"]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(reversed(lines)))], "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in remove_repeated_lines(docs).collect()}
    assert got == {1: ("\n".join(lines), 0), 2: ("", len(lines))}


@pytest.mark.parametrize("edits", [1, 2])
def test_nearly_all_edited_lines_are_found(spark, edits):
    """Invented lines of 5 to 40 words and their copies with changed letters; all pairs are at least 90 percent alike."""
    r = random.Random(edits)
    words = ["".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=r.randint(2, 9))) for _ in range(3000)]
    originals, copies = [], []
    for n in [5, 8, 15, 30, 40] * 100:
        line = " ".join(r.choices(words, k=n))
        while len(line) < 10 * edits:
            line += " " + r.choice(words)
        letters = list(line)
        for at in r.sample([i for i, c in enumerate(line) if c != " "], edits):
            letters[at] = "é"
        originals.append(line)
        copies.append("".join(letters))
    han = "".join(chr(0x4E00 + r.randrange(3000)) for _ in range(30))
    docs = spark.createDataFrame([(1, "\n".join([*originals, han])), (2, "\n".join([*copies, han[:9] + "一" + han[10:]]))], "doc_id long, text string")
    got = {r["doc_id"]: r for r in remove_repeated_lines(docs).collect()}
    assert got[1]["n_removed"] == 0 and got[2]["n_removed"] >= 0.9 * len(copies)
    assert not any(c > "　" for c in got[2]["text"])


def test_copies_are_found_among_many_other_lines_of_their_bucket(spark):
    """Invented lines of equal length that all share the words of two groups; each copy differs in a word of every other group."""
    r = random.Random(7)
    originals, copies = [], []
    for _ in range(200):
        words = [first + "".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for first in "pbcpbcpbc"]
        originals.append(" ".join(["door sand tone east", *words]))
        copies.append(" ".join(["door sand tone east", *[w[:-1] + "é" for w in words[:3]], *words[3:]]))
    docs = spark.createDataFrame([(1, "\n".join(originals)), (2, "\n".join(copies))], "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in remove_repeated_lines(docs).collect()}
    assert got == {1: ("\n".join(originals), 0), 2: ("", len(copies))}


def test_long_lines_whose_hashes_differ_in_many_bits_are_compared(spark):
    """Invented lines of 120 words; their copies have one letter changed in every sixth word, which turns more than eight bits of the hash."""
    originals, copies = [], []
    for seed in (37, 48, 50, 58, 60):
        r = random.Random(seed)
        words = ["".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(120)]
        originals.append(" ".join(words))
        copies.append(" ".join(w[:-1] + "é" if i % 6 == 0 else w for i, w in enumerate(words)))
    docs = spark.createDataFrame([(1, "\n".join(originals)), (2, "\n".join(copies))], "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in remove_repeated_lines(docs).collect()}
    assert got == {1: ("\n".join(originals), 0), 2: ("", len(copies))}


def test_line_hash_takes_the_majority_of_every_bit(spark):
    from quillstat.llm import fuzzy_lines

    texts = [(1, "the mill by the river stood still\nA b c d\na"), (2, "x " * 5 + "y " * 5), (3, " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(601)))]
    lines = fuzzy_lines._lines(spark.createDataFrame(texts, "id long, text string"))
    want = {}
    for i, n, words in lines.selectExpr("id", "line", "transform(split(plain, ' '), x -> struct(x, xxhash64(x) as h)) words").collect():
        groups = [[h for word, h in words if ord(word[0]) % 5 == g] for g in range(5)]
        want[i, n] = sum((2 * sum(h >> b & 1 for h in group) > len(group)) << 12 * g + b for g, group in enumerate(groups) for b in range(12))
    assert {(r["id"], r["line"]): r["sim"] for r in fuzzy_lines._hashed(lines).collect()} == want


def test_components_and_key_filter(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90}
    rows = spark.range(1000).selectExpr("if(id = 5, null, id) id")
    may, no = split_by_keys(rows, "id", spark.createDataFrame([(3,), (999,), (63,)], "k long"))
    assert {3, 63, 999} <= {r[0] for r in may.collect()} and may.count() + no.count() == 1000 and may.count() < 10


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    for operator in (near_duplicates.near_duplicate_groups, repeated_passages.remove_repeated_passages, remove_repeated_lines, edit_sensitivity, text_counts):
        assert operator(empty).collect() == []
