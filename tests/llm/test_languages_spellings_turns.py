"""Language, spelling and conversation operators against brute force on rows that the tests make up."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import Counter

import pytest

from quillstat.llm.language_id import fit_dictionaries, identify_languages
from quillstat.llm.spelling_variants import group_spelling_variants, letter_runs, number_trie_nodes
from quillstat.llm.turn_repair import BLOCK, cheapest_edits, conversation_digests, repair_conversations

SYLLABLES = {"aa": ["ta", "ko", "ri", "mu"], "bb": ["sch", "ein", "ung", "ö"], "cc": ["ñe", "ción", "que", "do"]}


def _sentence(lang: str, r: random.Random, n: int) -> str:
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(1, 4))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    r = random.Random(5)
    train = [(lang, _sentence(lang, r, 60)) for lang in SYLLABLES for _ in range(40)] + [("aa", None), (None, "ta ko"), ("bb", "12 34")]
    model = fit_dictionaries(spark.createDataFrame(train, "lang string, text string"))
    tests = [(i, lang, _sentence(lang, r, n), "x") for i, (lang, n) in enumerate((lang, n) for lang in SYLLABLES for n in (8, 60, 40_000) for _ in range(3))]
    docs = spark.createDataFrame(tests + [(90, None, None, "x"), (91, None, " 12 !", "x"), (92, None, "", "x"), (None, "aa", "TAKORI takota RIMUTA kokori", "x")],
                                 "doc_id long, lang string, text string, score string")
    found = identify_languages(docs, model).collect()
    assert len(found) == docs.count()
    by_id = {row.doc_id: row for row in found}
    assert all(by_id[i].lang_pred == lang and not by_id[i].rejected for i, lang, *_ in tests)
    assert all(by_id[i].lang_pred == "und" and by_id[i].rejected and by_id[i].score == 0 for i in (90, 91, 92))
    assert by_id[None].lang_pred == "aa"
    assert all(0 <= row.score <= 1 for row in found)
    assert identify_languages(docs.limit(0), model).count() == 0


def test_languages_need_labelled_text(spark):
    with pytest.raises(ValueError):
        fit_dictionaries(spark.createDataFrame([("aa", None), (None, "ta")], "lang string, text string"))


def _variants(words: list[str | None], least: int, ratio: int) -> set[tuple]:
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 6 and n >= least}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        long, short = sorted((a, b), key=len, reverse=True)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    around = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in around.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(around[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("partitions", [1, 7])
def test_spelling_variants(spark, partitions):
    r = random.Random(partitions)
    words: list[str | None] = [None, "", "short"] * 9
    for word in ("aaaaaa", "aaaaaaa", "abcabc", "élevée", "zzzzzz" * 200, *("".join(r.choices("ab", k=r.randint(6, 8))) for _ in range(60))):
        edited = list(word)
        edited[r.randrange(len(word))] = r.choice("abcé")
        words += [word] * r.randint(1, 40) + ["".join(edited)] * r.randint(1, 9) + [word[1:]] * 2 + [word + "a"] * 70
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        table = spark.createDataFrame([(w, "p", "k") for w in words], "word string, place string, key string").repartition(3)
        found = group_spelling_variants(table, least_count=2, ratio=2).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert len(found) == len({row.word for row in found})
    assert {tuple(row) for row in found} == _variants(words, 2, 2)


def test_spelling_variants_of_nothing(spark):
    assert group_spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_trie_nodes_are_numbered_once(spark):
    words = ["b", "ab", "abc", "abd", "a", "ba", "", "é", "ébc"]
    table = spark.createDataFrame([(w,) for w in words], "word string")
    found = {row.word: row for row in number_trie_nodes(table, table.word, "nodes", order="at").collect()}
    numbers = {(w[:i], row.nodes[i]) for w, row in found.items() for i in range(len(w) + 1)}
    assert len(numbers) == len({p for p, _ in numbers}) == len({n for _, n in numbers})
    assert sorted(words, key=str.encode) == sorted(words, key=lambda w: found[w].at)


def test_letter_runs(spark):
    row = spark.createDataFrame([("Été, l'EAU_x2 Straße",), (None,)], "t string")
    assert [r[0] for r in row.select(letter_runs(row.t)).collect()] == [["Été", "l", "eau", "x", "straße"], []]


def _best_edits(turns: str) -> tuple[int, str]:
    """Cheapest edits, then the first in the alphabet, by visiting all states in that order."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        fits = [role for role in "sua" if last + role in ("s", "u", "su", "ua", "au")]
        steps = [(2, "I", at, role) for role in fits if role != "s"]
        if at < len(turns):
            steps.append((3, "D", at + 1, last))
            role, broken = turns[at].lower(), int(turns[at].isupper() or turns[at] == "+")
            if role != "x":
                steps += [(broken, "K", at + 1, role)] * (role in fits) + [(2 + broken, "R", at + 1, q) for q in fits if q != "s"]
        for more, letter, then, role in steps:
            heapq.heappush(heap, (cost + more, edits + letter, then, role))


def test_cheapest_edits_equal_brute_force():
    r = random.Random(2)
    for _ in range(3000):
        turns = "".join(r.choices("suaSUA-+x", [2, 6, 6, 1, 2, 2, 1, 1, 2], k=r.randint(0, 12)))
        assert min((cost, edits) for end, cost, edits in cheapest_edits(turns, 0) if end in (0, 3)) == _best_edits(turns)


def test_repaired_conversations(spark):
    # Made-up chat turns. One conversation fills several blocks, and one has no turn numbers at all.
    r = random.Random(4)
    long = [(1, i, r.choice(["user", "assistant"]), f"Text {i}" + r.choice([".", "?", " \n", ""])) for i in range(2 * BLOCK + 30)]
    loose = [(2, None, r.choice(["user", "assistant", "tool"]), f"Line {i}.") for i in range(BLOCK + 20)]
    small = [(3, 0, "user", "Hi."), (3, 1, "user", "Hi."), (3, 4, None, "Yes."), (3, 5, "assistant", None), (4, 7, "assistant", " "), (None, 1, "user", "Alone?")]
    turns = spark.createDataFrame([(*row, "e") for row in long + loose + small], "conv_id long, turn long, role string, text string, edits string")
    plans, repaired = repair_conversations(turns.repartition(5))
    plans = {row.conv_id: row for row in plans.collect()}
    assert set(plans) == {1, 2, 3, 4, None}

    def code(rows: list[tuple]) -> str:
        return "".join((role[0] if role != "tool" else "-") if text[-1] in ".?" else role[0].upper() for *_, role, text in rows)

    assert (plans[1].cost, plans[1].audit) == _best_edits(code(long))
    ordered = sorted(loose, key=lambda row: (row[2], hashlib.md5(row[3].encode()).hexdigest()))
    assert (plans[2].cost, plans[2].audit, plans[2].gaps) == (*_best_edits(code(ordered)), 0)
    assert plans[3][1:8] == (2, 1, 1, 0, 3, 8, "KDRD")
    assert (plans[4].cost, plans[4].audit, plans[None].audit) == (3, "D", "KI")

    texts: dict = {}
    for row in sorted(repaired.collect(), key=lambda row: row.place):
        assert len(texts.setdefault(row.conv_id, [])) == row.place
        texts[row.conv_id].append(f"{row.role}:{row.text}")
    assert texts[3] == ["user:Hi.", "assistant:Yes."] and texts[None] == ["user:Alone?", "assistant:"] and 4 not in texts
    assert all([t.split(":")[0] for t in texts[c]] == ["user", "assistant"] * (len(texts[c]) // 2) for c in (1, 2))
    assert {row.conv_id: row.sha256 for row in conversation_digests(repaired).collect()} == {
        c: hashlib.sha256("\n".join(t).encode()).hexdigest() for c, t in texts.items()}


def test_no_conversations(spark):
    plans, repaired = repair_conversations(spark.createDataFrame([], "conv_id string, turn long, role string, text string"))
    assert plans.count() == repaired.count() == conversation_digests(repaired).count() == 0
