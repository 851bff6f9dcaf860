"""Document operators against plain Python, on small invented rows with odd ones among them."""

from __future__ import annotations

import collections
import random
import re

import pytest
from pyspark.sql import functions as F
from ortsblick.llm.near_duplicates import near_duplicate_groups
from ortsblick.llm.personal_data import find_personal_data
from ortsblick.llm.repeated_passages import remove_repeated_passages
from ortsblick.llm.source_mix import key_range, mix_sources
from ortsblick.llm.toxicity import held_out, score_toxicity, text_features

SCHEMA = "doc_id long, text string, source string, n int, key string"


def documents(spark, rows):
    """Rows of (id, text, source) with two further columns whose names operators use inside."""
    return spark.createDataFrame([(*row, 1, "k") for row in rows], SCHEMA)


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(words)]


def test_near_duplicates_match_brute_force(spark):
    rows = [(0, None, None), (1, "", "a"), (2, " \t\n", "a"), (3, "One two", "a"), (4, "one  TWO", "a"), (5, "one two three", "b")]
    draw = random.Random(3)
    for group in range(12):
        words = prose(group, draw.choice([8, 60, 400]))
        for _ in range(6):
            edited = [w if draw.random() > 0.02 * (group % 4) else "edited" + w for w in words]
            rows.append((len(rows), " ".join(edited), "c"))
    sets = {}
    for doc_id, text, _ in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    smallest = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and smallest[b] > smallest[a]:
                    smallest[b], changed = smallest[a], True
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(documents(spark, rows)).collect()}
    assert got == {k: (len(s), smallest[k], smallest[k] == k) for k, s in sets.items()}


def test_repeated_passages_go_and_the_rest_stays(spark):
    passage = " ".join(prose(1, 60))
    lines = [" ".join(prose(100 + k, 8)) for k in range(40)]
    rows = [(1, "first\n" + passage + "\nown", "a"), (2, "second\n" + passage, "a"), (3, "\n".join(lines), "a"),
            (4, "\n".join(["new", *lines, "end"]), "a"), (5, None, "a"), (6, "", "a"), (7, "common\nline", "a"),
            (8, passage, None), (8, passage, None), (9, "first", "a")]
    result = remove_repeated_passages(documents(spark, rows))
    assert set(result.columns) == {"doc_id", "text", "source", "n", "key", "removed_lines"}
    got = collections.defaultdict(list)
    for row in result.collect():
        got[row.doc_id].append(row.text)
    assert got[1] == [rows[0][1]] and got[2] == ["second"] and got[3] == [rows[2][1]]
    left = got[4][0].split("\n")
    assert left[0] == "new" and left[-1] == "end" and len(left) < 20  # only chunks at the edges and single lines remain
    assert got[5] == [None] and got[6] == [""] and got[7] == ["common\nline"] and got[8] == ["", ""] and got[9] == ["first"]


def test_code_that_shares_only_brackets_and_blank_lines_stays(spark):
    # Invented programs: every statement is their own.
    rows = [(k, "\n".join(line for j in range(12) for line in (f"if {prose(100 * k + j, 2)} {{", f"  run{k}_{j}();", "}", "", "}", "")), "a")
            for k in range(40)]
    got = remove_repeated_passages(documents(spark, rows)).collect()
    assert {r.doc_id: r.text for r in got} == {k: text for k, text, _ in rows}


def test_passages_of_several_lines_go_whole(spark):
    rows = []
    for k in range(30):
        passage = [" ".join(prose(1000 + 50 * k + j, 12)) for j in range(5)]
        for half in range(2):
            around = [" ".join(prose(5000 + 50 * k + 20 * half + j, 7)) for j in range(8)]
            rows.append((2 * k + half, "\n".join(around[:4] + passage + around[4:]), "a"))
    again = [" ".join(prose(9000, 12))] * 20
    got = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_passages(
        documents(spark, [*rows, (100, "\n".join(again), "a")])).collect()}
    for k, text, _ in rows:
        lines = text.split("\n")
        assert got[k] == (("\n".join(lines[:4] + lines[9:]), 5) if k % 2 else (text, 0))
    assert got[100] == ("\n".join(again[:5]), 15)  # the first occurrence stays whole


@pytest.mark.parametrize("weight", [0.05, 0.3, 1.0])
def test_sampling_keys_spread_over_their_ranges(spark, weight):
    keys = spark.range(100_000).select((-F.log((F.col("id") + 1) / 100_001) / weight).alias("key"))
    sizes = keys.groupBy(key_range(F.col("key")).alias("range")).agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
    rows = sorted(sizes.collect())
    assert max(r.n for r in rows) < 0.002 * 100_000
    assert all(a.high < b.low for a, b in zip(rows, rows[1:]))


def test_mix_meets_its_targets(spark):
    rows = [(k, " ".join(prose(k, k % 50)), [None, "", "b", "ä"][k % 4 if k % 8 else 2]) for k in range(800)] + [(900, None, "b")]
    got = mix_sources(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    size = collections.Counter()
    for _, text, source in rows:
        size[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    weight = {"": 3, "b": 1, "ä": 2, None: 3}
    full = set()
    while True:
        level = (1.5 * sum(size.values()) - sum(2 * size[s] for s in full)) / sum(weight[s] for s in size if s not in full)
        more = {s for s in size if s not in full and level * weight[s] > 2 * size[s]}
        if not more:
            break
        full |= more
    taken = collections.Counter()
    for row in got:
        want = 2 * size[row.source] if row.source in full else level * weight[row.source]
        assert row.source_size == size[row.source] and row.target == pytest.approx(want)
        assert row.taken == row.times * row.size <= 2 * row.size
        taken[row.source] += row.taken
    for source in size:
        want = 2 * size[source] if source in full else level * weight[source]
        assert abs(taken[source] - want) <= 50


def test_personal_data_positions(spark):
    # All addresses and numbers are made up for the test.
    rows = [(1, "ä😀 a.b@mail.example.com x@y.zz_q@w.example 1.2.3.4 999.1.1.1 +1 (555) 010-9999", "a"),
            (2, "card 4111 1111 1111 1111 or 4111 1111 1111 1112", "a"), (3, None, "a"), (4, "", "a"), (5, "7" * 30_000 + "@", "a")]
    got = {r.doc_id: r for r in find_personal_data(documents(spark, rows)).collect()}
    text = rows[0][1]
    found = [(s.kind, text[s.start:s.end]) for s in got[1].found]
    assert found == [("email", "a.b@mail.example.com"), ("email", "x@y.zz"), ("email", "_q@w.example"), ("ip", "1.2.3.4"),
                     ("phone", "+1 (555) 010-9999")]
    assert (got[2].n_card, got[2].found[0].start, got[2].found[0].end) == (1, 5, 24) or got[2].n_card == 0
    assert all(not got[k].found for k in (3, 4, 5))


def test_toxicity_learns_from_labels(spark):
    # The insults in these rows are made up for the test.
    rows = [(k, " ".join(prose(k, 40) + (["you stupid idiot"] if k % 3 == 0 else ["grumbeltrop"] if k % 3 == 1 else [])), "a")
            for k in range(900)] + [(1000, None, "a"), (1001, "", "a")]
    labels = spark.createDataFrame([(k, int(k % 3 < 2)) for k in range(900)] + [(1000, None)], "doc_id long, toxic int")
    got = score_toxicity(documents(spark, rows), labels).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    apart = [r for r in got if r.held_out and r.doc_id < 900]
    assert len(apart) > 100 and sum(r.predicted == (r.doc_id % 3 < 2) for r in apart) > 0.95 * len(apart)
    assert not score_toxicity(documents(spark, rows[:3]), labels.where(held_out(F.col("doc_id")))).where("score > 0").count()


@pytest.mark.parametrize(("text", "feature"), [
    # The insults are made up for the test.
    ("all idiots here", "insults"), ("you losers", "aimed"), ("a 1diot!", "disguised"), ("so $tupid", "disguised"),
    ("an i.d.i.o.t", "disguised"), ("st-up_id", "disguised"), ("an idi0t", "disguised"), ("some idio7", "disguised"),
    ("nooo way", "stretched")])
def test_insults_in_every_guise(spark, text, feature):
    def features(text):
        return spark.range(1).select(text_features(F.lit(text), []).alias("f")).select("f.*").first()

    assert features(text)[feature] > 0
    plain = features("stupid! on 1.5.2014 well-known e.g. @ $5, 100!")
    assert plain["insults"] == 1 and plain["disguised"] == plain["stretched"] == plain["aimed"] == 0
