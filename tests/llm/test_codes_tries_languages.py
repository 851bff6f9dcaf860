"""Vector codes, conversation tries and language prediction against plain Python, with odd rows."""

from __future__ import annotations

import collections
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from ortsblick.llm import conversation_prefixes
from ortsblick.llm.conversation_prefixes import prefix_trie, turn_sequences
from ortsblick.llm.languages import ngram_buckets, predict_languages
from ortsblick.llm.vector_codes import compress_vectors, nearest_entries


def test_nearest_entries_equal_a_full_search():
    draw = np.random.default_rng(4)
    parts, book = draw.integers(-20, 20, (3000, 3)), draw.integers(-20, 20, (40, 3))
    book[7] = book[31]  # equal entries: the lower index wins
    apart = ((parts[:, None] - book[None]) ** 2).sum(axis=2)
    for own in (np.zeros(3000, np.int64), draw.integers(0, 40, 3000), apart.argmin(axis=1)):
        best, error = nearest_entries(parts, book, own)
        assert (best == apart.argmin(axis=1)).all() and (error == apart.min(axis=1)).all()


def test_vector_codes_match_brute_force(spark):
    draw = np.random.default_rng(5)
    rows = [(k, [float(x) for x in draw.normal(size=8)], None if k % 7 == 0 else k % 3, 1) for k in range(300)]
    rows += [(400 + k, rows[3][1], 2**60 + 1, 1) for k in range(50)]  # many copies, a label beyond double precision
    odd = [(500, None, 1, 1), (501, [float("nan")] * 8, 1, 1), (502, [None] * 8, 1, 1), (503, [1.0] * 5, 1, 1), (504, [], 1, 1),
           (505, [float("inf")] * 8, 1, 1), (506, [1.0] * 12, 1, 1)]
    schema = "vec_id long, embedding array<float>, label long, codes int"
    coded, books = compress_vectors(spark.createDataFrame(rows + odd, schema), parts=4, entries=10)
    x = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 256).astype(np.int64).reshape(len(rows), 4, 2)
    want = x[:10].transpose(1, 0, 2).copy()
    apart = lambda: ((x[:, :, None] - want[None]) ** 2).sum(axis=3)
    for _ in range(2):
        codes = apart().argmin(axis=2)
        for part in range(4):
            for entry in range(10):
                if (codes[:, part] == entry).any():
                    members = x[codes[:, part] == entry, part]
                    want[part, entry] = members.sum(axis=0) // len(members)
    assert (books == want).all()
    got = {r.vec_id: (r.label, list(r.codes), r.error) for r in coded.collect()}
    assert got == {r[0]: (r[2], c.tolist(), e) for r, c, e in
                   zip(rows, apart().argmin(axis=2), apart().min(axis=2).sum(axis=1).tolist(), strict=True)}
    nothing, books = compress_vectors(spark.createDataFrame(odd[:2], schema))
    assert nothing.columns == coded.columns and nothing.count() == 0 and books.size == 0


def plain_trie(sequences):
    """Trie figures of {conv_id: [(role, text), ...]} by walking every opening."""
    members, ends, below = collections.defaultdict(list), collections.defaultdict(list), collections.defaultdict(set)
    for conv, turns in sorted(sequences.items()):
        turns = tuple(turns)
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                below[turns[:depth - 1]].add(turns[:depth])
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in below[node]) or 1
        saved[node] = sum(saved[k] for k in below[node]) + ((len(members[node]) - 1) * len(node[-1][1].split()) if node else 0)
        rows.add((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(below[node]),
                  leaves[node], saved[node], hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return rows


def test_trie_matches_a_walk_over_every_opening(spark, monkeypatch):
    draw = random.Random(6)
    # Turns are invented; half of all conversations are copies of one.
    turns = [(conv, k, draw.choice(["user", "assistant"]), draw.choice(["a b", "a b", "", "c", "d e  f"]), "x")
             for conv in range(-20, 300) for k in range(draw.randint(1, 6))]
    turns += [(1000 + conv, k, "user", "same words", "x") for conv in range(300) for k in range(3)]
    turns += [(2000, k, "user", "same words" if k < 4 else f"long {k}", "x") for k in range(400)]
    turns += [(2001, None, None, None, "x"), (2001, 0, "user", None, "x"), (None, 1, "user", "lost", "x"), (2002, 5, "b", "two", "x"),
              (2002, 5, "b", "one", "x"), (2002, 5, "a", "zero", "x"), (2002, 5, "a", "zero", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, turns string").repartition(7)
    plain = collections.defaultdict(list)
    for conv, turn, role, text, _ in sorted(turns, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if conv is not None:
            plain[conv].append((role or "", text or ""))
    sequences = turn_sequences(table)
    assert {tuple(r) for r in prefix_trie(sequences).collect()} == plain_trie(plain)
    # The same with matrices too small for a shard, and a conversation without turns.
    monkeypatch.setattr(conversation_prefixes, "MATRIX_CELLS", 90)
    turnless = sequences.withColumn("turns", F.when(F.col("conv_id") % 50 == 0, F.slice("turns", 1, 0)).otherwise(F.col("turns")))
    got = [tuple(r) for r in prefix_trie(turnless).collect()]
    want = plain_trie({c: [] if c % 50 == 0 else t for c, t in plain.items()})
    assert set(got) == want and len(got) == len(want)
    assert prefix_trie(sequences.limit(0)).count() == 0


def test_ngrams_of_slices_are_those_of_the_whole_text(monkeypatch):
    text = "".join(random.Random(7).choices("abcde fgé", k=1000))
    whole = np.sort(np.concatenate(list(ngram_buckets(text))))
    assert len(whole) == 3 * 1002 - 3
    monkeypatch.setattr("ortsblick.llm.languages.SLICE", 70)
    pieces = np.concatenate(list(ngram_buckets(text)))
    # Only the spaces around a slice differ.
    assert np.abs(np.bincount(pieces, minlength=2**16) - np.bincount(whole, minlength=2**16)).sum() <= 15 * 8


def test_languages_of_held_out_texts(spark):
    draw = random.Random(8)
    # Invented languages: each prefers its own letters and endings.
    letters = {"aa": "aeioumnt", "bb": "aeistrkl", "cc": "ouybdgzt"}
    write = lambda lang: " ".join("".join(draw.choices(letters[lang], k=draw.randint(2, 6))) + lang[0] for _ in range(draw.randint(5, 60)))
    rows = [(k, write(lang), lang, 0.5) for k, lang in enumerate(draw.choices(["aa", "aa", "aa", "bb", "cc"], k=600))]
    odd = [(1000, None, "aa", 0.5), (1001, "", "aa", 0.5), (1002, "12 !?", "bb", 0.5), (1003, write("bb") * 3000, None, 0.5), (1003, "äöü", None, 0.5)]
    texts = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double")
    found = predict_languages(texts, F.col("doc_id") % 3 != 0).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in found)
    got = {r.doc_id: r.lang_pred for r in found if r.doc_id != 1003}
    assert [got[k] for k in (1000, 1001, 1002)] == ["und"] * 3
    assert "bb" in {r.lang_pred for r in found if r.doc_id == 1003}
    held_out = [r for r in rows if r[0] % 3 == 0]
    assert sum(got[r[0]] == r[2] for r in held_out) >= 0.95 * len(held_out)
    unknown = predict_languages(texts.where("lang IS NULL"), F.lit(True)).collect()
    assert {r.lang_pred for r in unknown} == {"und"} and len(unknown) == 2
