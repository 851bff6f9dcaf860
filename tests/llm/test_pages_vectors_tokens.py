"""Page, vector and subword operators against plain computations and round trips."""

from __future__ import annotations

import time

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from ortsblick.llm import near_vectors
from ortsblick.llm.near_vectors import near_duplicate_vectors
from ortsblick.llm.nearest_vectors import cells_by_nearness, nearest_vectors
from ortsblick.llm.page_text import _article, align, expression, extract_articles, fixed_texts, page_wrapper, read_blocks
from ortsblick.llm.subwords import Subwords, decode_texts, encode_texts, read_model

TEXTS = [None, "", " ", "Plain words, and more.", "  two\n\n tabs\t end ", "▁ stays ▁▁", "漢字 😀 ñandú", "x" * 5000, "Plain words, and more."]


def page(body: str) -> str:
    return f"<html><head><title>no</title></head><body>{body}</body></html>"


def test_articles(spark):
    menu = "<nav><ul><li><a href='/'>Home</a><li>News</ul></nav><div class='side-bar ad'>Buy</div>"
    rows = [
        (1, "http://a.example/1", page(menu + "<article><h1>Head &amp; tail</h1><p>One <b>t</b>wo<br>three<p>four</article><footer>x</footer>")),
        (2, "http://a.example/2", page(menu + "<article><p>Other</p><form>mail</form><div class=comments><p>Nice</div></article>")),
        (3, "http://a.example/3", page(menu + "<article><p>cut off")),
        (4, "http://b.example/1", page("<div>Same notice</div><div id=text><p>First text</p></div>")),
        (5, "http://b.example/2", page("<div>Same notice</div><div id=text><p>Second text</p><p>more</p></div>")),
        (6, None, None), (7, "http://c.example", ""), (8, None, "just < text"), (8, None, "just < text"),
    ]
    got = extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = {r.page_id: r.text for r in got}
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    assert text == {1: "Head & tail One two three four", 2: "Other", 3: "cut off", 4: "First text",
                    5: "Second text more", 6: "", 7: "", 8: "just < text"}


ARTICLE = "<article><h1>Head</h1><p>Main text</p></article>"


@pytest.mark.parametrize("page_html", [
    f"<body class='has-sidebar'>{ARTICLE}", ARTICLE.replace("<article>", "<article class='post comments-open'>"),
    f"<div style='overflow:hidden'>{ARTICLE}</div>", f"<div class=overflow-hidden>{ARTICLE}</div>",
    f"<html><head><title>no end of the head</title><body>{ARTICLE}", f"<svg />{ARTICLE}", f"<svg>{ARTICLE}", f"<form>{ARTICLE}</form><nav>Home</nav>",
    f"<header>Site</header>{ARTICLE.replace('<h1>Head</h1>', '<header><h1>Head</h1><p>by someone</p></header>')}",
    f"<div class='site-footer'>Firm</div>{ARTICLE}<div id=comments><article class=comment>Nice</article></div>",
    f"<p hidden>Not seen</p><div aria-hidden=false>{ARTICLE}</div>"])
def test_what_holds_the_article_is_kept_and_what_is_beside_it_goes(page_html):
    blocks = read_blocks(page_html)
    assert _article(page_html, fixed_texts(page_wrapper(blocks))) == "Head Main text"


def test_unmarked_siblings_have_places_of_their_own(spark):
    articles = [["First"], ["Second", "more"], ["Third"], ["Fourth", "and", "on"]]
    rows = [(k, "http://a.example", page("".join(f"<div>{t}</div>" for t in ["Site name", *texts, "Copyright"])))
            for k, texts in enumerate(articles)]
    got = extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {k: " ".join(texts) for k, texts in enumerate(articles)}


def test_alignment_makes_parts_optional_and_repeated():
    one, two = (page_wrapper(read_blocks(page(b))) for b in ("<h1>A</h1><p>x</p><p>y</p>", "<h1>A</h1><table><td>1</table><p>z</p>"))
    assert expression(align(one, two)) == "<html><body><h1>text</h1>(<table><td>text</td></table>)?(<p>#</p>)+</body></html>"


def odd_vectors():
    return [(9001, None), (9002, []), (9003, [0.0] * 8), (9004, [float("nan")] + [1.0] * 7), (9005, [None] + [1.0] * 7), (9006, [1.0, 2.0])]


def vectors(spark, matrix, odd):
    rows = [(k, [float(v) for v in x]) for k, x in enumerate(matrix)] + odd
    return spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, id int")


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(60, 8))
    matrix = np.concatenate([centres, centres[:30] + 0.05 * draw.normal(size=(30, 8)), np.tile(centres[:1], (40, 1))]).astype(np.float32)
    unit = matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    lowest = np.arange(len(unit))
    for _ in range(len(unit)):
        lowest = np.minimum(lowest, np.where(near, lowest[None], len(unit)).min(axis=1))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(vectors(spark, matrix, odd_vectors())).collect()}
    assert got == {k: (near[k].sum(), lowest[k], lowest[k] == k) for k in range(len(unit))} | {k: (0, k, True) for k, _ in odd_vectors()}


def test_near_vectors_are_found_across_many_regions(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "LARGEST_REGION", 20)
    draw = np.random.default_rng(8)
    matrix = np.repeat(draw.normal(size=(40, 12)), 5, axis=0) + draw.normal(scale=0.2, size=(200, 12))
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    got = {r.vec_id: r.n_links for r in near_duplicate_vectors(vectors(spark, matrix, [])).collect()}
    assert [got[k] for k in sorted(got)] == [int(n) - 1 for n in (unit @ unit.T >= 0.9).sum(axis=1)]


def test_near_vectors_are_found_across_lists_when_few_directions_vary(spark):
    draw = np.random.default_rng(6)
    spread = np.r_[np.ones(4), np.full(60, 0.02)]
    first = draw.normal(size=(300, 64)) * spread
    matrix = np.concatenate([first, first + 0.4 * draw.normal(size=first.shape) * spread]).astype(np.float32)
    unit = matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = {r.vec_id: r.n_links for r in near_duplicate_vectors(vectors(spark, matrix, [])).collect()}
    assert got == dict(enumerate(links))


def test_nearest_vectors_match_brute_force(spark):
    matrix = np.random.default_rng(5).integers(-3, 4, (300, 8)).astype(np.float32)
    matrix[~matrix.any(axis=1)] = 1
    table = vectors(spark, matrix, odd_vectors())
    got = nearest_vectors(table, F.col("vec_id") % 20 == 0, neighbours=5, visited_share=1.0).orderBy("query_id", "rank").collect()
    scores, ids = matrix.astype(float) @ matrix.T.astype(float), np.arange(300)
    want = [(q, rank + 1, k, scores[q, k]) for q in range(0, 300, 20)
            for rank, k in enumerate([k for k in np.lexsort((ids, -scores[q])) if k != q][:5])]
    assert [tuple(r) for r in got] == want
    assert nearest_vectors(table.where("vec_id > 9000 AND vec_id < 9006"), F.lit(True)).count() == 0


def test_cells_come_in_order_of_summed_nearness():
    first, second = np.array([0.1, 0.9, 0.4]), np.array([0.3, 0.2])
    want = sorted(range(6), key=lambda c: -(first[c // 2] + second[c % 2]))
    assert cells_by_nearness(first, second, np.ones(6), 6) == want and cells_by_nearness(first, second, np.ones(6), 2) == want[:2]


def test_subwords_equal_the_library_without_dropout_and_decode_with_it(spark):
    model = read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, token_ids string")
    plain = {r.doc_id: r.token_ids for r in encode_texts(rows, model, dropout=0.0).collect()}
    assert plain == {k: None if t is None else library.encode(t) for k, t in enumerate(TEXTS) if t is None or "▁" not in t} | {5: plain[5]}
    seeds = [decode_texts(encode_texts(rows, model, dropout=0.3, seed=s), model).orderBy("doc_id").collect() for s in (1, 1, 2)]
    assert all([r.decoded for r in got] == TEXTS for got in seeds)
    assert seeds[0] == seeds[1] and seeds[0][3].token_ids != seeds[2][3].token_ids


@pytest.mark.parametrize("dropout", [0.0, 1.0])
def test_dropout_limits(dropout):
    subwords = Subwords(read_model(), dropout)
    ids = np.frombuffer(subwords.encode(["words"])[0], np.int32).tolist()
    assert len(ids) == (6 if dropout else 1) and subwords.decode(ids) == "words"


@pytest.mark.parametrize("dropout", [0.0, 0.3])
def test_long_words_take_the_same_merges_as_short_ones(dropout):
    subwords = Subwords(read_model(), dropout, seed=3)
    rng = np.random.default_rng(1)
    words = [" " + "".join(rng.choice(list("aaeeinrst東京都は\U0001F40Eßx"), n)) for n in (1, 2, 40, 900)] + [" " + "the" * 200]
    assert [subwords._segment_long(word) for word in words] == subwords._segment_rows(words)


def test_a_word_of_320000_characters():
    subwords = Subwords(read_model(), 0.1)
    text = "internationalisation" * 16_000
    start = time.monotonic()
    ids = subwords.encode([text])[0]
    assert time.monotonic() - start < 30  # quadratic time would take minutes
    assert subwords.decode(np.frombuffer(ids, np.int32).tolist()) == text
