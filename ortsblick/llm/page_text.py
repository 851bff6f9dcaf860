"""Main text of web pages through wrappers learnt per host.

The pages of a host come from few templates.  Each page is a stream of tags and text
slots; the streams of a host are aligned one after another into a union-free regular
expression, its wrapper: where a page lacks or adds something, that part becomes
optional, where something comes again, it becomes a repeated group, and where the text
differs, a text slot.  Where pages don't mark their article, it's what stands in other
places than the texts that the wrapper has fixed.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from difflib import SequenceMatcher
from functools import reduce
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ortsblick.llm.shared import stored, table

#: Wrappers are sent to all tasks up to this many characters, joined by a shuffle beyond.
BROADCAST_CHARACTERS = 32_000_000
#: Partial wrappers of one host that a first merging step takes together.
MERGE_GROUPS = 256
#: Hosts whose wrappers a task holds at a time before it passes them on.
HELD_HOSTS = 5000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    # What these hold is no markup, up to their end tag; the others are skipped only if they have one.
    r"|<(script|style|iframe|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(?:svg|math)\b[^>]*/>|<(noscript|template|svg|math|object|select)\b[^>]*>.*?</\2\s*>"
    r"|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^\"'>])*)(?:>|\Z)|[^<]+|<", re.S | re.I)
_ATTRIBUTE = re.compile(r"([^\s\"'=<>/]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

_BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
_EMPTY = frozenset("hr".split())
#: Tags that an opening tag of the same group ends, up to the nearest container.
_ENDED_BY = {"p": _BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}}
_ASIDE_TAGS = frozenset("nav aside header footer form button menu dialog".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer form gdpr login menu modal nav navbar navigation newsletter notice "
    "popup promo promotion related replies respond search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split())
#: Words of class names that tell how an element stands to a part, not that it's the part.
_STATE_WORDS = frozenset("active closed disabled enabled free has hidden is no not off on open with without".split())
_ARTICLE_TAGS = frozenset(["article", "main"])
_HEADLINES = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])


def _names_aside(name: str) -> bool:
    """Whether a class, id or role like ``site-footer`` or ``comment_list`` names a part beside the article."""
    words = [word for word in re.split(r"[^a-z]+", name) if word]
    return bool(words) and not _STATE_WORDS.intersection(words) and (words[0] in _ASIDE_WORDS or words[-1] in _ASIDE_WORDS)


def _key(tag: str, attributes: str) -> str:
    """Name of a node in a wrapper: the tag, marked ``!`` if it's beside the article and ``*`` if it's the article."""
    if tag in ("html", "body"):
        return tag
    values = {name.lower(): value.strip("\"'") for name, value in reversed(_ATTRIBUTE.findall(attributes))}
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).lower().split()
    aside = _ASIDE_WORDS.intersection(names) if tag in _ARTICLE_TAGS else any(map(_names_aside, names))
    if tag in _ASIDE_TAGS or aside or "hidden" in values or _UNSEEN.search(values.get("style", "")):
        return f"!{tag}"
    return f"*{tag}" if tag in _ARTICLE_TAGS or "main" in names or "main-content" in names else tag


_known_keys: dict[tuple[str, str], str] = {}


def _cached_key(tag: str, attributes: str) -> str:
    if len(_known_keys) > 4096:
        _known_keys.clear()
    key = _known_keys.get((tag, attributes))
    if key is None:
        key = _known_keys[tag, attributes] = _key(tag, attributes)
    return key


def _with_article_kept(blocks: list) -> list:
    """The blocks without the marks of nodes that hold the article, if every article lies in such nodes."""
    holders = set()
    for path, _ in blocks:
        article = next((k for k, (key, _) in enumerate(path) if key[0] == "*"), None)
        if article is not None:
            around = [node for node in path[:article] if node[0][0] == "!"]
            if not around:
                return blocks
            holders.update(around)
    return [(tuple((node[0][1:], node[1]) if node in holders else node for node in path), text) for path, text in blocks]


def read_blocks(page: str) -> list[tuple[tuple[tuple[str, int], ...], str]]:
    """The text blocks of a page in order, each with the path of nodes (key, place in the page) around it.

    Unclosed and stray tags are put right as browsers do; scripts, styles, comments and
    titles are left out.  Inline tags don't split a block, line breaks are white space.
    """
    path, texts, blocks = [], [], []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            blocks.append((tuple(node for _, node in path), text))
        texts.clear()

    for match in _TOKEN.finditer(page):
        token, tag = match[0], match[4]
        if tag is None:
            if token[0] != "<" or token == "<":
                texts.append(token)
            continue
        tag = tag.lower()
        if tag == "br":
            texts.append(" ")
        if tag not in _BLOCKS:
            continue
        end_block()
        if match[3]:
            depth = next((k for k in range(len(path) - 1, -1, -1) if path[k][0] == tag), None)
            if depth is not None:
                del path[depth:]
            continue
        while path and tag in _ENDED_BY.get(path[-1][0], ()):
            path.pop()
        if tag not in _EMPTY:
            path.append((tag, (_cached_key(tag, match[5]), match.start())))
    end_block()
    return _with_article_kept(blocks)


# A wrapper node is [key, optional, repeated, text, children].  Text slots are nodes of their own with
# the key "#"; their text is "*" where texts differ, else [checksum, page]: the checksum of the only
# text and of the only page that has it, 0 if different pages share it.


def page_wrapper(blocks: list[tuple[tuple[tuple[str, int], ...], str]]) -> list:
    """The wrapper of a single page, with a node for every place."""
    root = ["", False, False, None, []]
    page = zlib.crc32("\n".join(text for _, text in blocks).encode()) or 1
    last: list[tuple[tuple[str, int], list]] = []
    for path, text in blocks:
        shared = next((k for k, (a, b) in enumerate(zip(path, last, strict=False)) if a != b[0]), min(len(path), len(last)))
        del last[shared:]
        for place in path[shared:]:
            node = [place[0], False, False, None, []]
            (last[-1][1] if last else root)[4].append(node)
            last.append((place, node))
        (last[-1][1] if last else root)[4].append(["#", False, False, [zlib.crc32(text.encode()), page], []])
    return root


def _fixed(node: list) -> object:
    """What a node without varying text holds; equal to nothing else if text varies."""
    if node[3] is not None:
        return object() if node[3] == "*" else node[3][0]
    return (node[0], *map(_fixed, node[4]))


def _optional(nodes: list[list]) -> list[list]:
    return [[node[0], True, *node[2:]] for node in nodes]


def _folded(nodes: list[list]) -> list[list]:
    """The nodes with neighbours of the same key made one repeated node."""
    folded: list[list] = []
    for _, run in groupby(nodes, key=lambda node: node[0]):
        first, *more = run
        node = reduce(align, more, first)
        folded.append([*node[:2], node[2] or bool(more), *node[3:]])
    return folded


def _matched(mine: list[list], theirs: list[list], marks: tuple[list, list], between) -> list[list]:
    """Align nodes with equal marks, in order, and what lies before, between and after them by ``between``."""
    nodes, i, j = [], 0, 0
    for a, b, size in SequenceMatcher(None, *marks, autojunk=False).get_matching_blocks():
        nodes += between(mine[i:a], theirs[j:b])
        nodes += map(align, mine[a:a + size], theirs[b:b + size])
        i, j = a + size, b + size
    return nodes


def _by_key(mine: list[list], theirs: list[list]) -> list[list]:
    """Align nodes place by place; where their number differs, neighbours of the same key are repeats."""
    if not mine or not theirs:
        return _optional(mine or theirs)
    keys = [node[0] for node in mine], [node[0] for node in theirs]
    if keys[0] == keys[1]:
        return list(map(align, mine, theirs))
    mine, theirs = _folded(mine), _folded(theirs)
    return _matched(mine, theirs, ([node[0] for node in mine], [node[0] for node in theirs]),
                    lambda a, b: _optional(a) + _optional(b))


def align(wrapper: list, other: list) -> list:
    """One wrapper that matches what either of two with the same key matches."""
    text = wrapper[3]
    if text is not None:
        same = "*" not in (text, other[3]) and text[0] == other[3][0]
        text = [text[0], text[1] if text[1] == other[3][1] else 0] if same else "*"
    # Texts that both have fixed hold their places; the rest is aligned between them.
    children = _matched(wrapper[4], other[4], (list(map(_fixed, wrapper[4])), list(map(_fixed, other[4]))), _by_key)
    return [wrapper[0], wrapper[1] or other[1], wrapper[2] or other[2], text, children]


def expression(wrapper: list) -> str:
    """The wrapper as a readable regular expression; ``#`` is a text slot."""
    inner = "".join(map(expression, wrapper[4]))
    if not wrapper[0]:
        return inner
    tag = wrapper[0].lstrip("!*")
    whole = f"<{tag}>{inner}</{tag}>" if wrapper[3] is None else "#" if wrapper[3] == "*" else "text"
    return f"({whole}){'*' if wrapper[1] and wrapper[2] else '+' if wrapper[2] else '?'}" if wrapper[1] or wrapper[2] else whole


def fixed_texts(wrapper: list) -> tuple[frozenset, bool]:
    """Path and checksum of the texts that different pages share in one place, and whether the host marks articles."""
    fixed, marked = set(), False

    def walk(node: list, path: tuple[str, ...], inside: bool) -> None:
        nonlocal marked
        if node[0][:1] == "!":
            return
        inside |= node[0][:1] == "*"
        if node[3] is not None:
            marked |= inside
            if node[3] != "*" and node[3][1] == 0:
                fixed.add((path, node[3][0]))
        for child in node[4]:
            walk(child, path if child[0] == "#" else (*path, child[0]), inside)

    walk(wrapper, (), False)
    return frozenset(fixed), marked


def _host(url):
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def _merge(frames):
    """Partial wrappers of the hosts in a stream of pages."""
    held: dict[str, list] = {}
    for frame in frames:
        for host, page in zip(frame["host"], frame["html"], strict=True):
            wrapper = page_wrapper(read_blocks(page))
            known = held.get(host)
            held[host] = wrapper if known is None else align(known, wrapper)
            if len(held) > HELD_HOSTS:
                yield _as_frame(held)
                held = {}
    yield _as_frame(held)


def _as_frame(held: dict[str, list]) -> pd.DataFrame:
    return pd.DataFrame({"host": list(held), "wrapper": [json.dumps(w, separators=(",", ":")) for w in held.values()]},
                        dtype=object)


def _merge_group(frame: pd.DataFrame) -> pd.DataFrame:
    wrappers = map(json.loads, sorted(frame["wrapper"]))
    merged = next(wrappers)
    for wrapper in wrappers:
        merged = align(merged, wrapper)
    return _as_frame({frame["host"].iloc[0]: merged})


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper`` of every host in ``pages`` (``host``, ``html``).

    Every task aligns its own pages and passes on one wrapper per host, so neither a
    host with a third of all pages nor long pages meet in one task.
    """
    partial = pages.where("html IS NOT NULL").mapInPandas(_merge, "host string, wrapper string")
    for groups in (MERGE_GROUPS, 1):
        partial = (partial.distinct().withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(groups)))
                   .groupBy("host", "part").applyInPandas(_merge_group, "host string, wrapper string"))
    return partial


def _is_beside(path: tuple[str, ...]) -> bool:
    """Whether a block is no part of the article; of an article's own header, headlines are."""
    for k, key in enumerate(path):
        if key[0] == "!":
            own_headline = key == "!header" and any(x[0] == "*" for x in path[:k]) and _HEADLINES.intersection(path[k:])
            if not own_headline:
                return True
    return False


def _article(page: str | None, fixed_of_host: tuple[frozenset, bool] | None) -> str:
    """The marked article, else all text outside menus, notices and the like that isn't fixed for the host."""
    if page is None or fixed_of_host is None:
        return ""
    blocks = [(tuple(key for key, _ in path), text) for path, text in read_blocks(page)]
    blocks = [(path, text) for path, text in blocks if not _is_beside(path)]
    inside = [text for path, text in blocks if any(key[0] == "*" for key in path)]
    fixed, marked = fixed_of_host
    found = inside if marked else [text for path, text in blocks if (path, zlib.crc32(text.encode())) not in fixed]
    # A page unlike the rest of its host is read by its own structure.
    return " ".join(found or inside or [text for _, text in blocks])


def extract_articles(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                     html_column: str = "html") -> DataFrame:
    """Main text of every page.

    Returns ``page_id``, ``url``, ``text``, ``n_chars`` and ``host``.  Blocks of the
    article are joined by one space, with character references decoded and white space
    inside a block made one space.  Null or empty pages give an empty text; pages
    without a url share one wrapper; repeated rows are read alike.
    """
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"),
                        _host(F.col(url_column)).alias("host"), F.col(html_column).alias("html"))
    wrappers = stored(host_wrappers(rows.select("host", "html")), "host-wrappers")
    if (wrappers.agg(F.sum(F.length("wrapper"))).first()[0] or 0) <= BROADCAST_CHARACTERS:
        wrappers = F.broadcast(wrappers)

    @F.pandas_udf("string")
    def article(page: pd.Series, wrapper: pd.Series) -> pd.Series:
        known = {w: fixed_texts(json.loads(w)) for w in wrapper.dropna().unique()} | {None: None}
        return pd.Series([_article(p, known[w]) for p, w in zip(page, wrapper, strict=True)], dtype=object)

    return (rows.join(wrappers, "host", "left").select("page_id", "url", article("html", "wrapper").alias("text"), "host")
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "host"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return extract_articles(table(spark, folder, "pages"))
