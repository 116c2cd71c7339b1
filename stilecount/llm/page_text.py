"""Main text of web pages, by wrappers inferred from the pages of each host.

A page is read as a stream of tokens, one for each run of text in a container,
named by the containers around it. Runs of the same group of tokens fold into one
repeated group. The distinct streams of a host are aligned one after another:
tokens that only one side has become optional groups, and a token keeps those of
its texts that both sides share. The result is a union-free regular expression,
the host's wrapper. Texts that all its pages share are fixed parts of the wrapper,
all others fill its slots. The container whose slots carry most text outside links
and side parts is the main part, and the text of every page is what stands in that
part's slots.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stilecount.llm.store import written

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|svg|iframe|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^<>\"'])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)|([^<]+|<)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_GAPS = re.compile(r"\s+")

CONTAINERS = frozenset(
    "html body div main article section nav header footer aside form fieldset ul ol dl table figure details dialog menu select button".split()
)
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th blockquote pre hr figcaption caption summary address".split())
# Containers that never hold main text; a header counts only outside the main part.
SIDE_TAGS = frozenset("nav footer aside form fieldset menu dialog select button".split())
# A container is a side part if one of its class, id or role names consists of these words alone.
SIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner sponsor sponsored promo cookie cookies consent notice notices alert popup modal "
    "menu nav navigation navbar breadcrumb breadcrumbs sidebar side footer masthead comment comments respond replies disqus "
    "share sharing social related recommended newsletter subscribe subscription login search pagination pager widget toolbar".split()
)
# Elements that are made for main text.
MAIN_TAGS = frozenset(("article", "main"))
# Streams of one host that a task aligns together.
BATCH = 200
# A text is fixed when at least this many different pages agree on it; two may just be edits of one another.
FIXED_PAGES = 3


@lru_cache(1 << 14)
def _label(tag: str, attributes: str) -> tuple[str, bool]:
    """A container's name with its class, id and role words, and whether it is a side part."""
    names = [[w for w in re.split(r"[^a-z]+", name) if w] for m in _NAMES.findall(attributes) for name in "".join(m).lower().split()]
    side = tag in SIDE_TAGS or any(name and SIDE_WORDS.issuperset(name) for name in names)
    return ".".join([tag, *sorted({w for name in names for w in name})]), side and tag not in ("html", "body")


class Container(NamedTuple):
    place: int
    tag: str
    label: str
    side: bool


def blocks(page: str) -> Iterator[tuple[tuple[Container, ...], str, int]]:
    """Every block of text in page order: (containers around it, text, characters outside links)."""
    path: list[Container] = []
    parts: list[str] = []
    linked, link = 0, False

    def close():
        text = _GAPS.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        return text

    for m in _TOKEN.finditer(page):
        raw, closing, tag, attributes, text = m.groups()
        if text is not None:
            parts.append(text)
            linked += len(text) * link
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            link = not closing
        elif tag in BLOCKS:
            if parts and (done := close()):
                yield tuple(path), done, max(len(done) - linked, 0)
            linked = 0
            if tag in CONTAINERS:
                if not closing:
                    path.append(Container(m.start(), tag, *_label(tag, attributes)))
                elif any(p.tag == tag for p in path):
                    while path.pop().tag != tag:
                        pass
    if parts and (done := close()):
        yield tuple(path), done, max(len(done) - linked, 0)


class Run(NamedTuple):
    path: str
    side: bool
    text: str
    weight: int

    @property
    def code(self) -> str:
        return blake2b(self.text.encode("utf-8", "replace"), digest_size=8).hexdigest()


def runs(page: str) -> list[Run]:
    """The texts of a page, blocks that follow each other in one container as one, with their characters outside links.

    A container that looks like a side part but holds most of the page's text is
    none, unless an article or main element stands outside the side parts.
    """
    found = list(blocks(page))
    held: Counter[Container] = Counter()
    for path, _, weight in found:
        for container in path:
            held[container] += weight
    named = any(w and any(c.tag in MAIN_TAGS for c in path) and not any(c.side for c in path) for path, _, w in found)
    total = sum(w for *_, w in found)
    sides = {c for c, w in held.items() if c.side and (named or 2 * w <= total)}
    out = []
    for path, group in groupby(found, key=lambda block: block[0]):
        texts, weights = zip(*(block[1:] for block in group))
        out.append(Run(">".join(c.label for c in path), not sides.isdisjoint(path), "\n".join(texts), sum(weights)))
    return out


class Token(NamedTuple):
    """A place for text: its containers, marks for repeated (``+``) and optional (``?``), the pages that
    have it, the texts all of these share, and whether they have others as well."""

    path: str
    marks: str
    pages: int
    texts: list[str]
    varied: bool

    @property
    def fixed(self) -> bool:
        return self.pages >= FIXED_PAGES and bool(self.texts)


def fold(tokens: list[Token], longest: int = 4) -> list[Token]:
    """Fold runs of the same group of up to ``longest`` tokens of one page into one group marked ``+``."""
    out: list[Token] = []
    for token in tokens:
        out.append(token)
        for size in range(1, longest + 1):
            tail, before = out[-size:], out[-2 * size : -size]
            if len(before) == size and [t.path for t in before] == [t.path for t in tail]:
                out[-2 * size :] = [x._replace(marks="+", texts=x.texts + y.texts) for x, y in zip(before, tail, strict=True)]
                break
    return out


def align(wrapper: list[Token], tokens: list[Token]) -> list[Token]:
    """Generalise ``wrapper`` so that it also matches ``tokens``: what only one has becomes optional (``?``)."""
    out = []
    for kind, i, j, k, n in SequenceMatcher(None, [t.path for t in wrapper], [t.path for t in tokens], autojunk=False).get_opcodes():
        if kind == "equal":
            for x, y in zip(wrapper[i:j], tokens[k:n], strict=True):
                both = sorted({*x.texts} & {*y.texts})
                varied = x.varied or y.varied or {*x.texts} != {*y.texts}
                out.append(Token(x.path, "".join(c for c in "+?" if c in x.marks + y.marks), x.pages + y.pages, both, varied))
        else:
            out += [t._replace(marks=t.marks.rstrip("?") + "?") for t in [*wrapper[i:j], *tokens[k:n]]]
    return out


def _within(path: str, outer: str) -> bool:
    return f"{path}>".startswith(f"{outer}>")


def main_part(weights: dict[str, float]) -> str:
    """The container paths that hold the main text, one a line, from each path's characters outside links and side parts.

    Article and main elements win, each with its own line unless it lies in another.
    Otherwise the innermost container with at least two thirds of all weight does.
    """
    if not weights:
        return ""
    inner: Counter[str] = Counter()
    for path, weight in weights.items():
        steps = path.split(">")
        for n in range(1, len(steps) + 1):
            inner[">".join(steps[:n])] += weight
    total = sum(weights.values())
    named = {p: w for p, w in inner.items() if re.split(r"[.]", p.rsplit(">", 1)[-1])[0] in MAIN_TAGS}
    if named and max(named.values()) >= 0.2 * total:
        chosen: list[str] = []
        for path in sorted(named, key=lambda p: (-named[p], len(p), p)):
            if named[path] and not any(_within(path, c) or _within(c, path) for c in chosen):
                chosen.append(path)
        return "\n".join(chosen)
    return max((p for p, w in inner.items() if 3 * w >= 2 * total), key=lambda p: (p.count(">"), p), default="")


def slots(wrapper: list[Token], weights: dict[str, float]) -> tuple[str, list[str]]:
    """The main part of a finished wrapper and its fixed texts (path and code), from the characters under each path.

    A text that all pages share stays if its container has texts of its own on some page: it is a heading
    or the like. If the fixed texts outweigh the slots, the pages are copies of one another and all their text counts.
    """
    filled = {t.path for t in wrapper if t.varied or not t.fixed}
    varying = {p: w for p, w in weights.items() if w and p in filled}
    if 2 * sum(varying.values()) < sum(weights.values()):
        return main_part({p: w for p, w in weights.items() if w}), []
    return main_part(varying), sorted({f"{t.path}={code}" for t in wrapper if t.fixed and t.path not in filled for code in t.texts})


def wrappers(pages: DataFrame, host: str, page: str) -> DataFrame:
    """(host, wrapper, main, fixed) for every host of ``pages``; pages without a host share one wrapper."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            streams, weights = {}, Counter()
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = [run for run in runs(value.as_py() or "") if not run.side]
                tokens = fold([Token(run.path, "", 1, [run.code], False) for run in found])
                streams[name, json.dumps([t._replace(texts=sorted({*t.texts})) for t in tokens])] = None
                for run in found:
                    weights[name, run.path] += run.weight
            names = [k[0] for k in [*streams, *weights]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array([k[1] for k in streams] + [None] * len(weights), pa.string()),
                 pa.array([None] * len(streams) + [k[1] for k in weights], pa.string()), pa.array([0.0] * len(streams) + [float(w) for w in weights.values()])],
                names=["host", "wrapper", "path", "weight"],
            )

    seen = written(
        pages.select(F.col(host).alias("host"), F.col(page).cast("string")).mapInArrow(read, "host string, wrapper string, path string, weight double"),
        "page-streams",
    )

    def join(table: pa.Table) -> pa.Table:
        streams = sorted(set(table["wrapper"].to_pylist()), key=lambda s: (-len(s), s))
        merged, *others = ([Token(*t) for t in json.loads(s)] for s in streams)
        for other in others:
            merged = align(merged, other)
        return pa.table({"host": pa.array(table["host"].to_pylist()[:1], pa.string()), "wrapper": [json.dumps(merged)]})

    level = seen.where("wrapper is not null").select("host", "wrapper").distinct()
    while True:
        most = level.groupBy("host").count().agg(F.max("count")).first()[0] or 0
        parts = -(-most // BATCH)
        level = level.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(max(parts, 1))))
        level = written(level.groupBy("host", "part").applyInArrow(join, "host string, wrapper string"), "page-wrappers")
        if parts <= 1:
            break

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [slots([Token(*t) for t in json.loads(w)], dict(x or [])) for w, x in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            main, fixed = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), main, fixed], names=["host", "wrapper", "main", "fixed"])

    weights = seen.where("path is not null").groupBy("host", "path").agg(F.sum("weight").alias("weight")).groupBy(F.col("host").alias("_host")).agg(
        F.map_from_entries(F.collect_list(F.struct("path", "weight"))).alias("weights"))
    joined = level.join(weights, F.col("host").eqNullSafe(F.col("_host")), "left").select("host", "wrapper", "weights")
    return joined.mapInArrow(choose, "host string, wrapper string, main string, fixed array<string>")


def main_text(page: str, main: str, fixed: frozenset[str] = frozenset()) -> str:
    """Texts in the slots of the main part joined by line breaks; all texts outside side parts if the page lacks that part."""
    found = [run for run in runs(page) if not run.side]
    inside = [run for run in found if not main or any(_within(run.path, part) for part in main.split("\n"))]
    if not inside:
        inside = [run for run in found if not any(p.split(".")[0] == "header" for p in run.path.split(">"))]
    return "\n".join(run.text for run in inside if not fixed or f"{run.path}={run.code}" not in fixed)


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """(key, url, text) for every row, with the main text of the whole page; null and empty pages give ''."""
    host = F.lower(F.regexp_extract(F.col(url), r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(page).cast("string").alias("page"), host.alias("host"))
    found = wrappers(rows, "host", "page").select(F.col("host").alias("_host"), "main", "fixed")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = zip(batch.column(2), batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True)
            texts = [main_text(p.as_py() or "", m or "", frozenset(f or ())) for p, m, f in parts]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=[key, url, "text"])

    kinds = [pages.schema[c].dataType.simpleString() for c in (key, url)]
    joined = rows.join(found, F.col("host").eqNullSafe(F.col("_host")), "left").select("key", "url", "page", "main", "fixed")
    return joined.mapInArrow(run, f"`{key}` {kinds[0]}, `{url}` {kinds[1]}, text string")
