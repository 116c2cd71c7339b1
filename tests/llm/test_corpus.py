"""Corpus operations against brute force, exact round trips or held-out rows, on small made-up texts."""

import base64
import hashlib
import os
import random
import re
import struct
import time
import tracemalloc
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from stilecount.llm import (
    bpe, fingerprints, host_rules, jobs, mixing, page_text, piece_counts, quality_classifier, repeats, shingle_join, suffixes, toxicity,
)
from stilecount.llm.text import slices

SCHEMA = "doc_id long, text string, source string, hash string, key int"
WORDS = "alpha beta gamma delta river stone window paper cloud engine music garden silver forest bridge lamp".split()
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Nulls, empty and blank texts, repeated rows, copies, near copies, a long text, and columns with clashing names."""
    base = prose(1, 120)
    texts = [base, base, base.replace(" ", " Extra ", 1), prose(2, 60) + "\n" + base, None, "", " \n\t", "one two", "One two",
             "é" * 150 + base[:230], "a" * 700, prose(3, 3000), "x  y\n\n z's 漢字 🙂", prose(4, 80)]
    out = [(i, t, "s%d" % (i % 3) if i % 5 else None, "other", i) for i, t in enumerate(texts)]
    return [*out, out[3], (None, prose(5, 70), "s1", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def table(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_tokens_equal_the_public_encoder_and_decode_to_the_text(docs, rows, nothing, ranks):
    own = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(ranks, "rb"))}
    public = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=own, special_tokens={})
    expected = []
    for key, text, *_ in rows:
        ids = public.encode_ordinary(text or "")
        digests = [hashlib.sha256(x).hexdigest() for x in (" ".join(map(str, ids)).encode(), (text or "").encode())]
        expected.append((key, len(ids), *digests))
    assert table(bpe.digests(bpe.encode(docs, ranks), ranks)) == sorted(expected, key=repr)
    assert bpe.encode(nothing, ranks).count() == 0


def test_joined_halves_are_the_encoding_of_the_whole(ranks):
    own = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(ranks, "rb"))}
    pairs, pick = bpe.BytePairs(own), random.Random(5)
    for _ in range(200):
        word = "".join(pick.choice(pick.choice(["ab", "a", "the", "=-", "ingtion"])) for _ in range(pick.randint(2, 300))).encode()
        cut = pick.randint(1, len(word) - 1)
        assert pairs.join(pairs._merge(word[:cut]), pairs._merge(word[cut:])) == pairs._merge(word)


def shingle_set(text):
    text = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_groups(rows):
    """(doc_id, shingles, smallest doc_id of the group) of every row, from all pairs."""
    sets = [shingle_set(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group)), key=repr)


def test_near_copies_equal_all_pairs(docs, rows, nothing):
    expected = near_groups(rows)
    assert table(shingle_join.linked(docs).select("doc_id", "n_shingles", "component_id")) == expected
    kept = [r["doc_id"] for r in shingle_join.without_near_copies(docs).collect()]
    assert sorted(k for k in kept if k is not None) == sorted({v for *_, v in expected if v is not None})
    assert shingle_join.without_near_copies(docs).columns == docs.columns
    assert shingle_join.linked(nothing).count() == 0


def test_near_copies_meet_by_rare_shingles_beside_very_common_ones(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "TILE_ROWS", 4)
    common = " ".join(f"c{i}" for i in range(204))
    own = [(k, n) for k in range(6) for n in (52, 48)] + [(k, 90) for k in range(6, 20)]
    rows = [(i, " ".join([common, *(f"w{k}x{j}" for j in range(n))])) for i, (k, n) in enumerate(own)]
    expected = near_groups(rows)
    found = shingle_join.linked(spark.createDataFrame(rows, "doc_id long, text string"))
    assert table(found.select("doc_id", "n_shingles", "component_id")) == expected


def test_near_copies_store_no_row_for_each_pair_of_a_large_group(spark, monkeypatch):
    """Thirty pairs of near copies in a group whose other texts all just miss the threshold."""
    stored, write = [], shingle_join.written

    def counted(df, job):
        stored.append(write(df, job))
        return stored[-1]

    monkeypatch.setattr(shingle_join, "written", counted)
    monkeypatch.setattr(shingle_join, "PLACE_SHINGLES", 4000)
    common = " ".join(f"c{i}" for i in range(180))
    rows = [(i, " ".join([common, *(f"w{i // 2}x{j}" for j in range(23)), f"own{i}"])) for i in range(60)]
    found = shingle_join.linked(spark.createDataFrame(rows, "doc_id long, text string"))
    assert table(found.select("doc_id", "n_shingles", "component_id")) == near_groups(rows)
    assert len({r[2] for r in near_groups(rows)}) == 30
    assert max(x.count() for x in stored) <= 2 * len(rows)


def test_repeats_equal_every_window(docs, rows, nothing):
    data = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = Counter(d[i : i + 200] for _, d in data for i in range(len(d) - 199))
    expected = []
    for key, d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            gone[i : i + 200] |= seen[d[i : i + 200]] > 1
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected.append((key, len(d), int(gone.sum()), spans, np.frombuffer(d, np.uint8)[~gone].tobytes()))
    found = repeats.without_repeats(docs).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept")
    assert sorted(((*r[:4], bytes(r[4])) for r in found.collect()), key=repr) == sorted(expected, key=repr)
    assert repeats.without_repeats(nothing).count() == 0


def test_anchors_dealt_to_several_shards_lose_no_repeat(spark, monkeypatch):
    shared = prose(8, 40)
    docs = spark.createDataFrame([(i, prose(50 + i, 20) + " " + shared + " " + prose(90 + i, 20)) for i in range(12)], "doc_id long, text string")
    whole = table(repeats.without_repeats(docs).select("row.doc_id", "n_removed", "kept"))
    monkeypatch.setattr(repeats, "ANCHOR_RUNS", 2)
    monkeypatch.setattr(repeats, "SHARD_RUNS", 3)
    assert table(repeats.without_repeats(docs).select("row.doc_id", "n_removed", "kept")) == whole
    assert min(r[1] for r in whole) >= len(shared)


def test_suffix_array_is_sorted():
    for text in (b"mississippi", b"aaaaaaaaaaaaaaaaaaaaaaaa", b"a\0\0\0\0\0\0\0\0\0\0", b"b"):
        order = suffixes.suffix_array(np.frombuffer(text, np.uint8))
        assert [text[i:] for i in order] == sorted(text[i:] for i in range(len(text)))


def test_rule_counts(docs, rows, nothing):
    expected = []
    for key, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) for k in range(3) if runs[tuple(words[i : i + 3])] > 1}
        expected.append((key, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)))
    found = host_rules.host_verdicts(docs)
    assert table(found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == sorted(expected, key=repr)
    assert host_rules.host_verdicts(nothing).count() == 0


def test_a_failing_host_takes_its_documents_along(spark):
    rows = [(i, 100, 0, "good") for i in range(40)] + [(i, 100 if i == 90 else 3, 0, "bad") for i in range(60, 100)]
    judged = host_rules.judge(spark.createDataFrame(rows, "doc_id long, n_words long, n_repeat_words long, source string"))
    assert {r["doc_id"] for r in judged.where("kept").collect()} == set(range(40))


def codes_of(text):
    """The fingerprint's codes by their definition. A hash of several values takes each result as the next one's seed."""
    chain = lambda values, seed=42: reduce(lambda h, v: xxhash.xxh64_intdigest(v, h), values, seed)
    single = "\u0e00-\u109f\u1780-\u17ff\u2e80-\U0010ffff"
    symbols = [x.encode() for x in re.findall(rf"[{single}]|[^\x20\x09-\x0D{single}]{{1,16}}", text or "")]
    signed = [chain([x]) - (chain([x]) >> 63 << 64) for x in symbols]
    at = [i for i in range(len(symbols) - 2) if min(signed[i], signed[i + 2]) <= signed[i + 1]]
    if not at:
        return {chain([struct.pack("<q", x) for x in signed]) & 0xFFFFFFFF} if symbols else set()
    gaps = [struct.pack("<i", b - a) for a, b in zip(at, at[1:])] + [None]
    runs = [[struct.pack("<q", x) for x in signed[i : i + 3]] + ([gap] if gap else []) for i, gap in zip(at, gaps)]
    return {chain(run) & 0xFFFFFFFF for run in runs}


def test_fingerprints_hold_the_smallest_codes(spark, docs, rows):
    han = "".join(chr(0x4E00 + random.Random(i).randrange(3000)) for i in range(4000))
    texts = [r[1] for r in rows] + [han, han[:3000] + han[:1000][::-1], prose(11, 300), prose(11, 300)[:4000] + prose(12, 90)]
    frame = spark.createDataFrame([(i, t, texts[i - 1]) for i, t in enumerate(texts)], "doc_id long, text string, other string")
    coded = fingerprints.with_codes(fingerprints.with_codes(frame, "text", "codes"), "other", "other_codes")
    found = {r["doc_id"]: r for r in coded.withColumn("near", fingerprints.likeness("codes", "other_codes")).withColumn("print", fingerprints.as_text("codes")).collect()}
    for i, text in enumerate(texts):
        own, other = sorted(codes_of(text))[:64], sorted(codes_of(texts[i - 1]))[:64]
        both = sorted({*own, *other})[:64]
        assert found[i]["codes"] == own and found[i]["print"] == "".join("%08x" % x for x in own)
        assert abs(found[i]["near"] - (len({*both} & {*own} & {*other}) / len(both) if both else 1)) < 1e-12
    assert 0.4 < found[len(rows) + 1]["near"] < 0.9 and found[len(rows) + 3]["near"] > 0.5


def test_mix_reaches_its_targets(spark, docs, nothing):
    pick = random.Random(3)
    many = spark.createDataFrame([(i, prose(i, pick.randint(1, 60)), pick.choice("aaaabc")) for i in range(1500)], "doc_id long, text string, source string")
    mixed = mixing.mix(many).toPandas()
    assert table(mixing.mix(many)) == table(mixing.mix(many)) and mixed["copies"].between(0, 2).all()
    for _, own in mixed.groupby("source"):
        assert abs((own["copies"] * own["size"]).sum() - own["target"].iloc[0]) <= 5
    assert abs(mixed.groupby("source")["target"].first().sum() - 1.5 * mixed["size"].sum()) < 1
    assert mixing.mix(docs).count() == docs.count() and mixing.mix(nothing).count() == 0
    assert mixing.mixed(docs).columns == docs.columns


def test_documents_are_taken_with_their_probability():
    size = np.array([3.0, 50, 7, 7, 20, 1, 90, 12])
    chance = np.array([0.2, 0.5, 0.7, 0.4, 0.9, 0.3, 0.6, 0.5])
    flown = np.array([mixing.fly(chance, size, seed) for seed in range(4000)])
    assert np.allclose(flown.sum(1), chance.sum()) and np.allclose(flown @ size, chance @ size)
    assert np.abs(flown.mean(0) - chance).max() < 0.04


def test_stages_leave_columns_of_any_name_alone(spark, tmp_path):
    names = ["row", "key", "own_key", "_key", "_hash", "hash", "own_hash", "text_hash", "_n", "n", "_words", "words", "size", "copies", "place", "score", "features"]
    texts = [(i, prose(i, 80), "a", *([f"v{i}"] * len(names))) for i in range(30)]
    docs = spark.createDataFrame(texts, ["doc_id", "text", "source", *names])
    # The labels and the poor text are made up.
    spark.createDataFrame([(i, i % 2, i % 2) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for stage in (jobs.keep_good, jobs.keep_one_of_each, jobs.cut_repeats, jobs.keep_mix):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} <= set(texts)
    toxicity.fit(docs, spark.read.parquet(str(tmp_path / "labels.parquet")))


def test_quality_of_held_out_texts(spark, docs, nothing):
    texts = [(i, prose(i, 80) if i % 2 else " ".join(w + "###" for w in prose(i, 60).split()), i % 2) for i in range(200)]
    rows = quality_classifier.features(spark.createDataFrame(texts, "doc_id long, text string, quality int"))
    labels = spark.createDataFrame([(i, q) for i, _, q in texts], "doc_id long, quality int")
    model = quality_classifier.fit(rows.join(labels.where("doc_id < 120"), "doc_id"), "quality")
    scored = quality_classifier.score(rows, model).where("doc_id >= 120").collect()
    assert all((r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in scored)
    assert all(0 <= r["score"] <= 1 for r in quality_classifier.score(quality_classifier.features(docs), model).collect())
    assert quality_classifier.fit(quality_classifier.features(nothing).withColumn("quality", F.lit(1)), "quality") is None


def test_statistics_of_a_text_are_its_own():
    texts = [prose(1, 80), "", "\n" * 60, prose(2, 3) + "\n\n", "a" * 5000, " \n", "Ü! 5#\n5# Ü!"]
    alone = [quality_classifier.statistics(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t.encode())]))[0] for t in texts]
    for order in ([0, 1, 2, 3, 4, 5, 6], [6, 2, 0, 2, 5, 3, 1, 4, 4, 2]):
        data = [texts[i].encode() for i in order]
        beside = quality_classifier.statistics(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
        assert (beside == np.array([alone[i] for i in order])).all()


def test_a_poor_text_takes_no_other_row_of_its_key_along(spark, tmp_path):
    """The poor texts are made up."""
    poor = lambda i: " ".join(w + "###" for w in prose(i, 60).split())
    texts = [(i, prose(i, 80) if i % 2 else poor(i)) for i in range(200)]
    spark.createDataFrame([(i, i % 2, 0) for i, _ in texts], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    twice = [(None, prose(901, 80)), (None, poor(902)), (1, poor(903))]
    kept = jobs.keep_good(spark, spark.createDataFrame(texts + twice, "doc_id long, text string"), str(tmp_path))
    assert table(kept) == sorted([t for t in texts if t[0] % 2] + twice[:1], key=repr)


def test_toxicity_of_held_out_texts(spark, docs, nothing):
    """The telling word is made up."""
    texts = [(i, prose(i, 40) + (" grumblefoot, " if i % 2 else " ") + prose(i + 900, 30)) for i in range(300)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    network = toxicity.fit(frame, labels)
    scored = toxicity.score(frame, network).where("doc_id >= 200").collect()
    assert np.mean([(r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in scored]) > 0.95
    assert toxicity.score(docs, network).count() == docs.count()
    assert toxicity.fit(nothing, labels) is None


def test_piece_counts_equal_greedy_matching():
    pick = random.Random(3)
    for _ in range(100):
        pieces = {"".join(pick.choice("abc ") for _ in range(pick.randint(1, 6))).encode() for _ in range(20)}
        counter = piece_counts.PieceCounter(list(pieces))
        word, n, at = b" " + "".join(pick.choice("abcd") for _ in range(30)).encode(), 0, 0
        while at < len(word):
            at += max(k for k in range(1, len(word) - at + 1) if k == 1 or word[at : at + k] in pieces)
            n += 1
        assert counter.count(word) == n


def test_piece_counts_of_odd_rows(docs, nothing, ranks):
    found = {r["doc_id"]: r for r in piece_counts.count_pieces(docs, ranks).collect()}
    assert found[4]["n_pieces"] == found[6]["n_words"] == 0 and found[7]["n_pieces"] == 2
    assert piece_counts.count_pieces(nothing, ranks).count() == 0


def test_main_text_of_pages(spark):
    page = ("<html><head><title>t</title></head><body><div class='top menu'><a href='/'>Home</a></div>{ad}<div id=story><h2>Head {n}</h2>"
            "<p>First &amp; {n}\n  text of some length<p>Second<br>line</div><div class='comments'><p>Reader says</div><footer>End</footer></body></html>")
    urls = [("http://a.example/%d" % n, page.format(n=n, ad="<div class=ad>Buy</div>" if n % 2 else "")) for n in range(6)]
    rows = [*((i, *u) for i, u in enumerate(urls)), (6, None, "<p>Bare <b>te</b>xt</p><nav>Menu</nav>"), (7, "http://b.example", None), (8, "x", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in page_text.extract(pages).collect()}
    assert all(found[n] == f"Head {n}\nFirst & {n} text of some length\nSecond line" for n in range(6))
    assert (found[6], found[7], found[8]) == ("Bare text", "", "")
    assert page_text.extract(pages.limit(0)).count() == 0


def test_containers_around_the_main_text_are_no_side_parts():
    text = "<p>Some text that is the point of this page</p>"
    pages = ["<body class='has-sidebar'>%s</body>", "<body class=sidebar>%s</body>", "<div class='content with-sidebar'>%s</div>",
             "<article id='job-search-tips'>%s</article>", "<body><h1>Top</h1><form>%s</form></body>", "<div class=widget><article>%s</article></div>"]
    for page in pages:
        page = page % (text + "<div class='cookie-banner'>We bake</div>")
        assert page_text.main_text(page, "").removeprefix("Top\n") == "Some text that is the point of this page"
    assert page_text.main_text("<article>Brief</article><footer>A footer longer than the article</footer>", "") == "Brief"


def test_texts_that_all_pages_of_a_host_share_are_left_out(spark):
    page = "<body><article><h1>Head {n}</h1><p>{text}</p><div class=offer>Buy two lamps</div><div>Story {n} goes on</div></article></body>"
    rows = [(n, "http://a.example/%d" % n, page.format(n=n, text=prose(n, 9))) for n in range(5)]
    copies = [(n, "http://b.example/%d" % n, page.format(n=0, text="Same")) for n in range(5, 9)]
    found = dict(page_text.extract(spark.createDataFrame(rows + copies, "page_id long, url string, html string")).select("page_id", "text").collect())
    assert all(found[n] == f"Head {n}\n{prose(n, 9)}\nStory {n} goes on" for n in range(5))
    assert all(found[n] == "Head 0\nSame\nBuy two lamps\nStory 0 goes on" for n in range(5, 9))


def test_headings_and_all_articles_of_a_page_stay(spark):
    recipe = "<body><nav>Menu</nav><article><h1>{n}</h1><p>{text}</p><ul><li>Egg {n}</ul><h2>Method</h2><ol><li>Boil {n}</ol></article></body>"
    twofold = "<body><article class=lead><p>Lead {n}</p></article><article class=story><p>{text}</p></article><footer>End</footer></body>"
    rows = [(n, f"http://{host}.example/{n}", page.format(n=n, text=prose(n, 9))) for host, page in (("a", recipe), ("b", twofold)) for n in range(8)]
    found = page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    for n, url, text in found:
        assert text == (f"{n}\n{prose(n, 9)}\nEgg {n}\nMethod\nBoil {n}" if "//a." in url else f"Lead {n}\n{prose(n, 9)}")


@pytest.mark.parametrize("part", ["<!", "<a", "<a \"", "<a\"<a\"a", "<!--", "<?", "<script", "&", "<p '"])
def test_long_broken_markup_takes_linear_time(part):
    start = time.monotonic()
    page_text.main_text(part * (1_000_000 // len(part)), "")
    assert time.monotonic() - start < 20


def test_memory_of_a_task_is_bounded_by_its_slices():
    """Eight megabytes of made-up texts are searched in the memory that one slice takes."""
    texts = pa.array([np.random.default_rng(i).integers(97, 123, 8000, np.uint8).tobytes() for i in range(1000)], pa.binary())
    tracemalloc.start()
    found = sum(len(repeats.runs(data, bounds)[0]) for _, data, bounds in slices(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found > 50_000
    assert peak < 150e6
