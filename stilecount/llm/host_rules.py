"""Quality rules on documents, with a verdict on each host from the failures of its documents.

Each document is counted and tested on its own. A host's failure rate is shrunk
towards the other hosts' with a beta prior fitted to all hosts' rates, so a host
of few documents is not judged by them alone. Documents of a host whose shrunk
rate is too high go with it. Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stilecount.llm.store import written

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# A document needs this many words, and at most this share of them (in percent) in repeated runs of three.
LEAST_WORDS = 50
MOST_REPEATED = 50
# A host goes when more than this share of its documents would fail.
MOST_FAILING = 0.6


def counts(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Per row: key, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words; null texts count 0.

    Runs of three words are found by sorting their hashes with the position in the
    low bits, so a text of n words takes n log n steps; about 45 bits of each hash
    remain, enough to tell the runs of one text apart.
    """
    base = docs.select(F.col(key).alias("key"), F.col(host).alias("host"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    split = base.select(
        "key", "host",
        F.array_remove(F.split("text", WORD_BREAK), "").alias("words"),
        (F.length("text") - F.length(F.regexp_replace("text", f"[{SYMBOLS}]+", ""))).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    runs = split.select(
        "key", "host", "n_symbols",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("cast(ceil(log2(size(words) + 1)) as int)").alias("bits"),
        F.expr(
            "sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) ->"
            " shiftleft(xxhash64(w, words[i + 1], words[i + 2]), cast(ceil(log2(size(words) + 1)) as int)) | i))"
        ).alias("runs"),
    )
    repeated = runs.withColumn("at", F.expr(
        "sort_array(transform(filter(runs, (x, i) ->"
        " shiftrightunsigned(x, bits) <=> shiftrightunsigned(get(runs, i - 1), bits)"
        " or shiftrightunsigned(x, bits) <=> shiftrightunsigned(get(runs, i + 1), bits)),"
        " x -> x & (shiftleft(1L, bits) - 1)))"
    ))
    covered = F.expr("aggregate(transform(at, (x, i) -> least(3L, coalesce(get(at, i + 1) - x, 3L))), 0L, (n, x) -> n + x)")
    return repeated.select(
        F.col("key").alias(key), F.col("host").alias(host), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        covered.alias("n_repeat_words"),
    )


def judge(counted: DataFrame, host: str = "source", most_failing: float = MOST_FAILING) -> DataFrame:
    """Add base_failed (the document's own rules), host_rate (shrunk) and kept.

    Null hosts are one host. The prior's strength comes from how much the hosts'
    rates differ beyond chance; hosts that all fail alike share one rate.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    tested = counted.withColumn("base_failed", failed)
    hosts = tested.groupBy(F.col(host).alias("_host")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("base_failed").cast("long")).alias("_bad")
    )
    rate = F.col("_bad") / F.col("_n")
    mean, spread, chance = hosts.agg(
        F.sum("_bad") / F.sum("_n"), F.var_pop(rate), F.avg(rate * (1 - rate) / F.col("_n"))
    ).first()
    mean = min(max(mean or 0.0, 1e-6), 1 - 1e-6)
    between = max((spread or 0.0) - (chance or 0.0), 1e-6)
    strength = max(mean * (1 - mean) / between - 1, 1.0)
    shrunk = hosts.select("_host", ((F.col("_bad") + mean * strength) / (F.col("_n") + strength)).alias("host_rate"))
    joined = tested.join(shrunk, F.col(host).eqNullSafe(F.col("_host"))).drop("_host")
    return joined.withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= most_failing))


def host_verdicts(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Counts, own verdict and host verdict of every document, one row per input row."""
    return judge(written(counts(docs, key, text, host), "host-rules"), host)
