"""Accepting or rejecting URLs by rules and, beyond them, by how they are spelt.

URLs that a rule decides teach two character models, one for accepted and one
for rejected URLs. Each predicts a character from the few before it, as many as
it has seen together, by mixing every context with the next shorter one. An
undecided URL is judged by the mean difference of the two log probabilities per
character against a threshold that splits the decided URLs best.

The counts of all contexts are a table that grows with the URLs. URLs are judged
in blocks, each with the counts that it needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headline_lake.llm.columns import set_aside
from headline_lake.operators.links import durable

ORDER = 5
BLOCK = 5000
STRENGTH = 2.0
BINS = 401
WIDEST = 4.0
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict on a host with its subdomains and the paths that begin alike."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host and the path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def deciding_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``name`` and ``allow``."""
    found = F.lit(None).cast("struct<name:string,allow:boolean>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = (host == rule.host) | host.endswith("." + rule.host)
        named = F.struct(F.lit(rule.name).alias("name"), F.lit(rule.allow).alias("allow"))
        found = F.when(fits & path.startswith(rule.path), named).otherwise(found)
    return found


def cells(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every character its text and, per length of context from none to
    ``ORDER``, the 64-bit numbers of the context and of the context with it."""
    start = "\x02" * ORDER
    codes = np.frombuffer("".join(start + t for t in texts).encode("utf-32-le", "replace"), "<u4")
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    at = np.arange(len(owner)) + (owner + 1) * ORDER
    seen = np.zeros((len(at), ORDER + 1), np.uint64)
    whole = np.zeros_like(seen)
    context = np.zeros(len(at), np.uint64)
    for length in range(ORDER + 1):
        if length:
            context = (context + codes[at - length] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            context ^= context >> np.uint64(29)
        seen[:, length] = context
        mixed = (context ^ (codes[at] + np.uint64(977))) * np.uint64(0xD6E8FEB86659FD93)
        whole[:, length] = mixed ^ (mixed >> np.uint64(32))
    lengths = np.arange(2 * ORDER + 2, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D)
    return owner, (seen + lengths[: ORDER + 1]).view(np.int64), (whole + lengths[ORDER + 1 :]).view(np.int64)


def log_ratio(texts: list[str], known: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mean log probability per character under the first model less that under
    the second; zero for an empty text. ``counts`` has a row per model and a
    column for each of the ``known`` cells, which are sorted; others count zero."""
    owner, seen, whole = cells(texts)
    known = np.append(known, np.iinfo(np.int64).max)
    counts = np.column_stack([counts, np.zeros(len(counts))])

    def place(cell: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(known, cell), len(known) - 1)
        return np.where(known[at] == cell, at, len(known) - 1)

    seen, whole = place(seen), place(whole)
    total = np.zeros(len(texts))
    for sign, model in zip((1, -1), counts):
        chance = np.full(len(owner), 1 / 256)
        for length in range(ORDER + 1):
            met = model[seen[:, length]]
            chance = (model[whole[:, length]] + STRENGTH * chance) / (met + STRENGTH)
        total += sign * np.bincount(owner, np.log(chance), len(texts))
    return total / np.maximum(np.bincount(owner, minlength=len(texts)), 1)


def character_counts(decided: DataFrame) -> DataFrame:
    """How often each context and character (``cell``) occurs in allowed and in
    blocked URLs. ``decided`` has ``url``, ``allow`` and ``n``, its number."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            owner, seen, whole = cells(list(batch["url"]))
            used, at = np.unique(np.hstack([seen, whole]), return_inverse=True)
            times = np.repeat(batch["n"].to_numpy()[owner], 2 * ORDER + 2)
            good = np.repeat(batch["allow"].to_numpy(bool)[owner], 2 * ORDER + 2)
            allowed, blocked = (np.bincount(at.ravel(), times * side, len(used)) for side in (good, ~good))
            yield pd.DataFrame({"cell": used, "allowed": allowed.astype(int), "blocked": blocked.astype(int)})

    sums = decided.select("url", "allow", "n").mapInPandas(gather, "cell long, allowed long, blocked long")
    return sums.groupBy("cell").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))


def url_ratios(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """The ``ratio`` of each of the different ``urls`` under the two models."""
    blocks = urls.count() // BLOCK + 1
    placed = urls.select("url", F.pmod(F.xxhash64("url"), F.lit(blocks)).alias("block"))

    def needed(part: pd.DataFrame) -> pd.DataFrame:
        _, seen, whole = cells(list(part["url"]))
        return pd.DataFrame({"cell": np.unique(np.hstack([seen, whole]))}).assign(block=part["block"].iloc[0])

    def judge(part: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("cell")
        ratio = log_ratio(list(part["url"]), found["cell"].to_numpy(), found[["allowed", "blocked"]].to_numpy().T)
        return pd.DataFrame({"url": part["url"], "ratio": ratio})

    wanted = placed.groupBy("block").applyInPandas(needed, "cell long, block long").join(counts, "cell")
    return placed.groupBy("block").cogroup(wanted.groupBy("block")).applyInPandas(judge, "url string, ratio double")


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``rule`` names the longest rule that fits; URLs without one get the verdict
    of the character models, which learn from nine tenths of the URLs that rules
    decide and find their threshold on the rest. Null and empty URLs count as
    empty text; they are allowed, as is everything undecided if no rule blocks
    or none allows a URL. Older columns with the four names are replaced.
    """
    pages, names = set_aside(pages.drop("host", "path", "rule", "verdict"), url.lower())
    host, path = host_and_path(F.col(url))
    found = pages.withColumns({"host": host, "path": path})
    found = found.withColumn("rule", deciding_rule(F.col("host"), F.col("path"), rules))
    text, allow = F.coalesce(F.col(url), F.lit("")), F.col("rule.allow")
    urls = durable(
        found.where(text != "").groupBy(text.alias("url")).agg(F.first(allow).alias("allow"), F.count("*").alias("n"))
    )
    kept_back = F.pmod(F.xxhash64("url"), F.lit(10)) == 0
    decided = urls.where("allow is not null")
    unsure = F.col("rule").isNull() & (text != "")
    settled = found.withColumn("verdict", F.coalesce(allow, F.lit(True)))
    if decided.select("allow", kept_back).distinct().count() < 4:
        judged = settled
    else:
        counts = character_counts(decided.where(~kept_back))
        ratios = durable(url_ratios(urls.where(F.col("allow").isNull() | kept_back), counts))
        near = F.greatest(F.least("ratio", F.lit(WIDEST)), F.lit(-WIDEST))
        place = F.round((near + WIDEST) / (2 * WIDEST) * (BINS - 1)).cast("int")
        tried = decided.where(kept_back).join(ratios, "url").groupBy(place.alias("bin"), "allow").agg(F.sum("n").alias("n"))
        share = np.zeros((2, BINS))
        for row in tried.collect():
            share[int(row.allow), row.bin] = row.n
        share /= share.sum(axis=1, keepdims=True)
        wrong = np.cumsum(share[1]) - np.cumsum(share[0])
        best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
        threshold = ((best[0] + best[-1]) / 2 + 0.5) / (BINS - 1) * 2 * WIDEST - WIDEST
        guesses = ratios.select(F.col("url").alias("_url"), (F.col("ratio") >= float(threshold)).alias("verdict"))
        guessed = found.where(unsure).drop("verdict").join(guesses, F.col(url) == F.col("_url")).drop("_url")
        judged = settled.where(~unsure).unionByName(guessed)
    return judged.withColumn("verdict", F.when(F.col("verdict"), "allow").otherwise("block")).withColumn(
        "rule", F.col("rule.name")
    ).withColumnsRenamed(names)
