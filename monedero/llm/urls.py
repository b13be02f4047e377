"""URL filter: host and path rules first, a character language-model ratio for the rest.

Two models of variable order, one of accepted and one of rejected URLs, give the probability of a
character after those before it. Long contexts count as far as they have been seen, and shorter
ones fill in (Witten-Bell smoothing). The mean log-likelihood difference per character, so that long
URLs are not judged by their length, is compared with a bound that best separates labelled URLs the
models have not seen.

Everything is a join or an aggregation of character windows. Windows repeat much more often than
URLs do, so the models are computed once for each distinct window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monedero.functions.joins import join_splitting_hot_keys
from monedero.llm.corpus import stored

ALLOW, BLOCK = "allow", "block"
LONGEST_CONTEXT = 4
ALPHABET = 256  # characters the lowest order reckons with
CALIBRATION_FOLDS = 5  # one of them calibrates, the others train
_EDGE = "\x02"  # stands before and after a URL
_CLASSES = ("accepted", "rejected")


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, all its subdomains, and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty when it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lowered, F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of its name and verdict; null if none does.

    ``rules`` is a handful of house rules, tried one after the other.
    """
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda rule: len(rule.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        own = F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, own).otherwise(found)
    return found


def _windows(text: Column, width: int) -> Column:
    """Each character of ``text`` and the closing edge, after the ``width`` - 1 before it."""
    characters = F.split(F.concat(F.lit(_EDGE * (width - 1)), text, F.lit(_EDGE)), "")

    def cut(found: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(found) - width), lambda i: F.concat(*(F.get(found, i + j) for j in range(width)))
        )

    # As the element of an array, the characters are split once and not again for each window.
    return F.transform(F.array(characters), cut)[0]


def window_weights(windows: DataFrame, width: int) -> DataFrame:
    """Log ratio of a window's last character under both models.

    ``windows`` has distinct ``window`` values of ``width`` characters and how often each occurs in
    ``accepted`` and ``rejected`` URLs. Returns ``window`` and ``weight``.
    """
    orders = [windows]
    for _ in range(width - 1):
        shorter = orders[-1].groupBy(F.expr("substring(window, 2)").alias("window"))
        orders.append(shorter.agg(*(F.sum(name).alias(name) for name in _CLASSES)))
    likely = None
    for length, counts in zip(range(1, width + 1), reversed(orders)):
        counts = counts.withColumn("context", F.expr(f"left(window, {length - 1})"))
        contexts = counts.groupBy("context").agg(
            *(F.sum(name).alias(f"{name}_all") for name in _CLASSES),
            *(F.count_if(F.col(name) > 0).alias(f"{name}_kinds") for name in _CLASSES),
        )
        counts = join_splitting_hot_keys(counts, contexts, ["context"])
        if likely is None:
            below = {name: F.lit(1 / ALPHABET) for name in _CLASSES}
        else:
            counts = join_splitting_hot_keys(counts.withColumn("shorter", F.expr("substring(window, 2)")), likely, ["shorter"])
            below = {name: F.col(f"{name}_below") for name in _CLASSES}

        def smoothed(name: str) -> Column:
            kinds, total = F.col(f"{name}_kinds"), F.col(f"{name}_all")
            return F.when(total == 0, below[name]).otherwise((F.col(name) + kinds * below[name]) / (total + kinds))

        probabilities = [smoothed(name).alias(f"{name}_below") for name in _CLASSES]
        likely = counts.select(F.col("window").alias("shorter"), *probabilities)
    return likely.select(
        F.col("shorter").alias("window"), (F.log("accepted_below") - F.log("rejected_below")).alias("weight")
    )


def _best_bound(scored: DataFrame) -> float:
    """The bound on ``score`` that keeps the highest share of both accepted and rejected URLs.

    Scores count in hundredths; there are few, whatever the number of URLs. The bound lies half-way
    between the scores that it parts, at 0 where a class is missing.
    """
    bins = scored.groupBy(F.floor(F.col("score") * 100).alias("bin")).agg(
        *(F.count_if(F.col("label") == name).alias(name) for name in _CLASSES)
    )
    below = "sum({0}) over (order by bin rows between unbounded preceding and 1 preceding)"
    shares = bins.select(
        F.expr("(coalesce(lag(bin) over (order by bin) + 1, bin) + bin) / 200").alias("bound"),
        *(F.expr(f"coalesce({below.format(name)}, 0) / nullif(sum({name}) over (), 0)").alias(name) for name in _CLASSES),
    )
    best = shares.where("accepted is not null and rejected is not null").orderBy(
        (F.col("rejected") - F.col("accepted")).desc(), F.abs("bound"), "bound"
    )
    found = best.first()
    return found["bound"] if found else 0.0


def score_urls(urls: DataFrame, longest_context: int = LONGEST_CONTEXT) -> tuple[DataFrame, float]:
    """Language-model scores of distinct URL texts, and the score from which on to allow them.

    ``urls`` has distinct ``text`` values and a ``label``: ``accepted``, ``rejected`` or null.
    Returns ``text`` and ``score`` of those without a label. Without examples of both kinds, all
    scores are 0 and the bound is 0. Inside, texts are named by 64-bit hashes.
    """
    width = longest_context + 1
    fold = F.pmod(F.crc32(F.col("text").cast("binary")), F.lit(CALIBRATION_FOLDS))
    learns = F.col("label").isNotNull() & (fold > 0)
    urls = stored(urls.select("text", "label", learns.alias("learns"), F.xxhash64("text").alias("url")), "url-texts")
    spread = urls.select("url", "label", "learns", F.explode(_windows(F.col("text"), width)).alias("window"))
    counts = spread.groupBy("window").agg(
        *(F.count_if(F.col("learns") & (F.col("label") == name)).alias(name) for name in _CLASSES)
    )
    both = urls.where("learns").agg(F.count_distinct("label")).first()[0] == len(_CLASSES)
    if not both:
        return urls.where("label is null").select("text", F.lit(0.0).alias("score")), 0.0
    weights = stored(window_weights(stored(counts, "url-windows"), width), "url-window-weights")
    judged = join_splitting_hot_keys(spread.where("not learns").select("url", "window"), weights, ["window"])
    scores = judged.groupBy("url").agg(F.avg("weight").alias("score"))
    scored = stored(urls.where("not learns").join(scores, "url").select("text", "label", "score"), "url-scores")
    return scored.where("label is null").select("text", "score"), _best_bound(scored.where("label is not null"))


def filter_urls(pages: DataFrame, rules: list[Rule], longest_context: int = LONGEST_CONTEXT) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` to the ``page_id`` and ``url`` of pages.

    The longest fitting rule decides. URLs that no rule fits are judged by language models of those
    that a rule allows or blocks, and ``score`` tells how much likelier an allowed one is. Null URLs
    and those without ``://`` have nothing to judge and are allowed.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", "url").withColumns({"host": host, "path": path})
    pages = pages.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    pages = pages.withColumn("text", F.concat("host", "path"))
    label = F.when(F.col("found.verdict") == ALLOW, "accepted").when(F.col("found.verdict") == BLOCK, "rejected")
    texts = pages.where("text != ''").select("text", label.alias("label")).distinct()
    scores, bound = score_urls(texts, longest_context)
    judged = join_splitting_hot_keys(pages, scores, ["text"], "left")
    by_score = F.when(F.col("score") < bound, BLOCK).otherwise(ALLOW)
    return judged.select(
        "page_id", "url", "host", "path", F.col("found.name").alias("rule"), "score",
        F.coalesce("found.verdict", by_score).alias("verdict"),
    )
