"""URL rules against a plain reading of them, and the language models against theirs."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from monedero.llm import urls
from monedero.llm.queries import URL_RULES

SCHEMA = "page_id long, url string, verdict string, score string"


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), path


def rule_of(host, path):
    fits = [r for r in URL_RULES if ("." + host).endswith("." + r.host) and host and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    return (best.name, best.verdict) if best else (None, None)


ODD = [
    None, "", "no scheme", "://", "http://", "http://EXAMPLE.com", "http://example.com/", "http://example.com/en/", "http://example.com/en",
    "https://www.example.com/en/a", "https://blog.www.Example.COM/en/a?x#y", "http://m.example.com/en/1", "http://notexample.com/en/1",
    "http://com/x", "http://net/es/", "http://a.net/es/1", "http://a.net/esx", "http://a.net/fr/?q=://b.com/", "http://a.com?x=/en/",
    "http://a.com#/en/", "http://a.org/\nen/", "http://ÀÉ.org/Ünï/語", "http://user@a.com:80/en/", "x" * 100_000, "http://a.org/" + "y" * 50_000,
]


def test_rules_on_odd_urls(spark):
    table = spark.createDataFrame([(i, url, "old", "old") for i, url in enumerate(ODD + ODD[:5])], SCHEMA)
    found = {row["page_id"]: row for row in urls.filter_urls(table, URL_RULES).collect()}
    assert len(found) == len(ODD) + 5
    for i, url in enumerate(ODD + ODD[:5]):
        host, path = parts(url)
        name, verdict = rule_of(host, path)
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, name), url
        assert found[i]["verdict"] == (verdict or found[i]["verdict"]) and found[i]["verdict"] in ("allow", "block")


def test_empty_table_and_one_sided_rules(spark):
    assert urls.filter_urls(spark.createDataFrame([], SCHEMA), URL_RULES).count() == 0
    table = spark.createDataFrame([(1, "http://a.com/x", None, None), (None, "http://b.org/y", None, None)], SCHEMA)
    assert [row["verdict"] for row in urls.filter_urls(table, URL_RULES[:1]).collect()] == ["allow", "allow"]


def test_models_tell_unseen_urls_apart(spark):
    """Made-up addresses: betting words are blocked on one host, recipes are allowed on another."""
    rng = random.Random(4)
    bad, good = "casino poker jackpot slots bonus".split(), "recipe garden history museum library".split()
    rows = []
    for i in range(600):
        words = bad if i % 2 else good
        host = rng.choice(["new.org", "bad.net" if i % 2 else "good.net"])
        rows.append((i, f"http://{host}/{rng.choice(words)}-{rng.choice(words)}/{rng.randrange(100)}", None, None))
    rules = [urls.Rule("bad.net", "/", urls.BLOCK), urls.Rule("good.net", "/", urls.ALLOW)]
    found = urls.filter_urls(spark.createDataFrame(rows, SCHEMA), rules).where("rule is null").collect()
    right = sum(row["verdict"] == ("block" if row["page_id"] % 2 else "allow") for row in found)
    assert len(found) > 200 and right >= 0.97 * len(found)


def plain_weights(accepted, rejected, windows):
    """Witten-Bell probabilities by recursion over plain counts."""

    def model(texts):
        seen = defaultdict(Counter)
        for window in texts:
            for k in range(len(window)):
                seen[window[k:-1]][window[-1]] += 1

        def likely(context, character):
            below = likely(context[1:], character) if context else 1 / urls.ALPHABET
            own = seen[context]
            return (own[character] + len(own) * below) / (own.total() + len(own)) if own else below

        return likely

    yes, no = model(accepted), model(rejected)
    return {w: math.log(yes(w[:-1], w[-1])) - math.log(no(w[:-1], w[-1])) for w in windows}


def test_window_weights_equal_recursion(spark):
    rng = random.Random(2)
    accepted, rejected, other = (["".join(rng.choices("abcd"[i:], k=3)) for _ in range(60)] for i in (0, 1, 0))
    every = sorted({*accepted, *rejected, *other})
    table = spark.createDataFrame([(w, accepted.count(w), rejected.count(w)) for w in every], "window string, accepted long, rejected long")
    found = {row["window"]: row["weight"] for row in urls.window_weights(table, 3).collect()}
    assert found == pytest.approx(plain_weights(accepted, rejected, every))
