"""Judging URLs by many pattern rules at the cost of few.

Each rule is filed under the rarest of the words that any URL it fits must
contain. A URL's own words fetch the rules filed under them, and only those
run their regular expressions.
"""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

#: Sites and sections with a fixed verdict: host and path, subdomains included.
SITE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
#: Words of spam addresses, blocked wherever no site rule applies; * stands for anything within a name.
SPAM_PATTERNS = (
    "casino-*", "*-casino", "online-casino", "cheap-pills", "cheap-meds", "free-bets", "free-spins", "sports-betting",
    "payday-loans", "adult-*", "*-porn", "xxx-*", "replica-watches",
)

_WORD = re.compile("[a-z0-9]+")
_LOWER = {code: code + 32 for code in range(65, 91)}


class Rule(NamedTuple):
    name: str
    verdict: str
    is_site: bool
    pattern: str
    words: tuple[str, ...]


def site_rule(name: str, verdict: str) -> Rule:
    """A rule for a host with its subdomains, and paths that begin as given."""
    host, _, path = name.partition("/")
    whole = _WORD.findall(host) + _WORD.findall(("/" + path).rpartition("/")[0])
    return Rule(name, verdict, True, rf"(?:[^/]*\.)?{re.escape(host)}/{re.escape(path)}", tuple(whole))


def spam_rule(name: str, verdict: str = BLOCK) -> Rule:
    """A rule for words in a row anywhere in host or path."""
    body = re.escape(name).replace(r"\*", "[a-z0-9]+")
    words = [m[0] for m in _WORD.finditer(name)]
    return Rule(name, verdict, False, rf".*?(?<![a-z0-9]){body}(?![a-z0-9])", tuple(words))


def standard_rules() -> list[Rule]:
    return [site_rule(*r) for r in SITE_RULES.items()] + [spam_rule(p) for p in SPAM_PATTERNS]


def read_rules(spark: SparkSession, path: str) -> list[Rule]:
    """Rules from a Parquet table (name, verdict): ``host/path`` is a site rule, a name without a slash a pattern.

    Rows without a name are left out; a missing verdict blocks.
    """
    rows = spark.read.parquet(path).select("name", "verdict").filter("name IS NOT NULL").distinct().orderBy("name", "verdict")
    return [(site_rule if "/" in r.name else spam_rule)(r.name, r.verdict or BLOCK) for r in rows.collect()]


@functools.cache
def compiled(pattern: str) -> re.Pattern:
    """A rule's expression, compiled once per worker however many rules there are."""
    return re.compile(pattern, re.DOTALL)


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A to Z in lower case, and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = re.match("[^/?#]*", rest)[0]
    return host.translate(_LOWER), re.match("[^?#]*", rest[len(host) :])[0]


def rule_index(rules: Iterable[Rule], counts: dict[str, int]) -> dict[str, list[Rule]]:
    """Rules by their rarest word."""
    index = defaultdict(list)
    for rule in rules:
        if not rule.words:
            raise ValueError(f"rule {rule.name!r} has no word to look it up by")
        index[min(rule.words, key=lambda w: (counts.get(w, 0), w))].append(rule)
    return dict(index)


def judge(host: str, path: str, index: dict[str, list[Rule]]) -> tuple[str | None, str, str | None]:
    """The longest fitting site rule, the verdict, and the spam pattern that fits, if any."""
    address = host + path
    lower = address.translate(_LOWER)
    fits = []
    for word in set(_WORD.findall(lower)):
        for rule in index.get(word, ()):
            if compiled(rule.pattern).match(address if rule.is_site else lower):
                fits.append(rule)
    site = max((r for r in fits if r.is_site), key=lambda r: (len(r.name), r.name), default=None)
    spam = min((r for r in fits if not r.is_site), key=lambda r: r.name, default=None)
    verdict = (site or spam).verdict if site or spam else ALLOW
    return site and site.name, verdict, spam and spam.name


def filter_urls(pages: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Judge every page's url: page_id, host, path, rule, verdict and pattern.

    ``rule`` is the longest site rule that fits, which decides. Without one, a
    fitting spam pattern blocks and anything else is allowed. A missing url,
    or one without ``://``, has empty host and path and is allowed. Repeated
    rows are judged each; other columns are not read. No pages give no rows.
    """
    rules = standard_rules() if rules is None else rules
    words = F.explode(F.array_distinct(F.split(F.lower("url"), "[^a-z0-9]+"))).alias("word")
    known = sorted({w for rule in rules for w in rule.words})
    counted = pages.select(words).filter(F.col("word").isin(known)).groupBy("word").count()
    index = rule_index(rules, {r["word"]: r["count"] for r in counted.collect()})

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [split_url(url) for url in batch.column(1).to_pylist()]
            columns = zip(*((*place, *judge(*place, index)) for place in places)) if places else [()] * 5
            arrays = [pa.array(column, pa.string()) for column in columns]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["page_id", "host", "path", "rule", "verdict", "pattern"])

    schema = "page_id bigint, host string, path string, rule string, verdict string, pattern string"
    return pages.select("page_id", "url").mapInArrow(judged, schema)
