"""URL filter: many pattern rules, of which each URL runs only the few that can fit.

A rule is filed under the rarest of its literal words, as counted over the URLs themselves. The words of a URL fetch
the rules filed under them, and only those run their regular expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelmetrics.llm.rows import broadcast_if_small, map_columns

_TOKEN = re.compile(r"[a-z0-9]+")


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` must match at the start of host and path; ``tokens`` are words that every such URL has whole."""
    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule such as ``example.org/es/``: the host with all its subdomains, and paths that start so."""
    host, slash, path = site.partition("/")
    inner = _TOKEN.findall(path.lower())
    if path and path[-1].isalnum():
        inner = inner[:-1]  # the path may go on, so its last word may be part of a longer one
    return UrlRule(site, verdict, r"(?:[^/]*\.)?" + re.escape(host + slash + path), (*_TOKEN.findall(host.lower()), *inner))


def read_site_rules(table: DataFrame) -> tuple[UrlRule, ...]:
    """Rules from a filter list with the columns ``site`` (such as ``example.org/es/``) and ``verdict`` (allow or block).

    The list must fit into the driver's memory. Repeated rows count once, and rows without a site not at all; another
    verdict is an error. Hosts may be in any case.
    """
    rules = []
    for site, verdict in table.select("site", "verdict").where("site <> ''").distinct().orderBy("site", "verdict").toLocalIterator():
        if verdict not in ("allow", "block"):
            raise ValueError(f"the rule for {site} has the verdict {verdict}, which is neither allow nor block")
        host, slash, path = site.partition("/")
        rules.append(site_rule(verdict, host.lower() + slash + path))
    return tuple(rules)


SITE_RULES = (
    site_rule("allow", "org/"),
    site_rule("block", "example.org/es/"),
    site_rule("block", "example.org/en/1"),
    site_rule("allow", "com/fr/"),
    site_rule("block", "com/de/"),
)

def spam_rules(*words: str) -> list[UrlRule]:
    """Rules against hosts named by ``words``: one for each way to join neighbouring words or to part them by a dot or hyphen."""
    rules = []
    for gaps in product(("", " "), repeat=len(words) - 1):
        tokens = tuple("".join(map("".join, zip(words, (*gaps, ""), strict=True))).split(" "))
        rules.append(UrlRule(" ".join(words), "block", rf"(?ai)(?:[^/]*[.-])?{'[.-]'.join(tokens)}[.-]", tokens))
    return rules


# Host names that advertise; they decide where no site rule fits.
SPAM_RULES = (
    *spam_rules("spam", "farm"), *spam_rules("cheap", "pills"), *spam_rules("casino"),
    *spam_rules("free", "money"), *spam_rules("payday", "loans"), *spam_rules("adult", "chat"),
)

JUDGED = T.StructType([T.StructField(n, T.StringType()) for n in ("host", "path", "rule", "verdict")])


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case and path; both are empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), re.match(r"[^?#]*", rest[len(host):])[0]


def token_counts(pages: DataFrame, url_column: str, tokens: list[str]) -> dict[str, int]:
    """How many URLs have each of ``tokens``; at most one number for each token of a rule reaches the driver."""
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower(F.col(url_column)), F.lit("([a-z0-9]+)"), F.lit(1))))
    asked = pages.sparkSession.createDataFrame([(t,) for t in tokens], "token string")
    found = pages.select(words.alias("token")).join(broadcast_if_small(asked), "token").groupBy("token").count()
    return {row["token"]: row["count"] for row in found.toLocalIterator()}


def rule_index(rules: tuple[UrlRule, ...], counts: dict[str, int]) -> dict[str, list[UrlRule]]:
    """The rules by the rarest of their tokens; those without any are under the empty word, which each URL asks for."""
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens, key=lambda token: (counts.get(token, 0), token), default="")].append(rule)
    return dict(index)


@lru_cache(maxsize=50_000)
def _compiled(pattern: str) -> re.Pattern:
    """Long lists have more rules than a task ever needs, so each is compiled when a URL first fetches it."""
    return re.compile(pattern)


def judge_urls(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
               rules: tuple[UrlRule, ...] = SITE_RULES, fallback: tuple[UrlRule, ...] = SPAM_RULES) -> DataFrame:
    """Host, path, deciding rule and verdict of each page's URL.

    Of several fitting ``rules`` the one with the longest name decides, and of equal names the one that blocks. Where none fits, ``rule`` is null, and the
    verdict is that of a fitting rule of ``fallback``, or else ``allow``. A null URL or one without ``://`` has an empty
    host and path, which no rule fits. Repeated rows come back repeated; other columns are not read.
    """
    counts = token_counts(pages, url_column, sorted({t for r in (*rules, *fallback) for t in r.tokens}))
    first, second = rule_index(rules, counts), rule_index(fallback, counts)

    def decide(index, tokens, subject):
        fits = [rule for token in tokens for rule in index.get(token, ()) if _compiled(rule.pattern).match(subject)]
        return max(fits, key=lambda rule: (len(rule.name), rule.name, rule.verdict), default=None)

    def judge(rows):
        for key, url in rows:
            host, path = split_url(url)
            subject = host + path
            tokens = {"", *_TOKEN.findall(subject.lower())}
            rule = decide(first, tokens, subject)
            verdict = rule or decide(second, tokens, subject)
            yield key, host, path, rule and rule.name, verdict.verdict if verdict else "allow"

    schema = T.StructType([T.StructField(id_column, pages.schema[id_column].dataType), *JUDGED])
    return map_columns(pages, [id_column, url_column], schema, judge)
