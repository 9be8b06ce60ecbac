"""Address rules against a plain reading of the same rules."""

import random
import re

import pytest

from conftest import data_dir
from quarry.llm import jobs
from quarry.llm.tables import free_name
from quarry.llm.urls import UNWANTED, RuleIndex, UrlRule, host_and_path, judge_urls
from quarry.sources.catalog import read_table


def site_rule(host, path, rules):
    """The longest rule whose site holds the host and whose path starts the path."""
    fits = []
    for rule in rules:
        site, start = rule.pattern.split("/", 1)
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
            fits.append(rule)
    return max(fits, key=lambda r: len(r.pattern), default=None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_site_rules_decide_first(spark, scale):
    urls = {r["page_id"]: r["url"] for r in read_table(spark, data_dir(scale), "pages", "page_id", "url").collect()}
    rows = jobs.page_verdicts(spark, data_dir(scale)).collect()
    assert sorted(r["page_id"] for r in rows) == sorted(urls)
    for r in rows:
        after = (urls[r["page_id"]] or "").split("://", 1)[1:]
        host, path = re.fullmatch(r"([^/?#]*)([^?#]*)(?s:.*)", after[0]).groups() if after else ("", "")
        rule = site_rule(host.lower(), path, jobs.SITE_RULES)
        assert (r["host"], r["path"], r["rule"]) == (host.lower(), path, rule and rule.pattern)
        assert r["verdict"] == (rule.verdict if rule else "block" if r["pattern"] else "allow")


def test_odd_addresses(spark):
    rows = {"HTTP://WWW.Example.NET": ("www.example.net", "", None, "allow"),
            "http://Example.net/en/x?u=http://b.org/fr/": ("example.net", "/en/x", "example.net/en/", "allow"),
            "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
            "http://a.org/my-casino/": ("a.org", "/my-casino/", None, "block"),
            "http://a.org/occasinonal": ("a.org", "/occasinonal", None, "allow"),
            "http://casino": ("casino", "", None, "block"),
            "mailto:x@casino.org": ("", "", None, "allow"), "": ("", "", None, "allow"), "://": ("", "", None, "allow"),
            "http://\n.org/fr/\n" + "x" * 100_000: ("\n.org", "/fr/\n" + "x" * 100_000, "org/fr/", "allow")}
    table = spark.createDataFrame([(u, "old") for u in [*rows, None]], "url string, Verdict string")
    found = {r["url"]: tuple(r)[1:4] + (r["verdict"],) for r in judge_urls(table, jobs.SITE_RULES).drop("pattern").collect()}
    assert found == rows | {None: ("", "", None, "allow")}
    assert judge_urls(table.limit(0), ()).collect() == []


def test_the_index_finds_what_trying_every_rule_finds():
    draw = random.Random(5)
    parts = ["ads", "shop", "a", "b1", ".", "/", "-", "*", "^", "%20"]
    rules = [UrlRule(draw.choice(["allow", "block"]), "".join(draw.choices(parts, k=draw.randint(1, 5)))) for _ in range(300)]
    index = RuleIndex.of(rules, {t: draw.random() for r in rules for t in r.tokens()})
    plain = RuleIndex(always=[e for rs in [*index.filed.values(), index.always] for e in rs])
    assert len(index.always) < len(plain.always)
    for _ in range(500):
        address = "".join(draw.choices([p for p in parts if p not in "*^"], k=draw.randint(0, 7)))
        assert index.best(address) == plain.best(address), address


def test_unwanted_patterns_are_filed_by_token():
    assert all(UrlRule("block", p).tokens() for p in UNWANTED)
    assert host_and_path("x://A/b#c") == ("a", "/b")
