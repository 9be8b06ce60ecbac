"""Judge web addresses by pattern rules.

A rule list may be long, so it is indexed: each rule is filed under the one of its literal
tokens that is rarest among the addresses.  The tokens of an address fetch the few rules
that could fit, and only these run their regular expressions.

A pattern fits the host and path of an address from the start of the host or of one of
its labels on, so it covers subdomains; with ``*`` in front it fits anywhere.  ``*`` stands
for any characters and ``^`` for the end or one character that isn't a letter, a digit or
``%``.  What follows the pattern is free.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import free_name, with_results

# Sites that a training corpus is better off without.
UNWANTED = ("*^casino^", "*^bets^", "*^poker^", "*^jackpot^", "*^pills^", "*^viagra^", "*^adult^", "*^porn^", "*^xxx^", "*^escort^",
            "*^spam^", "*^warez^", "*^ads^", "*^adserver^", "*^doubleclick^")
TOKEN = re.compile(r"[A-Za-z0-9%]+")
PIECE = re.compile(r"[A-Za-z0-9%]+|[*^]|[^A-Za-z0-9%*^]+")
RESULTS = ("host", "path", "rule", "pattern", "verdict")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host with A-Z lower-cased, and the path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    return host.translate(LOWER), re.match(r"[^?#]*", rest[len(host):])[0]


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for the addresses that ``pattern`` fits."""

    verdict: str
    pattern: str

    def regex(self) -> re.Pattern:
        parts = {"*": r"(?s:.*)", "^": r"(?:\A|\Z|[^A-Za-z0-9%])"}
        body = "".join(parts.get(p) or re.escape(p) for p in PIECE.findall(self.pattern))
        return re.compile(body if self.pattern.startswith("*") else rf"(?:[^/]*\.)?{body}")

    def tokens(self) -> list[str]:
        """Literal tokens that every fitting address holds as whole tokens."""
        pieces = PIECE.findall(self.pattern)
        return [p for i, p in enumerate(pieces) if TOKEN.fullmatch(p) and i + 1 < len(pieces) and pieces[i + 1] != "*" and (i == 0 or pieces[i - 1] != "*")]


@dataclass
class RuleIndex:
    """``filed``: rules by token. ``always``: those without a usable token, tried on every
    address.  Each rule comes with its regular expression and its place in the order."""

    filed: dict[str, list[tuple]] = field(default_factory=dict)
    always: list[tuple] = field(default_factory=list)

    @classmethod
    def of(cls, rules: Iterable[UrlRule], frequency: Counter) -> RuleIndex:
        index = cls()
        for rule in dict.fromkeys(rules):
            entry = ((len(rule.pattern), rule.verdict == "block", rule.pattern), rule.regex(), rule)
            tokens = rule.tokens()
            (index.filed.setdefault(min(tokens, key=lambda t: (frequency[t], t)), []) if tokens else index.always).append(entry)
        return index

    def best(self, address: str) -> UrlRule | None:
        """The longest rule that fits; of equally long ones a blocking rule."""
        fetched = [e for t in {*TOKEN.findall(address)} if t in self.filed for e in self.filed[t]]
        fits = [(order, rule) for order, regex, rule in fetched + self.always if regex.match(address)]
        return max(fits, key=lambda f: f[0])[1] if fits else None


def token_frequency(urls: DataFrame, url_col: str, tokens: set[str]) -> Counter:
    """How many addresses hold each of ``tokens``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for url in batch.column(0).to_pylist():
                found.update(tokens.intersection(TOKEN.findall("".join(host_and_path(url)))))
        yield pa.RecordBatch.from_arrays([pa.array([*found], pa.string()), pa.array([*found.values()], pa.int64())], names=["token", "n"])

    counts = urls.select(F.col(url_col).cast("string")).mapInArrow(count, "token string, n long").groupBy("token").agg(F.sum("n"))
    return Counter(dict(map(tuple, counts.collect())))  # a row for each token of the rules at most


def judge_urls(urls: DataFrame, rules: Iterable[UrlRule], unwanted: Iterable[str] = UNWANTED, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``pattern`` and ``verdict`` (allow or block).

    ``rule`` is the longest of ``rules`` that fits and decides.  Where none fits, the
    address is blocked if one of the ``unwanted`` patterns does, which ``pattern`` names, and
    allowed otherwise.  Null and addresses without ``://`` have an empty host and path.
    Input columns of these names are replaced.  The rules go to every task, so they
    must fit into its memory, as a list of a million does.
    """
    rules, general = tuple(rules), tuple(UrlRule("block", p) for p in unwanted)
    frequency = token_frequency(urls, url_col, {t for r in rules + general for t in r.tokens()})
    shared = urls.sparkSession.sparkContext.broadcast((RuleIndex.of(rules, frequency), RuleIndex.of(general, frequency)))

    @F.arrow_udf(f"struct<{','.join(f'{c}:string' for c in RESULTS)}>")
    def judge(column: pa.Array) -> pa.Array:
        given, other = shared.value
        rows = []
        for url in column.to_pylist():
            host, path = host_and_path(url)
            rule = given.best(host + path)
            pattern = None if rule else other.best(host + path)
            decided = rule or pattern
            rows.append((host, path, rule and rule.pattern, pattern and pattern.pattern, decided.verdict if decided else "allow"))
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in range(len(RESULTS))], RESULTS)

    judged = free_name(urls, "judged")
    found = urls.withColumn(judged, judge(F.col(url_col).cast("string")))
    return with_results(found, {c: F.col(judged)[c] for c in RESULTS}).drop(judged)
