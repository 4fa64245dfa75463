"""Judge web addresses by host rules and a weighted vocabulary.

A rule names a host and the start of a path; it holds for the host and all its
subdomains, and the longest rule that fits decides. Addresses without a rule
are searched as a whole, with query and fragment, for unwanted terms with one
Aho-Corasick automaton. A term only counts between boundaries (characters that
aren't letters or digits), so ``bet`` isn't found in ``alphabet``. One strict
term blocks, as do several different soft ones. Terms that are ordinary words in
paths and queries, such as ``free``, only count in the host.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import ahocorasick
from pyspark.sql import DataFrame

from statsilo.llm.common import add_columns

# Columns ``term``, ``weight`` (strict or soft) and ``place`` (host, or any for the whole address).
TERMS_FILE = Path(__file__).with_name("url_terms.csv")
# Different soft terms that block an address.
SOFT_LIMIT = 2
# ((host, start of the path), verdict); an empty path fits every path.
DEFAULT_RULES = ((("net", "/"), "block"), (("example.net", "/en/"), "allow"), (("example.com", "/de/"), "block"), (("org", "/fr/"), "allow"))

UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    path = rest[end:].partition("#")[0].partition("?")[0]
    return rest[:end].translate(UPPER_TO_LOWER), path


def fitting_rule(host: str, path: str, rules: dict[str, list[tuple[str, str]]]) -> tuple[str, str] | None:
    """The longest rule (host and path together) for an address, as ``(rule, verdict)``."""
    labels = host.split(".")
    best = None
    for i in range(len(labels)):
        parent = ".".join(labels[i:])
        for start, verdict in rules.get(parent, ()):
            if path.startswith(start) and (best is None or len(parent + start) > len(best[0])):
                best = parent + start, verdict
    return best


@dataclass(frozen=True)
class Term:
    """An unwanted term: whether it blocks by itself, and whether it only counts in the host."""

    text: str
    strict: bool
    host_only: bool = False


def read_terms(path: str | Path = TERMS_FILE) -> tuple[Term, ...]:
    """The terms of a CSV file; a line with another weight or place is an error."""
    with open(path, encoding="utf-8", newline="") as file:
        rows = list(csv.DictReader(file))
    for row in rows:
        if row["weight"] not in ("strict", "soft") or row["place"] not in ("host", "any") or not row["term"]:
            raise ValueError(f"not a term: {row}")
    return tuple(Term(r["term"].translate(UPPER_TO_LOWER), r["weight"] == "strict", r["place"] == "host") for r in rows)


@lru_cache(maxsize=4)
def vocabulary(terms: tuple[Term, ...]) -> ahocorasick.Automaton:
    machine = ahocorasick.Automaton()
    for term in terms:
        machine.add_word(term.text, term)
    machine.make_automaton()
    return machine


def found_terms(url: str, host: str, machine: ahocorasick.Automaton) -> set[Term]:
    """The different terms that stand between boundaries, each where it counts."""
    if not len(machine):
        return set()
    text, found = url.translate(UPPER_TO_LOWER), set()
    host_end = text.find("://") + 3 + len(host) if host else 0
    for end, term in machine.iter(text):
        start = end - len(term.text)
        bounded = (start < 0 or not text[start].isalnum()) and (end + 1 == len(text) or not text[end + 1].isalnum())
        if bounded and (end < host_end or not term.host_only):
            found.add(term)
    return found


def judge_urls(pages: DataFrame, rules: Iterable = DEFAULT_RULES, terms: Sequence[Term] | None = None, soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``terms`` of each ``url``.

    ``rule`` is the deciding rule or NULL; then the vocabulary gives the
    verdict, from the terms found, which ``terms`` lists. The vocabulary is that
    of ``TERMS_FILE`` unless another is given. An address without ``://`` has an
    empty host and path, so no rule and no host term fits it; a missing one is
    allowed. Every row is judged by itself; columns of the added names are replaced.
    """
    by_host: dict[str, list[tuple[str, str]]] = {}
    for (host, path), verdict in rules:
        by_host.setdefault(host, []).append((path, verdict))
    wanted = read_terms() if terms is None else tuple(terms)

    def judge(urls):
        machine, rows = vocabulary(wanted), []
        for url in urls:
            host, path = split_url(url)
            found = found_terms(url or "", host, machine)
            rule = fitting_rule(host, path, by_host) if host else None
            own = "block" if any(t.strict for t in found) or len(found) >= soft_limit else "allow"
            rows.append((host, path, *(rule or (None, own)), sorted(t.text for t in found)))
        return [list(c) for c in zip(*rows, strict=True)]

    return add_columns(pages, ["url"], "host string, path string, rule string, verdict string, terms array<string>", judge)
