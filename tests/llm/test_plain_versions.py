"""Distances of the quality rules and reputations of hosts, against plain versions of their formulas."""

import math
import random
from collections import Counter, defaultdict

import pytest

from eventide.llm import quality_rules as rules
from eventide.llm import url_filters as urls


def divergence(p: list[float], q: list[float]) -> float:
    middle = [(a + b) / 2 for a, b in zip(p, q)]
    return math.sqrt(max(0.0, sum(a * math.log2(a / m) for side in (p, q) for a, m in zip(side, middle) if a > 0) / 2))


def plain_distances(text: str) -> tuple[float | None, float | None]:
    words = text.split()
    classes = [sum(c in group for c in text) for group in (rules.SPACE, rules.DIGITS, rules.MARKS, rules.SYMBOLS)]
    shares = [n / max(len(text), 1) for n in (*classes, len(text) - sum(classes))]
    counts, by_words = Counter(w.lower() for w in words), []
    for common in map(str.split, rules.COMMON.values()):
        weights = [1 / (n + 2) for n in range(len(common))]
        reference = [rules.COMMON_SHARE * w / sum(weights) for w in weights]
        found = [counts[w] / max(len(words), 1) for w in common]
        by_words.append(divergence([*found, 1 - sum(found)], [*reference, 1 - sum(reference)]))
    return (min(divergence(shares, r) for r in rules.CHARACTERS.values()) if len(text) >= rules.LEAST_CHARS else None,
            min(by_words) if len(words) >= rules.LEAST_COMPARED else None)


def test_distances_and_verdicts(spark):
    rng = random.Random(4)
    texts = ["", "the", "x" * 300, "# | " * 200]
    for common in rules.COMMON.values():
        for share in (0, 0.1, 0.4, 0.9):
            for n in (60, 79, 80, 400):
                known = common.split()
                words = [rng.choice(known[:8] + known) if rng.random() < share else "".join(rng.choices("aeinrst", k=6)) for _ in range(n)]
                texts.append(" ".join(w.title() if rng.random() < 0.1 else w for w in words) + rng.choice([".", "!?", " 12 % $$$ " * 9]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    verdicts = set()
    for r in rules.judge_quality(docs).collect():
        chars, words = plain_distances(texts[r.row.doc_id])
        assert r.char_distance == (chars if chars is None else pytest.approx(chars, abs=1e-6))
        assert r.word_distance == (words if words is None else pytest.approx(words, abs=1e-6))
        near = (chars or 0) <= rules.MOST_CHAR_DISTANCE and (words or 0) <= rules.MOST_WORD_DISTANCE
        assert r.kept == (near and not r.base_failed)
        verdicts.add((r.kept, r.base_failed))
    assert verdicts == {(True, False), (False, False), (False, True)}


def plain_prior(groups: list[tuple[int, float]]) -> tuple[float, float, float]:
    """Pages, bad pages and weight of the prior that ``groups`` of (pages, bad pages) share."""
    pages, bad = sum(n for n, _ in groups), sum(b for _, b in groups)
    mean = bad / pages
    if len(groups) == 1:
        return pages, bad, urls.LEAST_PRIOR
    spread = sum(n * (b / n - mean) ** 2 for n, b in groups) - (len(groups) - 1) * mean * (1 - mean)
    between = max(spread / max(pages - sum(n * n for n, _ in groups) / pages, 1), 1e-6)
    return pages, bad, max(urls.LEAST_PRIOR, min(urls.MOST_PRIOR, mean * (1 - mean) / between - 1))


def test_reputations(spark):
    rng = random.Random(6)
    outcomes = []
    for suffix, domain, host in ((s, d, h) for s in ("org", "net") for d in range(6) for h in range(rng.randint(1, 5))):
        share = rng.random() ** 2
        outcomes += [(f"h{host}.d{domain}.{suffix}", rng.random() < share) for _ in range(rng.randint(1, 60))]
    outcomes += [("", True), (None, True), ("h0.d0.org", None)]
    hosts: dict[str, list] = defaultdict(list)
    for host, bad in outcomes:
        if host and bad is not None:
            hosts[host].append(bad)
    level = {host: (len(bad), sum(bad)) for host, bad in hosts.items()}
    priors = []
    for parent in (lambda name: name.split(".", 1)[1], lambda name: name.split(".", 1)[1], lambda name: ""):
        below = defaultdict(list)
        for name, counts in level.items():
            below[parent(name)].append(counts)
        priors.append({name: plain_prior(groups) for name, groups in below.items()})
        level = {name: prior[:2] for name, prior in priors[-1].items()}
    domains, suffixes, top = priors
    pages, bad, weight = top[""]
    mean = (bad + 0.5) / (pages + 1)

    def shrunk(counts, weight, mean):
        return (counts[1] + weight * mean) / (counts[0] + weight)

    found = {r.host: r for r in urls.host_reputation(spark.createDataFrame(outcomes, "host string, bad boolean")).collect()}
    assert found.keys() == hosts.keys()
    for host, bad in hosts.items():
        domain = host.split(".", 1)[1]
        of_suffix = suffixes[domain.split(".")[1]]
        of_domain = domains[domain]
        prior = shrunk(of_domain, of_suffix[2], shrunk(of_suffix, weight, mean))
        share = shrunk((len(bad), sum(bad)), of_domain[2], prior)
        least = share - urls.Z * math.sqrt(share * (1 - share) / (len(bad) + of_domain[2] + 1))
        assert found[host].bad_share == pytest.approx(share)
        assert found[host].at_least == pytest.approx(max(least, 0), abs=1e-9)
