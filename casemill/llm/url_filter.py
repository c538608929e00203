"""Filter pages by explicit rules and by the empirical-Bayes reputation of their hosts.

A host's share of bad pages has a beta prior around its registered domain's, which has one around
its suffix's, which has one around the share overall. How tightly each level holds to the one above
is estimated from the data. So a few bad pages do not condemn a host, while an unseen host of a bad
domain inherits its name. Everything is a built-in function, an aggregate or a join.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.execution import materialize
from casemill.llm import urls
from casemill.llm.frames import pack_rows, broadcast_or_salted_join, unpack_rows

MAX_BAD_SHARE = 0.5
CONFIDENCE = 0.95

# A prior counts for at least and at most this many labelled pages.
MIN_PRIOR_PAGES, MAX_PRIOR_PAGES = 2.0, 1_000.0

# Words of gambling, pharmacy, adult and link spam.
SPAM_WORDS = (
    "bets",
    "casino",
    "jackpot",
    "pills",
    "viagra",
    "adult",
    "porn",
    "xxx",
    "spam",
)

_LEVELS = ("host", "domain", "suffix", "web")
_SYMBOL_NOISE = r"(?:[#$%*]{3}|!!) [^<]{0,80}?(?:[#$%*]{3}|!!) "


@dataclass(frozen=True)
class Rule:
    """A verdict for a host and its subdomains, where the path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The host and the path, as in ``example.org/news/``."""
        return self.host + self.path


def looks_like_junk(html: Column) -> Column:
    """A rough outcome for crawls without labels: spam words or strings of symbols. Null stays null.

    It errs on single pages, which is why it is pooled by host before anything is blocked.
    """
    spam = rf"\b(?:{'|'.join(SPAM_WORDS)})\b"
    return F.lower(html).rlike(spam) | html.rlike(_SYMBOL_NOISE)


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    max_bad_share: float = MAX_BAD_SHARE,
    confidence: float = CONFIDENCE,
    suffixes: Collection[str] = (),
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, ``rule`` and ``verdict``, and the host's reputation.

    ``is_bad`` is a page's outcome, or null if it has no label. The longest rule that fits decides,
    and of equally long ones a block. Without a rule, a page is blocked if its host's share of bad
    pages exceeds ``max_bad_share`` with the given posterior ``confidence``. The reputation is
    that share's mean as ``bad_share``, and its ``lower_bound``.

    URLs that are null or lack ``://`` share the host ''. Repeated rows each count and are each
    judged. Without any labels only rules block, and no rows in give no rows out.
    """
    url = F.col("url")
    located = pack_rows(
        pages, urls.url_host(url).alias("host"), urls.url_path(url).alias("path")
    )
    hosts = host_reputation(pages, is_bad, confidence, suffixes)
    scores = hosts.select("host", "bad_share", "lower_bound")
    rated = broadcast_or_salted_join(
        located, scores, ["host"], F.octet_length("host") + 48
    )
    fitting = _match_longest_rule(rules)
    by_reputation = F.when(F.col("lower_bound") > max_bad_share, "block").otherwise(
        "allow"
    )
    judged = rated.withColumns(
        {
            "rule": fitting["name"],
            "verdict": F.coalesce(fitting["verdict"], by_reputation),
        }
    )
    return unpack_rows(
        judged, "host", "path", "rule", "verdict", "bad_share", "lower_bound"
    )


def host_reputation(
    pages: DataFrame,
    is_bad: Column,
    confidence: float = CONFIDENCE,
    suffixes: Collection[str] = (),
) -> DataFrame:
    """Each ``host`` with its ``labelled`` and ``bad`` pages, ``bad_share`` and ``lower_bound``.

    The last two are the mean and a one-sided credible bound of its posterior share of bad pages.
    ``suffixes`` names public suffixes of several labels, beyond those like "co.uk".
    """
    tallies = [_count_pages_by_host(pages, is_bad, suffixes)]
    strengths = []
    for level in range(1, len(_LEVELS)):
        strengths.append(_estimate_prior_strength(tallies[-1], _LEVELS[level]))
        tallies.append(
            _aggregate_by_parent(tallies[-1], _LEVELS[level:], strengths[-1])
        )

    bad = F.col("bad")
    good = F.col("labelled") - F.col("bad")
    posterior = tallies.pop().withColumns({"alpha": bad + 1, "beta": good + 1})
    for parent in reversed(_LEVELS[1:]):
        posterior = _compute_posteriors(
            tallies.pop(), posterior, parent, strengths.pop()
        )
    mean = F.col("alpha") / (F.col("alpha") + F.col("beta"))
    bound = _lower_bound(mean, F.col("alpha") + F.col("beta"), confidence)
    return posterior.select(
        "host", "labelled", "bad", mean.alias("bad_share"), bound.alias("lower_bound")
    )


def _count_pages_by_host(
    pages: DataFrame, is_bad: Column, suffixes: Collection[str]
) -> DataFrame:
    outcomes = pages.select(
        urls.url_host(F.col("url")).alias("host"), is_bad.alias("is_bad")
    )
    counts = outcomes.groupBy("host").agg(
        F.count("is_bad").alias("labelled"), F.count_if("is_bad").alias("bad")
    )
    name = urls.host_name(F.col("host"))
    placed = counts.withColumn(
        "suffix", urls.public_suffix(name, suffixes)
    ).withColumns(
        {"domain": urls.registered_domain(name, F.col("suffix")), "web": F.lit("")}
    )
    return materialize(placed, "hosts")


def _estimate_prior_strength(children: DataFrame, parent: str) -> float:
    """The pages that a parent's share counts for, from how much its children's shares differ.

    It is ``1 / rho - 1`` for the beta-binomial correlation rho, by one-way analysis of variance.
    """
    n = F.col("labelled").cast("double")
    bad = F.col("bad").cast("double")
    families = children.filter(n > 0).groupBy(parent)
    sums = families.agg(
        F.count("*").alias("children"),
        F.sum(n).alias("labelled"),
        F.sum(bad).alias("bad"),
        F.sum(n * n).alias("squares"),
        F.sum(bad * bad / n).alias("explained"),
    )
    between, between_freedom, within, within_freedom, spread = sums.agg(
        F.sum(F.col("explained") - bad * bad / n),
        F.sum(F.col("children") - 1),
        F.sum(bad - F.col("explained")),
        F.sum(n - F.col("children")),
        F.sum(n - F.col("squares") / n),
    ).first()
    if not between_freedom or within_freedom < 1:
        return MIN_PRIOR_PAGES
    noise = within / within_freedom
    variance = (between - between_freedom * noise) / spread
    strength = noise / variance if variance > 0 else MAX_PRIOR_PAGES
    return min(max(strength, MIN_PRIOR_PAGES), MAX_PRIOR_PAGES)


def _effective_count(count: Column, strength: float) -> Column:
    """What a child's count says of its parent. A huge child weighs about as much as the prior."""
    return count * (strength + 1) / (strength + F.col("labelled"))


def _aggregate_by_parent(
    children: DataFrame, ancestors: Sequence[str], strength: float
) -> DataFrame:
    sums = (
        F.sum(_effective_count(F.col(name), strength)).alias(name)
        for name in ("labelled", "bad")
    )
    parent, *above = ancestors
    lineage = (F.min(name).alias(name) for name in above)
    return materialize(children.groupBy(parent).agg(*sums, *lineage), parent)


def _compute_posteriors(
    children: DataFrame, parents: DataFrame, parent: str, strength: float
) -> DataFrame:
    """The children's beta posteriors. A child's own pages are first taken out of its prior."""
    priors = parents.select(parent, "alpha", "beta")
    joined = broadcast_or_salted_join(
        children, priors, [parent], F.octet_length(parent) + 48
    )
    bad = F.col("bad")
    good = F.col("labelled") - F.col("bad")
    alpha = F.col("alpha") - _effective_count(bad, strength)
    beta = F.col("beta") - _effective_count(good, strength)
    # Doubt about the parent and the spread of its children add up to a weaker prior.
    scale = strength / (alpha + beta + strength + 1)
    return joined.withColumns(
        {"alpha": scale * alpha + bad, "beta": scale * beta + good}
    )


def _lower_bound(mean: Column, pages: Column, confidence: float) -> Column:
    """A beta quantile in Wilson's closed form, which stays between 0 and the mean."""
    z = NormalDist().inv_cdf(confidence)
    n = pages + 1
    reach = z * F.sqrt(mean * (1 - mean) / n + z * z / (4 * n * n))
    return (mean + z * z / (2 * n) - reach) / (1 + z * z / n)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    host, path = F.col("host"), F.col("path")
    fitting = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
        )
    ]
    return F.coalesce(
        *fitting, F.lit(None).cast("struct<name: string, verdict: string>")
    )
