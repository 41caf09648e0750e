"""Allow or block web pages using URL rules and host reputation in the link graph.

Trust propagates forward along links from trusted hosts (Gyöngyi et al., 2004), since good hosts
rarely link to spam. Distrust propagates backward from blocked hosts (Krishnan and Raj, 2006), since
hosts that link to spam are suspect. Implemented entirely with DataFrame operations.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.concurrency import run_concurrently
from wardlens.llm.link_graph import DAMPING, MAX_ITERATIONS, personalised_pagerank
from wardlens.llm.tables import PAGES
from wardlens.operators.joins import GroupStats
from wardlens.sources.scratch import checkpoint_with_metrics, stored_meanwhile

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Captures the host of an anchor with an absolute URL, skipping links marked "nofollow".
_LINKED_HOST = r"(?i)<a(?=\s)(?![^<>]*\bnofollow\b)[^<>]*?\shref\s*=\s*[\"']?(?:https?:)?//([^/?#\"'\s<>]+)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on a host or its subdomains, matched by ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
# Gambling, pharmacy, adult and link-spam keywords. A host with one in its name is a blocked seed.
BLOCKED_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page using the default rules, falling back to the link graph."""
    return classify_urls(PAGES.read(spark, sf_dir), RULES)


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[Rule] = (),
    seeds: DataFrame | None = None,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    min_distrust: float = 1.0,
    damping: float = DAMPING,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Classify each page (``page_id``, ``url``, ``html``) as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``. The
    longest matching rule applies, and block rules win ties. If no rule matches, the page inherits
    its host's verdict.

    Seed hosts keep their verdict. In order of precedence, they are the rows of ``seeds`` (``host``
    and ``verdict``; any size), hosts whose name includes one of the ``blocked_words``, and hosts
    with more than half of their pages allowed, or blocked, by the rules. Any other host is blocked
    if its distrust is at least ``min_distrust`` and exceeds its trust. Both scores are scaled by
    the number of crawled hosts, so 1 is the uniform score regardless of crawl size.

    A URL that is null or lacks ``://`` has an empty host and path, contributes no links and is
    allowed. Null HTML has no links. There is one output row per input row, including duplicates.
    Extra columns are ignored.
    """
    urls_df = _with_matching_rule(
        pages_df.select("page_id", *_parse_host_and_path("url")), rules
    )
    run_pagerank = partial(
        personalised_pagerank, damping=damping, max_iterations=max_iterations
    )
    with stored_meanwhile(extract_host_links(pages_df), "host-links") as links_df:
        hosts_df, metrics = checkpoint_with_metrics(
            _label_seed_hosts(urls_df, links_df, seeds, blocked_words),
            crawled="count_if(pages > 0)",
        )
        trusted_df, blocked_df = (
            hosts_df.filter(F.col("seed") == verdict).selectExpr("host AS node")
            for verdict in (ALLOW, BLOCK)
        )
        reversed_links_df = links_df.selectExpr("target AS source", "source AS target")
        trust_df, distrust_df = run_concurrently(
            pages_df.sparkSession,
            [
                partial(run_pagerank, links_df, trusted_df),
                partial(run_pagerank, reversed_links_df, blocked_df),
            ],
        )

    host_scores_df = hosts_df.filter("pages > 0")
    for name, ranks_df in (("trust", trust_df), ("distrust", distrust_df)):
        scaled_df = ranks_df.selectExpr(
            "node AS host", f"rank * {metrics['crawled']} AS {name}"
        )
        host_scores_df = host_scores_df.join(scaled_df, "host", "left")
    scored_df = GroupStats(host_scores_df, ["host"], size="pages").attach_to(
        urls_df, "left"
    )
    is_suspect = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce(
        "rule_verdict", "seed", F.when(is_suspect, BLOCK).otherwise(ALLOW)
    )
    return scored_df.fillna(0.0, ["trust", "distrust"]).select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )


def drop_blocked_pages(
    pages_df: DataFrame, rules: Sequence[Rule] = (), **options: Any
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows with these arguments, keeping all columns."""
    packed_df = pages_df.select(F.struct("*").alias("page_id"), "url", "html")
    classified_df = classify_urls(packed_df, rules, **options)
    return classified_df.filter(F.col("verdict") == ALLOW).select("page_id.*")


def extract_host_links(pages_df: DataFrame) -> DataFrame:
    """Return the distinct (``source``, ``target``) edges between hosts, excluding self-links."""
    host, _ = _parse_host_and_path("url")
    linked_hosts = F.regexp_extract_all(
        F.col("html").cast("string"), F.lit(_LINKED_HOST), 1
    )
    return (
        pages_df.select(
            host.alias("source"),
            F.explode(F.array_distinct(linked_hosts)).alias("target"),
        )
        .withColumn("target", _lower_ascii(F.col("target")))
        .filter("source != '' AND source != target")
        .distinct()
    )


def _parse_host_and_path(url_col: str) -> tuple[Column, Column]:
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return _lower_ascii(host).alias("host"), path.alias("path")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _with_matching_rule(urls_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    dotted_host = F.concat(F.lit("."), "host")
    matches = {
        rule: dotted_host.endswith(f".{rule.host}")
        & F.col("path").startswith(rule.path)
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    }
    null_string = F.lit(None).cast("string")
    return urls_df.withColumns(
        {
            "rule": F.coalesce(
                *(F.when(matches[rule], rule.name) for rule in matches), null_string
            ),
            "rule_verdict": F.coalesce(
                *(F.when(matches[rule], rule.verdict) for rule in matches), null_string
            ),
        }
    )


def _label_seed_hosts(
    urls_df: DataFrame,
    links_df: DataFrame,
    seeds: DataFrame | None,
    blocked_words: Sequence[str],
) -> DataFrame:
    """Return each crawled, linked or listed ``host`` with its ``pages`` count and ``seed`` verdict."""
    keywords = F.lit(list(blocked_words)).cast("array<string>")
    page_count = F.count("path")
    seed = F.when(F.arrays_overlap(F.split("host", "[^a-z]+"), keywords), BLOCK)
    for verdict in (BLOCK, ALLOW):
        seed = seed.when(
            2 * F.count_if(F.col("rule_verdict") == verdict) > page_count, verdict
        )
    hosts_df = (
        urls_df.filter("host != ''")
        .unionByName(links_df.selectExpr("target AS host"), allowMissingColumns=True)
        .groupBy("host")
        .agg(page_count.alias("pages"), seed.alias("seed"))
    )
    if seeds is None:
        return hosts_df
    explicit_seeds_df = (
        seeds.filter(F.col("verdict").isin(ALLOW, BLOCK) & F.isnotnull("host"))
        .groupBy(_lower_ascii(F.col("host")).alias("host"))
        .agg(
            F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK)
            .otherwise(ALLOW)
            .alias("listed")
        )
    )
    return hosts_df.join(explicit_seeds_df, "host", "full").selectExpr(
        "host", "coalesce(pages, 0) AS pages", "coalesce(listed, seed) AS seed"
    )
