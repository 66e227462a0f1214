"""URL allowlist and blocklist filtering using a sort-merge range join.

Reversing its labels turns ``www.example.net`` into the key ``net.example.www.``, so a domain and
its subdomains map to the interval of keys prefixed with ``net.example.``. These intervals are
either nested or disjoint. URLs and rules are sorted together, and a sweep-line pass tracks the
active intervals on a stack. Nothing is broadcast, so the lists can be arbitrarily large.
"""

import string
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.documents import unpack_row
from tallyline.llm.tasks import Batches, map_batches
from tallyline.operators.ordering import with_range_buckets

RULE_SCHEMA = "host string, path string, verdict string"
ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)"
_HOST_STRIP_PATTERN = r"^.*@|\.?(:\d*)?\z"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, bare_hosts: bool = False
) -> DataFrame:
    """Add the `host` and `path` of each `url`, its matching `rule`, and the `verdict`.

    A rule (`RULE_SCHEMA`) matches its host and all subdomains when its path is a prefix of the
    URL's path. The longest rule wins; ties go to the longer host, then to the block rule. If no
    rule matches, `rule` is null and the verdict is `default`. Hosts are compared after ASCII
    lowercasing; `bare_hosts` also strips user info, ports and a trailing dot.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Rules
    without a host or verdict are ignored, and a null path is treated as empty. Duplicate rows are
    preserved. All columns of `pages` are shuffled and sorted, so select only those needed. Existing
    columns with the same names are overwritten. Empty input returns an empty DataFrame.
    """
    url = F.coalesce(F.make_valid_utf8(F.col("url").cast("string")), F.lit(""))
    host = _lower_ascii(F.regexp_extract(url, _URL_PARTS, 1))
    path = F.col("path")
    if bare_hosts:
        host = F.regexp_replace(host, _HOST_STRIP_PATTERN, "")
    urls = pages.select(
        F.struct("*").alias("row"),
        host.alias("host"),
        F.regexp_extract(url, _URL_PARTS, 2).alias("path"),
        _host_key(host).alias("key"),
        # Salt the sort key so that the pages of a skewed host can span several range buckets.
        F.hash(F.struct("*").cast("string")).cast("bigint").alias("tie"),
    )

    rules = rules.filter((F.col("host") != "") & F.col("verdict").isNotNull()).select(
        _lower_ascii(F.col("host")).alias("host"),
        F.coalesce(path, F.lit("")).alias("path"),
        "verdict",
    )
    # The upper bound is the key with its trailing dot replaced by the next ASCII character.
    lower_bound = _host_key(F.col("host"))
    upper_bound = F.concat(F.left(lower_bound, F.length(lower_bound) - 1), F.lit("/"))
    bounds = rules.withColumns(
        {"key": F.explode(F.array(lower_bound, upper_bound)), "tie": F.lit(-(2**32))}
    )

    bucketed = with_range_buckets(
        urls.unionByName(bounds, allowMissingColumns=True), ["key", "tie"]
    )
    # Buckets are processed independently, so replicate each rule to every bucket it overlaps.
    replicated_rules = (
        bucketed.filter(F.col("verdict").isNotNull())
        .groupBy("host", "path", "verdict")
        .agg(F.sequence(F.min("stretch"), F.max("stretch")).alias("stretch"))
        .withColumns({"stretch": F.explode("stretch"), "key": lower_bound})
    )
    events = (
        bucketed.filter(F.col("verdict").isNull())
        .drop("tie")
        .unionByName(replicated_rules, allowMissingColumns=True)
        .repartition("stretch")
        .sortWithinPartitions("stretch", "key", F.col("verdict").asc_nulls_last())
    )
    null_string = F.lit(None).cast("string")
    schema = events.select(
        "row", "host", "path", null_string.alias("rule"), "verdict"
    ).schema
    return unpack_row(
        map_batches(events, lambda batches: _sweep(batches, default), schema)
    )


@dataclass
class _DomainRules:
    """The rules for one host, active while the sweep is within its key interval."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)


def _sweep(batches: Batches, default: str) -> Batches:
    """Assign a verdict to each URL in a stream of rules and URLs sorted by key.

    For equal keys, the expected order is allow rules, block rules, then URLs.
    """
    domain_stack: list[_DomainRules] = []
    for batch in batches:
        rules, verdicts = [], []
        events = zip(
            *(batch[name].to_pylist() for name in ("key", "host", "path", "verdict"))
        )
        for key, host, path, verdict in events:
            while domain_stack and not key.startswith(domain_stack[-1].key):
                domain_stack.pop()
            if verdict is None:
                rule, verdict = _find_longest_matching_rule(domain_stack, path) or (
                    None,
                    default,
                )
                rules.append(rule)
                verdicts.append(verdict)
            else:
                if not domain_stack or domain_stack[-1].key != key:
                    domain_stack.append(_DomainRules(key, host))
                domain_stack[-1].verdicts[path] = verdict
                domain_stack[-1].path_lengths.add(len(path))
        urls = batch.filter(batch["verdict"].is_null()).select(["row", "host", "path"])
        urls = urls.append_column("rule", pa.array(rules, pa.string()))
        yield urls.append_column("verdict", pa.array(verdicts, pa.string()))


def _find_longest_matching_rule(
    domain_stack: list[_DomainRules], path: str
) -> tuple[str, str] | None:
    matches = (
        (domain.host + path[:length], domain.verdicts[path[:length]])
        for domain in reversed(domain_stack)
        for length in domain.path_lengths
        if path[:length] in domain.verdicts
    )
    return max(matches, key=lambda match: len(match[0]), default=None)


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
