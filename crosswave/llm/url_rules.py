"""Match URLs against an arbitrarily large rule table using only equi-joins.

Each URL is first joined on its host's domain suffixes to get the path prefix lengths used by each domain's rules. Its
path is then truncated to each length and joined on domain and prefix. This avoids comparing a URL with every rule for
its domain, however many there are.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswave.llm.frames import skew_safe_join
from crosswave.runtime import pin_as_table

VERDICTS = ("allow", "block")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def match_url_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority `rule` and its verdict (`ruled`) for each `id` whose `host` and `path` match a rule.

    `rules` must have the columns `rule` and `verdict`; others are ignored. The longest rule takes precedence, then a
    blocking rule, then the lexicographically smallest. Duplicate rules are therefore allowed, even with conflicting
    verdicts. A null rule matches nothing, and a null or unknown verdict raises an error. The result is empty if either
    input is empty. Joins on hot domains and rules are salted by `id`.
    """
    domain = F.substring_index("rule", "/", 1)
    join_keys = lower_ascii(domain).alias("domain"), F.substr(
        "rule", F.length(domain) + 1
    ).alias("prefix")
    rank = F.expr(
        "struct(-length(rule) AS shortness, verdict != 'block' AS allows, rule, verdict AS ruled)"
    )
    parsed_rules = rules.filter("rule IS NOT NULL").select(
        *join_keys, "verdict", rank.alias("rank")
    )
    max_labels, max_prefix_length, unknown_verdict = parsed_rules.agg(
        F.max(F.size(F.split("domain", r"\."))),
        F.max(F.length("prefix")),
        F.min(
            F.when(F.col("verdict").isin(*VERDICTS), None).otherwise(
                F.coalesce("verdict", F.lit("null"))
            )
        ),
    ).first()
    if unknown_verdict is not None:
        raise ValueError(f"Unknown verdict: {unknown_verdict}")
    top_rules = pin_as_table(
        parsed_rules.groupBy("domain", "prefix").agg(F.min("rank").alias("rank")),
        "url-rules",
    )
    lengths = pin_as_table(
        top_rules.groupBy("domain").agg(
            F.expr("collect_set(length(prefix)) AS lengths")
        ),
        "url-domains",
    )

    num_labels = F.least(F.size(F.split("host", r"\.")), F.lit(max_labels or 1))
    suffixes = F.transform(
        F.sequence(F.lit(1), num_labels),
        lambda n: F.slice(F.split("host", r"\."), -n, n),
    )
    lookups = urls.select(
        "id",
        F.left("path", F.lit(max_prefix_length or 0)).alias("path"),
        F.explode(suffixes),
    )
    domain_matches = skew_safe_join(
        lookups.withColumn("domain", F.array_join("col", ".")),
        lengths,
        ["domain"],
        "id",
    )
    prefixes = "explode(transform(filter(lengths, n -> n <= length(path)), n -> left(path, n))) AS prefix"
    matches = skew_safe_join(
        domain_matches.selectExpr("id", "domain", prefixes),
        top_rules,
        ["domain", "prefix"],
        "id",
    )
    return (
        matches.groupBy("id")
        .agg(F.min("rank").alias("rank"))
        .select("id", "rank.rule", "rank.ruled")
    )
