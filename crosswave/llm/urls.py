"""Allow or block URLs by rule, falling back to a classifier when no rule matches.

URLs labelled by the rules are used to train two character-level language models, one per verdict. Everything uses
built-in Spark functions, so no Python runs on the executors.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswave.llm.features import MAX_BROADCAST_BYTES, is_frequent_feature
from crosswave.llm.frames import NUM_SALTS, pack_row, unpack_row
from crosswave.llm.url_rules import VERDICTS, lower_ascii, match_url_rules
from crosswave.runtime import pin_as_table

# Printable ASCII except A-Z, plus a space for all other characters and the boundary marker that pads and ends a URL.
ALPHABET_SIZE = 94 - 26 + 2
BOUNDARY_CHAR = "B"
CALIBRATION_FOLDS = 5
DIGEST_BYTES = 16


@dataclass(frozen=True)
class Calibration:
    """Logistic calibration that maps a score to the log odds of blocking: `slope * (score - midpoint)`."""

    slope: float = 0.0
    midpoint: float = 0.0

    def probability(self, score: Column) -> Column:
        """Return the probability that a URL with this score belongs to the blocked class."""
        return 1 / (1 + F.exp(self.slope * (self.midpoint - score)))


def filter_urls(
    df: DataFrame,
    rules: Mapping[str, str] | DataFrame,
    *,
    key: str = "page_id",
    url: str = "url",
    order: int = 4,
    threshold: float = 0.5,
    common_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add `host`, `path`, the matching `rule`, `verdict`, and the models' `score` and `block_probability`.

    `rules` maps a host and path prefix, such as `example.org/news/`, to `allow` or `block`. A rule matches its host and
    all subdomains. The longest match takes precedence, and ties go to a blocking rule. If no rule matches, a URL is
    blocked when its probability exceeds `threshold`. `score` is the per-character log-likelihood ratio of the blocked
    model to the allowed model, using contexts of up to `order` characters. The added columns replace any with the same
    name, and an empty input gives an empty result.

    A mapping is evaluated rule by rule without a shuffle, which suits up to a few hundred rules. Pass larger block
    lists as a DataFrame of `rule` and `verdict`, as described in `match_url_rules`. Both forms give the same results.

    A URL that is null or lacks `://` has an empty host and path, so no rule matches; null is scored as an empty string.
    Unless the rule matches cover both verdicts, the models cannot be compared and the probability is 0.5. `key` salts
    duplicate URLs across tasks and may be null or non-unique. Each URL is scored in full, in time linear in its length.
    """
    if isinstance(rules, Mapping) and (unknown := set(rules.values()) - set(VERDICTS)):
        raise ValueError(f"Unknown verdicts: {sorted(unknown)}")
    url_col = F.coalesce(F.col(url).cast("string"), F.lit(""))
    keyed_df = df.select(
        pack_row(), url_col.alias("url"), _salted_digest(url_col, key).alias("id")
    )
    rows = _with_matched_rules(keyed_df, rules).withColumn(
        "held_out", F.xxhash64("url") % CALIBRATION_FOLDS == 0
    )

    ngrams = rows.select(
        "id",
        "ruled",
        "held_out",
        F.explode(_extract_char_ngrams(F.col("url"), order)).alias("feature"),
    )
    count_exprs = [
        F.count_if((F.col("ruled") == verdict) & ~F.col("held_out")).alias(verdict)
        for verdict in VERDICTS
    ]
    ngram_counts = pin_as_table(
        ngrams.groupBy("feature").agg(F.count("*").alias("uses"), *count_exprs),
        "url-grams",
    )
    ratios = pin_as_table(log_likelihood_ratios(ngram_counts, order), "url-model")
    scores = pin_as_table(
        _mean_log_likelihood_ratios(ngrams, ratios, common_bytes), "url-scores"
    )

    probability = calibrate(scores).probability(F.col("score"))
    verdict = F.coalesce(
        "ruled", F.when(probability > threshold, "block").otherwise("allow")
    )
    scored = rows.join(scores.select("id", "score"), "id")
    classified = scored.withColumns(
        {"block_probability": probability, "verdict": verdict}
    )
    return unpack_row(
        classified, "host", "path", "rule", "verdict", "score", "block_probability"
    )


def log_likelihood_ratios(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Compute the blocked-to-allowed log-likelihood ratio of each n-gram's last character given its context.

    Witten-Bell smoothing interpolates all context lengths: a context's backoff weight grows with the number of
    distinct characters that follow it, and an unseen context backs off entirely to the next shorter one.
    """
    suffixes = F.expr(
        f"transform(sequence(1, {order + 1}), length -> right(feature, length))"
    )
    exploded = ngram_counts.select("*", F.posexplode(suffixes).alias("depth", "suffix"))
    suffix_counts = exploded.groupBy("suffix").agg(
        *(F.sum(verdict).alias(verdict) for verdict in VERDICTS)
    )
    context_window = Window.partitionBy(F.expr("left(suffix, length(suffix) - 1)"))

    def weights(verdict: str) -> Column:
        num_distinct = F.count_if(F.col(verdict) > 0).over(context_window)
        denominator = F.sum(verdict).over(context_window) + num_distinct
        discounted = F.try_divide(verdict, denominator)
        backoff = F.try_divide(num_distinct, denominator)
        return F.struct(
            F.coalesce(discounted, F.lit(0.0)).alias("own"),
            F.coalesce(backoff, F.lit(1.0)).alias("passed"),
        )

    def probability(verdict: str) -> Column:
        interpolate = f"(shorter, level) -> level.{verdict}.own + level.{verdict}.passed * shorter"
        return F.expr(f"aggregate(levels, 1D / {ALPHABET_SIZE}, {interpolate})")

    return (
        exploded.drop(*VERDICTS)
        .join(
            suffix_counts.select(
                "suffix", *(weights(verdict).alias(verdict) for verdict in VERDICTS)
            ),
            "suffix",
        )
        .groupBy("feature", "uses")
        .agg(F.sort_array(F.collect_list(F.struct("depth", *VERDICTS))).alias("levels"))
        .select(
            "feature",
            "uses",
            F.log(probability("block") / probability("allow")).alias("ratio"),
        )
    )


def calibrate(scores: DataFrame) -> Calibration:
    """Fit one normal distribution to `score` per `ruled` verdict, assuming equal variances and equal priors.

    Only `held_out` rows, which were excluded from training, are used. A verdict with none uses its training rows.
    """
    moments = (
        scores.dropna(subset="ruled")
        .groupBy("ruled", "held_out")
        .agg(F.avg("score"), F.var_pop("score"))
    )
    stats = {
        verdict: (mean, variance)
        for verdict, _, mean, variance in sorted(moments.collect())
    }
    if len(stats) < len(VERDICTS):
        return Calibration()
    (allowed_mean, allowed_variance), (blocked_mean, blocked_variance) = (
        stats["allow"],
        stats["block"],
    )
    variance = max((allowed_variance + blocked_variance) / 2, 1e-6)
    return Calibration(
        slope=max(blocked_mean - allowed_mean, 0) / variance,
        midpoint=(allowed_mean + blocked_mean) / 2,
    )


def _salted_digest(url: Column, key: str) -> Column:
    """Return a salted, fixed-size URL id. Storing the URL on every n-gram row would be quadratic in its length."""
    salted = F.concat_ws(" ", F.pmod(F.hash(key), F.lit(NUM_SALTS)), url)
    return F.unhex(F.substring(F.sha2(salted, 256), 1, 2 * DIGEST_BYTES))


def _with_matched_rules(
    df: DataFrame, rules: Mapping[str, str] | DataFrame
) -> DataFrame:
    """Add `host`, `path`, the highest-priority matching `rule`, and its verdict as `ruled`."""
    host, path = (
        F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed = df.withColumns({"host": lower_ascii(host), "path": path})
    if isinstance(rules, DataFrame):
        return parsed.join(
            pin_as_table(match_url_rules(parsed, rules), "url-winners"), "id", "left"
        )

    def match_rule(rule: str) -> Column:
        domain, slash, prefix = rule.partition("/")
        in_domain = F.concat(F.lit("."), "host").endswith(
            lower_ascii(F.lit(f".{domain}"))
        )
        is_match = in_domain & F.col("path").startswith(slash + prefix)
        return F.when(
            is_match,
            F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("ruled")),
        )

    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != "block", rule)
    )
    best_match = F.coalesce(
        *map(match_rule, ranked_rules),
        F.lit(None).cast("struct<rule: string, ruled: string>"),
    )
    return parsed.withColumn("winner", best_match).select(*parsed.columns, "winner.*")


def _extract_char_ngrams(url: Column, order: int) -> Column:
    """Return one n-gram per URL character and one for the end marker, each with `order` characters of left context."""
    padded = F.concat(
        F.lit(BOUNDARY_CHAR * order),
        F.lower(F.regexp_replace(url, "[^!-~]", " ")),
        F.lit(BOUNDARY_CHAR),
    )
    return F.regexp_extract_all(padded, F.lit(f"(?=(.{{{order + 1}}}))"))


def _mean_log_likelihood_ratios(
    ngrams: DataFrame, ratios: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Compute each id's `score`. Frequent n-grams such as `http:` would skew the join, so they are broadcast."""
    is_frequent = is_frequent_feature(ratios, max_broadcast_bytes)
    frequent_ratios = F.broadcast(ratios.filter(is_frequent))
    rare_ngrams = ngrams.join(frequent_ratios, "feature", "left_anti").join(
        ratios.filter(~is_frequent), "feature"
    )
    scored_ngrams = ngrams.join(frequent_ratios, "feature").union(rare_ngrams)
    return scored_ngrams.groupBy("id", "ruled", "held_out").agg(
        F.avg("ratio").alias("score")
    )
