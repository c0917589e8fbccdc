"""Map codes and areas that vary between cycles to consistent countries, economies and regions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswave import design
from crosswave.functions.numbers import count_distinct_with_null
from crosswave.functions.recodes import apply_rules
from crosswave.operators.joins import join_group_summary, join_lookup

INPUTS = ("economy_iso", "subnatio", "stratum", "test_language")

REST_OF_COUNTRY = ": rest of the country"

FIRST_MATCHING_RULE = """
    get(filter(_rules, rule -> CASE rule.match_on
        WHEN 'subnatio' THEN subnatio = rule.raw_value
        WHEN 'stratum' THEN stratum = rule.raw_value
        WHEN 'stratum_prefix' THEN startswith(stratum, rule.raw_value)
        WHEN 'language' THEN test_language = rule.raw_value
    END), 0)
"""


def resolve_geography(students: DataFrame, territories: DataFrame) -> DataFrame:
    """Add `nth_cycle`, and look up `country_iso`, `country` and `economy` from the raw `economy_iso`.

    A code listed as an economy resolves to its parent country, even if it is also listed as a country.
    Any other code must be a listed country. A missing economy name falls back to the country name.
    """
    economies = territories.filter("kind = 'economy'").selectExpr(
        "line_no",
        "code AS economy_iso",
        "parent_code AS _parent",
        "name AS economy",
        "true AS _is_economy",
    )
    countries = territories.filter("kind = 'country'").selectExpr(
        "line_no", "code AS country_iso", "name AS country", "true AS _is_country"
    )
    with_parents = join_lookup(
        students, economies, "economy_iso", "line_no"
    ).withColumn("country_iso", F.expr("IF(_is_economy, _parent, economy_iso)"))
    resolved_cols = {
        "nth_cycle": design.cycle_ordinal_expr(),
        "country_iso": F.expr("IF(_is_economy OR _is_country, country_iso, NULL)"),
        "economy": F.coalesce("economy", "country"),
    }
    with_countries = join_lookup(with_parents, countries, "country_iso", "line_no")
    return with_countries.withColumns(resolved_cols).drop(
        "_parent", "_is_economy", "_is_country"
    )


def harmonize_regions(students: DataFrame, subnations: DataFrame) -> DataFrame:
    """Add `region` and `region_iso` columns that are consistent across cycles. Run after `resolve_geography`.

    The first matching rule gives a candidate region. A country is subdivided only if its candidates, including null,
    differ over all cycles combined; unmatched students then go to the rest of the country. Otherwise the region
    is the economy. Rules are collected into a sorted array per country and cycle so the join cannot duplicate rows.
    """
    rule = F.struct("line_no", "match_on", "raw_value", "region", "region_iso")
    rules = subnations.groupBy("country_iso", "cycle").agg(
        F.sort_array(F.collect_list(rule)).alias("_rules")
    )
    with_matched_rule = students.join(
        rules, ["country_iso", "cycle"], "left"
    ).withColumn("_rule", F.expr(FIRST_MATCHING_RULE))
    subdivision_flags = with_matched_rule.groupBy("country_iso").agg(
        (count_distinct_with_null("_rule.region") > 1).alias("_divided")
    )
    region = F.expr("IF(_divided, _rule.region, economy)")
    region_code = F.expr(
        "IF(_divided AND _rule.region IS NOT NULL, _rule.region_iso, NULL)"
    )
    region_cols = {
        "region": F.coalesce(region, F.concat("country", F.lit(REST_OF_COUNTRY))),
        "region_iso": F.coalesce(region_code, "economy_iso"),
    }
    return (
        join_group_summary(with_matched_rule, subdivision_flags, ["country_iso"])
        .withColumns(region_cols)
        .drop("_rules", "_rule", "_divided")
    )


def check_geography(students: DataFrame) -> DataFrame:
    """Count records per cycle, economy code and first failed lookup in `resolve_geography`."""
    problem = apply_rules(
        [
            (F.isnull("country_iso"), "no_country_code"),
            (F.isnull("country"), "no_country_name"),
            (
                F.expr("economy_iso != country_iso AND economy = country"),
                "economy_named_as_country",
            ),
        ]
    )
    unresolved = students.withColumn("problem", problem).dropna(subset=["problem"])
    return unresolved.groupBy("cycle", "economy_iso", "problem").agg(
        F.count("*").alias("records")
    )
