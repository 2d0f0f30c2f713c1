"""Suggest a target attribute for each unmapped specification key, based on the distribution of its values.

Each value is profiled at three levels: its pattern ('0mm'), its pattern plus order of magnitude, and its text. The best
match for a key is the attribute with the most similar distribution, measured by the Bhattacharyya coefficient.
It is suggested only if most of the key's values are more likely under that attribute than under the background
distribution of all unmapped keys, so a key such as 'colour' gets no suggestion.
"""

from pyspark.sql import DataFrame

from aislewright.frames import add, aggregate_by, sql
from aislewright.sources.scratch import materialize

# A suggestion needs more than this share of typical values, and at least this many products.
TYPICAL_SHARE_THRESHOLD = 0.5
MIN_PRODUCTS = 2

# Mapped keys are grouped by target with a null spec_key; each unmapped key forms its own group.
_PROFILE_KEY_COLUMNS = ("target", "spec_key")


def suggest_targets(routed_df: DataFrame) -> DataFrame:
    """Return one row for each specification key routed to the 'unmapped' target.

    ``suggested_target`` is the best-matching target, or null if the evidence is weak. ``typical`` is the share of the
    key's values whose pattern and magnitude support that target. ``overlap`` is its similarity score, from 0 to 1;
    ``runner_up`` and its overlap show how close the second-best match was. ``n_urls`` counts the key's products and
    ``example_value`` is its most frequent value. A product counts once per value, even if it was read repeatedly.
    """
    values_df = routed_df.filter("target NOT IN ('ignored', 'volume_kg')").selectExpr(
        "target",
        "IF(target = 'unmapped', spec_key, NULL) AS spec_key",
        "url",
        "lower(spec_value) AS value",
    )
    # The subtotal row (null value) holds the group's distinct product count.
    counts_df = materialize(
        sql(
            """
            SELECT target, spec_key, value, count(DISTINCT url) AS n_urls
            FROM @stated GROUP BY target, spec_key, GROUPING SETS (value, ())
            """,
            stated=values_df,
        )
    )
    totals_df = aggregate_by(
        counts_df,
        _PROFILE_KEY_COLUMNS,
        weight="sum(n_urls) FILTER (WHERE value IS NOT NULL)",
        n_urls="max(n_urls)",
        example_value="min_by(value, struct(-n_urls, value)) FILTER (WHERE value IS NOT NULL)",
    )
    return sql(
        f"""
        SELECT spec_key,
            IF(best.typical / weight > {TYPICAL_SHARE_THRESHOLD} AND n_urls >= {MIN_PRODUCTS}, best.target, NULL)
                AS suggested_target,
            round(coalesce(best.typical / weight, 0), 4) AS typical,
            round(coalesce(best.overlap / sqrt(weight), 0), 4) AS overlap,
            second.target AS runner_up, round(second.overlap / sqrt(weight), 4) AS runner_up_overlap,
            n_urls, example_value
        FROM @totals LEFT JOIN @fits USING (spec_key)
        WHERE spec_key IS NOT NULL
        """,
        totals=totals_df,
        fits=_find_best_matches(
            _build_profiles(counts_df),
            aggregate_by(totals_df, ["target"], weight="sum(weight)"),
        ),
    )


def _build_profiles(counts_df: DataFrame) -> DataFrame:
    """Count each group's products by profile ``level`` and value feature (``look``)."""
    features_df = add(
        counts_df.filter("value IS NOT NULL"),
        compact=r"regexp_replace(value, r'(?U)[\s,]+', '')",
        shape="regexp_replace(compact, '[0-9][0-9.]*', '0')",
        magnitude="floor(log2(try_cast(regexp_substr(compact, '[0-9][0-9.]*') AS DOUBLE)))",
    )
    explode_expr = "posexplode(array(shape, concat_ws(' ', shape, magnitude), compact)) AS (level, look)"
    return aggregate_by(
        features_df.selectExpr(*_PROFILE_KEY_COLUMNS, "n_urls", explode_expr),
        [*_PROFILE_KEY_COLUMNS, "level", "look"],
        weight="sum(n_urls)",
    )


def _find_best_matches(profiles_df: DataFrame, pools: DataFrame) -> DataFrame:
    """Return each key's ``best`` and ``second`` match as (overlap, typical, target), not yet normalised by key weight.

    ``pools`` holds the total weight of each of the nine attributes and of all unmapped keys combined. Its small size
    bounds the broadcast, the join fan-out and the length of the collected list.
    """
    return sql(
        """
        WITH shares AS (
            SELECT /*+ BROADCAST(pool) */ target, level, look, sum(profile.weight) / max(pool.weight) AS share
            FROM @profiles profile JOIN @pools pool USING (target)
            GROUP BY target, level, look),
        fits AS (
            SELECT own.spec_key, known.target, round(sum(sqrt(own.weight * known.share)) / 3, 9) AS overlap,
                sum(IF(level < 2 AND known.share > background.share, own.weight, 0)) / 2 AS typical
            FROM (SELECT * FROM shares WHERE target <> 'unmapped') known
            JOIN (SELECT * FROM shares WHERE target = 'unmapped') background USING (level, look)
            JOIN (SELECT * FROM @profiles WHERE target = 'unmapped') own USING (level, look)
            GROUP BY own.spec_key, known.target)
        SELECT spec_key, get(ranked, 0) AS best, get(ranked, 1) AS second
        FROM (
            SELECT spec_key, sort_array(collect_list(struct(overlap, typical, target)), false) AS ranked
            FROM fits GROUP BY spec_key)
        """,
        profiles=profiles_df,
        pools=pools,
    )
