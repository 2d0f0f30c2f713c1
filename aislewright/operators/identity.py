"""Entity resolution for the typed catalogue: find duplicate products, which a store keyed by URL cannot prevent."""

from pyspark.sql import DataFrame

from aislewright.frames import add, aggregate_by, listed, sql
from aislewright.functions.expressions import quoted
from aislewright.operators.catalogue import NON_PLACEHOLDER_IMAGES
from aislewright.operators.graphs import connected_components
from aislewright.operators.keyed import lookup
from aislewright.operators.pricing import UNIT_AMOUNT_COLUMNS
from aislewright.sources.scratch import materialize

# Product name suffixes that distinguish variants of one product rather than different products.
COLOURS = (
    "anthracite beige black blue bronze brown buff burgundy charcoal chrome clear cream ecru écru gold graphite gray "
    "green grey ivory khaki magnolia natural navy ochre olive orange pink purple red sage silver stone taupe teal "
    "terracotta turquoise white yellow"
).split()
SIZE_WORDS = "boxed compact heavy large left/right medium pro small".split()
SIZE_UNITS = "mm cm m m2 m² m3 m³ ft in inch g kg lb ml l ltr litre litres pack pk pcs piece pieces".split()

_NUMBER_PATTERN = r"[0-9]++(?:[.,/][0-9]++)*+"
_QUANTITY_PATTERN = (
    rf"""{_NUMBER_PATTERN}(?: ?(?:{"|".join(SIZE_UNITS)})(?![^\Wx])|")"""
)
# A bare number is a model number, not a size. 'Mk2' marks a relisting, so both the family name and variant exclude it.
_VARIANT_WORD_PATTERN = (
    rf"(?<![\w.-])(?:pack of {_NUMBER_PATTERN}|(?:(?:{_QUANTITY_PATTERN}|{_NUMBER_PATTERN}) ?x ?)*+{_QUANTITY_PATTERN}|size \w++|bulk bag|"
    rf"""{"|".join(COLOURS + SIZE_WORDS)})(?![\w-])"""
)
_VARIANT_SUFFIX_PATTERN = (
    rf"(?U)(?:(?:{_VARIANT_WORD_PATTERN}|\bmk ?[0-9]++)[ ,()]*+)++\z"
)


def find_sku_collisions(catalogue: DataFrame) -> DataFrame:
    """Return the SKUs, normalized to upper case, that are stored under more than one URL."""
    sku_rows = catalogue.filter("sku IS NOT NULL").selectExpr(
        "upper(sku) AS sku", "url", "price"
    )
    sku_stats = aggregate_by(
        sku_rows,
        ["sku"],
        n_urls="count(*)",
        first_url="min(url)",
        min_price="min(price)",
        max_price="max(price)",
    )
    return sku_stats.filter("n_urls > 1")


def image_manifest(catalogue: DataFrame) -> DataFrame:
    """Return one row per non-placeholder image, with how many products list it and how many use it as the main image."""
    product_images = catalogue.selectExpr(
        "url", f"posexplode({NON_PLACEHOLDER_IMAGES}) AS (index, image_url)"
    )
    return aggregate_by(
        product_images,
        ["image_url"],
        n_products="count(*)",
        main_for="count_if(index = 0)",
        first_url="min(url)",
    )


def build_identity_clusters(catalogue: DataFrame) -> DataFrame:
    """Cluster products connected by shared SKUs or images: url, cluster_url and cluster_size.

    Products sharing a SKU or image link only to the smallest URL among them, so the edge count is linear, not quadratic.
    """
    match_keys_expr = f"""array_compact(array_append(
        transform({NON_PLACEHOLDER_IMAGES}, image -> concat('image ', image)), concat('sku ', upper(sku))))"""
    product_keys = catalogue.selectExpr(
        "url AS src", f"explode({match_keys_expr}) AS mark"
    )
    shared_keys = aggregate_by(
        product_keys, ["mark"], dst="min(src)", holders="count(*)"
    ).filter("holders > 1")
    edges = lookup(
        product_keys, shared_keys, ["mark"], spread_by="src", how="inner"
    ).filter("src <> dst")
    members = sql(
        "SELECT url, coalesce(label, url) AS cluster_url FROM @catalogue LEFT JOIN @labels ON node = url",
        catalogue=catalogue,
        labels=connected_components(edges.selectExpr("src", "dst").distinct()),
    )
    cluster_sizes = aggregate_by(members, ["cluster_url"], cluster_size="count(*)")
    return lookup(members, cluster_sizes, ["cluster_url"], spread_by="url").selectExpr(
        "url", "cluster_url", "cluster_size"
    )


def group_variant_families(catalogue: DataFrame) -> DataFrame:
    """Group products whose names differ only by a size, colour or pack count suffix, and compute their unit prices.

    Return one row per product. ``family_name`` is the name without the suffix, ``variant`` is the normalized suffix,
    and ``family_url`` is the family's smallest URL. Different brands or types are never grouped together; a missing
    brand or type is imputed from the majority value for that family name. A family name with fewer than two words is
    too ambiguous to match on, so the product forms its own family. ``is_relisting`` is true if a smaller URL in the
    family has the same variant, and ``n_variants`` counts the products that are not relistings.

    ``unit`` is the unit available for the most priced members, preferring one whose amount varies within the family.
    ``unit_price`` and ``best_unit_price`` are expressed per that unit.
    """
    parsed = add(
        catalogue,
        spaced=r"regexp_replace(lower(name), r'(?U)\s+', ' ')",
        ending=f"regexp_extract(spaced, {quoted(_VARIANT_SUFFIX_PATTERN)}, 0)",
        family_name=r"nullif(trim(regexp_replace(left(spaced, length(spaced) - length(ending)), r'(?U)\W+', ' ')), '')",
        words=f"regexp_extract_all(ending, {quoted('(?U)' + _VARIANT_WORD_PATTERN)}, 0)",
        variant="nullif(array_join(sort_array(transform(words, word -> replace(word, ' ', ''))), ', '), '')",
        stem="IF(contains(family_name, ' '), concat('name ', family_name), concat('url ', url))",
    )
    unit_prices = {
        f"per_{unit}": f"try_divide(CAST(price AS DOUBLE), {amount})"
        for unit, amount in UNIT_AMOUNT_COLUMNS.items()
    }
    member_columns = (
        "url",
        "stem",
        "family_name",
        "variant",
        "price",
        *unit_prices,
        *UNIT_AMOUNT_COLUMNS.values(),
    )
    attribute_exprs = ("lower(brand) AS brand", "lower(product_type) AS kind")
    members = materialize(
        add(parsed, **unit_prices).selectExpr(*member_columns, *attribute_exprs)
    )
    majority_values = _majority_value(members, "brand").join(
        _majority_value(members, "kind"), "stem", "full"
    )
    members = lookup(members, majority_values, ["stem"], spread_by="url")
    members = materialize(
        add(
            members,
            family="to_json(struct(stem, nvl(brand, usual_brand), nvl(kind, usual_kind)))",
        )
    )
    members = add(members, choice="nvl(variant, '')")
    variants = aggregate_by(members, ["family", "choice"], first_url="min(url)")
    unit_candidates = listed(
        f"""struct(count(per_{unit}) > 1 AND (min({amount}) < max({amount})) IS TRUE AS varies,
            count(per_{unit}) AS priced, {-rank} AS preference, '{unit}' AS unit, min(per_{unit}) AS lowest)"""
        for rank, (unit, amount) in enumerate(UNIT_AMOUNT_COLUMNS.items())
    )
    families = aggregate_by(
        members,
        ["family"],
        family_url="min(url)",
        family_size="count(*)",
        best=f"greatest({unit_candidates})",
    )
    families = families.join(
        aggregate_by(variants, ["family"], n_variants="count(*)"), "family"
    )
    members = lookup(members, variants, ["family", "choice"], spread_by="url")
    return lookup(
        members, families, ["family"], spread_by="url", costly=True
    ).selectExpr(
        "url",
        "family_url",
        "family_name",
        "family_size",
        "n_variants",
        "variant",
        "url <> first_url AS is_relisting",
        "price",
        "IF(best.priced > 0, best.unit, NULL) AS unit",
        f"""CASE best.unit {" ".join(f"WHEN '{unit}' THEN per_{unit}" for unit in UNIT_AMOUNT_COLUMNS)} END AS unit_price""",
        "best.lowest AS best_unit_price",
    )


def _majority_value(members: DataFrame, column: str) -> DataFrame:
    """Return the strict majority among the non-null values of ``column`` per ``stem``, or null if there is none."""
    counts = aggregate_by(
        members.filter(f"{column} IS NOT NULL"), ["stem", column], n="count(*)"
    )
    return aggregate_by(
        counts,
        ["stem"],
        **{f"usual_{column}": f"IF(2 * max(n) > sum(n), max_by({column}, n), NULL)"},
    )
