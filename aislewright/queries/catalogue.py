"""Queries on the stored catalogue: completeness, prices, duplicates and the models trained on it."""

from pyspark.sql import DataFrame, SparkSession

from aislewright.learning.densities import fit_densities
from aislewright.learning.prices import learn_prices
from aislewright.learning.product_types import learn_types
from aislewright.operators import completeness, identity, pricing
from aislewright.operators.catalogue import to_typed_products
from aislewright.sources.inputs import read_input
from aislewright.sources.scratch import scratch_path
from aislewright.sources.tables import Table


def typed_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the store's strings to a typed table with proper nulls, numeric measures, kilograms and image arrays."""
    return Table(spark, scratch_path(spark, "catalogue"), key=["url"]).replace(
        _read_catalogue(spark, data_dir).drop("id")
    )


def completeness_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalogue completeness per brand and overall."""
    return completeness.completeness_by_brand(_read_catalogue(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers within each product type, such as pence parsed as pounds."""
    return pricing.find_price_outliers(_read_catalogue(spark, data_dir))


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's price per kilogram, metre, square metre, cubic metre and piece, where available."""
    offers = pricing.with_unit_prices(_read_catalogue(spark, data_dir))
    return offers.selectExpr(
        "url", "unit", "product_type", "amount", "unit_price", "derived"
    )


def cheapest_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three cheapest products of each type by unit price."""
    return pricing.rank_by_unit_price(_read_catalogue(spark, data_dir))


def sku_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs that are stored under multiple URLs."""
    return identity.find_sku_collisions(_read_catalogue(spark, data_dir))


def image_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct product images to download, with the number of products that use each."""
    return identity.image_manifest(_read_catalogue(spark, data_dir))


def product_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster relistings of the same product, linked transitively by shared SKUs or images."""
    return identity.build_identity_clusters(_read_catalogue(spark, data_dir))


def product_variant_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group size, colour and pack count variants of the same product, with comparable unit prices."""
    return identity.group_variant_families(_read_catalogue(spark, data_dir))


def range_variant_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group variants as in ``product_variant_families``, over the union of ``products`` and ``range_products``."""
    products, range_products = (
        read_input(spark, data_dir, name) for name in ("products", "range_products")
    )
    return identity.group_variant_families(
        to_typed_products(products.unionByName(range_products))
    )


def product_type_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's type from its name and description, to impute types missing from the specifications."""
    return learn_types(
        _read_catalogue(spark, data_dir), scratch_path(spark, "type-model")
    )


def missing_price_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's price from its type, brand and measures, to impute missing prices."""
    return learn_prices(
        _read_catalogue(spark, data_dir), scratch_path(spark, "price-model")
    )


def aggregate_density_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cubic metres per kilogram for each kind of construction aggregate from stated volumes."""
    return fit_densities(_read_catalogue(spark, data_dir))


def _read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_typed_products(read_input(spark, data_dir, "products"))
