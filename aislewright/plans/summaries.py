"""Jobs that persist sketches and Bloom filters of large tables, and query them without reading the source."""

from pyspark.sql import DataFrame

from aislewright.operators import sketches, url_screen
from aislewright.sources.tables import Table


def count_distinct_links(listing_records: DataFrame, sketch_path: str) -> DataFrame:
    """Save a sketch of the listed links per run and department, and return distinct count estimates for every grouping."""
    table = Table(listing_records.sparkSession, sketch_path, key=["run_id", "dept_id"])
    return sketches.estimate_distinct_links(
        table.replace(sketches.build_link_sketches(listing_records))
    )


def save_url_bloom_filter(products: DataFrame, filter_path: str) -> None:
    """Save a Bloom filter of the stored URLs for the fetchers, using just over two bytes per URL."""
    bloom_filter = url_screen.build_bloom_filter(
        products, url_screen.bloom_block_count(products.count())
    )
    Table(products.sparkSession, filter_path, key=["block"]).replace(bloom_filter)


def probe_links(links: DataFrame, filter_path: str) -> DataFrame:
    """Test each distinct ``link`` against a saved Bloom filter. A link that is not ``maybe_stored`` is definitely new."""
    bloom_filter = Table(links.sparkSession, filter_path).read()
    results = url_screen.probe_bloom_filter(
        links.selectExpr("link").distinct(), "link", bloom_filter, bloom_filter.count()
    )
    return results.selectExpr("link", "maybe_known AS maybe_stored")
