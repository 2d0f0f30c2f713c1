"""URL expressions and predicates. URLs are never normalised; they are compared as exact strings."""

from aislewright.functions.expressions import quoted


def to_absolute_url(href: str, base_url: str) -> str:
    """Prefix ``href`` with ``base_url`` unless it is already absolute."""
    return f"IF(startswith({href}, 'http'), {href}, concat({quoted(base_url)}, {href}))"


def is_product_link(url: str) -> str:
    """Check whether ``url`` points to a product page."""
    return f"contains({url}, '/p/')"


def is_first_page(url: str) -> str:
    """Check whether ``url`` is the first page of a category, meaning it has no query string."""
    return f"NOT contains({url}, '?')"


def strip_query_string(url: str) -> str:
    """Remove the query string from ``url``."""
    return f"substring_index({url}, '?', 1)"


def last_path_segment(url: str) -> str:
    """Return the text after the last slash, which is the product code for product URLs."""
    return f"substring_index({url}, '/', -1)"


def is_placeholder_image(image_url: str) -> str:
    """Check whether ``image_url`` points to a placeholder image."""
    return f"contains(lower({image_url}), 'placeholder')"
