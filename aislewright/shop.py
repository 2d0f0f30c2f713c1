"""Shop configuration that cannot be extracted from its pages."""

from dataclasses import dataclass

DEFAULT_REGION = "UK (Default)"


@dataclass(frozen=True)
class Shop:
    """The base URL for resolving relative links, and the supplier and region assigned to every product."""

    base_url: str = "https://shop.example"
    supplier: str = "Example Trade"
    region: str = DEFAULT_REGION


DEFAULT_SHOP = Shop()
