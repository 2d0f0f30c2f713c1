"""Build a product description from its JSON-LD text, one paragraph and its bullets, skipping duplicate text."""

from pyspark.sql import DataFrame

from aislewright.frames import add, listed
from aislewright.functions.html import every, first, from_parent
from aislewright.functions.text import trim_whitespace

# The shop's selectors for description text, in priority order, and for feature bullets.
PARAGRAPH_SELECTORS = {
    "overview_text": first("p[data-qaid=pdp-product-overview]"),
    "details_text": first("*[id=product_additional_details_container]"),
    "itemprop_text": first("*[itemprop=description]"),
    "copy_text": first("div[class*=product-description]"),
    "panel_text": first("div[data-qaid=pdp-description]"),
}
BULLET_SELECTORS = {
    "list_items": first(
        "ul[data-qaid=pdp-product-bullets] li, ul[class*=_5QgGW8] li",
        from_parent(every("> li")),
    ),
}

# A paragraph must be longer than SHORT_TEXT_LENGTH. Two texts are duplicates if one contains the other's prefix.
SHORT_TEXT_LENGTH = 30
PARAGRAPH_PREFIX_LENGTH = 50
BULLET_PREFIX_LENGTH = 30


def with_paragraph(pages: DataFrame) -> DataFrame:
    """Add ``lead`` (the JSON-LD text), the first ``paragraph`` that does not duplicate it, and its ``selector_no``.

    Requires the ``PARAGRAPH_SELECTORS`` columns and the JSON-LD overlay.
    """
    duplicates_lead = f"contains(lead, left(text, {PARAGRAPH_PREFIX_LENGTH})) OR contains(text, left(lead, {PARAGRAPH_PREFIX_LENGTH}))"
    candidates = f"array({listed(PARAGRAPH_SELECTORS)})"
    valid_mask = f"transform({candidates}, text -> length(text) > {SHORT_TEXT_LENGTH} AND ({duplicates_lead}) IS NOT TRUE)"
    return add(
        pages,
        lead=f"nullif({trim_whitespace('jsonld_description')}, '')",
        selector_no=f"CAST(nullif(array_position({valid_mask}, true), 0) AS INT)",
        paragraph=f"get({candidates}, selector_no - 1)",
    )


def with_description(pages: DataFrame) -> DataFrame:
    """Add ``bullets`` and the full ``description``, which is null if the page has no text.

    Requires the ``PARAGRAPH_SELECTORS`` and ``BULLET_SELECTORS`` columns and the JSON-LD overlay.
    """
    prefix = f"left(get(bullets, 0), {BULLET_PREFIX_LENGTH})"
    has_new_bullets = f"size(bullets) > 0 AND (contains(lead, {prefix}) OR contains(paragraph, {prefix})) IS NOT TRUE"
    features = (
        rf"IF({has_new_bullets}, concat_ws('\n• ', 'Key Features:', bullets), NULL)"
    )
    return add(
        with_paragraph(pages),
        bullets="array_remove(coalesce(list_items, array()), '')",
        description=rf"nullif(concat_ws('\n\n', lead, paragraph, {features}), '')",
    )
