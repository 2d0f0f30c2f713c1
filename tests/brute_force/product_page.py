"""Reference field extractors for a single product page."""

import json
import re

from tests.brute_force import sheets
from tests.brute_force.tables import coalesce, first, na_to_none


def name(page):
    heading = first(
        h
        for h in page.all("h1")
        if h["itemprop"] == "name" or h.marked("pdp-product-name", "product-name")
    )
    if heading:
        text = heading.text
        return {
            "name": text.partition("(")[0].strip() if ")" in text else text,
            "name_source": "heading",
        }
    og_title = first(
        meta["content"] for meta in page.all("meta") if meta["property"] == "og:title"
    )
    return {"name": og_title, "name_source": None if og_title is None else "meta"}


def sku(page, url):
    spans = [
        s
        for s in page.all("span")
        if s.marked("pdp-product-id") or (any(s.ancestors("h1")) and "(" in s.text)
    ]
    candidates = [(re.sub("[()]", "", span.text).strip(), "span") for span in spans]
    candidates += [
        (meta["content"], "meta")
        for meta in page.all("meta")
        if meta["itemprop"] == "sku"
    ]
    return dict(
        zip(
            ("sku", "sku_source"),
            first(candidates, (url.rpartition("/")[2], "url")),
            strict=True,
        )
    )


def offer(page):
    price_text = first(
        span.text
        for span in page.all("span")
        if span["itemprop"] == "price"
        or any(div.marked("pdp-price") for div in span.ancestors("div"))
    )
    return {
        "brand": first(
            img["alt"].strip()
            for img in page.all("img")
            if img.marked("pdp-brand-logo", "brand-logo")
        ),
        "price_text": price_text,
        "price": sheets.parse_valid_amount(price_text, {}) or 0.0,
        "quantity": first(
            i["value"]
            for i in page.all("input")
            if i["id"] == "qty" or i.marked("pdp-product-quantity")
        ),
    }


def gallery(page):
    def is_gallery(div):
        return (
            div.marked("product-images_thumbnails", "product-image")
            or div["class"] == "image-gallery"
        )

    sources = [
        img["src"] or img["data-src"]
        for img in page.all("img")
        if any(map(is_gallery, img.ancestors("div")))
    ]
    urls = [
        re.sub(r",*(\?.*)?$|_small|_medium|_thumbnail", "", source)
        for source in sources
    ]
    return list(
        dict.fromkeys(url for url in urls if url and "placeholder" not in url.lower())
    )


def spec_rows(page):
    def is_spec_row(element):
        container_tags = ["dl", "div"] if "row" in element["class"] else ["dl"]
        in_specs = any(
            "specification" in node["class"]
            for tag in container_tags
            for node in element.ancestors(tag)
        )
        return element.tag == "tr" or in_specs

    rows = [
        list(row.all("td")) or list(row.all("dt", "dd"))
        for row in page.all("tr", "div")
        if is_spec_row(row)
    ]
    return [
        (cells[0].text.lower(), cells[1].text)
        for cells in rows
        if len(cells) > 1 and cells[1].text not in ("", "-")
    ]


def scripts(page):
    """Yield each JSON-LD script as a list of entries, or None if its JSON is malformed."""
    for script in page.all("script"):
        if script["type"] == "application/ld+json":
            try:
                value = json.loads("".join(script.content))
                yield value if isinstance(value, list) else [value]
            except ValueError:
                yield None


def items(page):
    return [
        {"script_no": script_no, "item_no": item_no} | _parse_jsonld_item(entry)
        for script_no, entries in enumerate(scripts(page), 1)
        for item_no, entry in enumerate(entries or [], 1)
        if isinstance(entry, dict) and entry.get("@type") == "Product"
    ]


def _parse_jsonld_item(entry):
    def to_text(value):
        return value if value is None or isinstance(value, str) else json.dumps(value)

    images, price, invalid_field = None, None, None
    match entry.get("offers"):
        case {"price": raw} | [{"price": raw}, *_]:
            price, invalid_field = (
                (float(raw), None)
                if re.fullmatch(r"[0-9.]+", str(raw))
                else (None, "price")
            )
        case {} | [{}, *_]:
            price = 0.0
        case [_, *_]:
            invalid_field = "price"
    match entry.get("image"):
        case str(url):
            images = url
        case [*urls] if all(isinstance(url, str) for url in urls):
            images = ", ".join(urls)
        case [*_]:
            price, invalid_field = None, "image"
    brand = entry.get("brand")
    return {
        "sku": to_text(entry.get("sku")),
        "brand": (
            coalesce(to_text(brand.get("name")), "N/A")
            if isinstance(brand, dict)
            else to_text(brand)
        ),
        "description": to_text(entry.get("description")),
        "null_description": entry.get("description", "") is None,
        "images": images,
        "price": price,
        "fault": invalid_field,
    }


def overlay(page, url):
    jsonld_items = items(page)
    applied = [
        item
        for index, item in enumerate(jsonld_items)
        if not any(
            other["fault"] and other["script_no"] == item["script_no"]
            for other in jsonld_items[:index]
        )
    ][::-1]
    markup = sku(page, url) | offer(page)
    desc_item = (
        first(
            item
            for item in applied
            if item["null_description"] or item["description"] is not None
        )
        or {}
    )
    return {
        field: na_to_none(
            coalesce(*(item[field] for item in applied), markup.get(field))
        )
        for field in ("sku", "brand", "price", "images")
    } | {
        "description": na_to_none(desc_item.get("description")),
        "rejected": desc_item.get("null_description", False),
    }


def description(page, url):
    intro = (overlay(page, url)["description"] or "").strip()
    containers = [
        first(e for e in page.all("p") if e.marked("pdp-product-overview")),
        first(
            e for e in page.all() if e["id"] == "product_additional_details_container"
        ),
        first(e for e in page.all() if e["itemprop"] == "description"),
        first(e for e in page.all("div") if "product-description" in e["class"]),
        first(e for e in page.all("div") if e.marked("pdp-description")),
    ]
    long_texts = [
        (n, e.text) for n, e in enumerate(containers, 1) if e and len(e.text) > 30
    ]
    candidates = [
        (n, text)
        for n, text in long_texts
        if not (intro and (text[:50] in intro or intro[:50] in text))
    ]
    selector_no, paragraph = first(candidates, (None, None))
    first_bullet = first(
        li
        for li in page.all("li")
        if any(u.marked("pdp-product-bullets", "_5QgGW8") for u in li.ancestors("ul"))
    )
    bullets = (
        [li.text for li in first_bullet.parent.children if li.tag == "li" and li.text]
        if first_bullet
        else []
    )
    parts = list(filter(None, [intro, paragraph]))
    if bullets and all(bullets[0][:30] not in part for part in parts):
        parts.append("\n• ".join(["Key Features:", *bullets]))
    return {
        "selector_no": selector_no,
        "paragraph": paragraph,
        "bullets": bullets,
        "description": "\n\n".join(parts) or None,
    }


def detail(page, url):
    resolved = overlay(page, url)
    attributes = sheets.resolve_attributes(spec_rows(page), name(page)["name"])
    del attributes["bad_measure"]
    return {
        "url": url,
        "name": na_to_none(name(page)["name"]),
        "sku": resolved["sku"],
        "brand": resolved["brand"],
        "price": resolved["price"],
        "all_images": ", ".join(gallery(page)) or resolved["images"],
        "quantity": na_to_none(offer(page)["quantity"]),
        "description": na_to_none(description(page, url)["description"]),
        "supplier": "Example Trade",
        "region": "UK (Default)",
    } | attributes
