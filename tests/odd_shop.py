"""A small synthetic shop dataset in which nearly every row is an edge case.

Pages, payloads and files are deliberately malformed. The data includes timestamp ties, duplicate rows and key skew:
one URL accounts for a third of all rows.
"""

import json
from decimal import Decimal
from random import Random

from aislewright.sources.schemas import DETAIL_FIELDS, STORE_COLUMNS
from tests.helpers import timestamp_at

SHOP_URL = "https://shop.example"
LINKS = [f"{SHOP_URL}/p/item/{number}" for number in range(70)] + [
    f"{SHOP_URL}/p/item/1?ref=ad",
    f"{SHOP_URL}/p/item/2/",
]
TEXTS = [
    None,
    "",
    " ",
    "N/A",
    " N/A ",
    "Oak",
    "OAK",
    "\xa0Pine\t",
    "0.0",
    'Say "hi", twice',
    "Ørn\nline",
    "Sharp Sand",
]
MEASURES = [
    None,
    "N/A",
    "0.0",
    "1.5",
    " 2 ",
    "1e-05",
    "3 m",
    "0.0350 m3 (Calculated)",
    "0.48 m3 (Est. from density)",
]
SPEC_KEYS = [
    *(
        None,
        "",
        "Colour",
        " COLOUR\xa0",
        "Type",
        "Parent Product Type",
        "Material",
        "Material Thickness",
        "Height",
    ),
    *(
        "Length",
        "Length (Metric)",
        "Width",
        "width (metric)",
        "Product Height",
        "Depth (Metric)",
        "Coverage",
    ),
    *("Volume", "Volume (Metric)", "Weight", "Shipping Weight", "Pieces in Pack"),
]
SPEC_VALUES = [
    *(
        None,
        "",
        "-",
        " - ",
        "N/A",
        "abc",
        "0",
        "0 mm",
        "3.5 mm",
        "1,200MM",
        "1.2 cm",
        '5"',
        "2 ft",
        "approx. 5mm",
        ".",
    ),
    *("2.4 x 1.2m", "7.5 m²", "7.5 m2", "40 cm2", "5L", "5 Ltr", "500ml"),
    *("800 KG", "1.2.3kg", "by the kg", "5.", "1½ m"),
]
JSONLD = [
    "",
    "null",
    '{"@type": "Product", "sku": "CUT',
    '{"@type": "Product", "sku": "TRAILED"} and more',
    '[{"@type": "Product", "sku": "CLOSED TWICE"}]]',
    '{"@type": ["Product"], "sku": "LISTED"}',
    '{"@graph": [{"@type": "Product", "sku": "WRAPPED"}]}',
    '{"@type": "Product", "sku": "FIRST", "sku": "SECOND", "brand": null, "offers": "free"}',
    '{"@type": "Product", "sku": 1234, "brand": {}, "image": [], "offers": {}}',
    '{"@type": "Product", "sku": "", "brand": "acme", "image": {"url": "x"}, "offers": []}',
    '{"@type": "Product", "description": null, "offers": [{"price": "7.50"}, {"price": 1}]}',
    '{"@type": "Product", "description": " A sturdy &amp; plain board for shelves and for sheds ", "image": "a.png"}',
    '{"@type": "Product", "description": "N/A", "brand": {"name": "Acme"}, "offers": {"price": 12.34565}}',
    '[7, {"@type": "Product", "image": ["a", {}], "offers": {"price": 3}}, {"@type": "Product", "sku": "SKIPPED"}]',
    '[{"@type": "Product", "offers": [null]}, {"@type": "Product", "description": null}]',
    '{"@type": "Product", "image": ["a", "b"], "offers": {"price": "POA"}}',
    '{"@type": "Product", "sku": "N/A", "offers": {"price": 200000000000000}}',
]
PRODUCT_BLOCKS = [
    "<H1 ITEMPROP=name>Sharp <b>Sand</b><br>25kg <span>( ab1 )</span></H1>",
    "<h1 class='big product-name'>Hinge :-(</h1>",
    '<h1 data-qaid="pdp-product-name"></h1>',
    '<meta content=" Gravel (Bulk) > all " property="og:title">',
    '<meta itemprop="sku" content="m-1"><span data-qaid="pdp-product-id"></span>',
    '<img class="brand-logo" alt="&nbsp;ACME "><input id="qty">',
    '<div data-qaid="pdp-price"><p><span>&pound;1,234.50</span></p></div><input id=qty value=N/A>',
    '<span itemprop="price">£5.00 was £6.25</span>',
    '<!-- <span itemprop="price">£9</span> --><script>var h = "<h1 itemprop=name>No</h1>";</script>',
    '<div class="image-gallery"><div><img src="" data-src="/i/a_small,,?w=1"></div><img src="/i/a"></div>',
    '<div class="product-image"><img src="/i/PlaceHolder.png" data-src="/i/real"></div>',
    '<p data-qaid="pdp-product-overview">Exactly thirty characters long</p>',
    '<span itemprop="description">A sturdy &amp;amp; plain board for shelves and for sheds, in oak</span>',
    '<div data-qaid="pdp-description">Fits most frames 🔧 and needs <div>no tools</div> at all</div>',
    "<ul class=_5QgGW8></ul><ul class=_5QgGW8><li> </li><li>Fits most frames<ul><li>!</li></ul></li><li>B</li></ul>",
]
TITLES = [
    *["Shop"] * 9,
    "Access&nbsp; Denied",
    "access denied",
    "Drill 504",
    "&#52;03",
    "Dash &#8403;",
]


def generate_tables():
    rng = Random(7)
    choice = rng.choice

    def random_link():
        return LINKS[0] if rng.random() < 1 / 3 else choice(LINKS)

    def random_timestamp():
        return timestamp_at(
            choice([0, 150, 300, 300.000001, 3600])
            + 300 * rng.randrange(30)
            + 86400 * choice([0, 0, 1])
        )

    def with_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 8)

    def make_fetches(pages):
        return [
            (fetch_id, url, random_timestamp(), _make_page_html(rng, body))
            for fetch_id, (url, body) in enumerate(pages)
        ]

    def make_text_fields(columns):
        measure_columns = (
            "coverage_m2",
            "volume_m3",
            "product_length_m",
            "product_width",
            "product_thickness",
        )
        return {
            column: choice(MEASURES if column in measure_columns else TEXTS)
            for column in columns
        }

    def make_products(urls):
        return [
            make_text_fields(STORE_COLUMNS)
            | {
                "id": number * 3,
                "url": url,
                "price": choice(
                    [None, *map(Decimal, "0 -1 0.5 4.9999 5 5 5.0001 6 50 500".split())]
                ),
                "sku": choice(
                    [None, "N/A", f"s{number // 2}", f" S{number // 2}", "s-hot"]
                ),
                "all_images": choice(
                    [
                        None,
                        "N/A",
                        f"i{number}, i{number + 1}, , i{number}",
                        "x/Placeholder, S1",
                    ]
                ),
                "product_weight_kg": choice(
                    [None, "1,250 G", "2lb", "0 kg", "25kg", "about 5 kg"]
                ),
                "pieces_in_pack": choice([None, "0", "1,000", "12 pcs", "1234567890"]),
            }
            for number, url in enumerate(urls)
        ]

    sheets = [(sheet, random_link(), random_timestamp()) for sheet in range(60)]
    repriced_fetches = [
        (900 + n, url, timestamp_at(10**6), PRODUCT_BLOCKS[n] + PRODUCT_BLOCKS[6])
        for n, url in enumerate(LINKS[55:70])
    ]
    prices = [0.0, -1.0, 5.0, 5.0, 6.5, float("nan"), float("inf")]
    return {
        "departments": [
            (3, "Tools", _category_url(0)),
            (1, "Timber", _category_url(20)),
            (2, "Gone", _category_url(99)),
        ],
        "crawl_runs": [
            (1, timestamp_at(0), "UK (Default)"),
            (3, timestamp_at(50), "North"),
            (2, timestamp_at(50), "South"),
            (9, timestamp_at(99), "East"),
        ],
        "category_pages": make_fetches(_make_category_bodies(rng)),
        "product_pages": make_fetches(
            (random_link(), _make_product_body(rng)) for _ in range(220)
        )
        + repriced_fetches,
        "spec_rows": with_duplicates(
            [
                (
                    sheet,
                    pos * 700 - 1400,
                    url,
                    read_at,
                    choice(TEXTS[-1:] * 9 + TEXTS),
                    choice(SPEC_KEYS),
                    choice(SPEC_VALUES),
                )
                for sheet, url, read_at in sheets
                for pos in range(choice([1, 10, 40]) if sheet else 500)
            ]
        ),
        "listing_records": with_duplicates(
            [
                (
                    n,
                    choice([1, 2, 3, 5]),
                    choice([1, 3]),
                    _category_url(choice([1, 1, n % 40])),
                    random_timestamp(),
                    random_link(),
                    f"L{n}",
                    "l",
                    "N/A",
                )
                for n in range(250)
            ]
        ),
        "detail_records": with_duplicates(
            [
                make_text_fields(DETAIL_FIELDS)
                | {
                    "detail_id": n,
                    "run_id": choice([1, 2, 3, 5]),
                    "link": random_link(),
                    "extracted_at": timestamp_at(n // 9 * 600 - choice([0, 600])),
                }
                | {
                    "price_inc_vat": choice(prices),
                    "region": choice(["UK (Default)", "West"]),
                    "supplier": choice(["N/A", "S"]),
                }
                for n in range(250)
            ]
        ),
        "product_saves": with_duplicates(
            [
                (
                    n,
                    choice([1, 1, 1, 2, 3]),
                    choice([0, n // 3, n // 4]),
                    random_timestamp(),
                    _make_payload(rng, random_link()),
                )
                for n in range(330)
            ]
            + [(999, 8, 1, random_timestamp(), "[]")]
        ),
        "products": make_products(
            LINKS[40:70] + [f"{SHOP_URL}/p/gone/{number}" for number in range(60)]
        ),
        "legacy_products": make_products(LINKS[35:45]),
        "snapshot_files": [
            (
                n,
                "out.csv",
                timestamp_at(n // 3),
                _make_snapshot_csv(rng) if n > 1 else choice([None, ""]),
            )
            for n in range(12)
        ],
    }


def _category_url(category_id):
    return f"{SHOP_URL}/c/cat{category_id}"


def _make_page_html(rng, body):
    page = f"<!-- <title>403</title> --><html><head><TITLE lang=en>{rng.choice(TITLES)}</TITLE></head><body>{body}"
    return rng.choice(
        [*[page] * 16, None, "", "<p>The Request could not be SATISFIED</p>"]
    )


def _make_product_body(rng):
    rows = [
        f"<tr><td>{rng.choice(SPEC_KEYS[1:])}</td><td>{rng.choice(SPEC_VALUES[1:])}</td></tr>"
        for _ in range(14)
    ]
    scripts = [
        f"<script type='application/ld+json'>{text}</script>"
        for text in rng.sample(JSONLD, rng.randrange(3))
    ]
    definition_list = "<dl class=specification><div><dt>Width</dt><dd>9 mm</dd></div><div><dt>Lone</dt></div></dl>"
    table = f"<table><tr><th>Key</th><td>Lone</td></tr>{''.join(rows)}</table>"
    return "".join(
        rng.sample([*PRODUCT_BLOCKS, definition_list, table, table], rng.randrange(9))
        + scripts
    )


def _make_category_bodies(rng):
    """Generate (url, body) pairs for category pages.

    Covers cycles between hub pages, listings at every depth, nested listings, and long, cyclic and shared
    pagination chains.
    """

    def make_category_tiles(*category_ids):
        anchors = "".join(
            f'<a href="/c/cat{category_id}"><h3>More</h3></a>'
            for category_id in category_ids
        )
        return anchors + '<a class="sub-cat" href="">'

    def make_product_cards(next_button_attrs=""):
        templates = [
            '<div id="product-card-AB"><div class="product-card"><h3><a href="{}">Nested</a></h3></div></div>',
            '<ul><li class="product-listing"><a class="product-title" href="{}"></a></li></ul>',
            '<h3><div id="product-card-OVER-TEN-LONG"><a href="{}">Outer heading</a></div></h3>',
        ]
        bare_link = '<a class=product-link href="{}"></a>'
        selected_templates = (
            [templates[1], *rng.choices(templates, k=2)]
            if rng.random() < 0.8
            else [bare_link]
        )
        cards_html = "".join(
            template.format(rng.choice(LINKS).removeprefix(rng.choice([SHOP_URL, ""])))
            for template in selected_templates
        )
        return cards_html + (
            f"<a data-qaid=pagination-button-next {next_button_attrs}>Next</a>"
            if next_button_attrs
            else ""
        )

    bodies = {
        hub: make_category_tiles(hub, hub + 1, 0, 10 + hub, 98) for hub in range(8)
    }
    bodies |= {
        listing: make_product_cards() for listing in (13, 14, 15, 16, 17, 31, 32, 40)
    }
    bodies |= {
        10: make_product_cards('href="/c/cat10?page=2"') + make_category_tiles(30, 15),
        11: make_product_cards('href="/c/cat10?page=17"'),
        12: make_product_cards('href="/c/cat12?via=javascript"'),
        20: make_category_tiles(2, 21, 22, 23),
        21: make_product_cards('href="/c/cat21"'),
        22: make_product_cards('href="/c/cat22?page=2"'),
        23: make_product_cards('hidden href="/c/cat40"'),
        30: make_category_tiles(31),
        "12?via=javascript": make_product_cards("class=last"),
    }
    bodies |= {
        f"10?page={page}": make_product_cards(
            f'href="/c/cat10?page={page + 1 if page < 20 else 5}"'
        )
        for page in range(2, 21)
    }
    return [
        (_category_url(category_id), body)
        for category_id, body in bodies.items()
        for _ in range(5)
    ] + [(_category_url(1), make_category_tiles(32))]


def _make_payload(rng, link):
    price = rng.choice(
        [
            "1.23455",
            "0.0",
            "1e2",
            '"4.50"',
            '"1e2"',
            '"N/A"',
            '""',
            "null",
            "99999999999999999",
        ]
    )
    fields = {
        "Link": json.dumps(rng.choice([*[link] * 9, "", None, 7])),
        "Price_Inc_VAT": price,
        "SKU": "1200",
    }
    fields |= {
        key: json.dumps(rng.choice([*TEXTS, "a\r\nb\r", "#\\"]))
        for key in ("Name", "description", "Select Task")
    }
    fields |= {
        "Volume_M3": rng.choice(["0.0004", "2.50", "1E-5"]),
        "name": '"other case"',
        "run_id": "0",
    }
    payload = (
        "{"
        + " ,\n".join(f'"{key}": {fields[key]}' for key in rng.sample(list(fields), 8))
        + "}"
    )
    return rng.choice(
        [
            *[payload] * 25,
            None,
            "",
            "{}",
            payload[:-3],
            f"[{payload}]",
            f"{payload} x",
            payload[:-1] + ', "SKU": "2nd"}',
        ]
    )


def _make_snapshot_csv(rng):
    values_by_column = {
        "Link": [*LINKS[30:50], "", "N/A"],
        "NAME": ["Oak", '"Say ""hi"", twice"', '"Ørn\r\n\nline"', '5" nail', '""', " "],
        "Price_Inc_VAT": ["5", "5.0005", "0.0", "N/A", "POA", ""],
        rng.choice(["Quantity_Per_Pack", "Quantity"]): ["1", "N/A"],
        "Product_Width": ["0.5", "40 mm", "2.4 x 1.2m", "N/A"],
        "Coverage_M2": ["7.5", "7.5 m²", "40 cm2"],
        "Volume_M3": [
            "0.5",
            "5Ltr",
            "0.035000 m³ (Calculated)",
            "0.48 m3 (Est. from density)",
            "(Calculated)",
        ],
        "Unlisted": ["x"],
    }
    header = rng.sample(list(values_by_column), len(values_by_column))
    records = [
        [rng.choice(values_by_column[name]) for name in header]
        for _ in range(rng.randrange(12))
    ]
    lines = [
        header,
        *(rng.choice([*[cells] * 6, cells[:3], [*cells, ""], []]) for cells in records),
    ]
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\N{BYTE ORDER MARK}"])
        + line_ending.join(map(",".join, lines))
        + rng.choice(["", line_ending])
    )
