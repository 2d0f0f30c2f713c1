"""Sequential reference implementations of category page parsing and traversal."""

from collections import deque
from datetime import timedelta
from functools import cached_property

from tests.brute_force.pages import PageOracle, to_store_price
from tests.brute_force.tables import coalesce, first, group_by, select_fields


def address(anchor):
    return (
        "" if anchor["href"].startswith("http") else "https://shop.example"
    ) + anchor["href"]


def products(page):
    def is_card(e):
        if e.tag == "li":
            return "product-listing" in e["class"]
        return "product-card" in e["id"] or e.marked(
            "product-listing-item", "product-card"
        )

    def find_title_anchor(card):
        heading_anchors = [a for h3 in card.all("h3") for a in h3.all("a")]
        return first(
            a
            for a in card.all("a")
            if a.marked("product_description", "product-title") or a in heading_anchors
        )

    candidates = [
        ("card", find_title_anchor(e), e["id"].replace("product-card-", ""))
        for e in page.all("div", "li")
        if is_card(e)
    ]
    candidates = candidates or [
        ("direct", a, "")
        for a in page.all("a")
        if a.marked("product_description", "product-link")
    ]
    return [
        {
            "pos": pos,
            "found_by": found_by,
            "name": anchor.text or "Product" * (found_by == "direct"),
            "link": address(anchor),
            "sku": (
                card_sku
                if 0 < len(card_sku) <= 10
                else address(anchor).rpartition("/")[2]
            ),
            "supplier": "Example Trade",
        }
        for pos, (found_by, anchor, card_sku) in enumerate(candidates, 1)
        if anchor and "/p/" in anchor["href"]
    ]


def extract_tiles(page):
    for a in page.all("a"):
        in_tile_container = any(
            div.marked("image-grid-tile", "category", "range-list", "sl-visual-nav")
            for div in a.ancestors("div")
        )
        if a["href"] and (
            in_tile_container
            or a.marked(None, "sub-cat", "dxKLYq")
            or any(child.tag == "h3" for child in a.children)
        ):
            yield address(a)


def find_next_page(page, is_script=str.__contains__):
    button = first(a for a in page.all("a") if a.marked("pagination-button-next"))
    if not button or "hidden" in button.attributes:
        return {"status": "hidden" if button else "no_button", "next_url": None}
    if not button["href"] or is_script(button["href"], "javascript"):
        return {"status": "script" if button["href"] else "no_href", "next_url": None}
    return {"status": "next", "next_url": address(button)}


class CrawlOracle(PageOracle):
    @cached_property
    def categories(self):
        return self.current("category")

    @cached_property
    def shown(self):
        return {url: products(fetch.page) for url, fetch in self.categories.items()}

    @cached_property
    def children(self):
        return group_by(
            (link for link in self.category_links() if link["kind"] == "category"),
            lambda link: link["src"],
        )

    def kind(self, url):
        return (
            "missing"
            if url not in self.shown
            else "listing" if self.shown[url] else "hub"
        )

    def chain(self, url, **options):
        pages = []
        while url in self.categories and url not in pages:
            pages.append(url)
            url = find_next_page(self.categories[url].page, **options)["next_url"]
        return pages, "loop" if url in pages else "not_fetched" if url else "last_page"

    def listed(self, start_url, **options):
        pages = enumerate(self.chain(start_url, **options)[0], 1)
        return [
            {"page_no": page_no, "page_url": url} | product
            for page_no, url in pages
            for product in self.shown[url]
        ]

    def depths(self, roots, through=("hub",)):
        depths = dict.fromkeys(roots, 0)
        queue = deque(roots)
        while queue:
            url = queue.popleft()
            for link in self.children[url] if self.kind(url) in through else ():
                if link["dst"] not in depths:
                    depths[link["dst"]] = depths[url] + 1
                    queue.append(link["dst"])
        return depths

    def reached_listings(self):
        return sorted(
            (row["dept_id"], row["url"])
            for row in self.category_traversal()
            if row["kind"] == "listing"
        )

    def _category_fetches(self):
        return [fetch for fetch in self.fetches if fetch.page_kind == "category"]

    def _starts(self):
        return [url for url in self.categories if "?" not in url]

    def listing_products(self):
        return [
            {"fetch_id": f.fetch_id} | row
            for f in self._category_fetches()
            for row in products(f.page)
        ]

    def listing_cards(self):
        return [
            select_fields(row, "fetch_id pos name link sku")
            for row in self.listing_products()
            if row["found_by"] == "card"
        ]

    def category_links(self):
        links = {
            (f.url, dst)
            for f in self._category_fetches()
            for dst in extract_tiles(f.page)
            if "/p/" in dst or "cat" in dst
        }
        return [
            {
                "src": src,
                "dst": dst,
                "kind": (
                    "product" if "/p/" in dst else "self" if src == dst else "category"
                ),
            }
            for src, dst in links
        ]

    def page_archive_prune(self):
        last_fetch_id_by_link = {}
        for fetch in sorted(
            self._category_fetches(), key=lambda f: (f.fetched_at, f.fetch_id)
        ):
            for link in set(extract_tiles(fetch.page)) - set(
                extract_tiles(self.categories[fetch.url].page)
            ):
                if "/p/" in link or "cat" in link:
                    last_fetch_id_by_link[fetch.url, link] = fetch.fetch_id
        for kind, fetches in group_by(
            self.fetches, lambda fetch: fetch.page_kind
        ).items():
            current_fetches = self.current(kind)
            max_fetched_at = max(fetch.fetched_at for fetch in fetches)
            for fetch in fetches:
                retention_reasons = {
                    "current": fetch is current_fetches[fetch.url],
                    "links": kind == "category"
                    and fetch.fetch_id in last_fetch_id_by_link.values(),
                    "recent": max_fetched_at - fetch.fetched_at <= timedelta(days=7),
                }
                verdict = first(
                    (
                        reason
                        for reason, applies in retention_reasons.items()
                        if applies
                    ),
                    "dropped",
                )
                kept_bytes = (
                    None if verdict == "dropped" else len((fetch.html or "").encode())
                )
                yield select_fields(
                    fetch,
                    "page_kind fetch_id url",
                    verdict=verdict,
                    kept_bytes=kept_bytes,
                )

    def next_page_links(self):
        return [
            select_fields(fetch, "fetch_id url") | find_next_page(fetch.page)
            for fetch in self._category_fetches()
        ]

    def pagination_chains(self):
        for start_url in self._starts():
            pages, end_reason = self.chain(start_url)
            for page_no, url in enumerate(pages, 1):
                yield {
                    "start_url": start_url,
                    "page_no": page_no,
                    "page_url": url,
                    "end_reason": end_reason if url == pages[-1] else None,
                }

    def paginated_listing_scrape(self):
        return [
            select_fields(
                row, "page_no pos page_url name link sku supplier", start_url=start_url
            )
            for start_url in self._starts()
            for row in self.listed(start_url, is_script=str.startswith)
        ]

    def category_traversal(self):
        return [
            {
                "dept_id": department.dept_id,
                "url": url,
                "depth": depth,
                "kind": self.kind(url),
            }
            for department in self.rows("departments")
            for url, depth in self.depths([department.url]).items()
            if depth <= 3
        ]

    def unusable_category_pages(self):
        reached = self.category_traversal()
        for listing in [row for row in reached if row["kind"] == "listing"]:
            next_urls = (
                find_next_page(self.categories[url].page)["next_url"]
                for url in self.chain(listing["url"])[0]
            )
            reached += [listing | {"url": url} for url in next_urls if url]
        for url, rows in group_by(reached, lambda row: row["url"]).items():
            reason = (
                self.categories[url].state
                if url in self.categories
                else "never_fetched"
            )
            if reason != "ok":
                yield {"url": url, "reason": reason} | {
                    column: min(row[column] for row in rows)
                    for column in ("dept_id", "depth")
                }

    def department_product_discovery(self):
        occurrences = [
            select_fields(
                row, "link page_no pos name sku", dept_id=dept_id, category_url=url
            )
            for dept_id, url in self.reached_listings()
            for row in self.listed(url)
        ]
        return [
            rows[0]
            | {
                "sightings": len(
                    {(row["category_url"], row["page_no"], row["pos"]) for row in rows}
                )
            }
            for rows in group_by(occurrences, lambda row: row["link"]).values()
        ]

    def recrawl_changes(self):
        fetches = self.rows("category_pages")
        max_fetched_at = max((row.fetched_at for row in fetches), default=None)
        older_fetches = [
            row
            for row in fetches
            if max_fetched_at - row.fetched_at >= timedelta(days=7)
        ]
        old_links, new_links = (
            {row["link"]: row for row in oracle.department_product_discovery()}
            for oracle in (
                CrawlOracle(self.data_dir, category_pages=older_fetches),
                self,
            )
        )
        for link, row in (old_links | new_links).items():
            old_category, new_category = (
                links.get(link, {}).get("category_url")
                for links in (old_links, new_links)
            )
            if old_category != new_category:
                change = (
                    "new"
                    if old_category is None
                    else "gone" if new_category is None else "moved"
                )
                yield select_fields(
                    row,
                    "link name",
                    change=change,
                    old_category_url=old_category,
                    new_category_url=new_category,
                )

    def department_coverage(self):
        traversal = group_by(
            self.category_traversal(), lambda row: (row["dept_id"], row["kind"])
        )
        for department in self.rows("departments"):
            hubs, listings, missing = (
                traversal[department.dept_id, kind]
                for kind in ("hub", "listing", "missing")
            )
            links = {
                row["link"]
                for listing in listings
                for row in self.listed(listing["url"])
            }
            yield select_fields(department, "dept_id name") | {
                "hubs": len(hubs),
                "listings": len(listings),
                "missing_pages": len(missing),
                "links": len(links),
                "fetched_links": len(
                    links & {fetch.url for fetch in self.product_fetches}
                ),
                "stored_links": len(links & set(self.stored())),
            }

    def missed_listings(self):
        roots = [department.url for department in self.rows("departments")]
        depths_via_hubs = self.depths(roots)
        depths_via_any = self.depths(roots, through=("hub", "listing"))
        for url in set(self._starts()) - {url for _, url in self.reached_listings()}:
            if self.kind(url) == "listing":
                reason = (
                    "too_deep"
                    if url in depths_via_hubs
                    else "below_listing" if url in depths_via_any else "unlinked"
                )
                yield {
                    "url": url,
                    "reason": reason,
                    "depth": depths_via_hubs.get(url, depths_via_any.get(url)),
                }

    def stale_stored_products(self):
        listed_links = {row["link"] for rows in self.shown.values() for row in rows}
        latest_by_link = {
            row.link: row
            for row in sorted(
                self.rows("listing_records"), key=lambda r: (r.seen_at, r.listing_id)
            )
        }
        for url, product in self.stored().items():
            if url not in listed_links:
                latest_record = latest_by_link.get(url)
                yield select_fields(
                    product,
                    "url name",
                    last_seen_at=latest_record and latest_record.seen_at,
                    last_category_url=latest_record and latest_record.category_url,
                )

    def full_catalogue_run(self):
        eligible_links = self.details.keys() - self.stored().keys()
        return [
            self.merged(row["link"], row["name"], row["sku"])
            | select_fields(row, "dept_id category_url")
            for row in self.department_product_discovery()
            if row["link"] in eligible_links
        ]

    archived_catalogue_run = full_catalogue_run

    def capped_catalogue_run(self, max_products=50):
        eligible_links = self.details.keys() - self.stored().keys()
        results = []
        for dept_id, url in self.reached_listings():
            for row in self.listed(url)[: max_products - len(results)]:
                if row["link"] in eligible_links:
                    eligible_links.remove(row["link"])
                    record = self.merged(row["link"], row["name"], row["sku"])
                    results.append(
                        select_fields(
                            record,
                            "url name sku price",
                            seq=len(results) + 1,
                            dept_id=dept_id,
                            category_url=url,
                        )
                    )
        return results

    def resume_catalogue_run(self):
        yield from (
            select_fields(row, "url name sku brand price", is_new=False)
            for row in self.stored().values()
        )
        for row in self.full_catalogue_run():
            text_fields = {
                column: coalesce(row[column], "N/A")
                for column in ("url", "name", "sku", "brand")
            }
            yield text_fields | {"price": to_store_price(row["price"]), "is_new": True}

    def catalogue_run_progress(self):
        products_by_listing = group_by(
            self.department_product_discovery(),
            lambda row: (row["dept_id"], row["category_url"]),
        )
        stored_links = self.stored().keys()
        total_stored = 0
        total_published = 0
        num_snapshots = 0
        for dept_id, url in self.reached_listings():
            links = {row["link"] for row in products_by_listing[dept_id, url]}
            new_links = (links - stored_links) & self.details.keys()
            total_stored += len(new_links)
            if is_snapshot_due := total_stored - total_published >= 20:
                total_published = total_stored
                num_snapshots = num_snapshots + 1
            yield {
                "dept_id": dept_id,
                "category_url": url,
                "n_found": len(links),
                "n_skipped": len(links & stored_links),
                "n_failed": len(links - stored_links - new_links),
                "n_stored": len(new_links),
                "total_stored": total_stored,
                "snapshot_no": num_snapshots if is_snapshot_due else None,
                "n_in_snapshot": len(new_links),
            }
