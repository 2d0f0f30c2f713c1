"""Reference implementations of the per-fetch and per-URL queries."""

from collections import Counter
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property

from tests.brute_force import dom, sheets
from tests.brute_force import product_page as read
from tests.brute_force.tables import (
    InputTables,
    coalesce,
    first,
    group_by,
    select_fields,
)


def to_store_price(price):
    return (
        Decimal(str(price)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        if abs(Decimal(str(price))) < 10**14
        else None
    )


class PageOracle(InputTables):
    @cached_property
    def fetches(self):
        fetches = []
        for kind in ("category", "product"):
            for row in self.rows(f"{kind}_pages"):
                row.page_kind, row.page = kind, dom.parse(row.html)
                title = first((element.text for element in row.page.all("title")), "")
                reasons = [
                    term.lower().replace(" ", "_")
                    for term in ("Access Denied", "403", "504")
                    if term in title
                ]
                reasons += ["not_satisfied"] * (
                    "the request could not be satisfied" in (row.html or "").lower()
                )
                row.reason = first(reasons)
                row.state = (
                    "no_content" if not row.html else "blocked" if reasons else "ok"
                )
                fetches.append(row)
        return fetches

    @cached_property
    def product_fetches(self):
        return [fetch for fetch in self.fetches if fetch.page_kind == "product"]

    def history(self, kind):
        return group_by(
            (fetch for fetch in self.fetches if fetch.page_kind == kind),
            lambda fetch: fetch.url,
        )

    def current(self, kind):
        return {
            url: max(
                attempts,
                key=lambda f: (
                    f.state == "ok",
                    f.state == "blocked",
                    f.fetched_at,
                    f.fetch_id,
                ),
            )
            for url, attempts in self.history(kind).items()
        }

    @cached_property
    def details(self):
        return {
            url: read.detail(fetch.page, url)
            for url, fetch in self.current("product").items()
            if fetch.html and not read.overlay(fetch.page, url)["rejected"]
        }

    def merged(self, link, name, sku):
        detail = self.details[link]
        return detail | {
            "name": coalesce(detail["name"], name),
            "sku": coalesce(detail["sku"], sku),
        }

    def unstored_sightings(self):
        stored = self.stored()
        records = sorted(
            self.rows("listing_records"), key=lambda row: (row.seen_at, row.listing_id)
        )
        return group_by(
            (row for row in records if row.link not in stored), lambda row: row.link
        )

    def _per_fetch(self, extract_rows):
        return [
            {"fetch_id": fetch.fetch_id} | row
            for fetch in self.product_fetches
            for row in extract_rows(fetch)
        ]

    def product_name(self):
        return self._per_fetch(lambda f: [read.name(f.page)])

    def product_sku(self):
        return self._per_fetch(lambda f: [read.sku(f.page, f.url)])

    def page_brand_price_quantity(self):
        return self._per_fetch(lambda f: [read.offer(f.page)])

    def image_gallery(self):
        return self._per_fetch(lambda f: [{"images": read.gallery(f.page)}])

    def spec_row_extract(self):
        return self._per_fetch(
            lambda f: [
                {"pos": pos, "spec_key": k, "spec_value": v}
                for pos, (k, v) in enumerate(read.spec_rows(f.page), 1)
            ]
        )

    def jsonld_products(self):
        return self._per_fetch(lambda f: read.items(f.page))

    def jsonld_overlay(self):
        return self._per_fetch(lambda f: [read.overlay(f.page, f.url)])

    def description_paragraph(self):
        return self._per_fetch(
            lambda f: [
                select_fields(read.description(f.page, f.url), "selector_no paragraph")
            ]
        )

    def description_assembly(self):
        rejected_ids = {
            row["fetch_id"] for row in self.jsonld_overlay() if row["rejected"]
        }
        rows = self._per_fetch(
            lambda f: [
                select_fields(read.description(f.page, f.url), "bullets description")
            ]
        )
        return [row for row in rows if row["fetch_id"] not in rejected_ids]

    def product_detail_extract(self):
        return self.details.values()

    def blocked_pages(self):
        return [
            select_fields(fetch, "page_kind fetch_id url reason")
            for fetch in self.fetches
            if fetch.reason
        ]

    def current_pages(self):
        for kind in ("category", "product"):
            history = self.history(kind)
            for url, fetch in self.current(kind).items():
                counts = {
                    "attempts": len(history[url]),
                    "blocked_attempts": sum(bool(f.reason) for f in history[url]),
                }
                yield select_fields(
                    fetch, "page_kind url fetch_id fetched_at state", **counts
                )

    def page_quarantine(self):
        def find_issues(fetch):
            resolved = read.overlay(fetch.page, fetch.url)
            issue_flags = {
                "null_description": resolved["rejected"],
                "blocked": fetch.reason,
                "broken_json": None in read.scripts(fetch.page),
                "json_fault": any(item["fault"] for item in read.items(fetch.page)),
                "no_name": not read.name(fetch.page)["name"],
                "no_price": resolved["price"] == 0,
                "bad_measure": sheets.resolve_attributes(
                    read.spec_rows(fetch.page), None
                )["bad_measure"],
            }
            reasons = (
                filter(issue_flags.get, issue_flags) if fetch.html else ["no_content"]
            )
            return [
                {
                    "reason": r,
                    "url": fetch.url,
                    "fatal": r in ("no_content", "null_description"),
                }
                for r in reasons
            ]

        return self._per_fetch(find_issues)

    def markup_drift_by_day(self):
        ok_fetches = [fetch for fetch in self.product_fetches if fetch.state == "ok"]
        for day, fetches in group_by(
            ok_fetches, lambda fetch: fetch.fetched_at.date()
        ).items():
            yield {
                "fetch_day": day,
                "fetches": len(fetches),
                "with_heading": sum(
                    read.name(f.page)["name_source"] == "heading" for f in fetches
                ),
                "with_sku": sum(
                    read.sku(f.page, f.url)["sku_source"] != "url" for f in fetches
                ),
                "with_price": sum(read.offer(f.page)["price"] > 0 for f in fetches),
                "with_jsonld": sum(bool(read.items(f.page)) for f in fetches),
                "with_gallery": sum(bool(read.gallery(f.page)) for f in fetches),
                "with_specs": sum(bool(read.spec_rows(f.page)) for f in fetches),
            }

    def markup_jsonld_conflicts(self):
        def find_conflicts(fetch):
            markup = read.sku(fetch.page, "") | read.offer(fetch.page)
            resolved = read.overlay(fetch.page, fetch.url)
            defaults = dict.fromkeys(
                ["shown_text", "final_text", "shown_price", "final_price"]
            )
            for field, suffix in (
                ("sku", "text"),
                ("brand", "text"),
                ("price", "price"),
            ):
                old, new = markup[field], resolved[field]
                if (
                    old
                    and old != "N/A"
                    and (abs(old - new) > 0.001 if field == "price" else old != new)
                ):
                    kind = (
                        "erased"
                        if not new
                        else (
                            "case_only"
                            if str(old).lower() == str(new).lower()
                            else "different"
                        )
                    )
                    yield defaults | {
                        "field_name": field,
                        "kind": kind,
                        f"shown_{suffix}": old,
                        f"final_{suffix}": new,
                    }

        return self._per_fetch(find_conflicts)

    def refetch_queue(self):
        history = self.history("product")
        current = self.current("product")
        for link, listings in self.unstored_sightings().items():
            state = current[link].state if link in current else "never_fetched"
            if state != "ok" or link not in self.details:
                yield {
                    "link": link,
                    "reason": "rejected" if state == "ok" else state,
                    "attempts": len(history[link]),
                    "last_fetched_at": max(
                        (fetch.fetched_at for fetch in history[link]), default=None
                    ),
                    "sightings": len(listings),
                }

    def worker_batch_enrich(self):
        new_listings = self.unstored_sightings()
        for row in self.rows("listing_records"):
            values = dict.fromkeys(["name", "sku", "brand", "price"])
            if row.link not in new_listings:
                outcome = "already_stored"
            elif row.link not in self.details:
                outcome = "failed"
            elif row != new_listings[row.link][0]:
                outcome = "repeat"
            else:
                outcome = "saved"
                values = select_fields(
                    self.merged(row.link, row.name, row.sku), " ".join(values)
                )
            yield select_fields(row, "listing_id link", outcome=outcome, **values)

    def failed_record_repair(self):
        for url, existing in self.stored().items():
            detail = self.details.get(url)
            if not existing.price and detail and 0 < detail["price"] < 1e14:
                text_fields = select_fields(
                    existing,
                    "name sku brand all_images description product_type material",
                )
                merged = {
                    name: coalesce(detail[name], stored_value)
                    for name, stored_value in text_fields.items()
                }
                yield merged | {"url": url, "price": to_store_price(detail["price"])}

    def stream_page_ingest(self):
        seen = set(self.stored())
        for fetch in sorted(self.product_fetches, key=lambda f: f.fetch_id):
            if (
                fetch.url not in seen
                and fetch.state == "ok"
                and not read.overlay(fetch.page, fetch.url)["rejected"]
            ):
                seen.add(fetch.url)
                yield read.detail(fetch.page, fetch.url) | {"fetch_id": fetch.fetch_id}

    def stream_block_rate(self):
        hours = group_by(
            self.fetches,
            lambda f: (
                f.page_kind,
                f.fetched_at.replace(minute=0, second=0, microsecond=0),
            ),
        )
        for (kind, hour), fetches in hours.items():
            states = Counter(fetch.state for fetch in fetches)
            metrics = select_fields(
                states,
                "blocked no_content",
                fetches=len(fetches),
                block_rate=states["blocked"] / len(fetches),
            )
            yield {"page_kind": kind, "hour_start": hour} | metrics

    def stream_block_episodes(self):
        episodes = []
        for fetch in sorted(
            (f for f in self.fetches if f.reason), key=lambda f: f.fetched_at
        ):
            if not episodes or fetch.fetched_at - episodes[-1][
                -1
            ].fetched_at > timedelta(seconds=300):
                episodes.append([])
            episodes[-1].append(fetch)
        return [
            {
                "started_at": episode[0].fetched_at,
                "ended_at": episode[-1].fetched_at,
                "fetches": len(episode),
                "urls": len({f.url for f in episode}),
            }
            for episode in episodes
        ]
