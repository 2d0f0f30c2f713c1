"""Extract product details for the links of a planned run, one batch at a time."""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame

from aislewright.operators.fetches import Pages, with_html
from aislewright.plans.enrichment import extract_listed
from aislewright.shop import Shop
from aislewright.sources.scratch import materialize, materialize_with_metric
from aislewright.sources.store import ProductStore
from aislewright.sources.worklist import Worklist


def iter_batch_records(
    worklist: Worklist,
    product_pages: Pages,
    store: ProductStore,
    foreign_writes: int | None,
    shop: Shop,
) -> Iterator[tuple[int, DataFrame, int]]:
    """Yield (batch number, detail records missing from the store, store version checked) for each pending batch.

    Store each batch before requesting the next. ``foreign_writes`` is the store's count of writes by other jobs when
    the links were checked against it, or None for a resumed run. Links are rechecked only if that count has grown.
    Records are checkpointed in the worklist first, so none is extracted twice.
    """
    pending_batches = worklist.open_instalments()
    # The first pending batch may have been extracted, and even stored, before the run stopped.
    batches_to_extract = (
        pending_batches[1:]
        if worklist.details(pending_batches.start).version
        else pending_batches
    )
    with_pages = partial(with_html, pages=product_pages)
    if foreign_writes is None:
        with_pages = partial(_reload_pending_links, pages=product_pages, store=store)
        foreign_writes = store.foreign_writes
    pages = _iter_batch_pages(worklist, batches_to_extract, with_pages)
    for batch_no in pending_batches:
        checkpoint = worklist.details(batch_no)
        details = (
            checkpoint.replace(extract_listed(next(pages), shop))
            if batch_no in batches_to_extract
            else checkpoint.read()
        )
        read_version = store.version
        skip_recheck = (
            batch_no in batches_to_extract and store.foreign_writes == foreign_writes
        )
        yield batch_no, (
            details if skip_recheck else materialize(store.without_stored(details))
        ), read_version


def _iter_batch_pages(
    worklist: Worklist, instalments: range, with_pages: Callable[[DataFrame], DataFrame]
) -> Iterator[DataFrame]:
    """Yield each batch's links with their HTML, scanning the HTML roughly once in total.

    A batch in storage order reads only its own range. In listing order, pages are first staged, partitioned by batch.
    """
    if worklist.follows_listings and len(instalments) > 1:
        pages = materialize(
            with_pages(worklist.links(instalments)), partition_by=["instalment"]
        )
        yield from (
            pages.filter(f"instalment = {batch_no}") for batch_no in instalments
        )
    else:
        yield from (
            with_pages(worklist.links(range(batch_no, batch_no + 1)))
            for batch_no in instalments
        )


def _reload_pending_links(
    links: DataFrame, pages: Pages, store: ProductStore
) -> DataFrame:
    """Return the planned links still missing from the store, with their HTML. Other jobs may have run since planning."""
    links, n_pending = materialize_with_metric(store.without_stored(links), "count(*)")
    links_with_html = with_html(links, pages)
    if links_with_html.count() < n_pending:
        raise FileNotFoundError(
            "pages have been moved or pruned since this run was planned; start a new run"
        )
    return links_with_html
