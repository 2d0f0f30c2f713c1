"""Declaratively extract parts of HTML pages into typed Spark columns.

    parts = {"heading": first("h1[itemprop=name]"), "links": every("div[class*=tile] a", attribute("href"))}
    read_parts(pages, parts)

Supported CSS selectors are ``tag``, ``tag[key=value]`` and ``tag[key*=substring]``, combined with ' ', '>' and ','.
"""

import re
import sys
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from aislewright.frames import estimate_size_bytes
from aislewright.functions import markup
from aislewright.functions.expressions import let, quoted
from aislewright.functions.markup import PageBatch
from aislewright.functions.text import WHITESPACE_CHARS
from aislewright.session import PAGE_BATCH_BYTES

# Pickle these modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SMALLEST_SPLIT_BYTES = 4 * 2**20
_SELECTOR_STEP_PATTERN = re.compile(r"(>?)\s*([\w*]+)(?:\[([\w-]+)(\*?=)([^\]]*)\])?")


class Extractor(NamedTuple):
    """An Arrow result type and a vectorized function that extracts one value per element."""

    type: pa.DataType
    read: Callable[[PageBatch, np.ndarray], pa.Array]


def _make_extractor(
    kind: pa.DataType, read: Callable[[PageBatch, np.ndarray], list]
) -> Extractor:
    return Extractor(
        kind, lambda pages, elements: pa.array(read(pages, elements), kind)
    )


ELEMENT_TEXT = _make_extractor(pa.string(), PageBatch.texts)
ELEMENT_SOURCE = _make_extractor(pa.string(), PageBatch.sources)


def attribute(name: str) -> Extractor:
    """Extract an attribute's value, or an empty string if it is missing."""
    return _make_extractor(
        pa.string(),
        lambda pages, elements: [
            attrs.get(name, "") for attrs in pages.attributes(elements)
        ],
    )


def has_attribute(name: str) -> Extractor:
    """Check whether an attribute is present, regardless of its value."""
    return _make_extractor(
        pa.bool_(),
        lambda pages, elements: [name in attrs for attrs in pages.attributes(elements)],
    )


def from_parent(part: Extractor) -> Extractor:
    """Extract ``part`` from the element's parent."""
    return Extractor(
        part.type, lambda pages, elements: part.read(pages, pages.parents(elements))
    )


def every(selector: str, part: Extractor = ELEMENT_TEXT) -> Extractor:
    """Extract ``part`` from every matching element into an array, in document order."""
    selector_paths = _parse_selector(selector)

    def read(pages: PageBatch, scopes: np.ndarray) -> pa.Array:
        offsets, elements = pages.find(selector_paths, scopes)
        return pa.ListArray.from_arrays(offsets, part.read(pages, elements))

    return Extractor(pa.list_(part.type), read)


def first(selector: str, part: Extractor = ELEMENT_TEXT) -> Extractor:
    """Extract ``part`` from the first matching element, or null if nothing matches."""
    selector_paths = _parse_selector(selector)

    def read(pages: PageBatch, scopes: np.ndarray) -> pa.Array:
        offsets, elements = pages.find(selector_paths, scopes, first_only=True)
        has_match = np.diff(offsets) > 0
        return part.read(pages, elements[offsets[:-1][has_match]]).take(
            pa.array(has_match.cumsum() - 1, mask=~has_match)
        )

    return Extractor(part.type, read)


def fields(**parts: Extractor) -> Extractor:
    """Extract several parts of the same element into a struct."""

    def read(pages: PageBatch, elements: np.ndarray) -> pa.Array:
        return pa.StructArray.from_arrays(
            [part.read(pages, elements) for part in parts.values()], list(parts)
        )

    return Extractor(
        pa.struct([(name, part.type) for name, part in parts.items()]), read
    )


def read_parts(pages: DataFrame, parts: Mapping[str, Extractor]) -> DataFrame:
    """Replace the ``html`` column with one column per part, parsing each page only once."""
    struct_extractor = fields(**parts)

    def page_parts(htmls: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_extract_batch(struct_extractor, chunk) for chunk in _lots(htmls)]
        )

    # Spark would inline a deterministic UDF into every filter on its result, re-parsing each page.
    parse_udf = F.arrow_udf(
        page_parts, from_arrow_type(struct_extractor.type)
    ).asNondeterministic()
    return (
        on_all_cores(pages)
        .withColumn("parts", parse_udf("html"))
        .selectExpr("* EXCEPT (html, parts)", "parts.*")
    )


def on_all_cores(pages: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to split, since parsing costs far more than the shuffle."""
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    return (
        pages.repartition(parallelism)
        if estimate_size_bytes(pages) < parallelism * _SMALLEST_SPLIT_BYTES
        else pages
    )


def title(html: str) -> str:
    """Extract the first title element's text, or an empty string if there is none, for ASCII keyword matching.

    This runs in the JVM so that blocked pages are filtered out before any page is sent to Python. Titles inside SVG
    or template elements are ignored because they are not the page title.
    """
    skip_pattern = markup.build_markup_pattern(
        tag for tag in markup.RAW_TEXT_TAGS if tag != "title"
    )
    skip_pattern = rf"<svg(?=[\s>]){markup.ATTRIBUTES_PATTERN}(?<!/)>{markup.build_raw_text_pattern('svg')}|{skip_pattern}"
    start_tag_pattern = f"<title{markup.ATTRIBUTES_PATTERN}>"
    title_or_template_pattern = quoted(
        rf"(?i)\G(?:[^<]++|(?!<(?:title|/?template)[\s/>])(?:{skip_pattern}|<))*+"
        rf"({start_tag_pattern}{markup.build_raw_text_pattern('title')}|</?template{markup.ATTRIBUTES_PATTERN}>)"
    )
    non_template_title = _first_title_outside_templates(
        f"regexp_extract_all({html}, {title_or_template_pattern}, 1)"
    )
    title_element = let(
        "earliest",
        f"regexp_extract({html}, {title_or_template_pattern}, 1)",
        f"IF(earliest RLIKE '(?i)^</?template', {non_template_title}, earliest)",
    )
    raw_title = (
        f"regexp_replace({title_element}, {quoted(f'(?i)^{start_tag_pattern}')}, '')"
    )
    decoded = let(
        "raw",
        raw_title,
        f"IF(contains(raw, '&'), {_decode_basic_entities('raw')}, raw)",
    )
    return f"trim(regexp_replace({decoded}, {quoted(f'[{WHITESPACE_CHARS}]+')}, ' '))"


def _first_title_outside_templates(tags: str) -> str:
    """Return the first title outside any template from an array of titles and template tags, or an empty string."""
    merge_expr = """CASE
        WHEN seen.found <> '' THEN seen
        WHEN tag ILIKE '<title%' THEN named_struct('depth', seen.depth, 'found', IF(seen.depth = 0, tag, ''))
        ELSE named_struct('depth', greatest(seen.depth + IF(startswith(tag, '</'), -1, 1), 0), 'found', '') END"""
    return f"aggregate({tags}, named_struct('depth', 0, 'found', ''), (seen, tag) -> {merge_expr}).found"


def _decode_basic_entities(text: str) -> str:
    """Decode whitespace entities and numeric Latin-1 character references. Replace other entities with '?'."""
    entity_pattern = quoted(
        r"(?i)\A&(?:#([0-9]+);?|#x0*([0-9a-f]+);?|(nbsp;?|(?:ensp|emsp|thinsp|tab|newline);)|\w+;)"
    )
    decimal, hexadecimal, space = (
        f"nullif(regexp_extract(piece, {entity_pattern}, {group}), '')"
        for group in (1, 2, 3)
    )
    code_point = f"IF({space} IS NULL, try_cast(coalesce({decimal}, conv(left({hexadecimal}, 7), 16, 10)) AS INT), 32)"
    whitespace_codes = ", ".join(str(ord(character)) for character in WHITESPACE_CHARS)
    character = let(
        "code",
        code_point,
        f"CASE WHEN code IN ({whitespace_codes}) THEN ' ' WHEN code < 256 THEN chr(code) ELSE '?' END",
    )
    decoded = f"IF(piece RLIKE {entity_pattern}, concat({character}, regexp_replace(piece, {entity_pattern}, '')), piece)"
    return f"array_join(transform(split({text}, '(?=&)'), piece -> {decoded}), '')"


def _parse_selector(selector: str) -> list[list[tuple[bool, markup.Test]]]:
    return [
        [
            (bool(combinator), tuple(test))
            for combinator, *test in _SELECTOR_STEP_PATTERN.findall(path)
        ]
        for path in selector.split(",")
    ]


def _lots(htmls: pa.Array) -> Iterator[pa.Array]:
    """Split a batch into zero-copy chunks that exceed ``PAGE_BATCH_BYTES`` by at most the size of their last page."""
    sizes = pc.binary_length(htmls).fill_null(0).to_numpy()
    boundaries = (
        np.flatnonzero(np.diff((sizes.cumsum() - sizes) // PAGE_BATCH_BYTES)) + 1
    )
    return (htmls[start:end] for start, end in pairwise([0, *boundaries, len(htmls)]))


def _extract_batch(part: Extractor, htmls: pa.Array) -> pa.Array:
    """Extract ``part`` from a batch, then release the parsed pages. Invalid UTF-8 is replaced instead of raising."""
    contents = htmls.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    pages = PageBatch((content or b"").decode(errors="replace") for content in contents)
    return part.read(pages, pages.roots)
