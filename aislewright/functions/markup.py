"""Locate elements in a batch of HTML pages.

This is the one step that Spark's built-in functions cannot do: ``xpath`` needs well-formed XML, and regular
expressions cannot tell where a nested element ends. It has no shop-specific logic; every rule is a Spark expression.
Omitted and stray end tags are treated as browsers treat them, but misnested elements are not moved or reopened.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from html.entities import html5
from itertools import accumulate, pairwise
from operator import attrgetter, contains, eq, getitem

import numpy as np
import pyarrow as pa

# A start tag predicate: (tag name or '*', attribute, operator, value). The operator is '=' (equals) or '*=' (contains).
Test = tuple[str, str, str, str]

ATTRIBUTES_PATTERN = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+"""
RAW_TEXT_TAGS = ("script", "title", "style", "textarea", "noscript", "iframe")


def build_raw_text_pattern(tag: str) -> str:
    """Build a regex that matches the content of a raw text element."""
    return rf"[^<]*+(?:<(?!/{tag}[\s/>])[^<]*+)*+"


def build_markup_pattern(raw_tags: Iterable[str]) -> str:
    """Build a regex, valid in Python and Java, that matches one tag, comment, declaration or whole raw text element."""
    raw_element = "|".join(
        rf"{tag}(?=[\s/>]){ATTRIBUTES_PATTERN}>{build_raw_text_pattern(tag)}(?:<[^>]*+>?)?"
        for tag in raw_tags
    )
    comment = r"!--(?:-?>|(?:[^-]++|-(?!-!?>))*+(?:--!?>)?)"
    # All raw text tags have at least five letters, so the lookahead rejects most other tags early.
    return rf"<(?:/[^>]*+>?|(?=[a-z]{{5}})(?:{raw_element})|[a-z]{ATTRIBUTES_PATTERN}>?|{comment}|[!?][^>]*+>?)"


_REGEX_FLAGS = re.IGNORECASE | re.ASCII
_MARKUP_PATTERN = re.compile(f"({build_markup_pattern(RAW_TEXT_TAGS)})", _REGEX_FLAGS)
_TAG_PATTERN = re.compile(rf"<(/?[a-z][^\s/>]*+)({ATTRIBUTES_PATTERN})>", _REGEX_FLAGS)
_RAW_CONTENT_PATTERN = re.compile(
    rf"<(?P<tag>[a-z]+){ATTRIBUTES_PATTERN}>({build_raw_text_pattern('(?P=tag)')})",
    _REGEX_FLAGS,
)
# Where these elements end depends on their ancestors or descendants.
_CONTEXT_SENSITIVE_TAG_PATTERN = re.compile(
    rf"<(?=[a-z]{{5}})(?:template|(?:{'|'.join(RAW_TEXT_TAGS)}){ATTRIBUTES_PATTERN}(?<=/)>)",
    _REGEX_FLAGS,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY_PATTERN = re.compile(r"&(#\w+;?|[a-z0-9]+[;=]?)", _REGEX_FLAGS)
# Python cannot parse integers with thousands of digits; browsers render such an entity as the replacement character.
_OVERLONG_ENTITY_PATTERN = re.compile("&#[0-9]{1000,}")

_LEAF_TAGS = {
    *"area base br col embed hr img input link meta param source template track wbr".split(),
    *RAW_TEXT_TAGS,
}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_TABLE_TAGS = {"caption", "thead", "tbody", "tfoot", "tr", "td", "th"}
_BLOCK_TAGS = _HEADING_TAGS.union(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hr li main menu nav ol p pre section summary table ul".split()
)
# Each rule is (start tags, open elements they implicitly close, scope boundaries that stop the search).
_IMPLIED_END_TAG_RULES = (
    (_BLOCK_TAGS, {"p"}, {"table"}),
    (_HEADING_TAGS, _HEADING_TAGS, _BLOCK_TAGS),
    ({"a"}, {"a"}, _BLOCK_TAGS),
    ({"li"}, {"li"}, _BLOCK_TAGS - {"address", "div", "p"}),
    ({"dt", "dd"}, {"dt", "dd"}, _BLOCK_TAGS - {"address", "div", "p"}),
    (_TABLE_TAGS, {"td", "th", "caption"}, {"table"}),
    (_TABLE_TAGS - {"td", "th"}, {"tr"}, {"table"}),
)
_FOREIGN_DEPTH_DELTAS = {"svg": 1, "math": 1, "/svg": -1, "/math": -1}
_ROOT_TAG = "#page"


def _attributes(tag: str) -> dict[str, str]:
    """Parse a start tag's decoded attributes, keyed by lower-case name. Query strings like '?a=1&copy=2' are preserved."""
    attrs = {}
    for name, double_quoted, single_quoted, unquoted in reversed(
        _ATTRIBUTE_PATTERN.findall(_TAG_PATTERN.match(tag)[2])
    ):
        value = double_quoted or single_quoted or unquoted
        if "&" in value:
            value = _ENTITY_PATTERN.sub(
                lambda m: unescape(m[0]) if m[1] in html5 or m[1][0] == "#" else m[0],
                value,
            )
        attrs[name.lower()] = value
    return attrs


def _tokenize_html(html: str) -> list[str]:
    """Split HTML into alternating text and markup tokens.

    A template, including any nested templates, is a single token. Inside SVG or MathML, '/>' closes an element.
    """
    if not _CONTEXT_SENSITIVE_TAG_PATTERN.search(html):
        return _MARKUP_PATTERN.split(html)
    offsets, pos, foreign_depth, template_depth = [0], 0, 0, 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        tag = _TAG_PATTERN.match(html, markup.start())
        name = tag[1].lower() if tag else ""
        if not template_depth:
            offsets.append(markup.start())
        is_self_closing = foreign_depth and tag and tag[2].endswith("/")
        pos = tag.end() if is_self_closing else markup.end()
        if not (
            is_self_closing or (name in _FOREIGN_DEPTH_DELTAS and tag[2].endswith("/"))
        ):
            foreign_depth = (
                0
                if name.removeprefix("/") in _BLOCK_TAGS
                else max(foreign_depth + _FOREIGN_DEPTH_DELTAS.get(name, 0), 0)
            )
            template_depth = max(
                template_depth + (name == "template") - (name == "/template"), 0
            )
        if not template_depth:
            offsets.append(pos)
    return [
        html[start:end]
        for start, end in pairwise(offsets + [len(html)] * (2 if template_depth else 1))
    ]


class _OpenElement:
    """An open element linked to its ancestors. Instances are shared between pages with the same layout."""

    __slots__ = ("_children", "_nearest", "entered", "name", "parent", "resumed")

    def __init__(self, name: str, parent: "_OpenElement | None" = None):
        self.name = name
        self.parent = parent
        self._children = {}
        self._nearest = {}
        depth = parent.entered.depth if parent else 0
        self.entered, self.resumed = _Nesting(self, depth, depth + 1), _Nesting(
            self, depth + 1, depth + 1
        )

    def child(self, name: str) -> "_OpenElement":
        """Get or create the child element with the given name."""
        if name not in self._children:
            self._children[name] = _OpenElement(name, self)
        return self._children[name]

    def nearest(self, names: frozenset[str]) -> "_OpenElement":
        """Return the innermost open element named in ``names``, or the root. Results are cached along the search path."""
        element, visited = self, []
        while (
            element.parent
            and element.name not in names
            and names not in element._nearest
        ):
            visited.append(element)
            element = element.parent
        ancestor = element._nearest.get(names, element)
        for element in visited:
            element._nearest[names] = ancestor
        return ancestor


class _Nesting(dict):
    """Parser state after a tag: the innermost element, the depth, and how many open elements predate the tag.

    Indexing by the next tag's name returns the next state. Transitions are memoised, and because a shop's pages share
    a few layouts, nearly every lookup is a cache hit.
    """

    __slots__ = ("depth", "depths", "innermost")

    def __init__(self, innermost: _OpenElement, kept: int, depth: int):
        self.innermost = innermost
        self.depth = depth
        self.depths = np.int32([kept, depth]).tobytes()

    def __missing__(self, tag: str) -> "_Nesting":
        name = tag.removeprefix("/")
        element = self.innermost
        if name == tag:
            close_rules = [
                (closed_tags, boundaries)
                for start_tags, closed_tags, boundaries in _IMPLIED_END_TAG_RULES
                if name in start_tags
            ]
        else:
            boundaries = (
                {"table"}
                if name in _BLOCK_TAGS or name in _TABLE_TAGS or name in ("a", "button")
                else _BLOCK_TAGS
            )
            close_rules = [
                (
                    _HEADING_TAGS if name in _HEADING_TAGS else {name},
                    boundaries | {"ul", "ol"} if name == "li" else boundaries,
                )
            ]
        for closed_tags, boundaries in close_rules:
            ancestor = element.nearest(frozenset(closed_tags | boundaries))
            element = ancestor.parent if ancestor.name in closed_tags else element
        is_misplaced = (
            name in _TABLE_TAGS
            and element.nearest(frozenset(["table"])).name != "table"
        )
        if tag == _ROOT_TAG:
            self[tag] = element.nearest(frozenset()).entered
        elif name and name == tag and name not in _LEAF_TAGS and not is_misplaced:
            self[tag] = element.child(name).entered
        else:
            self[tag] = element.resumed
        return self[tag]


class PageBatch:
    """A batch of tokenized pages. Elements are identified by start tag position; ``roots`` holds each page's root."""

    def __init__(self, htmls: Iterable[str | None]):
        # Markup and text tokens alternate. An empty markup token starts each page, and one more terminates the batch.
        tokens = []
        for html in (*htmls, None):
            tokens.append("")
            tokens += _tokenize_html(
                _OVERLONG_ENTITY_PATTERN.sub("&#65533", html or "")
            )
        markup = pa.array(tokens[::2], pa.large_string()).dictionary_encode()
        self._texts = tokens[1::2]
        self._tags = markup.dictionary.to_pylist()
        self._tag_of = markup.indices.to_numpy()

        names = [
            _ROOT_TAG,
            *(
                match[1].lower() if match else ""
                for match in map(_TAG_PATTERN.match, self._tags[1:])
            ),
        ]
        self._tags_named = defaultdict(list)
        self._attributes = {}
        for tag_id, name in enumerate(names):
            self._tags_named[name].append(tag_id)
        self._tags_named["*"] = [
            tag_id for tag_id, name in enumerate(names) if name[:1].isalpha()
        ]
        for line_break in self._places_of(
            self._tags_named["br"] + self._tags_named["/br"]
        ).tolist():
            self._texts[line_break] = " " + self._texts[line_break]

        self._levels, self._ends = _compute_depths_and_ends(
            np.array(names, object)[self._tag_of].tolist()
        )
        self.roots = self._places_of(self._tags_named[_ROOT_TAG])[:-1]

    def find(
        self,
        paths: list[list[tuple[bool, Test]]],
        scopes: np.ndarray,
        first_only: bool = False,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the elements in each scope that match any path of (is_child, predicate) steps, in document order.

        Return (offsets, elements), where offsets holds the start index of each scope's matches followed by the total
        count. With ``first_only``, matches after the first in a scope may be omitted.
        """
        size, path_matches = len(self._ends), []
        for path in paths:
            child_flags = [is_child for is_child, _ in path]
            candidates = [self._passing(predicate) for _, predicate in path]
            for step in range(len(path) - 1, 0, -1):
                _, starts, stops = self._inside(
                    candidates[step - 1], candidates[step], child_flags[step]
                )
                candidates[step - 1] = candidates[step - 1][stops > starts]
            # Every remaining candidate leads to a match, so nested ones are redundant unless the next step selects children.
            pairs = np.arange(len(scopes)) * size + scopes
            for step, is_child in enumerate(child_flags):
                scope_ids, elements = np.divmod(np.sort(pairs), size)
                if step and not is_child:
                    max_prev_end = np.maximum.accumulate(
                        np.append(0, scope_ids * size + self._ends[elements])
                    )[:-1]
                    scope_ids, elements = (
                        values[scope_ids * size + elements >= max_prev_end]
                        for values in (scope_ids, elements)
                    )
                sorted_candidates, starts, stops = self._inside(
                    elements, candidates[step], is_child
                )
                if first_only and not any(child_flags[step + 1 :]):
                    stops = np.minimum(stops, starts + 1)
                outer_idx, inner_idx = _expand_ranges(starts, stops)
                pairs = scope_ids[outer_idx] * size + sorted_candidates[inner_idx]
            path_matches.append(pairs)
        pairs = np.sort(np.concatenate(path_matches))
        scope_ids, elements = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], size)
        return scope_ids.searchsorted(np.arange(len(scopes) + 1)), elements

    def parents(self, elements: np.ndarray) -> np.ndarray:
        """Return each element's parent: the last preceding element opened one level up."""
        size = len(self._ends)
        starts = np.flatnonzero(self._ends > np.arange(size))
        level_keys = np.sort(self._levels[starts] * size + starts)
        return (
            level_keys[
                level_keys.searchsorted((self._levels[elements] - 1) * size + elements)
                - 1
            ]
            % size
        )

    def texts(self, elements: np.ndarray) -> list[str]:
        """Return each element's text, with entities decoded and whitespace collapsed."""
        spans = zip(elements.tolist(), self._ends[elements].tolist(), strict=True)
        return [
            " ".join("".join(map(unescape, self._texts[start:end])).split())
            for start, end in spans
        ]

    def sources(self, elements: np.ndarray) -> list[str]:
        """Return the verbatim content of each script or other raw text element."""
        return [
            _RAW_CONTENT_PATTERN.match(self._tags[tag_id])[2]
            for tag_id in self._tag_of[elements].tolist()
        ]

    def attributes(self, elements: np.ndarray) -> list[dict[str, str]]:
        """Return each element's decoded attributes, keyed by lower-case name."""
        return list(map(self._attributes_of, self._tag_of[elements].tolist()))

    def _inside(
        self, outer: np.ndarray, inner: np.ndarray, children_only: bool
    ) -> tuple[np.ndarray, ...]:
        """Sort ``inner`` so the elements within each ``outer`` are contiguous. Return (sorted elements, starts, stops)."""
        size = len(self._ends)
        keys = np.sort(self._levels[inner] * size + inner) if children_only else inner
        base = (self._levels[outer] + 1) * size if children_only else 0
        return (
            keys % size,
            keys.searchsorted(base + outer + 1),
            keys.searchsorted(base + self._ends[outer]),
        )

    def _attributes_of(self, tag_id: int) -> dict[str, str]:
        if tag_id not in self._attributes:
            self._attributes[tag_id] = _attributes(self._tags[tag_id])
        return self._attributes[tag_id]

    def _places_of(self, tag_ids: list[int]) -> np.ndarray:
        mask = np.zeros(len(self._tags), bool)
        mask[tag_ids] = True
        return np.flatnonzero(mask.take(self._tag_of))

    def _passing(self, predicate: Test) -> np.ndarray:
        """Return the elements matching ``predicate``. Each distinct tag is checked once, and parsed only if it may match."""
        name, attribute, operator, value = predicate
        tag_ids = self._tags_named[name]
        if attribute:
            compare = eq if operator == "=" else contains
            candidates = [
                tag_id
                for tag_id in tag_ids
                if value in self._tags[tag_id] or "&" in self._tags[tag_id]
            ]
            tag_ids = [
                tag_id
                for tag_id in candidates
                if compare(self._attributes_of(tag_id).get(attribute, ""), value)
            ]
        elements = self._places_of(tag_ids)
        # Tags such as <tr> and <td> do not create elements outside a table.
        return (
            elements[self._ends[elements] > elements]
            if name in _TABLE_TAGS
            else elements
        )


def _compute_depths_and_ends(names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each tag's depth and the position of the tag that closes it (its own position if it opens no element)."""
    states = accumulate(names, getitem, initial=_OpenElement(_ROOT_TAG).entered)
    retained_depth, depth = (
        np.frombuffer(b"".join(map(attrgetter("depths"), states)), np.int32)
        .reshape(-1, 2)[1:]
        .T
    )
    starts = np.flatnonzero(depth[:-1] > retained_depth[:-1])
    close_positions, levels = _expand_ranges(retained_depth[1:], depth[:-1])
    # Opens and closes alternate within each nesting level, so a stable sort by level aligns the two lists.
    ends = np.arange(len(names))
    min_dtype = np.min_scalar_type(depth.max())
    open_order, close_order = (
        values.astype(min_dtype).argsort(kind="stable")
        for values in (retained_depth[starts], levels)
    )
    ends[starts[open_order]] = close_positions[close_order] + 1
    return retained_depth.astype(np.int64), ends


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the [start, stop) ranges into parallel arrays of (range indices, values)."""
    sizes = np.maximum(stops - starts, 0)
    indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        indices,
        np.arange(len(indices)) + (starts + sizes - np.cumsum(sizes))[indices],
    )
