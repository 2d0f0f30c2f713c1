"""Segment an HTML page into text blocks, and annotate each with features from the surrounding markup."""

import re
from collections import Counter, defaultdict
from html import unescape
from itertools import pairwise
from typing import NamedTuple

# Block zone: whether the markup places the block in the main content or in an article.
UNMARKED, MAIN, ARTICLE = range(3)
# Boilerplate hint: weak if an enclosing name mixes a boilerplate word with others, FURNITURE if it is unambiguous.
NO_HINT, WEAK_HINT, FURNITURE = range(3)

# Inline elements do not end a block, void elements have no content, and raw text elements contain no page text.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr picture q
    ruby s samp select small source span strike strong sub sup svg time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS_PATTERN = "script|style|title|textarea|noscript|iframe|noembed|noframes"
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
# Elements that structure prose. All other block-level elements are treated as layout containers.
_NON_CONTAINER_TAGS = frozenset(
    [
        *_HEADING_LEVELS,
        *"blockquote body dd dl dt figcaption figure html li ol p pre ul".split(),
    ]
)
# Elements whose content is not prose, and elements that indicate boilerplate.
_CONTROL_TAGS = frozenset(
    "audio button canvas dialog object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside footer form header menu nav".split())
# Keywords in classes, ids and roles. Strong words indicate boilerplate in any name, topic words may also be the subject
# of an article, and layout words also appear in the names of whole-page wrappers.
_STRONG_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alertdialog breadcrumb breadcrumbs comment commentlist comments
    complementary consent contentinfo cookie cookies copyright disqus gdpr replies reply sponsor sponsored""".split()
)
_TOPIC_WORDS = frozenset(
    """alert dialog modal newsletter notice pager pagination popup promo related search share sharing signup social
    subscribe""".split()
)
_LAYOUT_WORDS = frozenset(
    "banner footer header masthead menu menubar nav navbar navigation sidebar toolbar topbar widget".split()
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | _TOPIC_WORDS | _LAYOUT_WORDS
# Generic words that do not affect how a name is classified.
_NEUTRAL_WORDS = frozenset(
    """area article articles bar block bottom box buttons container content entry form inner item items left links list
    main page post posts primary right secondary section side site stories top wrap wrapper""".split()
)
_COMMENTS_HEADING_PATTERN = re.compile(
    r"\d+ (?:comments?|replies|responses)|comments \(\d+\)|leave a (?:comment|reply)",
    re.I,
)
# Minimum number of non-link characters for a block to count as a sentence rather than a label.
_MIN_SENTENCE_CHARS = 70
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ARTICLE_NAME_PATTERN = re.compile(
    r"article|(?:article|entry|post|story)[_-]*(?:body|content|text)"
)
_MAIN_NAME_PATTERN = re.compile(r"main|main[_-]*content")
# Names such as 'has-sidebar' or 'tag-social' describe the content and do not indicate boilerplate.
_MODIFIER_NAME_PATTERN = re.compile(
    r"(?:^|[_-])(?:has|with|without|no|tag|category)[_-]|comments[_-](?:open|closed)"
)
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("tr",),
}

_ATTRIBUTES_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        |[!?][^>]*+>?
        |(?P<raw>{_RAW_TEXT_TAGS_PATTERN})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</(?P=raw)\b[^>]*+>?|\Z)
        |(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """A text block with its link character count, zone, heading level, container id (``box``) and boilerplate hint."""

    text: str
    link_chars: int
    zone: int
    heading: int
    box: int
    hint: int


class _BoilerplateSignal(NamedTuple):
    """A tag or a class, id, role or itemprop name that suggests boilerplate."""

    name: str
    hint: int
    may_wrap: bool = False
    is_sure: bool = False


class _TagFeatures(NamedTuple):
    """Features of a single start tag, excluding anything inherited from its ancestors."""

    zone: int = UNMARKED
    signs: frozenset[_BoilerplateSignal] = frozenset()
    is_hidden: bool = False
    is_main: bool = False
    is_link: bool = False


class _Element(NamedTuple):
    tag: str
    zone: int = UNMARKED
    in_link: bool = False
    heading: int = 0
    box: int = 0
    region: int = 0
    is_hidden: bool = False


# A region is the content under the same signals. Maps (parent region, own signals) to an id from 1; region 0 has none.
_Regions = dict[tuple[int, frozenset[_BoilerplateSignal]], int]
_RawBlock = tuple[str, int, _Element]

# Pages from one site reuse a small set of start tags. Unlike an ``lru_cache``, a dict can be serialized to executors.
_tag_features_cache: dict[tuple[str, str, bool], _TagFeatures] = {}


def extract_page_blocks(html: str) -> list[Block]:
    """Return all visible text as blocks, in document order.

    A block ends at any non-inline tag. Character references are decoded and whitespace is collapsed. ``box`` identifies
    the enclosing layout container, or is 0 for the page itself. Signals that wrap the page's article or cover only part
    of a block do not affect the hint, but inline ads and similar boilerplate are removed from the text.
    """
    raw_blocks, regions = _segment_html(html)
    wrapper_signals = _find_wrapper_signals(raw_blocks, regions)
    hints = [NO_HINT]
    for parent_region, signals in regions:
        hints.append(
            max(
                [
                    hints[parent_region],
                    *(signal.hint for signal in signals - wrapper_signals),
                ]
            )
        )
    return [
        Block(text, link_chars, elem.zone, elem.heading, elem.box, hints[elem.region])
        for text, link_chars, elem in raw_blocks
    ]


def _segment_html(html: str) -> tuple[list[_RawBlock], _Regions]:
    stack = [_Element("")]
    open_counts = Counter()
    raw_blocks = []
    regions = {}
    fragments = []
    link_chars = 0
    block_element = None
    cursor = 0
    prose_regions = set()
    for tag_match in _MARKUP_PATTERN.finditer(html + "<p>"):
        if text := unescape(html[cursor : tag_match.start()]):
            if text.isspace():
                fragments.append(text)
            elif not (element := stack[-1]).is_hidden:
                fragments.append(text)
                link_chars += element.in_link * len(text.strip())
                block_element = (
                    element
                    if block_element is None or element.region <= block_element.region
                    else block_element
                )
        cursor = tag_match.end()
        if not (tag := "p" if cursor > len(html) else (tag_match["tag"] or "").lower()):
            continue
        if tag == "br":
            fragments.append(" ")
        elif tag not in _INLINE_TAGS and block_element:
            text = " ".join("".join(fragments).split())
            if (
                block_element.heading
                and prose_regions & {0, block_element.region}
                and _COMMENTS_HEADING_PATTERN.fullmatch(text)
            ):
                block_element = block_element._replace(
                    region=_open_comments_region(stack, regions)
                )
            raw_blocks.append((text, link_chars, block_element))
            if _is_sentence(raw_blocks[-1]):
                prose_regions.add(block_element.region)
            fragments, link_chars, block_element = [], 0, None
        if tag_match["closing"]:
            _close_element(stack, open_counts, tag)
        elif cursor <= len(html) and tag not in _VOID_TAGS:
            if not (
                tag_match["attributes"].endswith("/")
                and (tag == "svg" or open_counts["svg"])
            ):
                _open(stack, open_counts, regions, tag, tag_match)
    return raw_blocks, regions


def _is_sentence(raw_block: _RawBlock) -> bool:
    text, link_chars, element = raw_block
    return not element.heading and len(text) - link_chars >= _MIN_SENTENCE_CHARS


def _open_comments_region(stack: list[_Element], regions: _Regions) -> int:
    """Mark the rest of the current heading's parent element as a comments section, and return its region id."""
    depth = next(
        depth for depth in reversed(range(len(stack))) if not stack[depth].heading
    )
    region = _get_or_create_region(
        regions,
        stack[depth].region,
        frozenset([_BoilerplateSignal("comments", FURNITURE)]),
    )
    stack[depth] = stack[depth]._replace(region=region)
    return region


def _get_or_create_region(
    regions: _Regions, parent_region: int, signals: frozenset[_BoilerplateSignal]
) -> int:
    return (
        regions.setdefault((parent_region, signals), len(regions) + 1)
        if signals
        else parent_region
    )


def _find_wrapper_signals(
    raw_blocks: list[_RawBlock], regions: _Regions
) -> set[_BoilerplateSignal]:
    """Return the signals enclosing the region that contains the page's article, or an empty set if that is region 0.

    A region qualifies if it has an article with the title and region 0 has no article. Failing that, a region qualifies
    if all its signals are plausible wrapper names and it has either over twice the prose of region 0 with an equal
    markup rank, or more prose with a higher rank.
    """
    prose_chars = Counter()
    zones = defaultdict(int)
    title_containers = {}
    titled_regions = set()
    for raw_block in raw_blocks:
        text, link_chars, element = raw_block
        if element.heading == 1:
            title_containers[element.region] = element.box
        elif not element.heading and 2 * link_chars < len(text):
            prose_chars[element.region] += len(text) - link_chars
            zones[element.region] = max(zones[element.region], element.zone)
            if element.region in title_containers and (
                title_containers[element.region] == element.box
                or _is_sentence(raw_block)
            ):
                titled_regions.add(element.region)
    region_keys, may_wrap = [None, *regions], [True]
    for parent_region, signals in regions:
        may_wrap.append(
            may_wrap[parent_region] and all(signal.may_wrap for signal in signals)
        )

    def markup_rank(region: int) -> tuple[int, bool]:
        return zones[region], zones[region] == UNMARKED and region in titled_regions

    def is_dominant(region: int) -> bool:
        factor = 1 if markup_rank(region) > markup_rank(0) else 2
        return (
            may_wrap[region]
            and markup_rank(region) >= markup_rank(0)
            and prose_chars[region] > factor * prose_chars[0]
        )

    candidates = [
        region for region in titled_regions if zones[region] == ARTICLE > zones[0]
    ] or filter(is_dominant, prose_chars)
    region, wrapper_signals = max(candidates, key=prose_chars.get, default=0), set()
    while region:
        region, signals = region_keys[region]
        wrapper_signals |= signals
    return wrapper_signals


def _close_element(stack: list[_Element], open_counts: Counter, tag: str) -> None:
    """Close the innermost ``tag`` and any elements still open inside it. Unmatched end tags are ignored."""
    target_count = open_counts[tag] - 1
    while 0 <= target_count < open_counts[tag]:
        open_counts[stack.pop().tag] -= 1


def _open(
    stack: list[_Element],
    open_counts: Counter,
    regions: _Regions,
    tag: str,
    tag_match: re.Match,
) -> None:
    if tag == "a":
        _close_element(stack, open_counts, "a")
    elif tag not in _INLINE_TAGS and not (open_counts["svg"] or open_counts["select"]):
        _close_element(stack, open_counts, "p")
        if stack[-1].tag in _IMPLIED_END_TAGS.get(
            tag, _HEADING_LEVELS if tag in _NON_CONTAINER_TAGS else ()
        ):
            _close_element(stack, open_counts, stack[-1].tag)
    parent = stack[-1]
    features = _marks(
        tag,
        tag_match["attributes"],
        in_code=bool(open_counts["pre"] or open_counts["code"]),
    )
    signals = features.signs
    # A header inside an article holds its title, so it is not boilerplate. The main element resets inherited signals.
    if signals and parent.zone == ARTICLE:
        signals = frozenset(
            signal
            for signal in signals
            if not (signal.may_wrap and "header" in signal.name.lower())
        )
    region = (
        0
        if features.is_main
        else _get_or_create_region(regions, parent.region, signals)
    )
    container_id = (
        parent.box
        if tag in _INLINE_TAGS or tag in _NON_CONTAINER_TAGS
        else tag_match.end()
    )
    in_link = parent.in_link or features.is_link
    is_hidden = parent.is_hidden or features.is_hidden
    heading = _HEADING_LEVELS.get(tag, parent.heading)
    stack.append(
        _Element(
            tag,
            max(parent.zone, features.zone),
            in_link,
            heading,
            container_id,
            region,
            is_hidden,
        )
    )
    open_counts[tag] += 1


def _marks(tag: str, attributes: str, in_code: bool) -> _TagFeatures:
    if (features := _tag_features_cache.get(key := (tag, attributes, in_code))) is None:
        if len(_tag_features_cache) >= 256:
            _tag_features_cache.clear()
        features = _tag_features_cache[key] = _parse_tag_features(*key)
    return features


def _parse_tag_features(tag: str, attributes: str, in_code: bool) -> _TagFeatures:
    if tag in ("html", "body"):
        return _TagFeatures()
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    is_hidden = attrs.get(
        "aria-hidden", ""
    ).lower() == "true" or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "").lower())
    if is_hidden or "hidden" in attrs or tag in _CONTROL_TAGS:
        return _TagFeatures(is_hidden=True)
    # Ignore classes inside code, which are for syntax highlighting, and heading ids, which repeat the heading text.
    if in_code and tag in _INLINE_TAGS:
        attrs.pop("class", None)
    if tag in _HEADING_LEVELS:
        attrs.pop("id", None)
    names = " ".join(
        attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split()
    is_main = "main" in (tag, attrs.get("role", "").lower())
    zone = UNMARKED
    if tag == "article" or any(
        _ARTICLE_NAME_PATTERN.fullmatch(name.lower()) for name in names
    ):
        zone = ARTICLE
    elif is_main or any(_MAIN_NAME_PATTERN.fullmatch(name.lower()) for name in names):
        zone = MAIN
    signals = {signal for name in names if (signal := _detect_boilerplate_signal(name))}
    if tag == "span" and any(signal.is_sure for signal in signals):
        return _TagFeatures(is_hidden=True)
    if tag in _BOILERPLATE_TAGS:
        signals.add(
            _BoilerplateSignal(
                f"<{tag}>", FURNITURE, may_wrap=tag in ("form", "header")
            )
        )
    return _TagFeatures(
        zone,
        frozenset(signals),
        is_main=is_main,
        is_link=tag == "a" and "href" in attrs,
    )


def _detect_boilerplate_signal(name: str) -> _BoilerplateSignal | None:
    """Classify a name such as 'cookieBanner' or 'side-bar' by its individual words and adjacent word pairs."""
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
    keywords = _BOILERPLATE_WORDS.intersection([*words, *map("".join, pairwise(words))])
    if not keywords or _MODIFIER_NAME_PATTERN.search("-".join(words)):
        return None
    if keywords & _STRONG_BOILERPLATE_WORDS:
        return _BoilerplateSignal(name, FURNITURE, is_sure=True)
    if all(word in keywords or word in _NEUTRAL_WORDS for word in words):
        return _BoilerplateSignal(name, FURNITURE, may_wrap=keywords <= _LAYOUT_WORDS)
    return _BoilerplateSignal(name, WEAK_HINT, may_wrap=True)
