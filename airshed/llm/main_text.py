"""Main-text extraction for a page, based on which of its subtrees recur across its site.

Sets of text runs are represented as integer bitmasks, where bit i selects `page.runs[i]`.
"""

import re
from bisect import bisect_left
from collections import Counter, deque
from collections.abc import Callable, Container, Iterable
from dataclasses import replace
from itertools import accumulate, compress, count, groupby, takewhile
from operator import itemgetter, mul

from airshed.llm.html_page import Element, Page

# Tags and class, id or role keywords that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disqus footer
    gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo recommended related replies reply responses share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar trending widget""".split()
)
# Names that describe a state or a topic, such as "page-with-sidebar" or "tag-cookies".
_DESCRIPTIVE_NAME = re.compile(r"(?:^|[-_])(?:has|with|without|no|tag|category)[-_]")
# Table and list tags, and the maximum length at which a cell is treated as a plain value.
_LIST_TAGS = ("table", "ul", "ol", "dl")
_CELL_TAGS = ("td", "th", "li", "dt", "dd")
_LIST_STRUCTURE_TAGS = frozenset(
    (*_LIST_TAGS, *_CELL_TAGS, "caption", "thead", "tbody", "tfoot", "tr")
)
_MAX_CELL_VALUE_CHARS = 30

_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z0-9]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_SENTENCE_END = re.compile(r"[.!?…。！？][\"'”’»)]*$")
_ALL_RUNS_MASK = -1
_CONTAINER_TAGS = ("html", "body", "div", "td", "form")
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_MAX_MENU_LABEL_CHARS = 30
_MAX_BYLINE_CHARS = 60
_MIN_CONTAINER_TEXT_RATIO = 0.25


def extract_article_blocks(
    page: Page,
    recurring: Container[int],
    site_wide: Container[int],
    quotable: Container[int] = (),
) -> tuple[list[str], int]:
    """Return the article's blocks in page order and the number of template characters removed.

    Subtrees in `site_wide` are removed regardless of position. Those in `recurring` are kept inside
    a marked-up article, because articles may quote each other. On other pages they are removed
    before the article is inferred, unless they are table or list values, or are `quotable` and
    positioned like article text. Boilerplate that varies between pages, such as ads and reader
    comments, does not recur, so it is detected by its tags, attributes and position instead.
    """
    blocks = [element for element in page.elements if element.is_block]
    roles = _group_by_role(page.elements)
    content_mask = ~_run_mask(_find_boilerplate(page, roles))
    template_mask = _run_mask(
        element for element in blocks if element.subtree in site_wide
    )
    # Pages whose marked-up articles also share a title are variants of the same article.
    marked_mask = _run_mask(roles["article"])
    if template_mask & marked_mask & _run_mask(roles["h1"]):
        template_mask &= ~marked_mask
    recurring_blocks = [element for element in blocks if element.subtree in recurring]
    article_mask = _marked_article_mask(page, roles, content_mask & ~template_mask)
    if not article_mask:
        cell_mask = _short_cell_mask(page, recurring)
        template_mask |= (
            _run_mask(e for e in recurring_blocks if e.subtree not in quotable)
            & ~cell_mask
        )
        shared_mask = _run_mask(recurring_blocks) & ~template_mask
        if shared_mask and not _is_story_variant(
            page, roles, content_mask & ~template_mask, shared_mask
        ):
            template_mask |= (
                shared_mask
                & ~cell_mask
                & ~_run_mask(_find_quoted_passages(page, recurring, site_wide))
            )
        article_mask = _infer_article_mask(page, roles, content_mask & ~template_mask)
    count_article_chars = _make_char_counter(page, article_mask)
    template_mask |= _run_mask(
        element for element in recurring_blocks if not count_article_chars(element)
    )

    flagged_runs = zip(page.runs, _mask_to_flags(page, article_mask & ~template_mask))
    runs = (run for run, keep in flagged_runs if keep or not run)
    texts = (" ".join("".join(parts).split()) for _, parts in groupby(runs, bool))
    removed_chars = sum(
        map(len, compress(page.runs, _mask_to_flags(page, template_mask)))
    )
    return [text for text in texts if text], removed_chars


def get_content_text(page: Page) -> str:
    """Return the text outside marked-up boilerplate. Pages that match on it are duplicates."""
    content_mask = ~_run_mask(_find_boilerplate(page, _group_by_role(page.elements)))
    return "".join(compress(page.runs, _mask_to_flags(page, content_mask)))


def _short_cell_mask(page: Page, recurring: Container[int]) -> int:
    """Return the mask of short cells in page-specific tables and lists, where values recur by chance.

    Tables that contain other block elements are layout tables and are excluded.
    """
    unique_lists, last_block_start = [], -1
    for element in page.elements:
        if element.is_block and element.tag not in _LIST_STRUCTURE_TAGS:
            last_block_start = element.start
        elif element.tag in _LIST_TAGS and last_block_start < element.start:
            if element.subtree not in recurring:
                unique_lists.append(element)
    count_chars = _make_char_counter(page, _run_mask(unique_lists))
    return _run_mask(
        e
        for e in page.elements
        if e.tag in _CELL_TAGS and 0 < count_chars(e) <= _MAX_CELL_VALUE_CHARS
    )


def _is_story_variant(
    page: Page, roles: dict[str, list[Element]], candidate_mask: int, shared_mask: int
) -> bool:
    """Return whether the page shares its title and most of its text, as article variants do."""
    count_shared = _make_char_counter(page, candidate_mask & shared_mask)
    count_unique = _make_char_counter(page, candidate_mask & ~shared_mask)
    shares_title = any(map(count_shared, roles["h1"])) and not any(
        map(count_unique, roles["h1"])
    )
    return shares_title and count_shared(page.elements[-1]) > count_unique(
        page.elements[-1]
    )


def _find_quoted_passages(
    page: Page, recurring: Container[int], site_wide: Container[int]
) -> Iterable[Element]:
    """Yield recurring passages between a unique paragraph and unique text or the site-wide template.

    Passages that start, end or fill a container belong to a site section's template.
    """
    for _, children in _iter_elements_with_children(page):
        passage, follows_prose = [], False
        for child in children:
            if child.subtree not in recurring or child.subtree in site_wide:
                yield from passage
                passage = []
                follows_prose = child.tag == "p" and child.subtree not in recurring
            elif follows_prose and child.tag not in _CONTAINER_TAGS:
                passage.append(child)


def _marked_article_mask(
    page: Page, roles: dict[str, list[Element]], candidate_mask: int
) -> int:
    """Return the candidate runs in marked-up articles, using only titled articles if any exist."""
    articles = list(filter(_make_char_counter(page, candidate_mask), roles["article"]))
    title_mask = candidate_mask & _run_mask(roles["h1"])
    titled_articles = [
        article for article in articles if _run_mask([article]) & title_mask
    ]
    return candidate_mask & _run_mask(titled_articles or articles)


def _infer_article_mask(
    page: Page, roles: dict[str, list[Element]], candidate_mask: int
) -> int:
    """Return the candidate runs in the main element, or else around the prose, minus links and comments."""
    count_chars = _make_char_counter(page, candidate_mask)
    main_mask = _run_mask(filter(count_chars, roles["main"]))
    candidate_mask &= main_mask or _ALL_RUNS_MASK
    candidate_mask &= ~_run_mask(
        _find_link_lists(page, candidate_mask & _run_mask(roles["a"]), count_chars)
    )
    title = max(
        filter(_make_char_counter(page, candidate_mask), roles["h1"]),
        key=count_chars,
        default=None,
    )

    boundary_counts = [0, *accumulate(not run for run in page.runs)]
    containers, line_containers = [], []
    for element in page.elements:
        if element.tag in _CONTAINER_TAGS:
            (
                containers
                if boundary_counts[element.stop] > boundary_counts[element.start]
                else line_containers
            ).append(element)
    prose_sizes = (
        _find_prose_containers(page, containers, candidate_mask, title.stop)
        if title
        else []
    )
    if not prose_sizes:
        title, prose_sizes = None, _find_prose_containers(
            page, containers, candidate_mask, 0
        )
    if not prose_sizes:
        return candidate_mask

    largest_container, max_chars = max(prose_sizes, key=itemgetter(1))
    min_chars = max_chars * _MIN_CONTAINER_TEXT_RATIO
    large_containers = [
        container for container, size in prose_sizes if size >= min_chars
    ]
    selected = large_containers[0] if title else largest_container
    paragraph_mask = candidate_mask & ~_run_mask(
        line for line in line_containers if line.tag != "td"
    )
    candidate_mask &= ~_run_mask(
        _find_comment_lists(page, paragraph_mask, selected, min_chars)
    )
    if main_mask:
        return candidate_mask

    # Containers without paragraphs are boilerplate, unless they are near the article or form its body.
    parent = _find_common_ancestor(page, candidate_mask, selected, title or selected)
    article_mask = _run_mask([selected if parent.tag in ("html", "body") else parent])
    article_mask |= _run_mask(
        c for c in containers if c.attributes == selected.attributes != ""
    )
    if title:
        article_mask |= _run_mask(
            [largest_container]
        ) >> title.start << title.start | _run_mask([title])
        article_mask |= paragraph_mask & _run_mask(
            [_expand_scope(page, parent, candidate_mask & paragraph_mask, min_chars)]
        )
    else:
        article_mask |= paragraph_mask | _run_mask(large_containers)
    article_mask &= candidate_mask
    nonblank_runs = [
        run
        for run in compress(count(), _mask_to_flags(page, article_mask))
        if page.runs[run].strip()
    ]
    return candidate_mask & ((2 << nonblank_runs[-1]) - (1 << nonblank_runs[0]))


def _find_common_ancestor(
    page: Page, candidate_mask: int, container: Element, title: Element
) -> Element:
    """Return the innermost element that encloses both and has more text than the container."""
    count_chars = _make_char_counter(page, candidate_mask)
    ancestors = (
        e for e in page.elements if _contains(e, container) and _contains(e, title)
    )
    return next(
        (e for e in ancestors if count_chars(e) > count_chars(container)),
        page.elements[-1],
    )


def _expand_scope(
    page: Page, scope: Element, paragraph_mask: int, min_chars: float
) -> Element:
    """Expand the scope to the outermost ancestor that adds enough prose or a similar section, if any."""
    count_chars = _make_char_counter(page, paragraph_mask)
    for outer, children in _iter_elements_with_children(page):
        if inner := next(
            (child for child in children if _contains(child, scope)), None
        ):
            tag, class_names = selector = _tag_and_class(inner)
            n_similar = sum(
                _tag_and_class(child) == selector
                for child in filter(count_chars, children)
            )
            is_section = n_similar > 1 and (tag == "section" or class_names)
            if is_section or count_chars(outer) - count_chars(scope) >= min_chars:
                scope = outer
    return scope


def _find_comment_lists(
    page: Page, paragraph_mask: int, article: Element, min_chars: float
) -> Iterable[Element]:
    """Yield trailing wrappers after the article container whose entries all start with a byline.

    This excludes sections, which start with a heading or a sentence, and interviews, which are
    followed by more article text.
    """
    heading_mask = _run_mask(
        element for element in page.elements if element.tag in _HEADING_TAGS
    )
    count_chars = _make_char_counter(page, paragraph_mask & ~heading_mask)
    in_heading = list(_mask_to_flags(page, heading_mask))

    def has_byline(entry: Element) -> bool:
        start = next(
            run for run in range(entry.start, entry.stop) if page.runs[run].strip()
        )
        line = "".join(takewhile(bool, page.runs[start : entry.stop])).strip()
        is_label = len(line) <= _MAX_BYLINE_CHARS and not _SENTENCE_END.search(line)
        return is_label and not in_heading[start] and len(line) < count_chars(entry)

    def is_comment(entry: Element) -> bool:
        matches_article = (
            _tag_and_class(entry) == _tag_and_class(article)
            and _tag_and_class(article)[1]
        )
        return entry.tag in ("div", "li") and not matches_article and has_byline(entry)

    last_list = None
    for element, children in _iter_elements_with_children(page):
        entries = list(filter(count_chars, children))
        if element.start >= article.stop:
            if len(entries) > 1 and all(map(is_comment, entries)):
                last_list = element
        elif last_list:
            # This is the lowest common ancestor of the article container and the list.
            chars_after, page_chars_after = (
                count_chars(replace(e, start=last_list.stop))
                for e in (element, page.elements[-1])
            )
            if not chars_after and page_chars_after < min_chars:
                yield last_list
            last_list = None


def _find_prose_containers(
    page: Page, containers: list[Element], candidate_mask: int, first_run: int
) -> list[tuple[Element, int]]:
    """Return the containers with prose from `first_run` onwards, and their character counts.

    Each run counts towards its innermost container.
    """
    container_by_run, unassigned = {}, []
    candidate_runs = compress(
        count(), _mask_to_flags(page, candidate_mask >> first_run << first_run)
    )
    pending = deque(run for run in candidate_runs if page.runs[run].strip())
    for index, container in enumerate(containers):
        while pending and pending[0] < container.stop:
            unassigned.append(pending.popleft())
        while unassigned and unassigned[-1] >= container.start:
            container_by_run[unassigned.pop()] = index
    char_counts = Counter()
    for run in sorted(container_by_run):
        char_counts[container_by_run[run]] += len(page.runs[run].strip())
    return [(containers[index], size) for index, size in char_counts.items()]


def _find_boilerplate(page: Page, roles: dict[str, list[Element]]) -> Iterable[Element]:
    """Yield elements marked as boilerplate, excluding article headers and content wrappers."""
    content_mask = _run_mask(roles["article"] + roles["main"])
    title_mask = _run_mask(roles["h1"])
    count_chars = _make_char_counter(page, _ALL_RUNS_MASK)
    yield from roles["hidden"]
    yield from (
        element
        for element in roles["header"]
        if not _run_mask([element]) & content_mask
    )
    for element in roles["furniture"]:
        if element.tag in (*_CONTAINER_TAGS, "article", "section"):
            title_overlap = _run_mask([element]) & title_mask
            is_large = 2 * count_chars(element) > count_chars(page.elements[-1])
            has_main = any(
                element.start < main.start < element.stop for main in roles["main"]
            )
            if has_main or title_overlap & content_mask or (title_overlap and is_large):
                continue
        yield element


def _find_link_lists(
    page: Page, link_mask: int, count_chars: Callable[[Element], int]
) -> Iterable[Element]:
    """Yield non-heading blocks that consist mostly of link text."""
    count_link_chars = _make_char_counter(page, link_mask)
    for element in page.elements:
        non_link_chars = count_chars(element) - count_link_chars(element)
        if element.tag in ("div", "ul", "ol", "td", "p", "center"):
            if (
                non_link_chars <= _MAX_MENU_LABEL_CHARS
                and 2 * non_link_chars < count_link_chars(element)
            ):
                yield element


def _group_by_role(elements: list[Element]) -> dict[str, list[Element]]:
    roles = {
        role: []
        for role in ("a", "h1", "article", "main", "header", "furniture", "hidden")
    }
    for element in elements:
        role = "furniture" if element.tag in _BOILERPLATE_TAGS else element.tag
        if element.attributes and element.tag not in ("html", "body", "main"):
            role = (
                _role_from_attributes(element.attributes, element.tag != "span") or role
            )
        if role in roles:
            roles[role].append(element)
    return roles


def _role_from_attributes(attributes: str, use_names: bool) -> str | None:
    """Infer an element's role from its attributes. Names on spans are often just syntax highlighting."""
    values = _parse_attributes(attributes)
    if "hidden" in values or _INVISIBLE.search(values.get("style", "")):
        return "hidden"
    if values.get("role") in ("article", "main"):
        return values["role"]
    names = " ".join(
        values.get(key, "") for key in ("class", "id", "role") if use_names
    ).split()
    structural_names = " ".join(
        name for name in names if not _DESCRIPTIVE_NAME.search(name)
    )
    words = {word.lower() for word in _NAME_WORD.findall(structural_names)}
    if not words.isdisjoint(_BOILERPLATE_WORDS):
        return "furniture"
    return "header" if words - {"site", "top", "main"} == {"header"} else None


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }


def _tag_and_class(element: Element) -> tuple[str, str]:
    return element.tag, _parse_attributes(element.attributes).get("class", "")


def _contains(outer: Element, inner: Element) -> bool:
    return outer.start <= inner.start and inner.stop <= outer.stop


def _iter_elements_with_children(page: Page) -> Iterable[tuple[Element, list[Element]]]:
    """Yield each element with its children in page order."""
    stack = []
    for element in page.elements:
        first_child = bisect_left(stack, element.start, key=lambda e: e.start)
        yield element, stack[first_child:]
        stack[first_child:] = [element]


def _run_mask(elements: Iterable[Element]) -> int:
    mask = 0
    for element in elements:
        mask |= (1 << element.stop) - (1 << element.start)
    return mask


def _mask_to_flags(page: Page, mask: int) -> Iterable[bool]:
    size = len(page.runs)
    return map("1".__eq__, reversed(f"{mask & ((1 << size) - 1):0{size}b}"))


def _make_char_counter(page: Page, mask: int) -> Callable[[Element], int]:
    """Return a function that counts an element's characters in the runs selected by `mask`."""
    lengths = map(len, map(str.strip, page.runs))
    prefix_sums = [0, *accumulate(map(mul, lengths, _mask_to_flags(page, mask)))]
    return lambda element: prefix_sums[element.stop] - prefix_sums[element.start]
