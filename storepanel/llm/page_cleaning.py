"""Article extraction: prune the DOM subtrees that a site's style tree rates as unimportant."""

import re
from collections import Counter, defaultdict
from collections.abc import Container, Iterator, Mapping

from storepanel.llm.html_blocks import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Page,
    hash_text,
)

# Matches comment section headings in English, German, French and Spanish.
COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ )?(reader )?(comments?|responses|replies|kommentare|commentaires|comentarios)[ (\d):]*",
    re.IGNORECASE,
)

# A sibling container is part of the article if it has at least this share of the top container's weight.
MIN_SIBLING_SHARE = 0.3

# Maximum length of a comment's byline (the block with its author or date).
SIGNATURE_CHARS = 40

WeightedBlock = tuple[Element, str, float]


def extract_article_text(
    page: Page, importance: Mapping[int, float], boilerplate_hashes: Container[int]
) -> str:
    """Return the text blocks of a page's article, separated by blank lines.

    ``importance`` scores the nodes known to recur across the site, with 0 marking a noisy subtree;
    other nodes default to 1. Elements marked up as boilerplate (``furniture``) score 0 on every site.
    ``boilerplate_hashes`` identifies blocks that nearly always appear in their node. The remaining
    blocks are weighted by length and importance, and the subtree containing the title and the
    highest-weighted text is selected as the article.
    """
    removed = set(_find_comment_sections(page))
    for element in page.elements[1:]:
        if (
            element.furniture
            or element.parent in removed
            or importance.get(element.node) == 0
        ):
            removed.add(element)

    content_blocks, next_content_parent = [], None
    for element, text, link_chars in reversed(page.blocks):
        is_content = element not in removed and not (
            boilerplate_hashes and hash_text(text, element.node) in boilerplate_hashes
        )
        if element.tag in HEADING_TAGS:
            # Headings can legitimately repeat across articles, so keep one if the next block is kept.
            is_content = (
                is_content
                or element.parent is next_content_parent
                and not element.furniture
            )
        next_content_parent = (
            element.parent if is_content and element.tag not in HEADING_TAGS else None
        )
        if is_content:
            content_blocks.append(
                (
                    element,
                    text,
                    (len(text) - link_chars) * importance.get(element.node, 1),
                )
            )
    content_blocks.reverse()
    if not content_blocks:
        return ""

    weights = _container_weights(page, content_blocks)
    path = _path_to_root(max(weights, key=weights.get))
    article_elements = _select_article_branches(page, content_blocks, weights, path)
    path_keys = {(element.parent, element.style) for element in path}
    comments = {
        entry
        for entry in _find_unmarked_comments(page)
        if (entry.parent, entry.style) not in path_keys
    }
    for element in page.elements[1:]:
        if element in comments:
            article_elements.discard(element)
        elif element.parent in article_elements:
            article_elements.add(element)
    return "\n\n".join(
        text for element, text, _ in content_blocks if element in article_elements
    )


def _find_comment_sections(page: Page) -> Iterator[Element]:
    """Yield containers that start with a heading such as "3 comments"."""
    seen = set()
    for element, text, _ in page.blocks:
        section = element.parent
        if (
            element.tag in HEADING_TAGS
            and section not in seen
            and COMMENTS_HEADING_PATTERN.fullmatch(text)
        ):
            if section.parent and not section.has_title:
                yield section
        seen.add(section)


def _find_unmarked_comments(page: Page) -> Iterator[Element]:
    """Yield reader comments that can only be detected by their structure.

    Matches nested articles, and groups of same-style sibling containers that all start with a short
    byline followed by text. If their parent contains little else, it is yielded instead.
    """
    first_blocks: dict[Element, tuple[Element, str]] = {}
    for element, text, _ in page.blocks:
        ancestor = element
        while ancestor and ancestor not in first_blocks:
            first_blocks[ancestor], ancestor = (element, text), ancestor.parent

    def starts_with_byline(entry: Element) -> bool:
        first_element, text = first_blocks[entry]
        return first_element.tag not in HEADING_TAGS and len(text) <= min(
            SIGNATURE_CHARS, entry.chars / 2
        )

    sibling_groups = defaultdict(list)
    article_elements = set()
    for element in page.elements[1:]:
        if element.parent in article_elements or element.tag == "article":
            article_elements.add(element)
        if element.tag == "article" and element.parent in article_elements:
            yield element
        elif element.tag == "div" and element.chars and not element.has_title:
            sibling_groups[element.parent, element.style].append(element)
    for (parent, _), entries in sibling_groups.items():
        if len(entries) > 1 and all(map(starts_with_byline, entries)):
            remaining_chars = parent.chars - sum(entry.chars for entry in entries)
            yield from [parent] if remaining_chars <= SIGNATURE_CHARS else entries


def _container_weights(page: Page, blocks: list[WeightedBlock]) -> dict[Element, float]:
    """Sum block weights by nearest enclosing container, excluding headings."""
    nearest_container = {page.elements[0]: page.elements[0]}
    for element in page.elements[1:]:
        nearest_container[element] = (
            element
            if element.tag in CONTAINER_TAGS
            else nearest_container[element.parent]
        )
    weights = defaultdict(float)
    for element, _, weight in blocks:
        weights[nearest_container[element]] += (
            0 if element.tag in HEADING_TAGS else weight
        )
    return weights


def _select_article_branches(
    page: Page,
    blocks: list[WeightedBlock],
    weights: dict[Element, float],
    path: list[Element],
) -> set[Element]:
    """Select the article's subtrees. ``path`` runs from the highest-weighted container to the root."""
    top_container = path[0]
    subtree_weights = defaultdict(float, weights)
    for element in page.elements[:0:-1]:
        subtree_weights[element.parent] += subtree_weights[element]

    articles = [
        element
        for element in page.elements
        if element.tag == "article" and subtree_weights[element]
    ]
    if titled_articles := [article for article in articles if article.has_title]:
        return {max(titled_articles, key=subtree_weights.get)}

    title = next((element for element, _, _ in blocks if element.tag == "h1"), None)
    if enclosing_articles := [element for element in path if element.tag == "article"]:
        return {enclosing_articles[-1], title}

    # Expand to the lowest ancestor containing the title or, with no title, the first with more weight.
    if title:
        title_ancestors = set(_path_to_root(title))
        region = next(element for element in path if element in title_ancestors)
    else:
        region = next(
            (
                element
                for element in path
                if subtree_weights[element] > subtree_weights[top_container]
            ),
            path[-1],
        )
        # The article may continue in sibling containers with the same name.
        named = (
            element
            for element in subtree_weights
            if element.style.partition(" ")[2] and subtree_weights[element]
        )
        sibling_counts = Counter((element.parent, element.style) for element in named)
        while sibling_counts[region.parent, region.style] > 1:
            region = region.parent
    if (
        region is top_container
        or subtree_weights[region] == subtree_weights[top_container]
    ):
        return {region}

    body = path[path.index(region) - 1]
    branches, in_intro = set(), False
    for child in (element for element in page.elements if element.parent is region):
        in_intro = (in_intro or child.has_title) and body not in branches
        if (
            in_intro
            or child is body
            or child.tag not in CONTAINER_TAGS
            or child.style == body.style
            and (weights[child] or body is not top_container)
            or weights[child] >= MIN_SIBLING_SHARE * weights[top_container]
        ):
            branches.add(child)
    return branches


def _path_to_root(element: Element) -> list[Element]:
    """Return the element followed by its ancestors, ending at the root."""
    path = [element]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path
