"""Main text extraction from web pages using site-level template detection.

The first pass hashes the DOM subtrees of every page and counts them per host. The second pass
removes subtrees that recur across the host's pages (Bar-Yossef and Rajagopalan, *Template
detection via data mining and its applications*, 2002). Boilerplate that varies between pages,
such as adverts and comments, is detected from its markup.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, lower, nullif, regexp_extract
from xxhash import xxh3_64_intdigest

from quilltally.functions.expressions import aliased_columns, value_if, total
from quilltally.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    TABLE_TAGS,
    Node,
    parse_page,
)
from quilltally.llm.rows import make_arrow_udf, sanitize_text
from quilltally.operators.joins import lookup_join
from quilltally.sources.scratch import materialise

# Tags, ARIA roles and class name or id keywords that indicate boilerplate
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disclaimer foot footer gdpr header login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing
    side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

_SHORT_CELL_CHARS = 30
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Ignore modifier classes such as has-sidebar or tag-social, which do not identify the element, and
# article headers, which are not boilerplate.
_IGNORED_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:(?:category|has|no|tag|with)[-_]\S+|(?:article|entry|post|story)[-_]+header)"
)


@dataclass(frozen=True)
class RecurrenceThreshold:
    """The minimum number and fraction of a host's distinct pages that must contain a subtree."""

    pages: int
    share: float

    def holds(self) -> str:
        return f"pages >= greatest({self.pages}, {self.share} * host_pages)"


# Threshold for removing a subtree outside the article
RECURRING_THRESHOLD = RecurrenceThreshold(pages=2, share=0.05)
# Stricter threshold for subtrees inside the article, since articles can share stock sentences
PERVASIVE_THRESHOLD = RecurrenceThreshold(pages=4, share=0.6)

BROADCAST_BYTES = 32 << 20


def extract_host(url: Column | str) -> Column:
    """Return the lower-cased host of a URL without user info or port, or null if it has none."""
    host = regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?(\[.*?]|[^/?#:\s]*)", 1
    )
    return nullif(lower(host), lit(""))


def detect_site_templates(
    pages: DataFrame,
    recurring: RecurrenceThreshold = RECURRING_THRESHOLD,
    pervasive: RecurrenceThreshold = PERVASIVE_THRESHOLD,
) -> DataFrame:
    """Return the ``recurring`` subtree keys and their ``pervasive`` subset for each ``host``.

    Pages are deduplicated by article, so copies of an article are not mistaken for a template.
    Regardless of a host's size, its list is bounded by the mean number of blocks per page divided
    by ``recurring.share``.
    """
    fingerprint_udf = make_arrow_udf(
        _fingerprint_page, "struct<article: long, keys: array<long>>"
    )
    fingerprints = pages.filter(extract_host("url").isNotNull()).select(
        extract_host("url").alias("host"),
        fingerprint_udf(sanitize_text("html")).alias("page"),
    )
    # Add the sentinel key -1 to every page, so that its count is the host's page count.
    key_counts = materialise(
        fingerprints.groupBy("host", "page.article")
        .agg(*aliased_columns(keys="min(page.keys)"))
        .selectExpr("host", "explode(array_append(keys, -1L)) AS key")
        .groupBy("host", "key")
        .agg(*aliased_columns(pages="count(*)"))
        .filter(f"pages >= {recurring.pages}")
    )
    host_counts = key_counts.filter("key = -1").selectExpr(
        "host", "pages AS host_pages"
    )
    key_exprs = {"recurring": "key", "pervasive": value_if(pervasive.holds(), "key")}
    return (
        lookup_join(
            key_counts.filter("key != -1"), host_counts, "host", spread_by="key"
        )
        .filter(recurring.holds())
        .groupBy("host")
        .agg(
            *aliased_columns(
                **{name: f"collect_list({expr})" for name, expr in key_exprs.items()}
            )
        )
    )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Extract the article text from ``pages``, which has ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``url``, ``text`` and ``template_chars``, the number of visible characters
    removed as site template. Character references are decoded, whitespace within a block is
    collapsed, and blocks are joined with newlines; ``<br>`` ends a block. ``templates`` is the
    output of :func:`detect_site_templates`, computed from ``pages`` by default. It is broadcast if
    it fits in ``broadcast_bytes``; otherwise pages are shuffled and large hosts are salted.

    Pages with null or empty HTML, or with no article, yield empty text. Pages without a host have
    no template. Ties between article candidates go to the first. Pages are not truncated, duplicate
    rows are preserved, empty input gives empty output, and other columns are ignored.
    """
    if templates is None:
        templates = materialise(detect_site_templates(pages))
    pages_with_host = pages.select(
        "page_id", "url", "html", extract_host("url").alias("host")
    )
    size_expr = total(
        "64 + octet_length(host) + 8L * (size(recurring) + size(pervasive))"
    )
    if templates.selectExpr(size_expr).first()[0] <= broadcast_bytes:
        joined = pages_with_host.join(broadcast(templates), "host", "left")
    else:
        joined = lookup_join(
            pages_with_host, templates, "host", "left", spread_by="page_id, url"
        )
    extract_udf = make_arrow_udf(
        _extract_article, "struct<text: string, template_chars: long>"
    )
    extracted = extract_udf(sanitize_text("html"), "recurring", "pervasive").alias(
        "extracted"
    )
    return joined.select("page_id", "url", extracted).select(
        "page_id", "url", "extracted.*"
    )


def _fingerprint_page(html: str) -> tuple[int, list[int]]:
    extractor = _ArticleExtractor(parse_page(html), (), ())
    keys = {node.key for node in extractor.nodes if _is_template_candidate(node)}
    return xxh3_64_intdigest(extractor.text().encode()) >> 1, sorted(keys)


def _extract_article(
    html: str, recurring: list | None, pervasive: list | None
) -> tuple[str, int]:
    extractor = _ArticleExtractor(
        parse_page(html), set(recurring or ()), set(pervasive or ())
    )
    return extractor.text(), extractor.template_chars()


def _is_template_candidate(node: Node) -> bool:
    """Exclude inline elements and short table cells, which are small enough to recur in articles."""
    return node.tag in BLOCK_TAGS and node.chars > (
        _SHORT_CELL_CHARS if node.tag in ("td", "th") else 0
    )


def _is_marked_article(node: Node) -> bool:
    markers = (node.tag, node.attributes.get("role"), node.attributes.get("itemprop"))
    return not {"article", "main", "articleBody"}.isdisjoint(markers)


def _looks_like_boilerplate(node: Node) -> bool:
    if node.tag in BOILERPLATE_TAGS or node.attributes.get("role") in BOILERPLATE_ROLES:
        return True
    if not node.attributes or node.tag in ("html", "body"):
        return False
    # Skip heading ids, which are generated from the heading text.
    attrs = ("class",) if node.tag in HEADING_TAGS else ("class", "id")
    names = _IGNORED_NAME_PATTERN.sub(
        "", " ".join(node.attributes.get(attr) or "" for attr in attrs)
    )
    return not BOILERPLATE_WORDS.isdisjoint(
        map(str.lower, _NAME_WORD_PATTERN.findall(names))
    )


class _ArticleExtractor:
    """Identifies the nodes that make up a page's article. Nodes are referenced by index."""

    def __init__(
        self,
        nodes: Sequence[Node],
        recurring: Collection[int],
        pervasive: Collection[int],
    ) -> None:
        self.nodes = nodes
        elements = [index for index, node in enumerate(nodes) if node.tag]
        candidates = [
            index for index in elements if _is_template_candidate(nodes[index])
        ]
        self._recurring = {
            index for index in candidates if nodes[index].key in recurring
        }
        self._pervasive = {
            index for index in candidates if nodes[index].key in pervasive
        }
        self._marked = [index for index in elements if _is_marked_article(nodes[index])]
        self._titled = self._with_ancestors(
            i for i in candidates if nodes[i].tag == "h1"
        )
        self._furniture = self._find_furniture(elements)
        self._weights = self._weigh()
        self._main = self._find_main()
        self._template = self._find_template()

    def text(self) -> str:
        lines, block = [[]], None
        for index in self._walk(self._main, self._furniture | self._template):
            node = self.nodes[index]
            if node.tag in BLOCK_TAGS or node.tag == "br" or node.block != block:
                lines.append([])
            lines[-1].append(node.text)
            block = node.block
        return "\n".join(
            filter(None, (" ".join("".join(line).split()) for line in lines))
        )

    def template_chars(self) -> int:
        outermost = self._template.intersection(self._walk(0, self._template))
        return sum(self.nodes[index].chars for index in outermost)

    def _walk(self, root: int, pruned: Collection[int]) -> Iterator[int]:
        """Yield the descendants of ``root`` in document order, skipping those below ``pruned``."""
        index = root + 1
        while index < self.nodes[root].end:
            yield index
            index = self.nodes[index].end if index in pruned else index + 1

    def _holds(self, outer: int, inner: int) -> bool:
        return outer <= inner < self.nodes[outer].end

    def _is_container(self, index: int) -> bool:
        """Return whether a node is a layout container. Tables count if they contain the headline."""
        node = self.nodes[index]
        if node.tag in TABLE_TAGS:
            return (index if node.tag == "table" else node.parent) in self._titled
        return node.tag in BLOCK_TAGS and node.tag not in PROSE_TAGS

    def _with_ancestors(self, indices: Iterable[int]) -> set[int]:
        visited = set()
        for index in indices:
            while index not in visited:
                visited.add(index)
                index = self.nodes[index].parent
        return visited

    def _find_furniture(self, elements: Sequence[int]) -> set[int]:
        """Find link lists and elements with boilerplate markup, excluding article wrappers."""
        nodes, marked = self.nodes, set(self._marked)
        article_wrappers = self._with_ancestors(
            index
            for index in marked
            if index in self._titled or nodes[index].tag == "main"
        )
        boilerplate, in_article = set(), set(marked)
        for index in elements[1:]:
            node = nodes[index]
            if node.parent in in_article:
                in_article.add(index)
            has_most_text = (
                2 * node.chars > nodes[0].chars and 2 * node.link_chars < node.chars
            )
            if index in article_wrappers or (
                index in self._titled
                and (index in in_article or (has_most_text and not marked))
            ):
                continue
            # In code blocks, class names such as "comment" are only for syntax highlighting.
            is_code = nodes[node.block].tag == "pre"
            if not is_code and (_looks_like_boilerplate(node) or self._is_menu(index)):
                boilerplate.add(index)
        return boilerplate

    def _is_menu(self, index: int) -> bool:
        node = self.nodes[index]
        only_links = (
            node.link_chars
            and not node.has_unlinked_words
            and index not in self._titled
        )
        return bool(only_links) and (
            node.tag in ("ul", "ol", "table") or self._is_container(index)
        )

    def _weigh(self) -> list[float]:
        """Weight each subtree by text length, discounting boilerplate, links and template text."""
        weights = [0.0] * len(self.nodes)
        for index in range(len(self.nodes) - 1, 0, -1):
            node = self.nodes[index]
            if index in self._furniture or index in self._pervasive:
                weights[index] = 0
            elif not node.tag:
                is_recurring = node.block in self._recurring
                weights[index] = (node.chars - node.link_chars) * (
                    0.1 if is_recurring else 1
                )
            weights[node.parent] += weights[index]
        return weights

    def _find_main(self) -> int:
        """Find the element marked as the article, or else the smallest one enclosing the text."""
        nodes, weights = self.nodes, self._weights
        visible = set(self._walk(0, self._furniture)) - self._furniture
        marked = [index for index in self._marked if index in visible]
        with_headline = self._with_ancestors(
            i for i in visible if nodes[i].tag == "h1" and weights[i]
        )
        candidates = [index for index in marked if index in with_headline] or marked
        main = max(candidates, key=weights.__getitem__, default=None)
        # A marked element with neither the headline nor most of the text is a teaser or comment.
        if main is None or (
            with_headline
            and main not in with_headline
            and 2 * weights[main] < weights[0]
        ):
            return self._descend(with_headline)
        nested = [
            index for index in candidates if index > main and self._holds(main, index)
        ]
        return nested[0] if len(nested) == 1 and nodes[main].tag != "article" else main

    def _descend(self, with_headline: Collection[int]) -> int:
        """Descend from the root, discarding siblings only if a child is a complete article."""
        nodes, weights, main = self.nodes, self._weights, 0
        multi_block = self._with_several_blocks()
        while children := [
            i for i in self._walk(main, range(len(nodes))) if weights[i]
        ]:
            best = max(
                children,
                key=lambda child: weights[child] * (4 if child in with_headline else 1),
            )
            if not nodes[best].tag or (
                nodes[best].tag in BLOCK_TAGS and not self._is_container(best)
            ):
                break
            is_complete = best in multi_block and self._is_whole(
                best, children, with_headline
            )
            if len(children) > 1 and not is_complete:
                break
            main = best
        return main

    def _with_several_blocks(self) -> set[int]:
        """Find elements whose text spans multiple blocks, in a single bottom-up pass."""
        nodes, branch_nodes = self.nodes, []
        block_by_node = {
            i: node.block
            for i, node in enumerate(nodes)
            if self._weights[i] and not node.tag
        }
        for index in range(len(nodes) - 1, 0, -1):
            parent = nodes[index].parent
            if (
                index in block_by_node
                and block_by_node.setdefault(parent, block_by_node[index])
                != block_by_node[index]
            ):
                branch_nodes.append(parent)
        return self._with_ancestors(branch_nodes)

    def _is_whole(
        self, child: int, siblings: Sequence[int], with_headline: Collection[int]
    ) -> bool:
        """Return whether a child contains the headline, if any, and enough of the text."""
        weights = self._weights
        parent = self.nodes[child].parent
        child_ratio = weights[child] / weights[parent]
        non_container_ratio = (
            sum(weights[i] for i in siblings if not self._is_container(i))
            / weights[parent]
        )
        if parent in with_headline:
            return (
                child in with_headline
                and child_ratio > 0.2
                and non_container_ratio < 0.2
            )
        return child_ratio > 2 / 3 and not non_container_ratio

    def _find_template(self) -> set[int]:
        """Find recurring subtrees outside the article and pervasive subtrees inside it."""
        nodes, main = self.nodes, self._main
        inside = {
            index
            for index in self._recurring
            if self._holds(main, index) and index != main
        }
        outside = {
            index for index in self._recurring - inside if not self._holds(index, main)
        }
        if main in self._marked:
            # Pages that also share their headline are versions of the same article.
            is_version = any(
                nodes[index].tag == "h1" for index in inside & self._pervasive
            )
            return outside if is_version else outside | (inside & self._pervasive)
        # Without article markup, a container between paragraphs also counts as outside the article
        # if it recurs or contains a site-wide label, as adverts and comments do.
        weight_by_path = Counter()
        for index in self._walk(main, self._furniture):
            if not nodes[index].tag:
                weight_by_path[nodes[nodes[index].block].path] += self._weights[index]
        body_path = max(weight_by_path, key=weight_by_path.get, default=None)
        paragraphs = self._with_ancestors(
            i for i in self._walk(main, ()) if nodes[i].path == body_path
        )
        labelled = self._with_ancestors(
            inside & self._pervasive
        ) - self._with_ancestors([main])
        containers = {
            index
            for index in (inside | labelled) - paragraphs
            if self._is_container(index)
        }
        return outside | (containers - self._titled) | (inside & self._pervasive)
