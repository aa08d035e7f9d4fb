"""Select the text blocks that form a page's article, using rules learned from its host's pages.

The *core* is the container with the most variable (non-template) prose. The article is the core, or
its enclosing ``article`` element, plus the headline and any adjacent containers that continue it.
This heuristic produces each page's slot votes, and is the fallback for slots that are too rare to
have an ``is_content`` label.
"""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from collections.abc import Sequence

from loggrove.llm.html_pages import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    MIN_PARAGRAPH_CHARS,
    TEXT_TAG,
    TextBlock,
    Node,
)

_LEAD_BONUS = 4
_UNLIKELY_CONTENT_PENALTY = 8
_BYLINE_CHARS = 40
# Minimum prose ratio (container to core) under the headline's parent and elsewhere, respectively.
_PART_SHARE, _NEIGHBOUR_SHARE = 1 / 3, 0.6
_WIDGET_SHARE = 0.25

# Tags for labels of the following content, list items, and article sections, respectively.
_LABEL_TAGS = HEADING_TAGS | {"caption", "dt", "summary", "th"}
_ITEM_TAGS = frozenset({"dd", "li", "td"})
_SECTION_TAGS = frozenset({"section", "td", "tr"})


class PageLayout:
    """The DOM tree, slots and wrapper rules shared by all pages with the same shape."""

    def __init__(self, nodes: list[Node], slots: list[dict], rules: list[dict]) -> None:
        self.nodes = nodes
        self.slots = [slot["slot"] for slot in slots]
        self.is_repeat = [slot["is_repeat"] for slot in slots]
        self.constants = {
            (rule["slot"], digest) for rule in rules for digest in rule["constants"]
        }
        is_content_by_slot = {rule["slot"]: rule.get("is_content") for rule in rules}
        self.verdicts = [is_content_by_slot.get(slot) for slot in self.slots]
        rotating_slots = {rule["slot"] for rule in rules if rule.get("is_rotating")}
        self.is_rotating = [slot in rotating_slots for slot in self.slots]
        sibling_counts = Counter(self.kind(node_id) for node_id in range(len(nodes)))
        self.has_twin = [
            sibling_counts[self.kind(node_id)] > 1 for node_id in range(len(nodes))
        ]

    def kind(self, node_id: int) -> tuple:
        """Return the (parent, tag, name) key that groups similar siblings."""
        node = self.nodes[node_id]
        return node.parent, node.tag, node.name

    def holds(self, ancestor_id: int, node_id: int) -> bool:
        """Return whether ``node_id`` is ``ancestor_id`` or one of its descendants."""
        return ancestor_id <= node_id < self.nodes[ancestor_id].stop

    def lineage(self, node_id: int) -> list[int]:
        """Return the path from a node up to the root, inclusive."""
        path = [node_id]
        while path[-1]:
            path.append(self.nodes[path[-1]].parent)
        return path

    def declared_article(self, node_id: int) -> int:
        """Return the closest ``article`` element at or above a node, defaulting to the root."""
        return next(
            (n for n in self.lineage(node_id) if self.nodes[n].tag == "article"), 0
        )

    def varies(self, block: TextBlock) -> bool:
        """Return whether a block is variable text, i.e. not a template constant of its container."""
        return (self.slots[block.box], block.digest) not in self.constants

    def read(
        self, blocks: Sequence[TextBlock], headline: int | None
    ) -> ArticleExtraction:
        """Extract the article from one page.

        If most of the article is constant, and the headline is either constant or the only variable
        text, the host's pages are revisions of one article. Its text is then treated as content
        rather than boilerplate.
        """
        is_variable = list(map(self.varies, blocks))
        extraction = ArticleExtraction(self, blocks, headline, is_variable)
        content_labels = (
            self.verdicts[block.node] for n, block in enumerate(blocks) if n != headline
        )
        has_body_text = extraction.core_blocks != [headline] or any(content_labels)
        if all(is_variable) or (extraction.headline is not None and has_body_text):
            return extraction
        anchor_id = extraction.core if headline is None else blocks[headline].box
        article_id = self.declared_article(anchor_id)
        if not article_id and (
            headline is None or anchor_id not in self.lineage(extraction.core)[:2]
        ):
            return extraction
        in_article = [
            self.holds(article_id or extraction.core, block.node) for block in blocks
        ]
        signed_lengths = (
            block.n_prose if flag else -block.n_prose
            for block, flag in zip(blocks, is_variable)
        )
        if sum(itertools.compress(signed_lengths, in_article)) >= 0:
            return extraction
        adjusted_flags = [
            flag or in_article[index] or index == headline
            for index, flag in enumerate(is_variable)
        ]
        return ArticleExtraction(self, blocks, headline, adjusted_flags)


class ArticleExtraction:
    """Extraction result for one page: its ``core`` container and ``article`` block indexes.

    If several containers have the same score, the first becomes the core.
    """

    def __init__(
        self,
        layout: PageLayout,
        blocks: Sequence[TextBlock],
        headline: int | None,
        is_variable: list[bool],
    ) -> None:
        self.layout = layout
        self.nodes = layout.nodes
        self.blocks = blocks
        self.varies = is_variable
        self.headline = (
            headline if headline is not None and is_variable[headline] else None
        )
        self.verdicts = self._fitting_verdicts()
        self.first, self.last = self._block_ranges()
        self.is_record = self._records()
        self.owners, self.doubts = self._owners()
        self.leading = self._leading_boxes()
        self.core, self.core_blocks = self._core()
        self.article = self._with_labels(self._content()) if self.core_blocks else []

    def votes(self) -> list[tuple[int, bool]]:
        """Return each slot with variable text, and whether at least half of it is in the article."""
        selected = {*self.article, self._likely_headline()}
        net_chars = Counter()
        for index, block in enumerate(self.blocks):
            if self.layout.varies(block):
                sign = 1 if index in selected else -1
                net_chars[self.layout.slots[block.node]] += sign * block.n_chars
        return [(slot, n_chars >= 0) for slot, n_chars in net_chars.items()]

    def _likely_headline(self) -> int | None:
        """Return the variable heading just before an article that has no headline in its markup.

        A single page cannot distinguish it from a site or section name, so it is only used to vote.
        """
        if (
            self.headline is not None
            or not self.article
            or self._tag(self.article[0]) in HEADING_TAGS
        ):
            return None
        for index in reversed(range(self.article[0])):
            block = self.blocks[index]
            if self.varies[index] and not block.in_menu:
                is_unlikely = self.doubts[block.node] > self.doubts[self.core]
                allowed_tags = ("h1",) if is_unlikely else ("h1", "h2", "h3")
                is_headline = (
                    self._tag(index) in allowed_tags
                    and not self.layout.is_rotating[block.box]
                )
                return index if is_headline else None
        return None

    def _tag(self, index: int) -> str:
        block = self.blocks[index]
        tag = self.nodes[block.node].tag
        return self.nodes[block.box].tag if tag == TEXT_TAG else tag

    def _fitting_verdicts(self) -> list[bool | None]:
        """Return each block's content label, or all None if the page does not match the wrapper.

        A headline in an unexpected position indicates that the page uses a different layout.
        """
        labels = [self.layout.verdicts[block.node] for block in self.blocks]
        matches_wrapper = any(
            label and is_variable for label, is_variable in zip(labels, self.varies)
        )
        if self.headline is not None and (
            not matches_wrapper or labels[self.headline] is False
        ):
            return [None] * len(labels)
        return labels

    def _block_ranges(self) -> tuple[list[int], list[int]]:
        """Return the first and last block index in each node's subtree."""
        first = [len(self.blocks)] * len(self.nodes)
        last = [-1] * len(self.nodes)
        for index, block in enumerate(self.blocks):
            first[block.node], last[block.node] = min(first[block.node], index), index
        for node_id in range(len(self.nodes) - 1, 0, -1):
            parent = self.nodes[node_id].parent
            first[parent] = min(first[parent], first[node_id])
            last[parent] = max(last[parent], last[node_id])
        return first, last

    def _records(self) -> list[bool]:
        """Flag records: repeated containers that all have a byline, such as user comments."""
        has_bylines = {}
        for node_id, is_repeat in enumerate(self.layout.is_repeat):
            if is_repeat and self.last[node_id] >= 0:
                boundary_indexes = self.first[node_id], self.last[node_id]
                byline_index, text_index = sorted(
                    boundary_indexes, key=lambda index: self.blocks[index].n_chars
                )
                slot = self.layout.slots[node_id]
                has_bylines[slot] = (
                    has_bylines.get(slot, self.nodes[node_id].tag not in _SECTION_TAGS)
                    and self.blocks[byline_index].n_chars < _BYLINE_CHARS
                    and self.blocks[byline_index].node != self.blocks[text_index].node
                    and self._tag(byline_index)
                    not in {"h2", "h3", "h4", "figcaption", *_ITEM_TAGS}
                )
        return [has_bylines.get(slot, False) for slot in self.layout.slots]

    def _is_part(self, node_id: int) -> bool:
        """Return whether a container is one of a series of similar paragraphs or sections."""
        tag, layout = self.nodes[node_id].tag, self.layout
        if layout.is_repeat[node_id]:
            return tag != "article" and not self.is_record[node_id]
        return tag == "section" and layout.has_twin[node_id]

    def _owners(self) -> tuple[list[int], list[int]]:
        """Return the container credited with each node's prose, and each node's penalty count.

        The penalty count is the number of unlikely-content nodes at or above the node.
        """
        owners, penalty_counts = [0], [0]
        for node_id, node in enumerate(self.nodes[1:], 1):
            is_unlikely = node.is_suspect or self.is_record[node_id]
            is_owner = is_unlikely or (
                node.tag in CONTAINER_TAGS and not self._is_part(node_id)
            )
            owners.append(node_id if is_owner else owners[node.parent])
            penalty_counts.append(penalty_counts[node.parent] + is_unlikely)
        return owners, penalty_counts

    def _leading_boxes(self) -> set[int]:
        """Return the containers from the headline through the first paragraph.

        An unlikely-content container is included only if it comes first, and it takes two
        paragraphs instead of one to end the search there.
        """
        leading = set()
        body_started = False
        n_paragraphs = 0
        for index in (
            range(self.headline, len(self.blocks)) if self.headline is not None else ()
        ):
            block = self.blocks[index]
            is_heading = self._tag(index) in HEADING_TAGS
            owner = self.owners[block.node]
            skip_owner = body_started and self.doubts[owner] and owner not in leading
            if skip_owner or not self.varies[index]:
                continue
            leading.add(owner)
            body_started |= not is_heading
            if block.n_prose >= MIN_PARAGRAPH_CHARS and not is_heading:
                n_paragraphs += 1
                if n_paragraphs > bool(self.doubts[owner]):
                    break
        return leading

    def _core(self) -> tuple[int, list[int]]:
        """Return the top-scoring container and its blocks. Known content slots take precedence."""
        blocks_by_owner = defaultdict(list)
        for index, block in enumerate(self.blocks):
            if (
                self.varies[index]
                and self.verdicts[index] is not False
                and not block.in_menu
            ):
                blocks_by_owner[self.owners[block.node]].append(index)
        anchor_id = 0 if self.headline is None else self.blocks[self.headline].box
        article_id = self.layout.declared_article(anchor_id)

        def score_container(owner: int) -> tuple[float, float]:
            prose_lengths = {
                index: self.blocks[index].n_prose for index in blocks_by_owner[owner]
            }
            # The headline alone determines the core only if the page has no other content.
            has_headline = prose_lengths.pop(self.headline, None) is not None
            factor = _LEAD_BONUS if owner in self.leading else 1
            labeled_score = factor * sum(
                size for index, size in prose_lengths.items() if self.verdicts[index]
            )
            if self.doubts[owner] and not self._could_be_article(
                owner, list(prose_lengths)
            ):
                return labeled_score, 0
            factor *= _UNLIKELY_CONTENT_PENALTY ** -self.doubts[owner]
            return labeled_score, factor * (sum(prose_lengths.values()) + has_headline)

        scores = {
            owner: score_container(owner)
            for owner in blocks_by_owner
            if self.layout.holds(article_id, owner)
        }
        core = max(scores, key=scores.get, default=0)
        return core, blocks_by_owner[core] if any(scores.get(core, ())) else []

    def _could_be_article(self, node_id: int, block_indexes: list[int]) -> bool:
        """Return whether a container flagged by a class name or byline may still be the article."""
        follows_headline = (
            self.headline is not None and self.headline < self.first[node_id]
        )
        n_paragraphs = sum(
            self.blocks[index].n_prose >= MIN_PARAGRAPH_CHARS for index in block_indexes
        )
        has_semantic_tag = self.nodes[node_id].tag in ("article", "main")
        return (
            has_semantic_tag
            or n_paragraphs + (follows_headline and node_id in self.leading) > 1
        )

    def _content(self) -> list[int]:
        """Return the indexes of the article's variable blocks."""
        layout, headline = self.layout, self.headline
        body = region = layout.declared_article(self.core) or self.core
        start = 0
        if headline is not None and headline <= self.last[body]:
            start = min(headline, self.first[body]) if body else headline
            while not layout.holds(region, self.blocks[headline].node):
                region = self.nodes[region].parent

        is_selected = self._chosen_nodes(body, region)
        content = []
        for index, block in enumerate(self.blocks[start:], start):
            is_content = self.verdicts[index]
            is_trailing_root_text = body and not block.box and index > self.last[body]
            if is_content is None and (
                not is_trailing_root_text or block.n_prose >= MIN_PARAGRAPH_CHARS
            ):
                is_content = is_selected[block.node]
            if is_content and self.varies[index] and (content or not block.in_menu):
                content.append(index)
        # Keep trailing links only if they are inside the article's own container.
        while content and (block := self.blocks[content[-1]]).in_menu:
            is_list_item = self._tag(content[-1]) != "div"
            if is_list_item and body and layout.holds(region or body, block.node):
                break
            content.pop()
        return content

    def _chosen_nodes(self, body: int, region: int) -> list[bool]:
        """Flag the nodes that are in ``body`` or continue it. ``region`` also spans the headline."""
        layout = self.layout
        prose_lengths = [0] * len(self.nodes)
        for block, is_variable in zip(self.blocks, self.varies):
            prose_lengths[block.node] += block.n_prose * (
                is_variable and not block.in_menu
            )
        is_selected = [True] * len(self.nodes)
        for node_id in range(len(self.nodes) - 1, 0, -1):
            is_selected[node_id] = not (
                self._is_furniture(node_id) or self._is_teaser(node_id, body)
            )
            prose_lengths[self.nodes[node_id].parent] += (
                prose_lengths[node_id] * is_selected[node_id]
            )

        body_ancestors = set(layout.lineage(body)[1:])
        for node_id, node in enumerate(self.nodes[1:], 1):
            prose_ratio = prose_lengths[node_id] / max(prose_lengths[body], 1)
            contains_headline = node.has_headline and layout.holds(region, node_id)
            if contains_headline or layout.holds(node_id, self.core):
                is_selected[node_id] = True
            elif not is_selected[node.parent] or self.last[node_id] < 0:
                is_selected[node_id] = False
            elif node.parent in body_ancestors and prose_ratio < self._needed_share(
                node_id, body, region
            ):
                is_selected[node_id] = False
            else:
                is_selected[node_id] &= not self._is_widget(node_id, prose_ratio)
        return is_selected

    def _is_furniture(self, node_id: int) -> bool:
        """Return whether a node has a boilerplate class name or is a record after the core text."""
        if self.is_record[node_id] and self.first[node_id] > self.core_blocks[-1]:
            return self.layout.slots[node_id] != self.layout.slots[self.core]
        return self.nodes[node_id].is_suspect and not self.layout.holds(
            node_id, self.core
        )

    def _is_teaser(self, node_id: int, body: int) -> bool:
        """Return whether a container outside ``body`` has rotating text while the core does not.

        Short list items are exempt, because items in an article's own lists also recur.
        """
        layout, last = self.layout, self.last[node_id]
        if (
            not layout.is_rotating[node_id]
            or last < 0
            or (body and layout.holds(body, node_id))
        ):
            return False
        is_list = (
            self._tag(last) in _ITEM_TAGS
            and self.blocks[last].n_prose < MIN_PARAGRAPH_CHARS
        )
        return (
            not is_list
            and not layout.is_rotating[self.blocks[self.core_blocks[-1]].box]
        )

    def _ends_main(self, node_id: int, body: int) -> bool:
        """Return whether a child of ``main`` follows ``body`` with its own paragraphs and no byline."""
        first = self.first[node_id]
        last = self.last[node_id]
        return (
            self.nodes[self.nodes[node_id].parent].tag == "main"
            and first > self.last[body]
            and self.blocks[first].box == self.blocks[last].box == node_id
            and self._tag(first) in ("h2", "p")
            and self._tag(last) in ("li", "p")
        )

    def _is_widget(self, node_id: int, prose_ratio: float) -> bool:
        """Return whether a container is small, starts with a constant, and is not a section or list."""
        first = self.first[node_id]
        tag = self.nodes[node_id].tag
        if (
            tag not in CONTAINER_TAGS
            or tag in _SECTION_TAGS
            or self.varies[first]
            or prose_ratio >= _WIDGET_SHARE
        ):
            return False
        is_list = self._tag(self.last[node_id]) in _ITEM_TAGS and prose_ratio > 0
        return self._tag(first) != "h2" and not is_list

    def _needed_share(self, node_id: int, body: int, region: int) -> float:
        """Return the minimum prose ratio for including a node outside ``body`` in the article."""
        node, layout = self.nodes[node_id], self.layout
        in_region = layout.holds(region, node.parent)
        is_sibling = (
            node.parent == self.nodes[body].parent and self.nodes[body].tag != "article"
        )
        if not in_region and not is_sibling:
            return float("inf")
        is_section = node.tag == "section" and (
            in_region or self.nodes[body].tag == "section"
        )
        if self._is_part(node_id) and (
            in_region or layout.kind(node_id) == layout.kind(body)
        ):
            return 0 if node.name or in_region or is_section else _NEIGHBOUR_SHARE
        # Similar siblings are layout columns, unless they follow the headline in its own container.
        is_under_headline = (
            in_region and 0 < node.parent == self.blocks[self.headline].box
        )
        if (
            layout.has_twin[node_id]
            and node.tag in CONTAINER_TAGS
            and not is_under_headline
        ):
            return _NEIGHBOUR_SHARE
        if (is_section and node.parent) or self._ends_main(node_id, body):
            return 0
        if not in_region:
            return (
                _PART_SHARE
                if self.nodes[node.parent].tag == "main"
                else _NEIGHBOUR_SHARE
            )
        content_tags = {self._tag(self.core_blocks[-1]), "p", *_ITEM_TAGS}
        has_content_tag = self._tag(self.last[node_id]) in content_tags
        is_inner = (
            node.tag not in CONTAINER_TAGS
            or node_id in self.leading
            or (region and has_content_tag)
        )
        if is_inner:
            return 0
        return _PART_SHARE if region or is_sibling else _NEIGHBOUR_SHARE

    def _with_labels(self, content: list[int]) -> list[int]:
        """Add constant blocks that introduce article content or share a list with variable items."""
        if not content:
            return content
        selected = set(content)
        content_nodes = {self.blocks[index].node for index in content}
        article_id = self.layout.declared_article(self.core)
        start = min(content[0], self.first[article_id]) if article_id else content[0]
        for index in reversed(range(start, content[-1])):
            block = self.blocks[index]
            if (
                not self.varies[index]
                and self.doubts[block.node] <= self.doubts[self.core]
            ):
                tag = self._tag(index)
                is_label = tag in _LABEL_TAGS or (
                    tag == "td" and block.n_chars < _BYLINE_CHARS
                )
                if (is_label and index + 1 in selected) or (
                    tag in _ITEM_TAGS and block.node in content_nodes
                ):
                    selected.add(index)
        return sorted(selected)
