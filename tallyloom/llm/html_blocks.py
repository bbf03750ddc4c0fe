"""Parse HTML into text blocks and build feature vectors from their tag paths and hashed words."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Sequence
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyloom.llm.hashing import split_words

# Elements that start and end a block of text.
BLOCK_TAGS = (
    """address article aside blockquote body caption center dd details dialog div dl dt
fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p
pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements without an end tag.
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not part of the page's visible text flow.
NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes, whose end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tag names and class, id or role keywords that indicate boilerplate around an article.
BOILERPLATE_NAMES = set(
    """ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus
    foot footer form gdpr login masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo recommended related replies reply search share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Tag names and keywords that indicate the main content.
CONTENT_NAMES = set("article articlebody content entry main post story".split())

NAME_SLOTS, WORD_SLOTS = 32, 64

# A tag path is a bitmask of flags, block tags and hashed attribute keywords.
CLUTTER, CONTENT, ARTICLE, MAIN, _LINK, _UNSEEN = (1 << bit for bit in range(6))
_NUM_FLAGS = 6
_TAG_INDEX = {tag: index for index, tag in enumerate(BLOCK_TAGS)}
_PATH_BITS = _NUM_FLAGS + len(BLOCK_TAGS) + NAME_SLOTS
_PATH_BYTES = -(-(_PATH_BITS + len(BLOCK_TAGS)) // 8)
_NUM_LAYOUT_FEATURES = 15
_WRAPPER_TEXT_RATIO = 0.7
VECTOR_SIZE = 8 * _PATH_BYTES + WORD_SLOTS + _NUM_LAYOUT_FEATURES

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|textarea|title)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
    | <(/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) (?:>|\Z)
    | <[!?/] [^>]*+ (?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's role.
_MODIFIER_CLASS = re.compile(
    r"(?<!\S)(?:tag|category)[-_]\S*|(?<![a-z])(?:has|with|no)[-_]\S*"
)
# Eight digits already exceed the Unicode range, and Python rejects ints with thousands of digits.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """A leaf-level block of text.

    ``boxes`` holds the ids of its element and the nearest block-level ancestors. ``clutter`` holds
    the ids of the two outermost enclosing elements whose names indicate boilerplate.
    """

    text: str
    tag: str
    path: int
    boxes: tuple[int, int, int, int]
    depth: int
    clutter: tuple[int, ...]
    link_share: float


class _Element(NamedTuple):
    """An open element. Inline elements inherit the last five fields from the enclosing block."""

    name: str
    marks: int
    tag: str
    path: int
    boxes: tuple[int, int, int, int]
    depth: int
    clutter: tuple[int, ...]


def parse_blocks(html: str) -> list[Block]:
    """Return visible text blocks in document order, with entities decoded and whitespace collapsed.

    Malformed HTML is tolerated: unmatched end tags are ignored, and unclosed elements are closed
    with their parent.
    """
    stack = [_Element("", 0, "body", 0, (0, 0, 0, 0), 0, ())]
    open_counts = Counter()
    blocks: list[Block] = []
    text_nodes: list[tuple[str, int]] = []

    def flush_block() -> None:
        if text := " ".join("".join(node for node, _ in text_nodes).split()):
            link_chars = sum(
                len(node.strip()) for node, flags in text_nodes if flags & _LINK
            )
            blocks.append(Block(text, *stack[-1][2:], min(link_chars / len(text), 1.0)))
        text_nodes.clear()

    def close_element(name: str) -> None:
        while True:
            if text_nodes and stack[-1].name in _TAG_INDEX:
                flush_block()
            closed_name = stack.pop().name
            open_counts[closed_name] -= 1
            if closed_name == name:
                return

    parts = [
        *_MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}")),
        None,
        None,
        None,
        None,
    ]
    for element_id, (text, _, is_end_tag, name, attributes) in enumerate(
        zip(*[iter(parts)] * 5), 1
    ):
        is_visible = not stack[-1].marks & _UNSEEN
        if text and is_visible:
            text_nodes.append(
                (unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text)), stack[-1].marks)
            )
        if not name:
            continue
        name = name.lower()
        if text_nodes and is_visible and (name in _TAG_INDEX or name in ("br", "hr")):
            flush_block()
        if is_end_tag:
            if open_counts[name]:
                close_element(name)
        elif name not in VOID_TAGS and not (
            name in NON_TEXT_TAGS and attributes.endswith("/")
        ):
            if is_visible and name in _TAG_INDEX:
                while stack[-1].tag == "p" or stack[-1].tag in IMPLIED_END_TAGS.get(
                    name, ()
                ):
                    close_element(stack[-1].tag)
            stack.append(_create_element(stack[-1], name, attributes, element_id))
            open_counts[name] += 1
    flush_block()
    return _apply_page_context(blocks)


def featurize_blocks(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Build one feature vector per block from its tag path, hashed bag of words and layout."""
    blocks = [block for page in pages for block in page]
    path_masks = (
        block.path | 1 << _PATH_BITS + _TAG_INDEX[block.tag] for block in blocks
    )
    packed_paths = np.frombuffer(
        b"".join(mask.to_bytes(_PATH_BYTES) for mask in path_masks), np.uint8
    )
    path_features = np.unpackbits(packed_paths).reshape(-1, 8 * _PATH_BYTES)

    words = split_words(pa.array([block.text for block in blocks], pa.large_string()))
    flat_indices = words.text * WORD_SLOTS + (words.hashes % WORD_SLOTS).astype(
        np.int64
    )
    word_features = np.bincount(
        flat_indices, minlength=len(blocks) * WORD_SLOTS
    ).reshape(-1, WORD_SLOTS)
    word_features = np.divide(
        word_features, np.diff(words.bounds)[:, None] + 2, dtype=np.float32
    )

    layout = np.array(
        [row for page in pages for row in _layout_features(page)], np.float32
    )
    return np.hstack(
        [path_features, word_features, layout.reshape(-1, _NUM_LAYOUT_FEATURES)],
        dtype=np.float32,
    )


def _create_element(
    parent: _Element, name: str, attributes: str, element_id: int
) -> _Element:
    flags, keywords = parent.marks, set()
    for attribute, *values in _ATTRIBUTE.findall(attributes.lower()):
        value = "".join(values)
        if attribute in ("class", "id", "role", "itemprop"):
            keywords.update(re.findall("[a-z]+", _MODIFIER_CLASS.sub("", value)))
        elif attribute == "hidden" or (
            attribute == "style" and _HIDDEN_STYLE.search(value)
        ):
            flags |= _UNSEEN
    flags |= _LINK * (name == "a") | _UNSEEN * (name in NON_TEXT_TAGS)
    if name not in _TAG_INDEX:
        return _Element(name, flags, *parent[2:])

    path = parent.path | 1 << _NUM_FLAGS + _TAG_INDEX[name]
    boilerplate_ids = parent.clutter
    if name != "body":
        for keyword in keywords:
            path |= (
                1
                << _NUM_FLAGS
                + len(BLOCK_TAGS)
                + zlib.crc32(keyword.encode()) % NAME_SLOTS
            )
        keywords.add(name)
        if keywords & BOILERPLATE_NAMES or (
            "header" in keywords and not path & (ARTICLE | CONTENT)
        ):
            boilerplate_ids = (*boilerplate_ids, element_id)[:2]
        elif keywords & CONTENT_NAMES:
            path |= CONTENT
    if name == "main":
        path, boilerplate_ids = path | MAIN, ()
    path |= ARTICLE * (name == "article")
    return _Element(
        name,
        flags,
        name,
        path,
        (element_id, *parent.boxes[:3]),
        parent.depth + 1,
        boilerplate_ids,
    )


def _apply_page_context(blocks: list[Block]) -> list[Block]:
    """Update the block attributes that depend on the whole page.

    An element containing the title and most of the non-link text is not boilerplate, regardless
    of its name. Bare text next to other blocks is treated as their sibling, a child of its element.
    """
    non_link_chars = Counter()
    for block in blocks:
        non_link_chars[block.clutter[:1]] += len(block.text) * (1 - block.link_share)
    title_containers = {block.clutter[:1] for block in blocks if block.tag == "h1"}
    content_containers = {()}
    if () not in title_containers:
        content_containers |= {
            container
            for container in title_containers
            if non_link_chars[container] > _WRAPPER_TEXT_RATIO * non_link_chars.total()
        }
    block_counts = Counter(
        element_id for block in blocks for element_id in block.boxes[:2]
    )

    def update_block(block: Block) -> Block:
        if block_counts[block.boxes[0]] > 1 and block.tag != "p":
            block = block._replace(
                boxes=(block.boxes[0], *block.boxes[:3]), depth=block.depth + 1
            )
        return (
            block
            if block.clutter in content_containers
            else block._replace(path=block.path | CLUTTER)
        )

    return list(map(update_block, blocks))


def _layout_features(page: Sequence[Block]) -> list[tuple[float, ...]]:
    """Compute each block's layout features.

    These relate it to the previous block, the title and the element with the most non-link text.
    """
    content_blocks = [block for block in page if not block.path & CLUTTER]
    non_link_chars = Counter()
    for block in content_blocks or page:
        non_link_chars[block.boxes[1]] += len(block.text) * (1 - block.link_share)
    top_container = max(non_link_chars, key=non_link_chars.get, default=None)
    total_chars = non_link_chars.total() + 1
    title = next((block for block in content_blocks if block.tag == "h1"), None)
    has_article = any(block.path & ARTICLE for block in content_blocks)
    return [
        (
            1.0,
            min(len(block.text).bit_length(), 10) / 5 - 1,
            block.link_share,
            block.text.endswith((".", "!", "?")),
            non_link_chars[block.boxes[1]] / total_chars,
            block.boxes[1] == top_container,
            top_container in block.boxes,
            block.boxes[1] == prev_block.boxes[1],
            max(-1, min(1, (block.depth - prev_block.depth) / 2)),
            title is not None,
            title is not None and block.boxes[0] >= title.boxes[0],
            title is not None and title.boxes[1] in block.boxes,
            has_article,
            has_article and not block.path & ARTICLE,
            not content_blocks,
        )
        for prev_block, block in zip([*page[:1], *page], page)
    ]
