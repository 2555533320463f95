"""Detect boilerplate lines, such as menus, ads and user comments, from a page's markup."""

from collections import defaultdict

import numpy as np

from fareline.llm.html_lines import HEADING_TAGS, Block, Line, Page

# Maximum length of a comment signature line: an author name, date or reply link.
MAX_SIGNATURE_CHARS = 60


def boilerplate_mask(page: Page) -> np.ndarray:
    """Return a mask of the lines in boilerplate elements, link lists with a heading, or comment threads."""
    tags = np.array([line.block.tag for line in page.lines])
    non_link_chars = np.array([len(line.text) - line.link_chars for line in page.lines])
    is_headline = tags == "h1"
    is_paragraph = tags == "p"
    is_heading = np.isin(tags, list(HEADING_TAGS))
    in_link_list = np.array([is_link_list(line) for line in page.lines])
    content_blocks = [
        block
        for block in page.blocks
        if block.role == "main"
        or (block.role == "article" and is_headline[block.lines].any())
    ]

    def wraps_main_content(block: Block) -> bool:
        """Check for main content, as a form, sidebar-named wrapper or unclosed element can contain the whole page."""
        is_titled_text = (
            is_headline[block.lines].any() and is_paragraph[block.lines].sum() > 1
        )
        return any(map(block.encloses, content_blocks)) or (
            is_titled_text
            and 2 * non_link_chars[block.lines].sum() > non_link_chars.sum()
        )

    is_boilerplate = np.zeros(len(page.lines), bool)
    for block in page.blocks[1:]:
        line_slice = block.lines
        if block.marks and not wraps_main_content(block):
            is_article_header = block.marks == {"header"} and (
                block.role or block.parent.role
            )
            is_boilerplate[line_slice] |= (
                ~is_heading[line_slice] if is_article_header else True
            )
        elif (
            is_heading[block.start]
            and not is_headline[block.start]
            and block.end - block.start > 1
        ):
            is_boilerplate[line_slice] |= in_link_list[line_slice][1:].all()
    for thread in _find_comment_threads(page):
        if not any(is_headline[post.lines].any() for post in thread):
            for post in thread:
                is_boilerplate[post.lines] = True
    return is_boilerplate


def is_link_list(line: Line) -> bool:
    """Return whether a line is mostly link text and is neither a heading nor a paragraph."""
    return (
        line.link_chars > 0.7 * len(line.text)
        and line.block.tag not in HEADING_TAGS
        and line.block.tag != "p"
    )


def _find_comment_threads(page: Page) -> list[list[Block]]:
    """Find groups of same-kind sibling blocks that each have multiple lines and start or end with a signature."""
    siblings = defaultdict(list)
    for block in page.blocks:
        if block.tag in ("article", "div", "li", "section"):
            siblings[block.parent, block.kind].append(block)

    def is_comment(block: Block) -> bool:
        lines = page.lines[block.lines]
        has_signature = len(lines) > 1 and (
            _is_signature(lines[0]) or _is_signature(lines[-1])
        )
        return has_signature and any(line.block.tag == "p" for line in lines)

    return [
        posts
        for posts in siblings.values()
        if len(posts) > 1 and all(map(is_comment, posts))
    ]


def _is_signature(line: Line) -> bool:
    is_bare_text = (
        line.block.tag in ("div", "footer", "header")
        or line.block.end - line.block.start > 1
    )
    return (
        len(line.text) <= MAX_SIGNATURE_CHARS
        and line.block.tag not in HEADING_TAGS
        and (is_bare_text or line.link_chars > 0)
    )
