"""Parse HTML into text blocks within scored containers, tolerating common forms of malformed markup."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

# Standard HTML tags, grouped by how they affect text extraction.
_HIDDEN_TAGS_PATTERN = "script|style|title|textarea|noscript|template|iframe"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_FORMATTING_TAGS = frozenset(
    "html head body b i u s em strong font small big sub sup mark".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    """address blockquote br caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr
    legend li menu ol p pre summary table tbody tfoot th thead tr ul""".split()
)
_NESTING_TAGS = _CONTAINER_TAGS | {"dl", "ol", "ul"}
_IMPLIED_END_TAGS = {
    "a": "a",
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "tr td th",
}

# Tags and class, id or role keywords that commonly indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply search share
    sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())

_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z) | <[!?][^>]*>? | <({_HIDDEN_TAGS_PATTERN})(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Classes such as "has-sidebar" or "tag-cookies" describe the page rather than the element.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|is|no|with|tag|category|layout)[-_]\S*")
# Matches paths that end in a class such as "section-title".
_SUBHEADING = re.compile(
    r"(?:title|heading|headline|subhead|caption|question)[^>]*\Z", re.IGNORECASE
)
# Matches numeric ids, as in "post-4711". Short numbers within a word, as in "col2", usually identify a template slot.
_SERIAL_NUMBER = re.compile(r"(?<![^\W_])\d+(?![^\W_])|\d{5,}")

# Paths keep only the innermost containers, which bounds their length on deeply nested pages.
_PATH_STEPS, _STEP_CHARACTERS = 6, 80
# Comment thread detection: the minimum number of parts sharing a path, and the maximum length of each one's byline.
_THREAD_PARTS, _BYLINE_CHARACTERS = 3, 48


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with text statistics for its subtree, excluding boilerplate (``furniture``) descendants."""

    tag: str
    parent: Element | None
    path: str = "body"
    is_part: bool = True
    furniture: bool = False
    in_furniture: bool = False
    in_article: bool = False
    appeal: float = 1.0
    characters: int = 0
    link_characters: int = 0
    links: int = 0
    checksum: int = 0
    # Not aggregated over the subtree: non-link text length, direct child counts and the index of the first block.
    prose: int = 0
    cells: int = 0
    headlines: int = 0
    paragraphs: int = 0
    first_block: int = 0
    signed: bool = False

    @property
    def is_menu(self) -> bool:
        """Whether the element consists mostly of links, regardless of its class or id."""
        return (
            self.links > 1
            and self.link_characters > 0.8 * self.characters
            and self.tag != "p"
        )

    @property
    def is_headed(self) -> bool:
        """Whether the element has article structure (a headline and paragraphs), regardless of its class or id."""
        return self.headlines > 0 and self.paragraphs > 1

    @property
    def factor(self) -> float:
        """The score multiplier. In boilerplate it is small for article-like names or structure, and otherwise zero."""
        boost = (
            3.0
            if self.is_headed and not self.in_article
            else 1.0 if self.furniture else self.appeal
        )
        return (boost - 1) ** 3 / 25 if self.furniture or self.in_furniture else boost


class Outline:
    """The text blocks of a page in document order.

    ``parts`` indexes the elements that have their own path by that path, and ``containers`` lists the candidates for
    holding the article. A part is ``signed`` if it follows the headline and a paragraph and starts with a short line,
    like the byline of a reader comment. ``threads`` holds the paths shared by several parts that are all signed.
    """

    def __init__(self, html: str | None):
        self.root = Element("body", None)
        self._elements, self._open, self._open_tags = (
            [self.root],
            [self.root],
            Counter(),
        )
        self._first_paragraph: int | None = None
        self._blocks: list[tuple[Element, str]] = []
        self._holders = [self.root]
        self._run = []
        self._muted = 0
        tokens = _TOKEN.split(html or "")
        self._text(tokens[0])
        for closing, tag, attributes, text in zip(
            tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        while len(self._open) > 1:
            self._pop()
        self._flush()
        self.containers = [
            self.root,
            *(element for element in self._elements if element.tag in _CONTAINER_TAGS),
        ]
        self.parts: dict[str, list[Element]] = defaultdict(list)
        for element in self._elements:
            if element.is_part and (element.is_headed or not element.furniture):
                self.parts[element.path].append(element)
        repeated = (
            parts for parts in self.parts.values() if len(parts) >= _THREAD_PARTS
        )
        self.threads = {
            parts[0].path for parts in repeated if all(part.signed for part in parts)
        }

    def scores(self, excluded: Collection[str] = ()) -> dict[Element, float]:
        """Score each container as an article candidate, ignoring comment threads and excluded paths.

        An element's base score is its non-link text length. Scores propagate to the parent and are halved at each
        container or list boundary outside an article.
        """
        raw_scores = {self.root: float(self.root.prose)}
        for element in self._elements:
            if element.parent in raw_scores and element.path not in self.threads:
                raw_scores[element] = float(element.prose)
        for element in reversed(raw_scores):
            if (
                (parent := element.parent)
                and not element.furniture
                and element.path not in excluded
            ):
                raw_scores[parent] += raw_scores[element] / (
                    2 if element.tag in _NESTING_TAGS and not parent.in_article else 1
                )
        return {
            element: raw_scores.get(element, 0.0)
            * element.factor
            * (element.path not in excluded)
            for element in self.containers
        }

    def best(self, excluded: Collection[str] = ()) -> Element:
        """Return the highest-scoring container, preferring the outermost on ties."""
        scores = self.scores(excluded)
        return max(
            scores,
            key=lambda element: scores[element] if element.factor else float("-inf"),
        )

    def text_under(self, path: str, excluded: Collection[str] = ()) -> str:
        """Return the text of the containers at ``path``, omitting nested boilerplate, menus and excluded paths.

        Sibling headlines are included, even if they have their own wrapper element.
        """
        matches = [element for element in self.containers if element.path == path]
        matches = [element for element in matches if not element.furniture] or matches
        best = (
            max(matches, key=self.scores(excluded).get)
            if len(matches) > 1
            else matches[0]
        )
        step = path.rpartition(">")[2]
        # Containers with identical classes belong to the same article, as do a container's sections if none of them
        # has a headline. Other matches are only superficially similar, so keep just the best one.
        in_sections = (
            step == "section"
            and best.parent is not self.root
            and not any(element.headlines for element in matches)
        )
        selected = (
            set(matches) if in_sections or ("." in step and "*" not in step) else {best}
        )
        included = set()
        ancestors = {best.parent, best.parent.parent} if in_sections else {best.parent}
        selected.update(
            headline
            for headline in self._headlines_in(ancestors)
            if headline.path not in excluded
        )
        comment_wrappers = self._comment_boxes(excluded)
        for element in self._elements:
            should_skip = (
                element.furniture
                or element.is_menu
                or element.path in excluded
                or element in comment_wrappers
            )
            if element in selected or (element.parent in included and not should_skip):
                included.add(element)
        return "\n".join(text for owner, text in self._blocks if owner in included)

    def _headlines_in(self, parents: Collection[Element | None]) -> Iterator[Element]:
        for element in self._elements:
            if element.tag == "h1" and not element.furniture:
                wrapper = element.parent
                wraps_only_headline = (
                    wrapper.characters == element.characters and not wrapper.furniture
                )
                if wrapper in parents or (
                    wraps_only_headline and wrapper.parent in parents
                ):
                    yield element

    def _comment_boxes(self, excluded: Collection[str]) -> set[Element]:
        """Return the elements that contain only excluded comments and at most a short caption."""
        comment_chars: Counter[Element] = Counter()
        for path in excluded:
            for part in self.parts.get(path, ()):
                if part.signed:
                    comment_chars[part.parent] += part.characters
        return {
            wrapper
            for wrapper, chars in comment_chars.items()
            if wrapper.characters - chars <= _BYLINE_CHARACTERS
        }

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _FORMATTING_TAGS:
            return
        if tag in _BLOCK_TAGS:
            self._flush()
            if tag != "br" and not self._open_tags["button"]:
                self._end("p")
        while (
            tag in _IMPLIED_END_TAGS
            and self._open[-1].tag in _IMPLIED_END_TAGS[tag].split()
        ):
            self._pop()
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        parent = self._open[-1]
        step, is_boilerplate, boost = _classify_element(
            tag, attributes, parent.in_article
        )
        if tag == "span" and (self._open_tags["code"] or self._open_tags["pre"]):
            # In code blocks, classes such as "comment" are used for syntax highlighting.
            is_boilerplate = False
        if step == "td":
            parent.cells += 1
            step = f"td:{parent.cells}"
        is_part = (
            tag in _CONTAINER_TAGS
            or tag == "h1"
            or (tag in _BLOCK_TAGS and step != tag)
        )
        path = (
            ">".join([*parent.path.split(">"), step][-_PATH_STEPS:])
            if is_part
            else parent.path
        )
        in_boilerplate = parent.in_furniture or parent.furniture
        in_article = parent.in_article or tag == "article"
        element = Element(
            tag,
            parent,
            path,
            is_part,
            is_boilerplate,
            in_boilerplate,
            in_article,
            boost,
        )
        element.links, element.first_block = int(tag == "a"), len(self._blocks)
        self._open.append(element)
        self._open_tags[tag] += 1
        self._elements.append(element)
        if tag in _BLOCK_TAGS:
            self._holders.append(element)
        else:
            self._muted += is_boilerplate

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop().tag != tag:
                pass

    def _pop(self) -> Element:
        """Close the innermost element and add its statistics to its parent's."""
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.tag in _BLOCK_TAGS:
            self._flush()
            self._holders.pop()
            element.signed = element.is_part and self._opens_with_byline(element)
        else:
            self._muted -= element.furniture
        if not element.furniture:
            parent = element.parent
            parent.characters += element.characters
            parent.link_characters += element.link_characters
            parent.links += element.links
            parent.checksum += element.checksum
            parent.headlines += element.tag == "h1"
            parent.paragraphs += element.tag == "p"
        return element

    def _opens_with_byline(self, element: Element) -> bool:
        """Check for a leading byline. Subheadings and short first lines of table cells or verse do not count."""
        if (
            self._first_paragraph is None
            or not self._first_paragraph < element.first_block < len(self._blocks) - 1
        ):
            return False
        leading_blocks = self._blocks[element.first_block : element.first_block + 3]
        first_owner = leading_blocks[0][0]
        is_short = [
            owner is first_owner and len(line) <= _BYLINE_CHARACTERS
            for owner, line in leading_blocks
        ]
        if (
            not is_short[0]
            or sum(is_short) == 3
            or element.tag == "td"
            or _SUBHEADING.search(first_owner.path)
        ):
            return False
        return first_owner is element or first_owner.tag in (
            "div",
            "p",
            "header",
            "footer",
        )

    def _text(self, text: str) -> None:
        if not self._muted:
            self._run.append(text := unescape(text))
            if self._open_tags["a"]:
                owner = self._holders[-1]
                length = len(text.strip())
                owner.link_characters += length
                owner.prose -= length

    def _flush(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            owner = self._holders[-1]
            if owner.tag == "h1":
                self._first_paragraph = None
            elif (
                self._first_paragraph is None
                and owner.tag == "p"
                and not (owner.furniture or owner.in_furniture)
            ):
                self._first_paragraph = len(self._blocks)
            self._blocks.append((owner, text))
            owner.characters += len(text)
            owner.prose += len(text)
            owner.checksum += zlib.crc32(text.encode())
        self._run.clear()


@lru_cache(maxsize=4096)
def _classify_element(
    tag: str, attributes: str, in_article: bool
) -> tuple[str, bool, float]:
    """Return an element's path step, boilerplate flag and name-based score multiplier.

    The step is the tag plus its sorted classes (or its id if it has none), with serial numbers replaced by wildcards.
    """
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = _DESCRIPTIVE_CLASS.sub("", attrs.get("class", ""))
    # Heading and anchor ids are usually generated from the title, so they say nothing about the element's purpose.
    element_id = (
        "" if tag[1:].isdigit() or tag in ("a", "span") else attrs.get("id", "")
    )
    hints = (
        f"{classes} {element_id} {attrs.get('role', '')} {attrs.get('itemprop', '')}"
    )
    words = {
        word.lower()
        for word in re.findall(
            r"[A-Z]?[a-z]+|[A-Z]+", re.sub(r"\w*\d[a-zA-Z]\w*|\d+", " ", hints)
        )
    }

    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    is_header = tag == "header" or (
        "header" in words and not words & _ARTICLE_WORDS and tag in _CONTAINER_TAGS
    )
    is_boilerplate_type = not in_article if is_header else tag in _BOILERPLATE_TAGS
    is_boilerplate = bool(
        is_hidden
        or is_boilerplate_type
        or (words & _BOILERPLATE_WORDS and tag != "main")
    )
    boost = (
        3.0
        if tag == "article"
        else 2.0 if tag == "main" else 1.25 if words & _ARTICLE_WORDS else 1.0
    )
    step = ".".join(
        [
            tag,
            *sorted(
                set(
                    _SERIAL_NUMBER.sub("*", classes or element_id)
                    .replace(">", "")
                    .split()
                )
            ),
        ]
    )
    return step[:_STEP_CHARACTERS], is_boilerplate, 1.0 if in_article else boost
