"""Block elements of an HTML page as a tree, and the text in them, read in one pass that accepts any markup."""

from __future__ import annotations

import re
from html import unescape

TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z))""", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile("[a-z]+")
SPACE = re.compile(r"[ \t\n\x0b\f\r]+")

# Elements that stay within a line of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp
small span strike strong sub sup time tt u var wbr""".split())
# Elements without content, and those whose content is no text of the page.
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
UNSEEN = frozenset("script style noscript template title textarea select iframe object svg math canvas".split())
# Elements that end with the next one of their kind unless their container opens in between.
SIBLINGS = {"li": "ul ol menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr table", "th": "tr table", "p": ""}
ALIKE = {"dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th")}

# Elements, and words in class, id or role, that mark the main text or what surrounds it.
MAIN_ELEMENTS = frozenset("article main".split())
SIDE_ELEMENTS = frozenset("nav header footer aside form menu dialog button fieldset".split())
SIDE_NAMES = frozenset("""ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie disqus footer form
header login menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies search share sidebar social
sponsor sponsored subscribe teaser toolbar widget""".split())


class Page:
    """Elements in page order: ``parent`` (-1 at the top), ``tag``, ``mark`` and counts of what their own text holds.

    ``mark`` is 1 for elements that announce the main text, 2 for those that announce something else, or 0.
    ``blocks`` are pairs of an element and a piece of its text between two other blocks.
    """

    def __init__(self, html: str):
        self.parent, self.tag, self.mark = [-1], ["html"], [0]
        self.chars, self.link_chars, self.sentences = [0], [0], [0]
        self.blocks: list[tuple[int, str]] = []
        self._read(html)

    def _read(self, html: str) -> None:
        path, open_tags = [0], {"html": 1}
        texts: list[str] = []
        in_link, at = False, 0

        def close_block() -> None:
            text = SPACE.sub(" ", unescape("".join(texts))).strip(" ")
            texts.clear()
            if text:
                node = path[-1]
                self.blocks.append((node, text))
                self.chars[node] += len(text)
                self.sentences[node] += text.count(". ") + (text[-1] in ".!?")

        def close(depth: int) -> None:
            for node in path[depth:]:
                open_tags[self.tag[node]] -= 1
            del path[depth:]

        while match := TAG.search(html, at):
            text = html[at:match.start()]
            at = match.end()
            if text:
                texts.append(text)
                if in_link:
                    self.link_chars[path[-1]] += len(text)
            closing, tag, attributes = match.groups()
            if not tag:
                continue
            tag = tag.lower()
            if tag in INLINE:
                in_link = not closing if tag == "a" else in_link
                if tag == "br":
                    texts.append(" ")
                continue
            close_block()
            in_link = False
            if closing:
                if open_tags.get(tag) and tag != "html":
                    close(next(d for d in range(len(path) - 1, -1, -1) if self.tag[path[d]] == tag))
                continue
            if tag in UNSEEN:
                end = re.compile(f"</{re.escape(tag)}[^>]*>?", re.I).search(html, at)
                at = end.end() if end else len(html)
                continue
            if tag in EMPTY or tag == "html":
                continue
            if self.tag[path[-1]] == "p":
                close(len(path) - 1)
            elif tag in SIBLINGS and any(open_tags.get(t) for t in ALIKE.get(tag, (tag,))):
                for depth in range(len(path) - 1, 0, -1):
                    if self.tag[path[depth]] in ALIKE.get(tag, (tag,)):
                        close(depth)
                        break
                    if self.tag[path[depth]] in SIBLINGS[tag].split():
                        break
            self.parent.append(path[-1])
            self.tag.append(tag)
            self.mark.append(self._mark(tag, attributes))
            for counts in (self.chars, self.link_chars, self.sentences):
                counts.append(0)
            path.append(len(self.tag) - 1)
            open_tags[tag] = open_tags.get(tag, 0) + 1
        texts.append(html[at:])
        close_block()

    @staticmethod
    def _mark(tag: str, attributes: str) -> int:
        names = {w for m in NAMES.finditer(attributes) for w in WORD.findall((m[1] or m[2] or m[3] or "").lower())} if attributes else ()
        if tag in SIDE_ELEMENTS or not SIDE_NAMES.isdisjoint(names):
            return 2
        return int(tag in MAIN_ELEMENTS or "main" in names)
