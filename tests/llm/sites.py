"""Synthetic websites with randomized layouts and ground-truth article text."""

import random

from tests.llm.corpora import prose

# Page section -> (semantic HTML tag, typical CSS class names).
_PAGE_SECTIONS = {
    "head": ("header", ["header", "site-header", "top", "masthead"]),
    "menu": ("nav", ["menu", "nav", "main-nav"]),
    "side": ("aside", ["sidebar", "side", "rail", "widget-area"]),
    "notice": ("div", ["cookie-banner", "notice", "privacy"]),
    "advert": ("div", ["ad", "advert", "sponsored", "ad-box"]),
    "comments": ("div", ["comments", "comment-list", "reader-comments"]),
    "comment": ("article", ["comment", "c-item"]),
    "article": ("article", ["content", "post", "entry-content", "story", "main"]),
    "page": ("div", ["wrap", "container", "page"]),
    "teasers": ("div", ["related", "more"]),
    "foot": ("footer", ["footer", "site-footer", "bottom"]),
}


class SiteTemplate:
    """A randomized site layout. Uses semantic tags or class names only if ``hints`` is true."""

    def __init__(self, seed: int, hints: bool) -> None:
        self._seed, self._dice = seed, random.Random(seed)
        choose = self._dice.choice
        is_semantic = hints and choose([True, False])
        self._boxes = {}
        for section, (tag, classes) in _PAGE_SECTIONS.items():
            opaque_class = choose(["", "".join(self._dice.choices("bcdfgkmpz", k=5))])
            tag = tag if is_semantic else "div"
            css_class = (
                (choose(classes) if hints else opaque_class) if tag == "div" else ""
            )
            self._boxes[section] = f'<{tag} class="{css_class}">{{}}</{tag}>'.format
        self._paragraph = choose(
            ["<p>{}</p>"] * 3 + ["<div>{}</div>", "{}<br><br>"]
        ).format
        self._title = choose(["<h1>{}</h1>"] * 3 + ["<h2>{}</h2>"]).format
        self._article = choose(
            ["{}{}"] * 3 + ['<div>{}</div><div class="txt">{}</div>']
        ).format
        column_layouts = ["{0}{1}", "{1}{0}", "<table><tr><td>{}<td>{}</table>"]
        self._columns = choose(
            [*column_layouts, *map(self._boxes["page"], column_layouts)]
        ).format
        self._stock = choose([1, 30])

    def page(self) -> tuple[str, str]:
        """Generate a page and return its HTML and ground-truth article text."""
        wrappers, title = self._boxes, self._new(3, 8)
        blocks = [self._piece(0)] + [
            self._piece(self._dice.random()) for _ in self._some(0, 7)
        ]
        article = self._article(
            self._title(title), "".join(markup for markup, _ in blocks)
        )
        comments = "".join(
            wrappers["comment"](f"<b>{self._new(1, 2)}</b><p>{self._new(5, 50)}</p>")
            for _ in self._some(0, 6)
        )
        sections = [
            wrappers["notice"](f"<p>{self._usual(20)}</p><button>OK</button>")
            * self._dice.randrange(2),
            wrappers["head"](f'<a href="/">{self._usual(2)}</a> {self._usual(5)}'),
            wrappers["menu"](self._links(1)),
            wrappers["advert"](self._new(4, 14)),
            self._columns(
                wrappers["side"](
                    f"<h3>About</h3><p>{self._usual(30)}</p>{self._links(6)}"
                ),
                wrappers["article"](article)
                + (comments and wrappers["comments"](comments)),
            ),
            wrappers["teasers"](self._links(7)),
            "<form><label>Mail</label><input><p>Join our list</p></form>",
            wrappers["foot"](f"<p>{self._usual(14)}</p>"),
        ]
        return "".join(sections), "\n".join([title, *(text for _, text in blocks)])

    def _piece(self, random_value: float) -> tuple[str, str]:
        body = self._new(8, 70)
        phrases = [self._new(2, 5) for _ in range(4)]
        if random_value < 0.4:
            return self._paragraph(body), body
        if random_value < 0.7:
            return (
                self._paragraph(f'{body} <a href="/y">{phrases[0]}</a>'),
                f"{body} {phrases[0]}",
            )
        if random_value < 0.8:
            return (
                f"<h2>{phrases[0]}</h2><blockquote>{body}</blockquote>",
                f"{phrases[0]}\n{body}",
            )
        list_html = "<ul>" + "<li>{}" * 4 + "</ul>"
        table_html = "<table>" + "<tr><td>{}<td>{}" * 2
        return (list_html if random_value < 0.9 else table_html + "</table>").format(
            *phrases
        ), "\n".join(phrases)

    def _some(self, min_count: int, max_count: int) -> range:
        return range(self._dice.randint(min_count, max_count))

    def _new(self, min_words: int, max_words: int) -> str:
        return prose(self._dice.random(), self._dice.randint(min_words, max_words))

    def _usual(self, num_words: int) -> str:
        return prose(
            f"{self._seed}/{num_words}/{self._dice.randrange(self._stock)}", num_words
        )

    def _links(self, max_words: int) -> str:
        items = (
            f'<li><a href="/x">{self._new(1, max_words)}</a></li>'
            for _ in self._some(3, 7)
        )
        return f"<ul>{''.join(items)}</ul>"
