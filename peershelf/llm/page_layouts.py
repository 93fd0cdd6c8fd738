"""Synthetic HTML pages with labelled main content, for training an extractor when no labelled real pages exist.

The pages mimic the variation across real sites: semantic tags, descriptive or generic class names; container- or
table-based layouts; short and long articles; and boilerplate before, inside and after the article, in wrappers that
may have misleading class names. Articles, sections and headings also get topic-based names that resemble boilerplate.
"""

from random import Random
from string import ascii_lowercase

from peershelf.llm.dom import WEAK_HINT_WORDS, HINT_WORDS, LABEL_ATTRIBUTE, LAYOUT_WORDS

_SEMANTIC_TAGS = {
    "content": "article",
    "header": "header",
    "form": "form",
    "side": "aside",
    "menu": "nav",
}
_SEMANTIC_TAGS |= {"footer": "footer", "notice": "dialog"}
_NEUTRAL_NAMES = ["box", "col", "container", "inner", "row", "wrap", "x1"]
_MISLEADING_NAMES = [
    "has-sidebar",
    "layout-with-nav",
    "ad-free",
    "page-form",
    "sticky-footer",
    "right-sidebar",
]
_NAMES_BY_KIND = {
    kind: f"{words} {WEAK_HINT_WORDS.get(kind, '')}".split()
    for kind, words in HINT_WORDS.items()
}
_TOPICS = [
    word
    for kind, words in _NAMES_BY_KIND.items()
    if kind != "content"
    for word in words
]
_WEAK_HINT_TOPICS = " ".join(WEAK_HINT_WORDS.values()).split()


def generate_labelled_pages(n_pages: int, seed: int = 0) -> list[str]:
    """Generate pages whose main content is marked by the label attribute. Deterministic for a given seed."""
    rng = Random(seed)
    return [_SiteStyle(rng).page() for _ in range(n_pages)]


class _SiteStyle:
    """HTML generator for one randomly sampled markup style."""

    def __init__(self, rng: Random):
        self.random = rng
        self.semantic = rng.choice([0, 0.5, 1])
        self.descriptive = rng.choice([0, 0, 0.7, 1, 1])
        self.linking = rng.choice([0, 1, 1, 12])
        self.topical = rng.choice([0, 0, 0.3, 0.8])

    def page(self) -> str:
        title = self.some(0.9, self.title)
        title_in_article = self.chance(0.85)
        article = self.box(
            "content",
            self.body(title * title_in_article) + self.some(0.08, self.comments),
            label=1,
        )
        column = (
            self.some(0.15, self.menu, self.advert)
            + title * (not title_in_article)
            + article
        )
        column = self.wrap(
            column
            + self.some(0.3, self.advert, self.sidebar, self.comments, self.form),
            0.5,
            True,
        )
        columns = [
            self.some(0.15, self.sidebar, self.menu),
            column,
            self.some(0.3, self.sidebar, self.advert),
        ]
        top = (
            self.some(0.25, self.notice)
            + self.some(0.6, self.header, self.menu)
            + self.some(0.35, self.advert)
        )
        bottom = (
            self.some(0.15, self.advert, self.form)
            + self.some(0.85, self.footer)
            + self.some(0.15, self.notice)
        )
        page_html = self.wrap(
            top + self.wrap("".join(columns), 0.4, True) + bottom, 0.4
        )
        if not self.semantic and self.chance(0.4):
            rows = (
                "".join(map(_render_table_cell, row))
                for row in ([top], columns, [bottom])
            )
            page_html = f"<table><tr>{'<tr>'.join(rows)}</table>"
        return (
            self.wrap(self.wrap(article, 0.5), 0.5) if self.chance(0.06) else page_html
        )

    def title(self) -> str:
        tag = self.random.choices(["h1", "h2", "div"], [8, 2, 1])[0]
        inner_html = self.link(12) if self.chance(0.1) else self.words(1, 12)
        title = f"<{tag}{self.topic(0.5)} {LABEL_ATTRIBUTE}=1>{inner_html}</{tag}>"
        return (
            self.box("header", title + self.some(0.5, self.byline))
            if self.chance(0.15)
            else title
        )

    def body(self, title: str) -> str:
        builders = [
            self.paragraph if self.chance(0.9) else lambda: f"{self.prose()}<br><br>"
        ]
        builders += [
            self.heading,
            self.items,
            self.quote,
            self.table,
            self.figure,
            self.section,
            self.section,
        ]
        builders += [self.advert, self.menu, self.sidebar, self.form, self.notice]
        weights = [30, *(self.random.choice([0, 0, 3]) for _ in builders[1:])]
        n_blocks = self.random.choice([0, 0, 1, 2, 3, 5, 8, 12, 25])
        blocks = [
            builder()
            for builder in [
                builders[0],
                *self.random.choices(builders, weights, k=n_blocks),
            ]
        ]
        header = title + self.some(0.1, self.byline)
        if self.chance(0.25):
            blocks, header, chunk_size = (
                [header + blocks[0], *blocks[1:]],
                "",
                self.random.randint(1, 1 + n_blocks),
            )
            chunks = (
                f"<div>{''.join(blocks[i : i + chunk_size])}</div>"
                for i in range(0, len(blocks), chunk_size)
            )
            blocks = [chunk + self.some(0.3, self.advert) for chunk in chunks]
        body = (
            self.box("content", "".join(blocks), label=1)
            if self.chance(0.3)
            else "".join(blocks)
        )
        return header + body + self.some(0.1, self.menu, self.byline)

    def section(self) -> str:
        tag = self.random.choice(["section", "section", "div"])
        extra_html = self.some(0.15, self.items, self.quote)
        return f"<{tag}{self.topic(2)}>{self.heading()}{self.repeat(1, 4, self.paragraph)}{extra_html}</{tag}>"

    def paragraph(self) -> str:
        return (
            f"<p{self.topic(0.1)}>{self.prose()}</p>"
            if self.chance(0.92)
            else f"<div>{self.prose()}</div>"
        )

    def heading(self) -> str:
        return f"<h2{self.topic(1)}>{self.words(1, 7)}</h2>"

    def items(self) -> str:
        return f"<ul{self.topic(0.3)}>{self.repeat(2, 6, lambda: f'<li>{self.words(1, 20)}</li>')}</ul>"

    def quote(self) -> str:
        tag, inner_html = (
            ("blockquote", self.paragraph())
            if self.chance(0.6)
            else ("pre", self.prose())
        )
        return f"<{tag}{self.topic(0.3)}>{inner_html}</{tag}>"

    def table(self) -> str:
        rows = self.repeat(
            1,
            4,
            lambda: f"<tr><td>{self.words(1, 4)}<td{self.topic(0.2)}>{self.words(1, 9)}",
        )
        return f"<table{self.topic(0.3)}>{rows}</table>"

    def figure(self) -> str:
        return f"<figure><img><figcaption>{self.words(2, 15)}.</figcaption></figure>"

    def topic(self, probability_scale: float) -> str:
        """Randomly return either a topic-based id attribute containing a boilerplate hint word or an empty string."""
        if not self.chance(self.topical * probability_scale):
            return ""
        name = (
            self.random.choice(_WEAK_HINT_TOPICS)
            if self.chance(0.5)
            else f"{self.random.choice(_TOPICS)}-matters"
        )
        return f' id="{name}"'

    def header(self) -> str:
        tag = self.random.choice(["div", "div", "h1", "p"])
        site_name = self.link() if self.chance(0.6) else self.words(1, 8)
        return self.box(
            "header",
            f"<{tag}>{site_name}</{tag}>"
            + self.some(0.35, self.sentence, self.menu, self.form),
        )

    def menu(self) -> str:
        return self.box("menu", self.links(3))

    def sidebar(self) -> str:
        def render_teaser() -> str:
            return self.box("content", f"<h3>{self.link(9)}</h3>{self.sentence()}")

        entries = (
            self.repeat(2, 4, render_teaser)
            if self.chance(0.3)
            else self.some(0.8, lambda: self.links(9))
        )
        return self.box(
            "side",
            self.some(0.7, self.heading) + self.some(0.4, self.paragraph) + entries,
        )

    def advert(self) -> str:
        if self.chance(0.4):
            return self.box("advert", self.link(10))
        if self.chance(0.1):
            return f'<div {LABEL_ATTRIBUTE}=0><span class="advert">{self.words(1, 12)}</span></div>'
        return self.box(
            "advert",
            self.random.choice([self.words(1, 25) + ".", self.paragraph()]),
            0.8,
        )

    def notice(self) -> str:
        action = self.random.choice(
            ["", self.link(), f"<button>{self.words(1, 2)}</button>"]
        )
        return self.box(
            "notice",
            self.random.choice([self.sentence(), self.words(4, 40) + ". "]) + action,
            0.7,
        )

    def form(self) -> str:
        fields = f"<label>{self.words(1, 4)}</label><input><button>{self.words(1, 2)}</button>"
        return self.box("form", self.some(0.5, self.heading, self.sentence) + fields)

    def byline(self) -> str:
        return self.box("footer", f"{self.words(1, 3)} {self.link()}")

    def footer(self) -> str:
        small_print = self.random.choice(
            [self.sentence(), f"&copy; {self.words(2, 30)}.", self.paragraph()]
        )
        return self.box("footer", self.some(0.5, lambda: self.links(2)) + small_print)

    def comments(self) -> str:
        def render_comment() -> str:
            author = self.some(
                0.7,
                lambda: f"<div>{self.link() if self.chance(0.5) else self.words(1, 3)}</div>",
            )
            body = (
                self.box("content", self.paragraph())
                if self.chance(0.25)
                else self.paragraph()
            )
            return (
                self.box("comment", author + body)
                if self.chance(0.7)
                else f"<div>{author}{body}</div>"
            )

        return self.box(
            "comment",
            self.some(0.6, self.heading) + self.repeat(1, 6, render_comment),
            0.5,
        )

    def box(
        self,
        kind: str,
        inner_html: str,
        min_hint_probability: float = 0,
        label: int = 0,
    ) -> str:
        """Render a labelled container element of the given kind.

        If no semantic tag is used, it gets a descriptive class name with at least `min_hint_probability`, even on
        sites that otherwise use generic names.
        """
        tag = self.random.choice(["div", "div", "section"])
        name = self.random.choice(_NEUTRAL_NAMES)
        if kind in _SEMANTIC_TAGS and self.chance(self.semantic):
            tag = _SEMANTIC_TAGS[kind]
        elif self.chance(max(self.descriptive, min_hint_probability)):
            suffix = self.random.choices(
                ["", f"-{self.random.choice(LAYOUT_WORDS)}", "-content", "-xy"],
                [8, 4, 2, 1],
            )
            name = self.random.choice(_NAMES_BY_KIND[kind]) + suffix[0]
        if label and self.chance(self.topical):
            name += "".join(
                f" category-{topic}" for topic in self.random.sample(_TOPICS, 3)
            )
        return f'<{tag} class="{name}" {LABEL_ATTRIBUTE}={label}>{self.wrap(inner_html, 0.15, misleading=False)}</{tag}>'

    def wrap(
        self,
        inner_html: str,
        probability: float,
        allow_main_tag: bool = False,
        misleading: bool = True,
    ) -> str:
        if not self.chance(probability):
            return inner_html
        if allow_main_tag and self.chance(0.4 * max(self.semantic, self.descriptive)):
            return f"<main>{inner_html}</main>"
        names = (
            _MISLEADING_NAMES
            if misleading and self.chance(0.1 * self.descriptive)
            else _NEUTRAL_NAMES
        )
        return f'<div class="{self.random.choice(names)}">{inner_html}</div>'

    def links(self, max_words: int) -> str:
        if self.chance(0.6):
            return f"<ul>{self.repeat(1, 7, lambda: f'<li>{self.link(max_words)}</li>')}</ul>"
        separator = self.random.choice([" ", " | "])
        return self.repeat(2, 7, lambda: self.link(max_words) + separator)

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a>'

    def prose(self) -> str:
        """Generate body text ranging from one word to a full page, with occasional inline markup."""
        max_words, max_clauses = self.random.choice(
            [(3, 1), (12, 1), (14, 5), (14, 12), (20, 30)]
        )
        separators = (
            [". "] * 8 + [", "] * 4 + [" ", "! ", f" <b>{self.words(1, 3)}</b> "]
        )
        separators += [f" {self.link(5)} "] * self.linking
        return self.repeat(
            1,
            max_clauses,
            lambda: self.words(1, max_words) + self.random.choice(separators),
        )

    def sentence(self) -> str:
        return f"<p>{self.words(3, 25)}.</p>"

    def words(self, min_words: int, max_words: int) -> str:
        lengths = self.random.choices(
            range(2, 10), k=self.random.randint(min_words, max_words)
        )
        return " ".join(ascii_lowercase[:length] for length in lengths)

    def some(self, probability: float, *builders) -> str:
        return "".join(builder() for builder in builders if self.chance(probability))

    def repeat(self, min_count: int, max_count: int, builder) -> str:
        return "".join(
            builder() for _ in range(self.random.randint(min_count, max_count))
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability


def _render_table_cell(boxes: str) -> str:
    """Render `boxes` as a table cell. As on legacy sites, a single div with no nested divs becomes the cell itself."""
    is_single_div = (
        boxes.startswith("<div")
        and boxes.endswith("</div>")
        and boxes.count("<div") == 1
    )
    return (
        f"<td{boxes.removeprefix('<div').removesuffix('</div>')}</td>"
        if is_single_div
        else f"<td>{boxes}</td>"
    )
