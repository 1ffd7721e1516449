"""Generate labelled training pages with articles among random menus, adverts, forms and comments.

Crawled pages have no main-content labels, so these synthetic pages provide them in the
``data-main`` attribute. Sections use semantic tags, descriptive classes or neither, so a model has
to learn from structure as well as names. The text is filler; only its length matters.
"""

import random

from touchledger.llm.dom import CUE_WORDS, LABEL_ATTRIBUTE

_SEMANTIC_TAGS = {
    "content": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
}
_SEMANTIC_TAGS |= {"sidebar": "aside", "form": "form"}
_WRAPPERS = ("page", "container", "row", "site-content", "main", "content-sidebar")


class _PageGenerator:
    """Generates the HTML sections of one page in a randomly chosen markup style."""

    def __init__(self, rng: random.Random):
        self.rng = rng
        self.named = rng.choice((0, 0.6, 1, 1))
        self.semantic = rng.choice((0, 0.5, 1))
        self.plain_tags = ("td",) if self.chance(0.08) else ("div", "div", "section")
        self.paragraph_words = rng.choice((8, 25, 45, 45, 80))

    def chance(self, probability: float) -> bool:
        return self.rng.random() < probability

    def some(self, generate, min_count: int, max_count: int) -> str:
        return "".join(
            generate() for _ in range(self.rng.randint(min_count, max_count))
        )

    def words(self, median_words: int) -> str:
        count = 1 + int(self.rng.lognormvariate(0, 0.8) * (median_words - 1))
        return " ".join(
            self.rng.choices(("to", "word", "filling", "end."), (4, 4, 4, 1), k=count)
        )

    def link(self, median_words: int = 2) -> str:
        return f"<a href=x>{self.words(median_words)}</a> "

    def links(self, median_words: int = 2) -> str:
        if self.chance(0.3):
            return self.some(lambda: self.link(median_words), 2, 8)
        return (
            f"<ul>{self.some(lambda: f'<li>{self.link(median_words)}</li>', 1, 9)}</ul>"
        )

    def line(
        self, median_words: int, tags: tuple[str, ...] = ("p", "p", "div", "span")
    ) -> str:
        tag = self.rng.choice(tags)
        return f"<{tag}>{self.words(median_words)}. {self.link() * self.chance(0.25)}</{tag}>"

    def heading(self, probability: float = 1) -> str:
        return f"<h3>{self.words(3)}</h3>" * self.chance(probability)

    def box(self, section: str, inner: str, named: bool = False) -> str:
        tag = self.rng.choice(self.plain_tags)
        css_class = "c7"
        if named or self.chance(self.named):
            css_class = self.rng.choice(CUE_WORDS[section].split())
            if section in _SEMANTIC_TAGS and self.chance(self.semantic):
                tag = _SEMANTIC_TAGS[section]
                css_class = css_class * self.chance(0.3)
            elif self.chance(0.2):
                css_class = (
                    f"{self.rng.choice(('post', 'main', 'site', 'top'))}-{css_class}"
                )
        label = "yes" if section == "content" else "no"
        if section == "content" and "<h1>" in inner:
            css_class = f"{css_class} {self.misleading()}"
        element = (
            f'<{tag} class="{css_class}" {LABEL_ATTRIBUTE}={label}>{inner}</{tag}>'
        )
        return f"<table><tr>{element}</table>" if tag == "td" else element

    def comment(self) -> str:
        tag = self.rng.choice(("div", "div", "li", "article"))
        css_class = self.rng.choice(("comment", "comment-content", "entry", "")) * bool(
            self.named
        )
        author = self.line(2) * self.chance(0.7 if self.named else 1)
        body = f"<div class={self.rng.choice(('text', 'c2'))}>{self.line(30)}</div>"
        body = (
            body if self.chance(0.3) else self.some(lambda: self.line(30, ("p",)), 1, 2)
        )
        return f'<{tag} class="{css_class}">{author}{body}{self.link(1) * self.chance(0.4)}</{tag}>'

    def part(self, section: str, named: bool = False) -> str:
        match section:
            case "menu" | "social":
                inner = self.links()
            case "header":
                inner = self.line(4, ("div", "p", "h1", "a")) + self.part(
                    "menu"
                ) * self.chance(0.6)
            case "sidebar":
                teasers = self.some(lambda: self.line(25), 1, 3)
                inner = self.heading(0.7) + (
                    self.links(5) if self.chance(0.6) else teasers
                )
            case "form":
                inner = f"{self.line(10)}<form><input><button>{self.words(2)}</button></form>"
            case "comments":
                inner = self.heading(0.7) + self.some(self.comment, 1, 8)
            case "footer":
                inner = self.links() * self.chance(0.4) + self.some(
                    lambda: self.line(14), 1, 2
                )
            case _:
                inner = self.line(16) + "<button>OK</button>" * self.chance(0.2)
        return self.box(section, inner, named)

    def parts(self, named: bool = False, **probs: float) -> str:
        return "".join(
            self.part(name, named) for name, p in probs.items() if self.chance(p)
        )

    def passage(self, tag: str) -> str:
        if self.chance(0.78):
            return self.line(self.paragraph_words, (tag,))
        match self.rng.randrange(6):
            case 0:
                return f"<ul>{self.some(lambda: self.line(9, ('li',)), 2, 5)}</ul>"
            case 1:
                row = f"<tr>{self.some(lambda: f'<td>{self.words(3)}</td>', 2, 3)}</tr>"
                return f"<table>{row * self.rng.randint(1, 3)}</table>"
            case 2:
                return f"<blockquote>{self.line(25, ('p', 'span'))}</blockquote>"
            case 3:
                inner = self.heading(0.6) + self.some(lambda: self.passage(tag), 1, 3)
                return f"<section>{inner}</section>"
            case 4:
                return self.parts(
                    True, advert=0.5, sidebar=0.25, form=0.15, notice=0.1, hidden=0.1
                )
        return self.heading()

    def article(self) -> str:
        title = f"<h1>{self.words(8)}</h1>" if self.chance(0.85) else self.heading(0.7)
        if title and self.chance(0.25):
            title = f"<header class={self.rng.choice(('c1', 'entry-header'))}>{title}</header>"
        tag = self.rng.choice(("p", "p", "p", "p", "div", "span"))
        body = self.some(
            lambda: self.passage(tag), 1, self.rng.choice((1, 3, 6, 10, 30))
        )
        if self.chance(0.2):
            rest = self.some(lambda: self.passage(tag), 1, 5)
            body = f"<div>{body}</div>{self.parts(True, advert=0.7)}<div>{rest}</div>"
        body = self.box("content", body) if self.chance(0.25) else body
        before = self.parts(True, menu=0.07, social=0.1)
        after = self.parts(True, social=0.15, footer=0.1, sidebar=0.1, comments=0.1)
        if self.chance(0.15):
            rest = self.some(lambda: self.passage(tag), 1, 6)
            rest = self.parts(True, advert=0.7) + self.box("content", rest, named=True)
            first = self.box("content", before + body + after)
            return (
                title.replace(">", f" {LABEL_ATTRIBUTE}>", 1)
                + first
                + rest * self.chance(0.5)
            )
        return self.box("content", title + before + body + after)

    def misleading(self) -> str:
        """Occasionally return a misleading cue word, mimicking classes like ``has-comments``."""
        return self.rng.choice(" ".join(CUE_WORDS.values()).split()) * self.chance(0.15)

    def wrapped(self, inner: str) -> str:
        while self.chance(0.35):
            name = self.rng.choice(_WRAPPERS) if self.chance(self.named) else "c3"
            tags = (
                ("main",)
                if name == "main" and self.semantic
                else ("div",) * 7 + ("td", "form")
            )
            tag = self.rng.choice(tags)
            inner = f'<{tag} class="{name} {self.misleading()}">{inner}</{tag}>'
        return inner

    def html(self) -> str:
        after = self.parts(social=0.15, advert=0.2, sidebar=0.2, comments=0.4, form=0.2)
        column = self.wrapped(
            self.parts(menu=0.15, advert=0.3) + self.article() + after
        )
        middle = self.wrapped(
            self.parts(sidebar=0.2) + column + self.parts(sidebar=0.4)
        )
        top = self.parts(notice=0.25, header=0.6, menu=0.7, form=0.1)
        page = self.wrapped(top + middle + self.parts(footer=0.9, notice=0.15))
        return f"<html><body>{page}</body></html>" if self.chance(0.9) else page


def generate_labelled_pages(n_pages: int, seed: int = 0) -> list[str]:
    """Generate pages with random layouts; a few contain only an article or bare text."""
    rng, pages = random.Random(seed), []
    for _ in range(n_pages):
        page = _PageGenerator(rng)
        if page.chance(0.85):
            pages.append(page.html())
        else:
            text = page.some(
                lambda: page.line(page.paragraph_words), 1, rng.choice((1, 4))
            )
            pages.append(
                f"<body {LABEL_ATTRIBUTE}>{page.article() if page.chance(0.4) else text}</body>"
            )
    return pages
