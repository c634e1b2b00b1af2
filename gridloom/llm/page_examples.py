"""Synthetic web pages with known main text, used to train the starter extractor.

Pages vary as real sites do: semantic tags, descriptive class names or neither; boilerplate around and inside the
article; and articles from one word to many paragraphs. The filler words come from a seeded random generator.
"""

from collections.abc import Iterator
from random import Random

_SYLLABLES = "ka lo mi ren tu sa ver on di pel an or ist um be tha qui no el ra".split()
# Maps each page section to its semantic tag and the class names that sites commonly give it.
_PAGE_SECTIONS = {
    "menu": ("nav", "menu|navbar|main-nav|breadcrumbs|top-menu"),
    "header": ("header", "header|site-header|masthead|topbar"),
    "footer": ("footer", "footer|site-footer|copyright|post-footer"),
    "sidebar": ("aside", "sidebar|widget|related-posts|side-content"),
    "notice": ("div", "cookie-notice|consent|alert|newsletter|share"),
    "advert": ("div", "ad|advert|sponsored|ad-slot|promo-text|banner"),
    "comments": ("section", "comments|comment-list|discussion|post-comments"),
}
_CONTENT_NAMES = "content|post|entry-content|article-body|story|main|post-text"
_NOTICES = (
    "We use cookies.|Subscribe to our newsletter.|Advertisement|Sponsored:|Sign up now."
)
_LEGAL_LINES = "©|© 2019|Copyright 2021.|All rights reserved.|Privacy and terms."
_SECTION_TITLES = "Related work|Discussion|Side effects|Comments on the method|Responses to the plan|Privacy|Results"


class _SyntheticPage:
    def __init__(self, rng: Random):
        self._random = rng
        self.blocks = []
        self._is_marked = False
        self._style = rng.choice(["semantic", "named", "mixed", "plain"])

    def _maybe(self, probability: float) -> bool:
        return self._random.random() < probability

    def _pick(self, options: str) -> str:
        return self._random.choice(options.split("|"))

    def _words(self, min_words: int, max_words: int) -> str:
        rng = self._random
        period_probability = self._random.choice([0, 0.05, 0.15, 0.15, 0.3])
        syllable_counts = rng.choices((1, 2, 3, 4), k=rng.randint(min_words, max_words))
        words = ("".join(rng.choices(_SYLLABLES, k=count)) for count in syllable_counts)
        return " ".join(
            word + "." * (rng.random() < period_probability) for word in words
        )

    def _links(self) -> str:
        template = self._pick("<li>{}</li>|<li>{}</li>|{} |<div>{}</div>|{} - ")
        max_words = self._random.choice([1, 2, 8])
        labels = (self._words(1, max_words) for _ in range(self._random.randint(2, 6)))
        links = "".join(template.format(f'<a href="/">{label}</a>') for label in labels)
        return f"<ul>{links}</ul>" if template.startswith("<li>") else links

    def _remarks(self, max_words: int) -> str:
        template = self._pick("{} |<p>{}</p>|<p>{}</p>|<div>{}</div>")
        return "".join(
            template.format(self._words(2, max_words))
            for _ in range(self._random.choice([1, 1, 2, 4]))
        )

    def _comments(self, templates: str) -> str:
        template = self._pick(templates)
        byline = self._pick('||<b>{}</b>|<b>{}</b> <a href="/">Reply</a>')
        comments = (
            byline.format(self._words(1, 2)) + self._remarks(70)
            for _ in range(self._random.randint(1, 5))
        )
        return "".join(map(template.format, comments))

    def _unmarked(self, section: str) -> str:
        """Generate the inner HTML of a section that is identifiable only by its links, phrases or structure."""
        if section == "comments":
            heading = self._pick("Comments|4 comments|Leave a reply|Kommentare")
            heading = (
                self._words(1, 3) if self._is_marked and self._maybe(0.6) else heading
            )
            return f"<h3>{heading}</h3>{self._comments('<article>{}</article>|<div>{}</div>')}"
        if section == "sidebar" and self._maybe(0.4):
            tag = self._pick("article|div")
            titles = (self._words(2, 8) for _ in range(self._random.randint(2, 4)))
            return "".join(
                f'<{tag}><h3><a href="/">{title}</a></h3>{self._remarks(20)}</{tag}>'
                for title in titles
            )
        if section in ("notice", "advert", "footer"):
            phrase = self._pick(
                _LEGAL_LINES if section == "footer" else _NOTICES
            ) * self._maybe(0.7)
            line = (
                f"{phrase} {self._words(2, 35 if phrase else 12)}"
                + ' <a href="/">More</a>' * self._maybe(0.3)
            )
            return self._pick("{}|<p>{}</p>").format(line)
        has_blurb = section != "menu" and self._maybe(0.5)
        return (
            f"<h3>{self._words(1, 3)}</h3><p>{self._words(3, 40)}</p>" * has_blurb
            + self._links()
        )

    def _furniture(self, section: str, recognisable: bool = False) -> str:
        """Generate a boilerplate section. If `recognisable`, it always has an identifying tag or class."""
        tag, class_names = _PAGE_SECTIONS[section]
        style = (
            self._pick("semantic|named|plain|plain")
            if self._style == "mixed"
            else self._style
        )
        if style == "plain" and not recognisable:
            return f"<div>{self._unmarked(section)}</div>"
        if section == "comments":
            inner_html = self._comments(
                '<article>{}</article>|<div class="comment"><div class="text">{}</div></div>|{}'
            )
        elif section == "header":
            inner_html = self._pick("<h1>{}</h1>|<p>{}</p>|{}|<h2>{}</h2>").format(
                self._words(1, 9)
            )
            inner_html += self._links() * self._maybe(0.5) + self._remarks(
                15
            ) * self._maybe(0.3)
        elif section == "menu" or self._maybe(0.25):
            inner_html = self._links()
        else:
            inner_html = self._remarks(
                self._random.choice([10, 25, 80])
            ) + self._links() * self._maybe(0.3)
            inner_html = (
                f"<article>{inner_html}</article>"
                if section == "sidebar" and self._maybe(0.2)
                else inner_html
            )
        inner_html = f"<h3>{self._words(1, 3)}</h3>" * self._maybe(0.2) + inner_html
        if style == "semantic" and tag not in ("div", "section"):
            return f"<{tag}>{inner_html}</{tag}>"
        tag = (
            self._pick("div|div|section")
            if "<" in inner_html
            else self._pick("div|div|p|span")
        )
        return f'<{tag} class="{self._pick(class_names)}">{inner_html}</{tag}>'

    def _form(self) -> str:
        return f"<form>{self._remarks(20)}<input></form>"

    def _content(self, tag: str, min_words: int, max_words: int) -> str:
        text = self._words(min_words, max_words).capitalize()
        text = (
            f"{self._pick(f'{_LEGAL_LINES}|{_NOTICES}')} {text}"
            if self._is_marked and self._maybe(0.04)
            else text
        )
        link_text = self._words(1, 4) if tag in ("p", "li") and self._maybe(0.2) else ""
        self.blocks.append(f"{text} {link_text}".strip())
        text += f' <a href="/">{link_text}</a>' * bool(link_text)
        return f"<{tag}>{text}</{tag}>" if tag else f"{text}<div></div>"

    def _look_alike(self, max_words: int) -> str:
        """Generate main text that resembles boilerplate: a link-only paragraph or a misleadingly titled section."""
        if self._maybe(0.4):
            self.blocks.append(self._words(1, 14))
            return f'<p><a href="/">{self.blocks[-1]}</a></p>'
        title = self._pick(_SECTION_TITLES)
        heading_tag = self._pick("h2|h2|h3")
        self.blocks.append(title)
        body = "".join(
            self._content("p", 3, max_words) for _ in range(self._random.randint(1, 3))
        )
        return self._pick("<section>{}</section>|<div>{}</div>|{}").format(
            f"<{heading_tag}>{title}</{heading_tag}>{body}"
        )

    def _paragraphs(self, brief: bool) -> str:
        tag = self._pick("p|p|p|p|p|p|div|")
        max_words = self._random.choice([3, 20, 60, 150] if brief else [50, 90, 150])
        html = self._content(tag, 1 if brief else 30, max_words)
        for _ in range(
            self._random.choice([0, 0, 1, 2, 4, 7, 16] if brief else [1, 2, 4, 7])
        ):
            variant = self._random.randrange(22)
            if variant == 0:
                html += (
                    f"<ul>{''.join(self._content('li', 1, 15) for _ in range(3))}</ul>"
                )
            elif variant == 1:
                html += f"<table><tr>{self._content('td', 1, 4)}{self._content('td', 1, 9)}</tr></table>"
            elif variant == 2:
                wrapper = self._pick("blockquote|section|div|figure")
                html += f"<{wrapper}>{''.join(self._content('p', 3, max_words) for _ in range(2))}</{wrapper}>"
            elif variant in (3, 4):
                html += self._content("h2", 1, 7)
            elif variant in (5, 6):
                html += self._furniture(
                    self._pick("advert|advert|notice|sidebar"), recognisable=True
                )
            elif variant == 7 and self._is_marked:
                html += self._look_alike(max_words)
            html += self._content(tag, 1, max_words if self._maybe(0.8) else 3)
        while self._is_marked and self._maybe(0.25):
            html += self._look_alike(max_words)
        return html

    def _article(self) -> str:
        style = (
            self._pick("semantic|named|plain")
            if self._style == "mixed"
            else self._style
        )
        self._is_marked = style != "plain"
        headline = (
            self._content(self._pick("h1|h1|h1|h2"), 1, 12) if self._maybe(0.8) else ""
        )
        body = self._paragraphs(brief=self._is_marked or headline.startswith("<h1"))
        if self._maybe(0.25):
            body = f'<div class="{self._pick(_CONTENT_NAMES) * (style != "plain")}">{body}</div>'
        if style != "plain" and self._maybe(0.15):
            headline = self._pick(
                '<header>{}</header>|<div class="entry-header">{}</div>'
            ).format(headline)
        for section in ("footer", "comments", "menu"):
            body += (
                self._furniture(section, recognisable=True) if self._maybe(0.12) else ""
            )
        body += self._form() * self._maybe(0.08)
        if style == "semantic":
            return self._pick("<article>{}</article>|" * 3 + "<main>{}</main>").format(
                headline + body
            )
        class_name = self._pick(_CONTENT_NAMES) * (style == "named")
        is_headline_outside = headline.startswith("<h1") and self._maybe(0.15)
        return f'{headline * is_headline_outside}<div class="{class_name}">{headline * (not is_headline_outside)}{body}</div>'

    def _some(self, sections: str, probability: float) -> str:
        selected = [section for section in sections.split() if self._maybe(probability)]
        return "".join(
            self._form() if section == "form" else self._furniture(section)
            for section in selected
        )

    def html(self) -> str:
        if self._maybe(0.12):
            self._style = "semantic"
            headline = self._content("h1", 1, 9) if self._maybe(0.5) else ""
            footer = self._some(
                "footer", 0.3
            ) or f"<p>© {self._words(1, 8)}</p>" * self._maybe(0.5)
            return (
                self._some("header menu", 0.3)
                + headline
                + self._paragraphs(True)
                + footer
            )
        article = (
            ""
            if self._style in ("semantic", "named") and self._maybe(0.05)
            else self._article()
        )
        body = (
            self._some("menu advert sidebar", 0.2)
            + article
            + self._some("comments sidebar form advert", 0.3)
        )
        if self._style == "plain" and self._maybe(0.3):
            body = f"<table><tr><td>{self._links()}</td><td>{body}</td></tr></table>"
        elif self._maybe(0.5):
            class_names = (
                "row"
                if self._style == "plain"
                else "row|content|main" + "|left-sidebar" * ("<h1" in article)
            )
            tag = "main" if "<article" in article and self._maybe(0.5) else "div"
            body = f'<{tag} class="{self._pick(class_names)}">{body}</{tag}>'
        page = (
            self._some("notice header menu advert", 0.55)
            + body
            + self._some("footer footer notice", 0.45)
        )
        wrappers = "{}|{}|{}|{}|<div>{}</div>|<div><div>{}</div></div>"
        return self._pick(
            wrappers + "|<form>{}</form>" * ("<h1" in article and self._maybe(0.3))
        ).format(page)


def generate_synthetic_pages(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield (HTML, main text) pairs, with one block of main text per line."""
    rng = Random(seed)
    for _ in range(count):
        page = _SyntheticPage(rng)
        yield page.html(), "\n".join(page.blocks)
