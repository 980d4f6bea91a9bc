"""Labelled web pages that teach the extractor common layouts.

The pages are composed at random from the parts that sites are made of. Every block
says whether it is main text, and its words are invented, so only layout can tell.
"""

from __future__ import annotations

import random

#: Names that sites give to the element around each part. The parts of `MAIN` hold the article.
MAIN = ["article", "main", "div.content", "div.post-content", "div.entry-content", "div.article-body", "div#content", "section.story", "div.post", "div.text", "div#main", "div.page", "article.post", "div.body", "div"]
NAVIGATION = ["nav", "ul.menu", "div.navigation", "div.navbar", "div#nav", "ul.nav", "div.breadcrumbs", "div.breadcrumb", "ol.pagination", "div.toc", "div.links"]
HEADERS = ["header", "div.header", "div#header", "div.masthead", "div.topbar", "header.site-header", "div.branding", "div.logo"]
FOOTERS = ["footer", "div.footer", "div#footer", "div.copyright", "div.legal", "footer.site-footer", "div.bottom", "div.colophon", "div.disclaimer"]
SIDEBARS = ["aside", "div.sidebar", "div#sidebar", "div.widget", "div.related", "div.recommended", "aside.side", "div.popular", "div.trending", "section.more-stories", "div.author-bio", "div.tags"]
NOTICES = ["div.cookie-notice", "div.cookies", "div.consent", "div#gdpr", "div.alert", "div.notice", "div.banner", "div.newsletter", "div.subscribe", "div.popup", "div.modal", "div.paywall", "div.message", "dialog", "div.privacy"]
ADVERTS = ["div.ad", "div.ads", "div.advert", "div.advertisement", "div.sponsored", "div.promo", "aside.ad", "div.banner-ad", "section.promotion", "div.sponsor", "div.ad-slot", "ins.adsbygoogle"]
COMMENTS = ["div.comments", "section.comments", "div#comments", "ol.comment-list", "div.responses", "section#discussion", "div.reader-comments", "div.comment-section", "div.replies", "div.feedback", "div.reviews"]
SHARING = ["div.share", "div.social", "ul.share-buttons", "div.follow"]
FORMS = ["form", "form.search", "form.signup", "form.login", "form.contact", "form.comment-form"]


def labelled_pages(count: int = 500, seed: int = 3):
    """Pages as (html, labels): one label per block, in page order, 1 for main text."""
    draw = random.Random(seed)
    for _ in range(count):
        yield _page(draw)


def _page(draw: random.Random) -> tuple[str, list[int]]:
    labels: list[int] = []

    def words(least: int, most: int) -> str:
        found = ["".join(draw.choice("abcdefghilmnoprstuv") for _ in range(draw.randint(1, 9))) for _ in range(draw.randint(least, most))]
        return " ".join(found).capitalize()

    def block(text: str, main: bool) -> str:
        labels.append(int(main))
        return text

    def inside(name: str, content: str) -> str:
        tag, mark, value = name.partition("." if "." in name else "#")
        return f"<{tag}{f' {"class" if mark == "." else "id"}="{value}"' if mark else ''}>{content}</{tag}>"

    def prose(main: bool, least: int = 1, most: int = 8) -> str:
        return "".join(f"<p>{block(words(1, draw.choice([3, 30, 90])) + draw.choice(['.', '.', '!', '']), main)}</p>" for _ in range(draw.randint(least, most)))

    def links() -> str:
        item = "li" if draw.random() < 0.7 else "div"
        return "".join(f'<{item}><a href="/{k}">{block(words(1, 4), False)}</a></{item}>' for k in range(draw.randint(2, 8)))

    def loose(names: list[str]) -> str:
        content = draw.choice([lambda: block(words(2, 40) + ".", False), lambda: prose(False, 1, 3), links, lambda: f"<h3>{block(words(1, 4), False)}</h3>" + links()])
        return inside(draw.choice(names), content())

    def form() -> str:
        return inside(draw.choice(FORMS), f"<div><label>{block(words(1, 12), False)}</label><input></div>")

    def comments() -> str:
        title = f"<h2>{block(words(1, 3), False)}</h2>" if draw.random() < 0.7 else ""
        items = "".join(
            inside(draw.choice(["div.comment", "li", "div", "article.comment", "div.reply"]), prose(False, 1, 3)) for _ in range(draw.randint(1, 6))
        )
        return inside(draw.choice(COMMENTS), title + items + (form() if draw.random() < 0.4 else ""))

    def article() -> str:
        parts = [f"<h1>{block(words(1, 12), True)}</h1>"] if draw.random() < 0.8 else []
        for _ in range(draw.randint(1, 5)):
            kind = draw.random()
            if kind < 0.55:
                parts.append(prose(True))
            elif kind < 0.65:
                parts.append(f"<h2>{block(words(1, 8), True)}</h2>" + prose(True, 1, 3))
            elif kind < 0.72:
                parts.append("<ul>" + "".join(f"<li>{block(words(1, 25), True)}</li>" for _ in range(draw.randint(1, 5))) + "</ul>")
            elif kind < 0.77:
                parts.append(f"<blockquote>{block(words(3, 40) + '.', True)}</blockquote>")
            elif kind < 0.81:
                parts.append("<table><tr>" + "".join(f"<td>{block(words(1, 5), True)}</td>" for _ in range(4)) + "</tr></table>")
            else:
                parts.append(loose(draw.choice([ADVERTS, SHARING, SIDEBARS, NOTICES])) if draw.random() < 0.8 else form())
        if draw.random() < 0.2:
            parts.append(comments())
        return inside(draw.choice(MAIN), "".join(parts))

    before = [part for part, chance in ((NOTICES, 0.3), (HEADERS, 0.6), (NAVIGATION, 0.8), (ADVERTS, 0.4), (SIDEBARS, 0.2)) if draw.random() < chance]
    body = [loose(part) if part is not NAVIGATION else inside(draw.choice(part), links()) for part in before]
    if draw.random() < 0.3:
        body.append(form())
    body.append(article())
    if draw.random() < 0.35:
        body.append(comments())
    body += [loose(part) for part, chance in ((SIDEBARS, 0.4), (ADVERTS, 0.2), (NOTICES, 0.2), (FOOTERS, 0.8)) if draw.random() < chance]
    html = "".join(body)
    return f"<html><head><title>x</title></head><body>{f'<div class="wrapper">{html}</div>' if draw.random() < 0.3 else html}</body></html>", labels
