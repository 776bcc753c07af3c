"""Web pages made up to train the block labeller: every word and name here is invented input.

A page is a list of blocks with the tag path, text and link share that a parser would find,
and whether the block belongs to the main text. Pages vary in markup: some name their parts
by tags, some by classes, some hardly at all.
"""

from __future__ import annotations

import random

# Part of a page: tags it may use, names it may carry, phrases typical of it.
PARTS = {
    "menu": (["nav", "ul", "div"], "nav navbar menu main-menu breadcrumb breadcrumbs navigation topnav tabs", "Home|About us|Contact|Products|News|Sport|Next|Previous|Sitemap"),
    "header": (["header", "div"], "header site-header masthead topbar banner logo branding page-header", "Welcome|Log in|Register|Search|My account|Your daily source"),
    "footer": (["footer", "div"], "footer site-footer copyright colophon bottom legal credits", "© 2020 All rights reserved.|Privacy policy|Terms of use|Imprint|© example.org ·"),
    "sidebar": (["aside", "div"], "sidebar widget related recommended popular trending rail secondary most-read", "Related articles|Most read|You may also like|Popular now|Tags"),
    "notice": (["div", "section", "p"], "cookie cookie-notice notice consent gdpr alert modal popup paywall disclaimer", "We use cookies to improve this site.|Accept all|This site needs JavaScript.|Please update your browser."),
    "advert": (["div", "aside", "ins"], "ad ads advert advertisement sponsored promo banner-ad adsbox sponsor", "Advertisement|Sponsored|Buy now and save 50%|Special offer"),
    "form": (["form", "div"], "form newsletter subscribe signup search login contact-form", "Subscribe to our newsletter|Your e-mail|Send|Password|Enter your name|Submit"),
    "comments": (["div", "section", "ol"], "comments comment comment-list replies discussion disqus respond reader-comments", "Leave a comment|Reply|3 comments|Great article, thanks!|Posted by guest"),
    "share": (["div", "ul"], "share social sharing share-buttons follow toolbar tags meta", "Share|Tweet|Follow us|Print|E-mail this page"),
}
MAIN_TAGS = ["article", "main", "div", "section", "div"]
MAIN_NAMES = "content article post entry entry-content post-content article-body story main text body-text post-body".split()
WRAPPERS = ["div", "div", "section", "td"]
WRAPPER_NAMES = "container wrapper page row inner layout site wrap column outer".split()
TEXT_TAGS = ["p"] * 8 + ["h1", "h2", "h3", "li", "blockquote", "pre", "td", "div", "figcaption"]
SYLLABLES = "an er on the in ti es ed re th en la de que mi os ci ou eau le ver ung ge zu be ich ar st or".split()


def _words(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
    if rng.random() < 0.06:
        words = words[:3] * 20  # repeated over and over, as some pages do
    return (" ".join(words)).capitalize() + rng.choice([".", ".", "", "?", "!"])


def _named(rng: random.Random, tag: str, names: list[str], share: float) -> list[str]:
    return [tag, *(f".{part}" for part in rng.choice(names).split("-"))] if rng.random() < share else [tag]


def _extra(rng: random.Random, kind: str, path: list[str]) -> list[tuple]:
    tags, names, phrases = PARTS[kind]
    tag = rng.choice(tags)
    own = path + _named(rng, tag, names.split(), 0.5 if tag in ("nav", "header", "footer", "aside", "form") else 1.0)
    inner = rng.choice([[], ["ul", "li"], ["p"], ["div"], ["ul", "li", "a"], ["div", "p"]])
    linked = 1.0 if inner[-1:] == ["a"] or rng.random() < 0.3 else 0.0
    return [
        (own + inner, rng.choice(phrases.split("|")) if rng.random() < 0.5 else _words(rng, 1, 30), linked, 0)
        for _ in range(rng.randint(1, 8 if kind in ("menu", "comments", "sidebar") else 2))
    ]


def make_page(rng: random.Random) -> list[tuple[list[str], str, float, int]]:
    """Blocks of one page: path names, text, share of linked text, 1 for the main text."""
    path = ["html", "body"]
    for _ in range(rng.randint(0, 2)):
        path = path + _named(rng, rng.choice(WRAPPERS), WRAPPER_NAMES, 0.7)
    blocks = []
    for kind in ("notice", "header", "menu", "advert", "sidebar", "share"):
        if rng.random() < 0.5:
            blocks += _extra(rng, kind, path)
    tag = rng.choice(MAIN_TAGS)
    main = path + _named(rng, tag, MAIN_NAMES, 0.3 if tag in ("article", "main") else 0.9)
    if rng.random() < 0.7:
        blocks.append((main + rng.choice([[], ["header"]]) + ["h1"], _words(rng, 1, 14), 0.0, 1))
    for _ in range(rng.choice([1, 2, 4, 8, 15, 25])):
        style = rng.choice([[], [], [], ["b"], ["b", "b"], ["div"]])
        linked = rng.random() * 0.4 if rng.random() < 0.2 else 0.0
        blocks.append((main + style + [rng.choice(TEXT_TAGS)], _words(rng, 1, rng.choice([4, 40, 120])), linked, 1))
        if rng.random() < 0.06:
            blocks += _extra(rng, rng.choice(["advert", "share", "form", "sidebar", "notice"]), main)
    if rng.random() < 0.2:
        blocks += _extra(rng, "comments", main)
    for kind in ("share", "comments", "form", "sidebar", "advert", "menu", "footer"):
        if rng.random() < 0.45:
            blocks += _extra(rng, kind, path)
    return blocks
