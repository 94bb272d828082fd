"""Labelled sample pages to train the block labeller on.

Pages are put together at random from layouts that sites use: with sectioning
elements, with named containers, with names that say nothing, or with none at all.
Their words are random syllables, so that a model learns from structure, names and
tell-tale words instead of a language.
"""

from __future__ import annotations

import random

# Names of containers and tell-tale words by the part of a page they belong to.
PARTS = {
    "menu": ("nav", "nav navbar navigation menu main-menu topnav breadcrumb breadcrumbs tabs links toc pagination pager",
             "home menu about contact products news next previous login"),
    "header": ("header", "header site-header masthead top topbar branding logo banner", "welcome search sign in"),
    "footer": ("footer", "footer site-footer bottom colophon copyright legal credits", "© copyright all rights reserved terms privacy imprint"),
    "sidebar": ("aside", "sidebar aside widget rail secondary related recommended popular trending more-stories recent",
                "related popular more most read also tags archive"),
    "notice": ("div", "cookie cookies consent notice gdpr alert modal popup overlay toast paywall subscribe newsletter message",
               "cookies accept we use privacy subscribe newsletter javascript browser agree"),
    "advert": ("div", "ad ads advert advertisement adsense sponsored sponsor promo promotion banner-ad commercial",
               "advertisement sponsored buy now offer sale"),
    "form": ("form", "form search searchform login signup contact-form feedback", "search submit name email password send your"),
    "comments": ("section", "comments comment comment-list commentlist replies reply discussion responses disqus thread",
                 "reply comments comment says wrote report likes"),
    "share": ("div", "share sharing social social-links follow buttons toolbar tools actions", "share tweet follow print email"),
}
ARTICLE = "article content post entry main story body article-body post-content entry-content page-content text maincontent"
SYLLABLES = ("an the er in re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea "
             "ra ce ch ll be ma si om ur él ñi ç ü sch ung ción eau").split()


class PageWriter:
    """Writes one random page; ``blocks`` collects each block's text and whether it is of the article."""

    def __init__(self, rng: random.Random):
        self.rng = rng
        self.blocks: list[tuple[str, bool]] = []
        self.style = rng.choice(("elements", "elements", "names", "names", "both", "both", "plain"))
        self.vocabulary = ["".join(rng.choices(SYLLABLES, k=rng.choice((1, 1, 2, 2, 3)))) for _ in range(60)]

    def words(self, n: int, telling: str = "") -> str:
        told = telling.split()
        return " ".join(self.rng.choice(told) if told and self.rng.random() < 0.3 else self.rng.choice(self.vocabulary)
                        for _ in range(n))

    def prose(self, longest: int) -> str:
        """Sentences, few or many; sometimes a single word, cells divided by bars, or few words over and over."""
        n = max(1, int(longest ** self.rng.random()))
        if self.rng.random() < 0.05:
            return " ".join([self.words(self.rng.randint(1, 2))] * n)
        glue = self.rng.choice((" ", " ", " ", " ", " | "))
        sentences = []
        while n > 0:
            size = min(n, self.rng.randint(1, 18))
            sentences.append(self.words(size).capitalize().replace(" ", glue) + self.rng.choice((".", ".", ".", ".", "", "?", ":")))
            n -= size
        return " ".join(sentences)

    def text(self, text: str, article: bool) -> str:
        self.blocks.append((text, article))
        return text

    def wrap(self, element: str, names: str, inner: str) -> str:
        """A container whose element or names tell its part, or neither."""
        tag = element if self.style in ("elements", "both") else "div"
        named = self.rng.choice(names.split()) if self.style in ("names", "both") or tag == "div" and self.style != "plain" else ""
        if not named and self.rng.random() < 0.3:
            named = self.rng.choice(("c", "x", "box", "row", "col", "wrap", "inner")) + str(self.rng.randint(1, 99))
        attribute = self.rng.choice(("class", "class", "id"))
        return f'<{tag} {attribute}="{named}">{inner}</{tag}>' if named else f"<{tag}>{inner}</{tag}>"

    def part(self, kind: str) -> str:
        """A part of the page that is not the article."""
        element, names, telling = PARTS[kind]
        rng, inner = self.rng, []
        if kind in ("menu", "share") or kind in ("sidebar", "footer", "header") and rng.random() < 0.6:
            if rng.random() < 0.3:
                inner.append(f"<h3>{self.text(self.words(rng.randint(1, 3), telling), False)}</h3>")
            items = [f'<a href="/{i}">{self.text(self.words(rng.randint(1, 2 if kind == "menu" else 8), telling), False)}</a>'
                     for i in range(rng.randint(2, 9))]
            inner.append("<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if rng.random() < 0.7
                         else "".join(f"<div>{i}</div>" for i in items))
        elif kind == "comments":
            for _ in range(rng.randint(1, 5)):
                inner.append(f"<div><b>{self.text(self.words(2, telling), False)}</b><p>{self.text(self.prose(60), False)}</p></div>")
        elif kind == "form":
            inner = [f"<div><label>{self.text(self.words(rng.randint(1, 3), telling), False)}</label><input></div>"
                     for _ in range(rng.randint(1, 4))] + [f"<p><button>{self.text(self.words(1, telling), False)}</button></p>"]
        elif rng.random() < 0.4:
            inner.append(self.text(self.prose(40), False))
        else:
            inner += [f"<p>{self.text(self.words(rng.randint(2, 25), telling if rng.random() < 0.7 else ''), False)}</p>"
                      for _ in range(rng.randint(1, 3))]
        return self.wrap(element, names, "".join(inner))

    def article(self) -> str:
        rng, inner = self.rng, []
        if rng.random() < 0.85:
            heading = f"<h1>{self.text(self.words(rng.randint(1, 12)).capitalize(), True)}</h1>"
            inner.append(f"<header>{heading}</header>" if rng.random() < 0.15 else heading)
        for _ in range(rng.randint(1, 14)):
            kind = rng.random()
            if kind < 0.8:
                inner.append(f"<p>{self.text(self.prose(250), True)}</p>")
            elif kind < 0.86:
                inner.append(f"<h2>{self.text(self.words(rng.randint(1, 8)).capitalize(), True)}</h2>")
            elif kind < 0.91:
                inner.append("<ul>" + "".join(f"<li>{self.text(self.prose(30), True)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>")
            elif kind < 0.94:
                inner.append(f"<blockquote>{self.text(self.prose(60), True)}</blockquote>")
            elif kind < 0.96:
                inner.append("<table>" + "".join(f"<tr><td>{self.text(self.words(2), True)}</td><td>{self.text(self.words(1), True)}</td></tr>"
                                                 for _ in range(rng.randint(2, 5))) + "</table>")
            else:
                inner.append(self.part(rng.choice(("advert", "share", "sidebar", "notice", "form"))))
        if rng.random() < 0.12:
            inner.append(self.part("comments"))
        wrapped = self.wrap("article", ARTICLE, "".join(inner))
        return self.wrap("main", "main content container wrapper page", wrapped) if rng.random() < 0.3 else wrapped

    def page(self) -> str:
        rng = self.rng
        before = [k for k in ("notice", "header", "menu", "form", "advert", "sidebar") if rng.random() < (0.7 if k == "menu" else 0.3)]
        after = [k for k in ("share", "comments", "advert", "sidebar", "form", "notice", "menu") if rng.random() < 0.25]
        rng.shuffle(before)
        rng.shuffle(after)
        parts = [self.part(k) for k in before] + [self.article()] + [self.part(k) for k in after]
        if rng.random() < 0.85:
            parts.append(self.part("footer"))
        body = "".join(parts)
        return f"<html><head><title>{self.words(4)}</title></head><body>{f'<div>{body}</div>' if rng.random() < 0.3 else body}</body></html>"


def sample_pages(n: int, seed: int) -> list[tuple[str, list[tuple[str, bool]]]]:
    """``n`` pages, each with its blocks of text in order and whether they are of the article."""
    rng = random.Random(seed)
    pages = []
    for _ in range(n):
        writer = PageWriter(rng)
        pages.append((writer.page(), writer.blocks))
    return pages
