"""Made-up web pages with known main text, to train the main-text model on.

Every page is put together at random from the parts that real pages have, under
the element and class names in common use.  Content is marked by its element's
place in the page, not by its words, which are random letters.
"""

from __future__ import annotations

import random

ARTICLE = "article content main post entry story body text page single blog news detail".split()
#: Kinds of parts around an article: element names, class names, and whether they hold links, sentences or fields.
AROUND = {
    "menu": (["nav", "div", "ul"], "nav menu navbar navigation breadcrumb tabs topbar links", "links"),
    "header": (["header", "div"], "header masthead banner top logo brand site", "links"),
    "footer": (["footer", "div"], "footer bottom copyright legal imprint colophon", "mixed"),
    "sidebar": (["aside", "div"], "sidebar aside widget related recent popular rail secondary archive", "mixed"),
    "notice": (["div", "section", "p"], "notice cookie consent alert gdpr message warning privacy disclaimer popup", "sentences"),
    "advert": (["div", "aside", "section"], "ad ads advert advertisement sponsor sponsored promo promotion banner", "sentences"),
    "form": (["form", "div"], "form search newsletter subscribe signup login contact", "fields"),
    "comments": (["section", "div", "ol"], "comments comment replies discussion responses respond disqus thread", "comments"),
    "share": (["div", "ul"], "share social sharing follow tags meta tools", "links"),
}


class PageMaker:
    """Random pages; equal seeds give equal pages."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        pick = self.random
        letters = "aeinorstlhducm"
        return " ".join("".join(pick.choices(letters, k=pick.randint(1, 9))) for _ in range(pick.randint(least, most)))

    def sentences(self, most: int) -> str:
        return " ".join(self.words(1, 16).capitalize() + self.random.choice(".....!?") for _ in range(self.random.randint(1, most)))

    def named(self, tags: list[str], names: list[str], inside: str) -> str:
        pick = self.random
        tag, attribute = pick.choice(tags), pick.choice(["class", "class", "id", "role"])
        name = pick.choice(["-", "_", " "]).join(pick.sample(names, pick.randint(1, 2)))
        shown = f' {attribute}="{name}"' if pick.random() < 0.85 or tag in ("div", "section", "p", "ul", "ol") else ""
        return f"<{tag}{shown}>{inside}</{tag}>"

    def links(self) -> str:
        items = [f'<a href="/{self.words(1, 1)}">{self.words(1, 4)}</a>' for _ in range(self.random.randint(1, 9))]
        if self.random.random() < 0.6:
            return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>"
        return self.random.choice([" ", " | ", ""]).join(items)

    def around(self, kind: str) -> str:
        pick = self.random
        tags, names, holds = AROUND[kind]
        if holds == "mixed":
            holds = pick.choice(["links", "sentences"])
        if holds == "links":
            inside = self.links()
        elif holds == "sentences":
            inside = pick.choice(["{}", "<p>{}</p>", "<span>{}</span>", "&copy; {}"]).format(self.sentences(3))
        elif holds == "fields":
            inside = f"<label>{self.words(1, 4)}</label><input name=q><button>{self.words(1, 2)}</button><p>{self.sentences(1)}</p>"
        else:
            tag = "li" if pick.random() < 0.4 else "div"
            inside = f"<h3>{self.words(1, 3)}</h3>" + "".join(
                f'<{tag} class="{pick.choice(["comment", "reply", "comment-body", "item"])}"><b>{self.words(1, 2)}</b><p>{self.sentences(6)}</p></{tag}>'
                for _ in range(pick.randint(1, 5))
            )
        return self.named(tags, names.split(), inside)

    def paragraph(self) -> str:
        pick = self.random
        text = self.sentences(pick.choice([1, 2, 8, 20]))
        if pick.random() < 0.15:
            text += f' <a href="/x">{self.words(1, 4)}</a> {self.words(1, 6)}.'
        kind = pick.random()
        if kind < 0.08:
            return f"<h2>{self.words(1, 8)}</h2>"
        if kind < 0.13:
            return "<ul>" + "".join(f"<li>{self.sentences(1)}</li>" for _ in range(pick.randint(2, 6))) + "</ul>"
        if kind < 0.17:
            return f"<blockquote><p>{text}</p></blockquote>"
        if kind < 0.25:
            return f"<p><b>{text}<br>"
        if kind < 0.35:
            tag = pick.choice(["span", "em", "strong", "b", "i", "code"])
            return f"<p>{self.words(1, 5)} <{tag}>{self.words(1, 5)}</{tag}> {text}</p>"
        if kind < 0.4:
            tag = pick.choice(["h3", "h4", "pre", "div", "figcaption"])
            return f"<{tag}>{self.sentences(2)}</{tag}>"
        if kind < 0.42:
            return f"<table><tr><td>{self.words(1, 3)}</td><td>{self.words(1, 9)}</td></tr></table>"
        return f"<p>{text}</p>"

    def page(self) -> str:
        """A page whose main text stands in elements with the attribute ``data-main``.

        Parts inside an article that are no content have ``data-other``.
        """
        pick = self.random
        parts = [f"<h1>{self.words(2, 12)}</h1>"] if pick.random() < 0.8 else []
        for _ in range(pick.choice([1, 3, 8, 20])):
            parts.append(self.paragraph())
            if pick.random() < 0.06:
                inner = self.around(pick.choice(["advert", "share", "notice", "form", "comments"]))
                parts.append(inner.replace(" ", " data-other ", 1) if " " in inner.split(">")[0] else "")
        inside = "".join(parts)
        tag = pick.choice(["article", "article", "main", "div", "section", "td"])
        name = " ".join(pick.sample(ARTICLE, pick.randint(1, 2)))
        shown = f' class="{name}"' if pick.random() < 0.6 else ""
        main = f"<{tag}{shown} data-main>{inside}</{tag}>"
        if pick.random() < 0.3:
            main = f'<div id="{pick.choice(["wrapper", "container", "main", "page"])}">{main}{self.around("comments") if pick.random() < 0.5 else ""}</div>'
        before = pick.sample(["menu", "header", "notice", "advert", "form", "sidebar"], pick.randint(0, 4))
        after = pick.sample(["comments", "sidebar", "share", "advert", "notice", "form"], pick.randint(0, 3))
        around = ["".join(map(self.around, kinds)) for kinds in (before, [*after, *["footer"] * (pick.random() < 0.8)])]
        return f"<html><head><title>{self.words(2, 8)}</title></head><body>{around[0]}{main}{around[1]}</body></html>"
