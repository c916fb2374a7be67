"""Made-up web pages that the main-text model learns from.

Each page has a random layout of an article and the things around it. The attribute ``data-main`` tells
which parts belong to the article; the model never sees it. Words are random letters, so the model
can only learn from structure.
"""

from __future__ import annotations

import random
import re

#: Names that sites give to their parts, by what the parts are.
NAMES = {
    "article": "article content post entry story main body text page-content post-body article-body entry-content",
    "menu": "nav menu navbar breadcrumb breadcrumbs navigation topnav toc pagination",
    "header": "header masthead site-header topbar logo site-title",
    "footer": "footer site-footer copyright bottom legal colophon",
    "side": "sidebar side aside widget rail related recommended popular tags trending",
    "notice": "cookie consent notice banner alert gdpr cookie-banner modal popup message",
    "advert": "ad ads advert advertisement sponsored promo sponsor ad-slot promotion",
    "form": "form newsletter subscribe signup login search search-box contact-form",
    "comments": "comments comment comment-list replies discussion disqus responses reader-comments",
    "share": "share social share-buttons follow toolbar",
}
TAGS = {"menu": "nav", "header": "header", "footer": "footer", "side": "aside", "form": "form", "comments": "section", "advert": "aside"}


def example_page(seed: int) -> str:
    """One page; the same seed gives the same page."""
    pick = random.Random(seed)
    named = pick.random() < 0.9

    def words(low: int, high: int) -> str:
        out = ["".join(pick.choice("aeiourstnlmd") for _ in range(pick.randint(1, 9))) for _ in range(pick.randint(low, high))]
        for i in range(pick.randint(6, 14), len(out), pick.randint(6, 14)):
            out[i] += pick.choice([".", ",", "."])
        return " ".join(out).capitalize() + pick.choice([".", ".", ""])

    def box(kind: str, inside: str, main: bool) -> str:
        semantic = pick.random() < 0.5
        tag = {"article": pick.choice(["article", "main"])}.get(kind, TAGS.get(kind, "div")) if semantic else "div"
        name = pick.choice(NAMES[kind].split()) if named and (not semantic or pick.random() < 0.6) else ""
        attribute = f' {pick.choice(["class", "class", "id"])}="{name}{pick.choice(["", " wide", " c1"])}"' if name else ""
        return f'<{tag}{attribute} data-main="{int(main)}">{inside}</{tag}>'

    def links(low: int, high: int) -> str:
        items = [f'<a href="/{i}">{words(1, 5)}</a>' for i in range(pick.randint(low, high))]
        return "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>" if pick.random() < 0.7 else " | ".join(items)

    def paragraphs(low: int, high: int, most: int = 90) -> str:
        return "".join(f"<p>{words(1 if pick.random() < 0.15 else 6, most)}</p>" for _ in range(pick.randint(low, high)))

    def around(kind: str) -> str:
        text = words(2, 40)
        inside = {
            "menu": lambda: links(3, 12),
            "header": lambda: pick.choice([f"<h1>{words(1, 4)}</h1>", f"<a href='/'>{words(1, 3)}</a>", f"<p>{words(2, 9)}</p>"]) + (links(2, 6) if pick.random() < 0.4 else ""),
            "footer": lambda: pick.choice([f"<p>© 2024 {words(1, 12)}</p>", f"© {words(1, 9)}", text]) + (links(2, 9) if pick.random() < 0.5 else ""),
            "side": lambda: f"<h3>{words(1, 4)}</h3>" + pick.choice([links(2, 8), paragraphs(1, 3, 40)]),
            "notice": lambda: pick.choice([text, f"<p>{text}</p>"]) + pick.choice(["", "<button>ok</button>"]),
            "advert": lambda: pick.choice([text, f"<p>{text}</p>", f"<a href='//x'>{words(2, 12)}</a>"]),
            "form": lambda: f"<label>{words(1, 6)}</label><input><p>{words(2, 20)}</p><button>{words(1, 2)}</button>",
            "comments": lambda: f"<h3>{words(1, 3)}</h3>" + "".join(f'<div class="{pick.choice(["comment", "reply", "c"])}"><b>{words(1, 2)}</b>{paragraphs(1, 2, 60)}</div>' for _ in range(pick.randint(1, 6))),
            "share": lambda: links(2, 5),
        }[kind]()
        return box(kind, inside, False)

    def odd_part() -> str:
        """A part of the article that looks like something else: a list of links, or a paragraph in a box with any name."""
        if pick.random() < 0.5:
            return "<ul>" + "".join(f'<li><a href="/{i}">{words(1, 8)}</a></li>' for i in range(pick.randint(2, 5))) + "</ul>"
        return f'<div class="{pick.choice(NAMES["notice"].split())}">{paragraphs(1, 2)}</div>'

    bare = pick.random() < 0.1  # the article's blocks stand among the others, without a box
    parts = [f"<h1>{words(2, 12)}</h1>"] if not bare or pick.random() < 0.5 else []
    for _ in range(pick.choice([1, 2, 4, 8, 16])):
        parts.append(
            pick.choices(
                [
                    lambda: paragraphs(1, 3), lambda: f"<h2>{words(1, 7)}</h2>" + paragraphs(1, 2), lambda: f"<ul><li>{words(2, 20)}</li><li>{words(2, 20)}</li></ul>",
                    lambda: f"<blockquote>{words(5, 40)}</blockquote>", lambda: f"<p><b>{words(2, 15)}<br>{words(2, 30)}<p>{words(3, 50)}</p>", lambda: f"<table><tr><td>{words(1, 5)}</td><td>{words(1, 5)}</td></tr></table>",
                    lambda: f"<figure><figcaption>{words(2, 12)}</figcaption></figure>", lambda: f"<div>{paragraphs(1, 2)}</div>", lambda: f"<p>{words(3, 20)} <a href='/'>{words(1, 5)}</a> {words(3, 20)}</p>", odd_part,
                ],
                [8, 3, 2, 1, 2, 1, 1, 1, 2, 1],
            )[0]()
        )
        if pick.random() < 0.08 and not bare:
            parts.append(around(pick.choice(["advert", "share", "side", "form", "notice"])))
    if pick.random() < 0.15 and not bare:
        parts.append(around("comments"))
    before = [around(k) for k in ("notice", "header", "menu", "advert", "form") if pick.random() < 0.5]
    after = [around(k) for k in ("advert", "share", "side", "comments", "form", "notice") if pick.random() < 0.4] + [around("footer")] * (pick.random() < 0.8)
    pick.shuffle(before)
    side = [around("side")] * (pick.random() < 0.3)
    if bare and pick.random() < 0.5:
        before, side, after = [], [], []
    article = re.sub(r"<(\w+)(?=[ >])", r'<\1 data-main="1"', "".join(parts)) if bare else box("article", "".join(parts), True)
    body = "".join([*before, *side, article, *after])
    return f"<html><head><title>{words(2, 8)}</title></head><body data-main=\"0\">{'<div>' * (w := pick.randint(0, 2))}{body}{'</div>' * w}</body></html>"
