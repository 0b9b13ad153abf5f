"""Labelled pages to learn from: common layouts whose parts say whether they belong to the article.

``data-part`` marks an element and all below it, up to the next mark: ``main`` or ``other``. ``(a|b)`` stands
for one of the choices, ``$text`` for some paragraphs, ``$list`` for a list, ``$links`` for a list of links,
``$line`` for a short text and ``$words`` for one of any length. ``</>`` ends the innermost open element.
"""

from __future__ import annotations

import random
import re

#: Parts of pages. A part is named by ``$`` and its key.
PARTS = {
    "menu": '<(nav|div) class="(nav|navbar|menu|main-menu|navigation|topnav|)" data-part="other">$links</>',
    "top": '<(header|div) class="(header|site-header|masthead|top-bar|banner|branding)" data-part="other">'
    '<div class="(logo|site-title|brand)">$line</div>($menu||<p>$line</p>)</>',
    "bottom": '<(footer|div) class="(footer|site-footer|page-footer|bottom|copyright|colophon)" id="(footer|legal|bottom)" '
    'data-part="other">(<p>$words</p>|$words|$line|$links|$links<p>$line</p>)</>',
    "side": '<(aside|div|section) class="(sidebar|side|rail|widget-area|related|recommended|popular|trending|more-stories)" '
    'data-part="other">(<h2>$line</h2>|<h3>$line</h3>|)($links|<div class="widget">$words</div>|<p>$words</p>|$links<p>$line</p>)</>',
    "ad": '<(div|aside|section|p) class="(ad|ads|advert|advertisement|sponsored|promo|ad-slot|banner-ad)" data-part="other">'
    "($line|$words|$line)</>",
    "notice": '<(div|section|dialog) class="(cookie-notice|cookies|consent|gdpr|alert|notice|popup|modal|newsletter|subscribe|paywall)" '
    'data-part="other">(<p>$words</p>|$words|<h4>$line</h4><p>$words</p>)(<button>$line</button>|)</>',
    "comments": '<(section|div) (id|class)="(comments|comment-list|discussion|replies|responses|reader-comments)" data-part="other">'
    "(<h2>$line</h2>|<h3>$line</h3>|)$comment(|$comment|$comment$comment)</>",
    "comment": '<(div|article|li|p) class="(comment|reply|comment-body|)">($words|<p>$words</p>|<p>$words</p><p>$words</p>)</>',
    "form": '<form class="(search|login|contact|signup|comment-form|)" data-part="other"><label>$line</label><input>'
    "(<p>$words</p>|)<button>$line</button></form>",
    "share": '<(div|ul) class="(share|social|sharing|tags|tools|breadcrumbs|pagination)" data-part="other">$links</>',
    "more": "(<h2>$line</h2>$text|<blockquote><p>$words</p></blockquote>|$list|<figure><figcaption>$line</figcaption></figure>|"
    "<table><tr><th>$line</th><td>$line</td></tr></table>|<pre>$words</pre>|<div>$words</div>|)",
    "inside": "($ad|$share|$notice|$form|$side||||||)",
    "title": '<(h1|h1|h2) class="(title|entry-title|post-title|headline|||)">$line</>',
    "byline": '<(div|p|span) class="(byline|meta|entry-meta|date|author|)">$line</>',
    "story": "($title|$title$byline|<header>$title$byline</header>|)$text$more$inside$text$inside",
    "before": "($notice||)($top|$menu|$top$share|$menu$ad|)($ad|$form||)",
    "after": "($comments|$side|$ad|$form||)($comments|)",
}

#: Whole pages: semantic tags, boxes named by class, bare boxes, and pages that are all article.
LAYOUTS = [
    '$before<article data-part="main">$story</article>$after$bottom',
    '$before<main><article class="(post|story|entry|)" data-part="main">$story$after</article>$side</main>$bottom',
    '$before<(main|section) data-part="main">$story</>$after$bottom',
    '$before<div class="(container|wrapper|page|row)"><div class="(content|post|entry-content|article-body|story|post-content|main|text|prose)" '
    'data-part="main">$story</div>$after</div>$bottom',
    '$before<div><div data-part="main">$story</div>$after</div>$bottom',
]
#: Pages whose body is the article.
BARE_LAYOUTS = ["$before$story$after$bottom", "($title|)$text", "($title|)<p>$line</p><p>$line</p>", "$words"]


def _words(rng: random.Random, low: int, high: int) -> str:
    """A text of that many words; the words themselves tell nothing."""
    return "word " * rng.randint(low, high) + "word."


def _choose(layout: str, rng: random.Random) -> str:
    """Put in the named parts and take one of the choices each, until nothing is left to choose."""
    before = None
    while layout != before:
        before = layout
        layout = re.sub(r"\(([^()]*)\)", lambda m: rng.choice(m[1].split("|")), layout)
        if layout == before:
            layout = re.sub(r"\$(\w+)", lambda m: PARTS.get(m[1], m[0]), layout)
    return layout


def _close(page: str) -> str:
    """Give each ``</>`` the name of the element that it ends."""
    names: list[str] = []

    def named(match: re.Match) -> str:
        end, name = match.groups()
        if not end:
            if name != "input":
                names.append(name)
            return match[0]
        return f"</{names.pop()}>"

    return re.sub(r"<(/?)(\w*)[^>]*>", named, page)


def labelled_page(seed: int) -> str:
    """A page of one of the layouts; equal seeds give equal pages."""
    rng = random.Random(seed)

    def fill(match: re.Match) -> str:
        line = _words(rng, 1, 8)
        return {
            "line": line,
            "words": _words(rng, 4, rng.choice((20, 60, 150))),
            "text": "".join(f"<p>{_words(rng, 3, 150)}</p>" for _ in range(rng.randint(1, 6))),
            "list": "<ul>" + "".join(f"<li>{_words(rng, 2, 25)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>",
            "links": "<ul>" + "".join(f'<li><a href="/">{_words(rng, 1, 3)}</a></li>' for _ in range(rng.randint(2, 8))) + "</ul>",
        }[match[1]]

    bare = rng.random() < 0.2
    page = _close(_choose(rng.choice(BARE_LAYOUTS if bare else LAYOUTS), rng))
    page = f'<body data-part="main">{page}</body>' if bare else f"<body>{page}</body>"
    return re.sub(r"\$(line|words|text|list|links)", fill, page)
