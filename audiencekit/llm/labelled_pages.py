"""Pages that the main-text model is trained on, put together from the usual parts of web pages.

An element with the attribute `data-main` and all in it is main text, except below one with
`data-other`. The sentences are made up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

SENTENCES = [
    "The river rose by two metres overnight and the old bridge had to be closed.",
    "Nobody had expected the harvest to be this good after such a dry spring.",
    "She kept the letters in a box under the stairs for forty years.",
    "Most of the houses on the hill were built before the war.",
    "On the third day they reached the pass.",
    "It worked.",
]
LINKS = "".join(f'<li><a href="/{word}">{word}</a></li>' for word in ("Home", "News", "Sport", "About us", "Contact"))

BEFORE = [
    f"<nav><ul>{LINKS}</ul></nav>",
    f'<header><div class="logo">The Daily</div><div class="menu"><ul>{LINKS}</ul></div></header>',
    f'<div id="header"><h2>My site</h2><ul class="nav">{LINKS}</ul></div><div class="ad">Buy two lamps and get one free this week.</div>',
    '<div class="cookie-notice" role="dialog">We use cookies to improve this site. <button>Accept</button></div>'
    f'<div class="breadcrumbs"><a href="/">Home</a> &gt; <a href="/news">News</a></div><ul class="menu">{LINKS}</ul>',
]
AFTER = [
    "<footer>&copy; The Daily. All rights reserved.</footer>",
    '<section class="comments" id="comments"><h3>Comments</h3><div class="comment"><p>I do not agree with a word of this.</p></div>'
    '<div class="comment"><p>Well written, thank you for the story.</p></div></section><footer><p>Imprint</p></footer>',
    f'<aside class="sidebar"><h3>Most read</h3><ul>{LINKS}</ul><p>Our reporters travel far for these stories.</p></aside>'
    f'<div id="footer">Terms and privacy</div><div><p>More from our reporters on the road.</p><ul>{LINKS}</ul></div>',
    '<form class="newsletter"><label>Your mail</label><p>Get our letter every week.</p><button>Sign up</button></form>'
    f'<div class="related"><h3>Related</h3><ul>{LINKS}</ul></div><div class="advert banner">Cheap flights to the sun from nine.</div>',
]
INSIDE = [
    "",
    '<div class="ad" data-other>Sponsored: the best shoes for every road.</div>',
    f'<nav class="share" data-other><ul>{LINKS}</ul></nav><aside data-other><p>Read also what came before.</p></aside>',
    '<form data-other><p>Tell us what you think.</p><button>Send</button></form>',
]


def _bodies() -> Iterator[str]:
    one, two, three, four, five, six = SENTENCES
    yield f"<h1>{five}</h1><p>{one} {two}</p>%s<p>{three} <b>{four}</b></p><p>{six}</p>"
    yield f"<h1>{two}</h1><h2>{five}</h2><p>{one} <a href='/x'>{three}</a> {four}</p>%s<ul><li>{five}</li><li>{six}</li></ul>"
    yield f"<h1>{six}</h1><p><b>{six}<br></p>%s<blockquote><p>{three}</p></blockquote><table><tr><td>{five}</td></tr></table>"
    yield f"<h1>{five}</h1>%s"
    yield (
        f"<h1>{five}</h1><h2><a href='/x'>{six}</a></h2><p>{one}</p>%s<p><a href='/y'>{four}</a> (PDF)</p><h3><a href='/z'>{five}</a></h3>"
        f"<p><a href='/v'>{two}</a></p><ul><li><a href='/a'>{three}</a></li><li><a href='/b'>{one}</a> {six}</li></ul><ol><li><a href='/c'>{two}</a></li></ol>"
    )


def labelled_pages() -> Iterator[str]:
    """Every combination of parts, with the main text in an element of several kinds."""
    frames = ["<article data-main>%s</article>", '<div class="content" data-main>%s</div>', '<main><div class="post" data-main>%s</div></main>', "<main data-main>%s</main>"]
    for before, after, inside, body, frame in product(BEFORE, AFTER, INSIDE, _bodies(), frames):
        yield f"<html><head><title>A page</title></head><body>{before}{frame % (body % inside)}{after}</body></html>"
