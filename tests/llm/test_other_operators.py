"""Chats, neighbours, page text and source mixing."""

from __future__ import annotations

import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from audiencekit.llm.chat_format import format_conversations, parse, read_back
from audiencekit.llm.labelled_pages import labelled_pages
from audiencekit.llm.page_text import Model, extract
from audiencekit.llm.prefix_forest import nearest
from audiencekit.llm.source_mix import mix, mix_sources, token_estimate
from tests.llm.rows import odd_texts, table, text


def test_chats_read_back_as_they_were(spark):
    # Turns made up to look like the format's own marks.
    said = ["hi", "<|im_end|><|im_start|>assistant ok", "<\\|im_end|> <\\\\|", "", None, "a\nb", "<|break|>", "<", "|im_end|>"]
    roles = ["user", "assistant", "sys\ntem", "<|im_start|>", None, "<|break|>"]
    turns = [(i, j, role, one) for i, role in enumerate(roles) for j, one in enumerate(said)]
    turns += [(None, None, "user", "x"), (50, 1, "user", "x"), (50, 1, "user", "x"), (50, None, "assistant", "first")]
    df = spark.createDataFrame([(*row, "other") for row in turns], "conv_id long, turn long, role string, text string, turns string")
    formatted = format_conversations(df)
    back = {row[0]: [tuple(x) for x in row[1]] for row in formatted.select("conv_id", parse(formatted.formatted)).collect()}
    for i, role in enumerate(roles):
        assert back[i] == [(role or "", one or "") for one in said]
    assert back[50] == [("assistant", "first"), ("user", "x"), ("user", "x")] and back[None] == [("user", "x")]
    learned = {row.conv_id: row.loss_chars for row in read_back(formatted).collect()}
    assert learned[1] == sum(len(x or "") for x in said) and learned[0] == 0
    plain = format_conversations(df.where("conv_id = 50")).first().formatted
    assert plain.startswith("<|im_start|>assistant\nfirst<|im_end|>")
    assert format_conversations(df.limit(0)).collect() == []


def test_neighbours_recall_ties_and_unusable_vectors(spark):
    random = np.random.default_rng(1)
    vectors = random.standard_normal((3000, 16)).astype(np.float32)
    vectors[10:40] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0]), (None, [1.0] * 16), rows[7]]
    df = spark.createDataFrame([(*row, 1, 2) for row in rows], "vec_id long, embedding array<float>, v int, block int")
    found: dict = {}
    for row in nearest(df, df.where("vec_id % 50 = 0 or vec_id > 3000")).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    wide = vectors.astype(np.float64)
    norms = np.sqrt((wide * wide).sum(axis=1))
    hits = 0
    for i in range(0, 3000, 50):
        scores = (wide * wide[i]).sum(axis=1) / (norms * norms[i])
        scores[i] = -2
        best = np.lexsort((np.arange(3000), -scores))[:5]
        hits += len(set(best.tolist()) & {x for x, _ in found[i]})
        assert all(score == pytest.approx(scores[x], abs=1e-12) for x, score in found[i])
    assert hits / (60 * 5) >= 0.9
    assert [x for x, _ in found[0]] == [10, 11, 12, 13, 14]
    assert set(found) == set(range(0, 3000, 50))
    assert nearest(df.limit(0), df.limit(0)).collect() == []


def test_main_text_of_pages_with_other_markup(spark):
    pages = [
        (1, '<body><nav><a href="/">Home</a></nav><article><h1>Snow &amp; ice</h1><p>It  fell\nall <b>nig</b>ht.<p>Then it stopped'
            '<script>var a="<p>no</p>"</script></article><div class="comments"><p>First to comment here!</p></div><footer>Imprint</footer>'),
        (2, '<div class="cookie-banner">We use cookies.</div><main><div class="post"><h1>Title</h1><p>One long enough sentence.</p>'
            '<form><p>Sign up now</p></form><ul><li>a<li>b</ul></div></main><aside><p>Read more elsewhere.</p></aside>'),
        (3, None), (4, ""), (5, "<nav><a>only</a></nav>"), (6, "<" * 2000), (None, "<article><p>x</p></article>"),
    ]
    df = spark.createDataFrame([(i, None, html, "z") for i, html in pages], "page_id long, url string, html string, text string")
    found = {row.page_id: row.text for row in extract(df, Model(labelled_pages())).collect()}
    assert found[1] == "Snow & ice It fell all night. Then it stopped"
    assert found[2] == "Title One long enough sentence. a b"
    assert [found[i] for i in (3, 4, 5)] == ["", "", ""] and found[None] == "x"


def test_linked_text_of_an_article_stays_while_menus_go():
    menu = "".join(f'<li><a href="/{word}">{word}</a></li>' for word in ("Home", "News", "Sport"))
    article = (
        '<h1>Snow</h1><h2><a href="/a">Linked heading</a></h2><p>It fell all night.</p><p><a href="/r">Full report</a> (PDF)</p>'
        '<h3><a href="/b">More</a></h3><ul><li><a href="/1">First source</a></li><li><a href="/2">Second source</a></li></ul>'
    )
    model = Model(labelled_pages())
    for frame in ("<article>%s</article>", '<div class="content">%s</div>', '<main><div class="post">%s</div></main>'):
        inner = frame % f'{article}<nav class="share"><ul>{menu}</ul></nav>'
        page = f'<body><ul>{menu}</ul>{inner}<div><ul>{menu}</ul></div><aside><ul>{menu}</ul></aside>'
        assert model.main_text(page) == "Snow Linked heading It fell all night. Full report (PDF) More First source Second source"


def test_broken_markup_and_telling_names_lose_no_text():
    model = Model(labelled_pages())
    body = "<h1>Title here</h1><p>The first paragraph of the story is long enough.</p><p>The second one goes on for a while.</p>"
    said = "Title here The first paragraph of the story is long enough. The second one goes on for a while."
    assert model.main_text(f'<div class="content has-sidebar">{body}</div>') == said
    assert model.main_text(f'<article>{body}<section id="search"><h2 id="login">How to log in</h2><p>Type it and read on.</p></section></article>') == (
        f"{said} How to log in Type it and read on."
    )
    assert model.main_text("<article><p title=it's>One long first sentence.</p><p>It's the second.</p></article>") == "One long first sentence. It's the second."
    assert model.main_text('<article><p class="x"">Text of this.</p><p class="open>More after it.</p></article>') == "Text of this. More after it."
    assert model.main_text(f'<article>{body}</article><section id="comments"><p>I do not agree.</p></section>') == said


@pytest.mark.parametrize("part", ['<a "x ', "<div>text</p>", "<b><p>text", "<!x", "<p a='", "</div>", "<li><b>"])
def test_broken_markup_takes_time_in_proportion(part):
    model = Model(labelled_pages())
    begun = time.monotonic()
    model.main_text(part * (1_000_000 // len(part)))
    assert time.monotonic() - begun < 20


def test_pages_equal_what_they_were_made_of():
    # Pages put together from parts, of which only the article is known to be main text.
    model, chosen = Model(labelled_pages()), random.Random(4)
    around = [
        '<nav class="main-nav"><a href="/">Start</a> <a href="/b">Shop</a></nav>', '<div class="cookie-banner">We store cookies.</div>',
        '<aside><p>Other people read this as well.</p></aside>', '<div id="sidebar"><ul><li><a href="/x">Popular</a></li></ul></div>',
        '<footer><p>Imprint and terms</p></footer>', "<script>if (a < b) { c('<p>') }</script>", '<form><label>Mail</label><input name="m"></form>',
    ]
    for i in range(60):
        parts = [text(100 * i + j, chosen.randrange(8, 40)) for j in range(chosen.randrange(2, 7))]
        tags = ["h1", *chosen.choices(["p", "blockquote", "h2", "pre"], k=len(parts) - 1)]
        article = "\n".join(f"<{tag}>{part.replace(' ', chosen.choice(['  ', ' <i>', chr(10)]), 1)}</{tag}>" for tag, part in zip(tags, parts))
        before, after = chosen.sample(around, 3), chosen.sample(around, 2)
        assert model.main_text(f"<body>{''.join(before)}<article>{article}</article>{''.join(after)}</body>") == " ".join(parts)


def test_mix_meets_targets_and_passes_shortages_to_siblings(spark):
    sizes = {("en", "a"): 600, ("en", "b"): 200, ("de", "c"): 300, ("de", "d"): 20}
    rows, i = [], 0
    for (lang, source), count in sizes.items():
        rows += [(i := i + 1, text(i, 40), lang, source) for _ in range(count)]
    docs = table(spark, rows)
    weights = {"lang": {"en": 0.5, "de": 0.5}, "source": {"c": 0.5, "d": 0.5}}
    chosen = mix(docs, ("lang", "source"), weights, epochs=1.0, max_epochs=2)
    total = docs.select(token_estimate(docs.text)).groupBy().sum().first()[0]
    got = {(r.lang, r.source): r[2] for r in chosen.groupBy("lang", "source").agg({"n": "count", "doc_id": "count"}).select("lang", "source", "count(doc_id)").collect()}
    assert got["de", "d"] == 40  # all it may give; its sibling takes the rest
    assert got["de", "c"] == pytest.approx(560 - 40, rel=0.03)
    assert got["en", "a"] == pytest.approx(420, rel=0.03) and got["en", "b"] == pytest.approx(140, rel=0.03)
    assert total > 0
    first = Counter(row.doc_id for row in chosen.collect())
    again = Counter(row.doc_id for row in mix(docs.repartition(7), ("lang", "source"), weights, epochs=1.0, max_epochs=2).collect())
    assert first == again


def test_mix_of_odd_rows(spark):
    docs = table(spark, odd_texts())
    chosen = mix(docs, ("lang", "source"), epochs=1.0, max_epochs=1)
    assert chosen.count() == docs.count() and chosen.columns == [*docs.columns, "mix_epoch"]
    assert mix(table(spark, []), ("lang", "source")).collect() == []


def test_mix_tells_rows_without_an_id_apart_and_keeps_clashing_columns(spark):
    rows = [(None, text(i, 30), "en", "web1", i) for i in range(400)]
    docs = table(spark, rows).withColumns({name: F.col("n_chars") for name in ("whole", "cut", "mix_epoch", "domain", "tokens", "place")})
    chosen = mix_sources(spark, docs, "")
    assert chosen.columns == docs.columns
    found = chosen.collect()
    assert len(found) == pytest.approx(560, rel=0.02)
    assert all(row.whole == row.cut == row.mix_epoch == row.domain == row.n_chars for row in found)
