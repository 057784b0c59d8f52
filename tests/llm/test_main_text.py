"""Main text of pages made up for the test."""

from __future__ import annotations

from hushline.llm import main_text

TEXT = "A long sentence of the article, with commas, that goes on and on for a while. " * 3
PAGE = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=/>Home</a></nav><{0}><h1>Fish &amp; chips</h1>"
        "<p>" + TEXT + "<br><p>More <b>" + TEXT + "<div class=comments><p>" + TEXT + "</div></{1}><aside>Buy now.</aside><footer>(c)</footer></body></html>")
WANTED = "\n\n".join(["Fish & chips", TEXT.strip(), "More " + TEXT.strip()])


def test_articles_with_and_without_names(spark):
    named = [(i, PAGE.format("article", "article")) for i in range(20)]
    odd = [(100, PAGE.format("div class=x1", "div")), (101, None), (102, ""), (103, "<div>" * 2000)]
    pages = spark.createDataFrame([*named, *odd], "page_id long, html string")
    found = {r.page_id: r.text for r in main_text.main_text(pages, main_text.train(pages), keep=("page_id",)).collect()}
    assert found == {i: WANTED for i in [*range(20), 100]} | {101: "", 102: "", 103: ""}
    assert main_text.main_text(pages.where("false"), None, keep=("page_id",)).count() == 0


def test_unclosed_elements_do_not_hide_what_follows():
    for odd in ('<svg class="icon"/>', "<svg><path d=''>", "<button>Share", "<select><option>One", "<object data=x>", "<canvas>", "<button>Share<p></p><button>Like</button>"):
        for page in (f"<article>{odd}<p>First.</p><p>Second.</p></article><p>Last.</p>", f"<div>{odd}</div><article><p>First.</p><p>Second.</p></article><svg></svg><p>Last.</p>"):
            assert [text for _, text in main_text.parse(page)[1]] == ["First.", "Second.", "Last."], page
    closed = "<p>First.</p><button><div>Menu</div></button><svg><title/><text>Icon</text></svg><object><object>a</object>b</object><p>Last.</p><script>var a = '<p>';"
    assert [text for _, text in main_text.parse(closed)[1]] == ["First.", "Last."]


def test_short_parts_are_removed_from_articles(spark):
    short = "<div class=ad>Ad</div><div class=share>Share</div><nav>Menu</nav><ul class=menu><li>A<li>B</ul>"
    pages = spark.createDataFrame([(i, PAGE.format("article", "article").replace("<br>", "<br>" + short * (i % 2) + "<p>Yes." * (i % 3 == 0))) for i in range(20)], "page_id long, html string")
    for model in (None, main_text.train(pages)):
        for r in main_text.main_text(pages, model, keep=("page_id",)).collect():
            assert r.text == (WANTED if r.page_id % 3 else WANTED.replace("\n\nMore", "\n\nYes.\n\nMore"))


def test_lone_quotes_leave_no_markup():
    for tag in ("<a title=Don't href=x>", '<a title=5" href=x>', "<a ' href=x>", '<a href="x" ">', '<a title="a > b" href=\'"\'>', "<a\nhref = 'x>y'>", "<a <b>"):
        assert main_text.parse(f"<p>One {tag}two</a> three.</p>")[1] == [(1, "One two three.")], tag
    assert [text for _, text in main_text.parse("<p>One</p><p>Two</p><p class='x")[1]] == ["One", "Two"]


def test_time_grows_with_the_page():
    from time import process_time
    for start, end in (("<b>", "</i>"), ("<i><div>" + "<b>", "</i>"), ("<b>", "</b>"), ("<p><b>", "</div>")):
        begin = process_time()
        main_text.parse(start * 60_000 + "text" + end * 60_000)
        assert process_time() - begin < 20


def test_pages_without_telling_names(spark):
    """Trained on pages that name their parts, the trees find articles on pages whose names say nothing."""
    import random
    words = random.Random(4)
    sentence = lambda: " ".join(words.choice("river stone garden window letter paper morning".split()) for _ in range(words.randint(8, 20))).capitalize() + ", and so on."

    def page(named: bool) -> tuple[str, str]:
        name = (lambda kind: f" class={kind}") if named else (lambda kind: f" class=c{words.randint(100, 999)}")
        blocks = [" ".join(sentence() for _ in range(words.randint(2, 5))) for _ in range(words.randint(2, 7))]
        links = "".join(f"<li><a href=/{i}>{words.choice(['Home', 'News', 'Sport', 'Contact us'])}</a></li>" for i in range(words.randint(4, 9)))
        html = (f"<body><div{name('menu')}><ul>{links}</ul></div><div{name('article')}>" + "".join(f"<p>{b}</p>" for b in blocks)
                + f"</div><div{name('sidebar')}><ul>{links}</ul></div><div{name('footer')}>(c) 2026 <a href=/x>Terms</a></div></body>")
        return html, "\n\n".join(blocks)

    named, plain = [page(True) for _ in range(60)], [page(False) for _ in range(40)]
    learned = spark.createDataFrame([(i, html) for i, (html, _) in enumerate(named)], "page_id long, html string")
    asked = spark.createDataFrame([(i, html) for i, (html, _) in enumerate(plain)], "page_id long, html string")
    found = {r.page_id: r.text for r in main_text.main_text(asked, main_text.train(learned), keep=("page_id",)).collect()}
    assert sum(found[i] == text for i, (_, text) in enumerate(plain)) >= 36
