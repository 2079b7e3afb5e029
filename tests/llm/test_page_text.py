from barsmith.llm.page_text import extract_page_text, page_blocks
from tests.llm.samples import prose

import random

COLUMNS = "page_id long, url string, html string, text string"


def pages():
    """Made-up pages of one site whose boilerplate has no telling names, and of sites with one page."""
    rng = random.Random(2)
    rows = []
    slogans = [prose(rng, 8) for _ in range(3)]
    for i in range(60):
        story = [prose(rng, 30) for _ in range(3)]
        body = f"<div class=x{i}><span>{slogans[i % 3]}</span></div><div class=y>" + "".join(f"<p>{s}" for s in story) + "</div>"
        rows.append((i, f"https://News.example.com:8080/{i}", f"<html><body>{body}<div class=z>{slogans[0]}</div></body></html>", " ".join(story)))
    rows.append((100, "https://a.example.org/", "<nav><a>Home</a></nav><main><h1>A &amp; B</h1>one<br>two  <b>th</b>ree</main>", "A & B one two three"))
    rows.append((101, None, None, ""))
    rows.append((102, "no address", "", ""))
    rows.append((103, "https://b.example.org/", "<p>cut off <scr<!-- never closed", "cut off <scr"))
    return [*rows, rows[0]]


def test_boilerplate_goes_and_articles_stay(spark):
    docs = spark.createDataFrame([(i, u, h, "clash") for i, u, h, _ in pages()], COLUMNS)
    found = extract_page_text(docs).collect()
    assert sorted((r.row.page_id, r.text) for r in found) == sorted((i, text) for i, _, _, text in pages())
    assert found[0].row.text == "clash"


def test_articles_that_half_of_the_pages_copy_stay(spark):
    rng = random.Random(3)
    copied, *others = [". ".join(prose(rng, 12) for _ in range(6)) for _ in range(6)]
    stories = [copied] * 5 + others
    rows = []
    for host, story_tag in (("a", "div"), ("b", "article"), ("c", "main")):
        for i, story in enumerate(stories):
            page = f"<div class=top>Home. News. Sport</div><{story_tag}><p>{story}</p></{story_tag}><div class=end>All rights reserved</div>"
            rows.append((len(rows), f"https://{host}.example.com/{i}", page, story))
    rows += [(len(rows) + i, f"https://d.example.com/{i}", f"<article><p>{copied}</p></article>", copied) for i in range(10)]
    found = extract_page_text(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {r.row.page_id: r.text for r in found} == {i: text for i, _, _, text in rows}


def test_markup_that_is_no_article_text():
    page = """<!DOCTYPE html><head><title>t</title><style>p{}</style></head><body><header>top</header><form>f<p>g</p></form>
    <script>var a = "</p>";</script><article><header><h1>Title</h1></header><p>First &lt;line&gt;<p>Second<ul><li>x<li>y</ul>
    <div class="reader-comments">I agree</div><aside>more</aside></article><div id='cookie-notice'>ok?</div><footer>end</footer>"""
    assert [b.text for b in page_blocks(page)] == ["Title", "First <line>", "Second", "x", "y"]


def test_marked_elements_around_the_article_do_not_hide_it():
    def texts(page):
        return [b.text for b in page_blocks(page)]

    comments = '<div id="comments"><article>I agree</article></div>'
    assert texts(f'<div class="content-sidebar-wrap"><main>Story{comments}</main><aside>more</aside></div>') == ["Story"]
    assert texts('<div class="layout has-sidebar"><p>Story</p></div><div class="sidebar">more</div>') == ["Story"]
    assert texts(f'<div class="page sidebar"><nav>Home</nav><article>Story{comments}</article></div>') == ["Story"]
    assert texts('<main><h1>Title</h1><form class="search-widget"><article>Story</article></form></main>') == ["Title", "Story"]
    assert texts(f"<main>Story</main><aside><article>teaser</article></aside>{comments}") == ["Story"]
    assert texts('<body><form id="aspnetForm"><div class="menu">Home</div><div>Story</div></form></body>') == ["Story"]
    assert texts("<body><div>Story</div><form>Your name</form></body>") == ["Story"]


def test_ordinary_markup_loses_no_text():
    def texts(page):
        return [b.text for b in page_blocks(page)]

    assert texts('<main>One<svg class="i"/> two<svg-icon></svg-icon> three</main>') == ["One two", "three"]
    assert texts("<title-bar>Name</title-bar><main>Story</main>") == ["Name", "Story"]
    inside = '<p class="share-price">Up</p><section class="related-work">Others</section><div class="widget-review">Good</div>'
    dropped = '<div class="share-buttons">Post</div><div class="related-articles">More</div><div class="reader-comments">I agree</div>'
    assert texts(f"<main>{inside}{dropped}</main>") == ["Up", "Others", "Good"]


def test_the_tree_judges_doubtful_names_within_articles(spark):
    rng = random.Random(4)
    rows = []
    for i in range(6):
        price, story = prose(rng, 9), prose(rng, 20)
        page = f'<main><p class="share-price">{price}</p><p>{story}</p><p class="share-hint">Tell your friends</p></main>'
        rows.append((i, "https://a.example.com/", page, f"{price} {story}"))
    found = extract_page_text(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {r.row.page_id: r.text for r in found} == {i: text for i, _, _, text in rows}


def test_two_pages_are_enough_to_tell_a_menu(spark):
    rows = [(i, "https://a.example.com/", f"<div>Home. News</div><p>{story}</p>", story) for i, story in enumerate(["One tale", "Another"])]
    found = extract_page_text(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {r.row.page_id: r.text for r in found} == {0: "One tale", 1: "Another"}


def test_no_pages(spark):
    assert extract_page_text(spark.createDataFrame([], COLUMNS)).collect() == []
