from brezo.llm import main_text

PROSE = "A long sentence of the article, with enough words to be told from a menu or a list of links. " * 3

PAGE = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var x = "<p>no</p>";</script></head>
<body><header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies. {PROSE}</div>
<article><header><h2>Title &amp; more</h2></header><p>{PROSE}<br>next&nbsp;line
<p><b>Short.<p>x &lt; y</p><aside>Related</aside><form>Name <input></form>
<section id="comments"><p>{PROSE}</p></section></article>
<div class="sidebar">{PROSE}</div><footer>&copy; site</footer>"""


def test_article_only():
    assert main_text.main_text(PAGE).split("\n") == ["Title & more", PROSE + "next line", "Short.", "x < y"]


def test_without_article_elements_the_dense_region_is_chosen():
    links = "".join(f"<a href=/{i}>go {i}</a> " for i in range(40))
    page = f"<body><div>{links}</div><div><h1>Head</h1><p>{PROSE}</p><p>ok</p><p>{PROSE}</p></div><div>{links}</div>"
    assert main_text.main_text(page).split("\n") == ["Head", PROSE.strip(), "ok", PROSE.strip()]


def test_marked_wrappers_keep_their_article():
    for wrapper in ('<div class="content-sidebar-wrap"><main>{}</main></div>', '<div class="has-sidebar"><article>{}</article></div>'):
        page = "<body><nav>menu</nav>" + wrapper.format(f"<p>{PROSE}</p><p>ok</p>") + "<div class=footer>end</div>"
        assert main_text.main_text(page).split("\n") == [PROSE.strip(), "ok"]
    comments = f'<article><p>{PROSE}</p></article><div id="comments"><article><p>{PROSE} said a reader</p></article></div>'
    assert main_text.main_text(comments) == PROSE.strip()


def test_nested_elements_stay_hidden():
    page = f"""<article><p>{PROSE}</p><ul class="menu"><li>One<ul><li>Two</li></ul></li><li>Three</li></ul>
    <span class="comment">a <span>b</span> c</span><ul><li class="share">Send<li>Kept</ul><p>end</p></article>"""
    assert main_text.main_text(page).split("\n") == [PROSE.strip(), "Kept", "end"]


def test_paragraphs_that_are_divs():
    links = "".join(f"<a href=/{i}>go {i}</a> " for i in range(40))
    page = f"<body><div>{links}</div><div>{PROSE}</div><div>ok</div><div>{PROSE}</div><div>Short one.</div><div>{PROSE}</div>"
    assert main_text.main_text(page).split("\n") == [PROSE.strip(), "ok", PROSE.strip(), "Short one.", PROSE.strip()]


def test_odd_pages(spark):
    pages = [None, "", "plain text only", "<p>", "<article><p>cut of", "<nav>menu</nav>", "<div>" * 3000 + "deep", "</p></div>x"]
    table = spark.createDataFrame([(i or None, None, h, 1) for i, h in enumerate(pages)], "page_id long, url string, html string, text int")
    rows = sorted(main_text.extract_main_text(table).collect(), key=lambda r: r.page_id or 0)
    assert [r.text for r in rows] == ["", "", "plain text only", "", "cut of", "", "deep", "x"]
    assert [r.n_chars for r in rows] == [len(r.text) for r in rows]
    assert main_text.extract_main_text(table.limit(0)).count() == 0
