"""Tests for main-text extraction on synthetic and sample HTML pages."""

import html
import re

import pyarrow.parquet as pq

from reelhouse.llm.main_text import extract_main_text
from reelhouse.llm.queries import page_texts
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import get_executed_plan, add_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
PROSE = " ".join(
    [
        "It was the end of a long day, and the ferry was late for the last of the crossings."
    ]
    * 3
)
UNRELATED_PROSE = " ".join(
    [
        "This is said by someone else and it is not a part of the story that you came for."
    ]
    * 3
)
ARTICLE_HTML = f"<h1>Title</h1><p>{PROSE}</p><p>{PROSE}</p>"
NAV_LINKS_HTML = (
    "<ul><li><a href='/a'>Home</a><li><a href='/b?x=>'>All the news of the day</a></ul>"
)
KEYWORDS = "cheap ferry tickets harbour deals " * 8


def extract_lines(spark, *pages: str | None) -> list[list[str]]:
    pages_df = spark.createDataFrame(
        [(page_id, None, page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    return [
        text.split("\n")
        for _, text in collect_sorted_rows(
            extract_main_text(pages_df), "page_id", "text"
        )
    ]


def test_removes_prose_marked_up_as_boilerplate(spark):
    page = f"""<html><head><title>Site</title><style>p {{}}</style></head><body class="has-sidebar">
        <header><h1>Site</h1>{NAV_LINKS_HTML}</header><div id="cookieBanner">{PROSE}</div><div>{PROSE}</div>
        <main><article><header><h1>Late ferry</h1></header><p>{PROSE}<div class="ad-slot">{PROSE}</div><p>Short.</p>
        <script>document.write("<p>{PROSE}</p>")</script><!-- <p>{PROSE} --><form><p>{PROSE}</form>
        <ul><li>One<li>Two</ul><p hidden>{PROSE}</p><h2>More to read</h2>{NAV_LINKS_HTML}<p>The end.<button>Share</button></p>
        <section class="comments"><article><p>{PROSE}</article></section></article></main>
        <aside>{PROSE}</aside><footer>{PROSE}</footer>"""
    assert extract_lines(spark, page) == [
        ["Late ferry", PROSE, "Short.", "One", "Two", "The end."]
    ]


def test_short_blocks_without_markup_hints_inherit_label_from_nearest_classified_neighbours(
    spark,
):
    body = f"<h2>Title</h2><div>{PROSE}</div><div>Yes.</div><div>{PROSE}</div>"
    flat_page = f"{NAV_LINKS_HTML}<div>Log in</div>{NAV_LINKS_HTML}{body}{NAV_LINKS_HTML}<div>© 2020"
    container = f"<div><div>First.</div><div>{PROSE}</div><div>Last.</div></div>"
    nested_page = f"<div>{NAV_LINKS_HTML}<p>Menu</div>{container}<div><p>Imprint</div>"
    assert extract_lines(spark, flat_page, nested_page) == [
        ["Title", PROSE, "Yes.", PROSE],
        ["First.", PROSE, "Last."],
    ]


def test_classifies_blocks_by_length_stop_words_and_link_density(spark):
    blocks = [
        KEYWORDS,
        "It is on the way.",
        f"<a href=x>{PROSE}</a>",
        f"{PROSE} <a href=x>More</a>",
    ]
    pages = [
        f"<div>{PROSE}</div>{NAV_LINKS_HTML}<div>{block}</div>{NAV_LINKS_HTML}"
        for block in blocks
    ]
    assert extract_lines(spark, *pages) == [
        [PROSE],
        [PROSE],
        [PROSE],
        [PROSE, f"{PROSE} More"],
    ]


def test_title_identifies_article_among_generic_containers(spark):
    article = f"<div class=b2><h1>Title</h1><p>{PROSE}<p>{PROSE}</div>"
    nested_page = f"<form><div class=b1>{article}<div class=b3><h3>Ann wrote</h3><p>{PROSE}</div></div></form>"
    multipart_page = f"<div class=content><h1>Title</h1>{f'<div class=post-part>{PROSE}</div>' * 2}</div>"
    assert (
        extract_lines(spark, nested_page, multipart_page)
        == [["Title", PROSE, PROSE]] * 2
    )


def test_site_name_heading_does_not_select_whole_page(spark):
    article = f"<h2>Title</h2>{f'<p>{PROSE}' * 3}"
    trailing_block = f"<div class=c>{PROSE}</div>"
    site_header = "<div class=a><h1>Site</h1></div>"
    pages = [
        f"<div>{site_header}<{tag}>{article}</{tag}>{trailing_block}</div>"
        for tag in ("article", "section")
    ]
    separate_title_page = f"<div><h1>Title</h1><div class=entry-content>{f'<p>{PROSE}' * 3}</div>{trailing_block}</div>"
    assert (
        extract_lines(spark, *pages, separate_title_page)
        == [["Title", PROSE, PROSE, PROSE]] * 3
    )


def test_keeps_article_and_headings_with_boilerplate_keywords_in_class_names(spark):
    article = "<article class='has-comments'><h1>Title</h1><h2 class=part-header>Part</h2><p>Short.</article>"
    assert extract_lines(spark, f"{article}<div id=comments>{PROSE}</div>") == [
        ["Title", "Part", "Short."]
    ]


def test_removes_comments_even_if_unlabelled_or_longer_than_article(spark):
    comments = "".join(
        f"<div id=x{i}><b>Ann</b><p>{UNRELATED_PROSE}</div>" for i in range(8)
    )
    pages = [
        f"<div class=a>{ARTICLE_HTML}</div><div class=b>{comments}</div>",
        f"<div class=a>{ARTICLE_HTML}{comments}</div>",
        f"<article>{ARTICLE_HTML}<section><h2>Comments</h2><p>{UNRELATED_PROSE}</section></article>",
        f"<div>{ARTICLE_HTML}<h3>1 Kommentar</h3><div>{UNRELATED_PROSE}</div></div>",
        f"<main>{ARTICLE_HTML}<article><h4>Ann</h4><p>{UNRELATED_PROSE}</article></main>",
        f"<div class='page with-sidebar'>{ARTICLE_HTML}</div><div id=commentlist>{f'<p>{UNRELATED_PROSE}' * 9}</div>",
    ]
    assert extract_lines(spark, *pages) == [["Title", PROSE, PROSE]] * len(pages)


def test_finds_article_in_plain_divs_tables_and_wrappers(spark):
    h2_article = ARTICLE_HTML.replace("h1", "h2")
    teaser = (
        f"<article class=more><h3><a href=x>Next</a></h3><p>{UNRELATED_PROSE}</article>"
    )
    pages = [
        f"<div>{UNRELATED_PROSE}</div><div>{ARTICLE_HTML}</div><div><h3>About</h3><p>{UNRELATED_PROSE}</div>",
        f"<table><tr><td>{NAV_LINKS_HTML}<p>{UNRELATED_PROSE}<td>{ARTICLE_HTML}</table>",
        f"<main><article>{h2_article}</article>{teaser * 3}</main>",
        f"<form>{NAV_LINKS_HTML}<div class=post>{h2_article}</div><div class=sitefooter>{UNRELATED_PROSE}</div></form>",
        f"<div><h1>Site</h1><p>{UNRELATED_PROSE}<p>{UNRELATED_PROSE[:90]}</div><article>{h2_article}</article>",
        f"<article><header><h2>Title</h2></header><p>{PROSE}<p>{PROSE}</article>",
        f"<div><a href=x>A link left open</div><article>{ARTICLE_HTML}</article>",
        f"<article>{ARTICLE_HTML}<div aria-hidden=true>{UNRELATED_PROSE}</div><video>No video.</video></article>",
    ]
    assert extract_lines(spark, *pages) == [["Title", PROSE, PROSE]] * len(pages)


def test_keeps_lead_paragraph_and_all_article_sections(spark):
    lead = f"<div class=a><h1>Title</h1><p>{PROSE}</div>"
    pages = [
        f"<div>{lead}<div class=b>{f'<p>{PROSE}' * 4}</div></div>",
        lead + f"<div class=b><p>{PROSE}</div>" * 4,
    ]
    assert extract_lines(spark, *pages) == [["Title", *[PROSE] * 5]] * 2
    steps_page = f"<article>{ARTICLE_HTML}{'<div class=a><b>Step</b><p>Row.</div>' * 2}<p>{PROSE}</article>"
    assert extract_lines(spark, steps_page) == [
        ["Title", PROSE, PROSE, "Step", "Row.", "Step", "Row.", PROSE]
    ]


def test_extracts_full_article_split_40_60_across_containers(spark):
    continuation = f"<p>{PROSE}</p>" * 3
    pages = [
        f"<div><div class=a>{ARTICLE_HTML}</div><div class=b>{continuation}</div></div>",
        f"<article>{ARTICLE_HTML}</article><div>{continuation}</div>",
        f"<article>{ARTICLE_HTML}</article>{continuation}",
        f"<main><div><article>{ARTICLE_HTML}</article></div></main><div class=ad>{UNRELATED_PROSE}</div>{NAV_LINKS_HTML}<div>{continuation}</div>",
        f"<div class=a>{ARTICLE_HTML}</div>"
        + "".join(f"<div class={css_class}>{PROSE}</div>" for css_class in "bcd"),
        f"<main>{ARTICLE_HTML}{f'<article><p>{PROSE}</article>' * 3}</main>",
        f"<div>{ARTICLE_HTML}</div><div><div class=entry-content>{continuation}</div></div>",
    ]
    assert extract_lines(spark, *pages) == [["Title", *[PROSE] * 5]] * len(pages)


def test_both_classification_passes_apply_outside_title_container(spark):
    expected_by_suffix = {
        f"<div><p>{PROSE}</div>": [PROSE],
        f"<div><h2>Part</h2><p>{PROSE}<p>Short.</div>": ["Part", PROSE, "Short."],
        f"<div><h3>Part</h3><p>{PROSE}</div>" * 3: ["Part", PROSE] * 3,
        "<div><h2>Fares</h2><ul><li>One<li>Two</ul></div>": ["Fares", "One", "Two"],
        f"<div><p>{PROSE}</div>{NAV_LINKS_HTML}<p>{KEYWORDS}</p>{NAV_LINKS_HTML}<div>Log in</div>": [
            PROSE
        ],
        "© 2020": [],
    }
    pages = [
        f"<body><article>{ARTICLE_HTML}</article>{suffix}"
        for suffix in expected_by_suffix
    ]
    assert extract_lines(spark, *pages) == [
        ["Title", PROSE, PROSE, *lines] for lines in expected_by_suffix.values()
    ]
    assert extract_lines(
        spark, f"<div><p>{PROSE}</div><article>{ARTICLE_HTML}</article>"
    ) == [[PROSE, "Title", PROSE, PROSE]]


def test_classifies_trailing_article_blocks_by_length_and_stop_words(spark):
    expected_by_suffix = {
        f"<div>{KEYWORDS}": [],
        "<div>Log in": [],
        f"<div>{PROSE}": [PROSE],
        "<pre>x = 1": ["x = 1"],
    }
    pages = [
        f"<article>{ARTICLE_HTML}{NAV_LINKS_HTML}{suffix}</article>"
        for suffix in expected_by_suffix
    ]
    assert extract_lines(spark, *pages) == [
        ["Title", PROSE, PROSE, *lines] for lines in expected_by_suffix.values()
    ]


def test_keeps_heading_after_ad_and_trailing_div_matching_article_markup(spark):
    ad_page = f"{NAV_LINKS_HTML}<article><div><div class=ad>{UNRELATED_PROSE}</div><h2>Title</h2></div><p>{PROSE}</article>"
    trailing_div_page = (
        f"<article>{ARTICLE_HTML}<div>{PROSE}</div></article><div>{PROSE}</div>"
    )
    assert extract_lines(spark, ad_page, trailing_div_page) == [
        ["Title", PROSE],
        ["Title", *[PROSE] * 4],
    ]


def test_keeps_article_content_with_links_or_boilerplate_like_attributes(spark):
    page = f"""<article><h1><a href=/x>Title</a></h1><p>{PROSE}<h2 id=social-life><a href="#social-life">Part</a></h2>
        <p>See <a href=x>the report of the harbour board</a>.<pre>x = 1 <span class=comment># one</span></pre>
        <p>{PROSE}<p>Also: <a href=x>Why are all ferries late?</a></article>"""
    expected = [
        "Title",
        PROSE,
        "Part",
        "See the report of the harbour board.",
        "x = 1 # one",
        PROSE,
    ]
    assert extract_lines(spark, page) == [expected]


def test_decodes_html_entities_and_normalizes_whitespace(spark):
    page = "<ARTICLE><P> a&amp;b &lt;p&gt;&#x1F600;&eacute;\n\t<b>bo</b>ld<br>1 < 2&nbsp;&amp;lt; <p>next"
    assert extract_lines(spark, page) == [["a&b <p>😀é bold 1 < 2 &lt;", "next"]]


def test_handles_empty_malformed_and_huge_pages(spark):
    degenerate_pages = [
        None,
        "",
        "<",
        "<p",
        "<!-- open",
        "<script>open",
        "</p></div>",
        NAV_LINKS_HTML,
    ]
    assert extract_lines(spark, *degenerate_pages) == [
        [""],
        [""],
        ["<"],
        [""],
        [""],
        [""],
        [""],
        [""],
    ]
    huge_pages = [
        "<article>" + "<p>Line." * 50_000,
        "<div>" * 20_000 + "Deep.",
        "Text" + "<a b='" * 50_000,
    ]
    assert extract_lines(spark, *huge_pages) == [
        ["Line."] * 50_000,
        ["Deep."],
        ["Text"],
    ]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    pages_df = add_conflicting_columns(
        spark.createDataFrame([(None, None, "Plain.")] * 2, PAGES_SCHEMA),
        "text",
        "b",
        "start",
    )
    result_df = extract_main_text(pages_df)
    assert (
        result_df.columns == pages_df.columns
        and collect_sorted_rows(result_df, "text", "blocks") == [("Plain.", "x")] * 2
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages_without_shuffle(spark, sample_data):
    expected = []
    for page in (
        pq.read_table(f"{sample_data}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    result_df = page_texts(spark, sample_data)
    assert collect_sorted_rows(
        result_df
    ) == expected and "Exchange" not in get_executed_plan(result_df)
