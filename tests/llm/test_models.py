"""Learned operators: held-out accuracy on the documents, and odd rows."""

import itertools
import random
import time

import pytest
from pyspark.sql import functions as F

from dispatchlake.llm.html_text import extract_main_text, main_text
from dispatchlake.llm.language import has_letter, identify_languages
from dispatchlake.llm.licenses import TEMPLATES, LicenceScanner
from dispatchlake.llm.quality_model import score_quality
from dispatchlake.llm.quality_rules import apply_quality_rules, learn_decision_list
from dispatchlake.llm.staging import in_fold
from dispatchlake.llm.toxicity import CLAUSE, STEPS, Grammar, learned_insults, score_toxicity


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return [spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels")]


def accuracy(scored, labels, label, held, threshold):
    """Share of each label value that is predicted right on the held-out rows."""
    hit = ((F.col("score") >= threshold).cast("int") == F.col(label)).cast("double")
    rows = scored.filter(held).join(labels, "doc_id").groupBy(label).agg(F.avg(hit)).collect()
    return {r[0]: r[1] for r in rows}


def test_toxicity_of_unseen_labels(tables):
    docs, labels = tables
    held = in_fold(F.col("doc_id"), 5, 0)
    right = accuracy(score_toxicity(docs, labels, ~held), labels, "toxic", held, 0.5)
    assert right[0] > 0.98 and right[1] > 0.8


def test_quality_of_unseen_labels(tables):
    docs, labels = tables
    held = in_fold(F.col("doc_id"), 4, 2)
    right = accuracy(score_quality(docs, labels, ~held), labels, "quality", held, 0.7)
    assert right[0] > 0.95 and right[1] > 0.98


def test_language_of_unseen_texts(tables):
    docs, _ = tables
    held = in_fold(F.col("doc_id"), 3, 1)
    found = identify_languages(docs, ~held).filter(held).join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.98


def test_a_text_in_two_languages_is_a_mixture(spark, tables):
    docs, _ = tables
    en, fr = (docs.filter((F.col("lang") == x) & (F.length("text") > 2000)).orderBy("doc_id").first().text[:2000] for x in ("en", "fr"))
    rows = docs.select("doc_id", "text", "lang").unionByName(spark.createDataFrame([(-1, en + " " + fr, None)], "doc_id bigint, text string, lang string"))
    mixture = identify_languages(rows, F.lit(True)).filter("doc_id = -1").first().mixture
    assert set(mixture) == {"en", "fr"} and min(mixture.values()) > 0.3


def test_learned_rules_drop_bad_texts(tables):
    docs, labels = tables
    rows = apply_quality_rules(docs, labels).join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("double"))).collect()
    kept = dict(map(tuple, rows))
    assert kept[0] < 0.05 and kept[1] > 0.95


def test_decision_list_is_ordered_and_pruned():
    blank = dict.fromkeys(["repeat_share", "dup_lines", "upper_share", "word_length"], 0.0)
    rows = [blank | {"symbol_share": i % 10 / 10, "label": int(i % 10 < 7)} for i in range(300)]
    assert learn_decision_list(rows) == [[("symbol_share", ">", 0.6)]]
    assert learn_decision_list([]) == []


def test_clauses_are_composed():
    # Invented insults for the grammar's transducers.
    weigh = Grammar().weight
    plain, targeted = weigh("What a stupid idea."), weigh("You are stupid.")
    assert targeted > plain > weigh("This is not stupid.") > 0
    assert weigh("She said this was stupid") < targeted
    assert weigh("They kill time.") > weigh("Kill the process.") == 0
    assert weigh("You are kind. A stupid idea.") == plain and weigh(None) == 0


def test_the_composed_grammar_equals_its_transducers_in_turn():
    def in_turn(symbols):
        # All (written symbols, weight) of each machine, fed to the next one.
        outputs = {symbols: 1.0}
        for machine in STEPS:
            written = {}
            for text, weight in outputs.items():
                paths = [("", 1.0, 0)]
                for symbol in text:
                    paths = [(out + w, p * more, after) for out, p, state in paths for w, more, after in machine.arcs.get((state, symbol), ())]
                for out, p, state in paths:
                    if state in machine.ends:
                        written[out] = written.get(out, 0) + weight * p * machine.ends[state]
            outputs = written
        return sum(outputs.values())

    rng = random.Random(1)
    for _ in range(500):
        symbols = "".join(rng.choice("oitynr") for _ in range(rng.randint(0, 8)))
        assert CLAUSE.weight(symbols) == pytest.approx(in_turn(symbols))


def test_a_long_calm_text_keeps_its_insult():
    # An invented insult. The rate is that of learned words in clean texts.
    grammar = Grammar(stems=frozenset(["calm"]), chance=1.6e-5)
    insult = "You are a stupid loser. "
    assert grammar.weight(insult + "A quiet word and another one. " * 3_000) == grammar.weight(insult) > 0
    assert 0 < grammar.weight("So calmly. " * 10) < 10 and grammar.weight("So calmly. " + "A quiet word. " * 10_000) == 0


@pytest.mark.parametrize("parts", [1, 7])
def test_learned_insults_do_not_depend_on_partitions(spark, parts):
    # Invented words: each toxic text puts one after another word.
    before = ["".join(p) for p in itertools.product("abcdef", repeat=3)][:200]
    rows = [(f"{w} zorgling.", 1) for w in before] + [(f"{w} blorp one.", k % 2) for k, w in enumerate(before)] + [("same blurb.", 1)] * 200
    words, stems = learned_insults(spark.createDataFrame(rows, "text string, label int").repartition(parts))
    assert words | stems and all("zorgling".startswith(t) for t in words | stems)


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body class="page">
<header><a href="/">Site</a><p>A slogan, with commas, and more.</p></header><nav><ul><li><a>Home</a><li><a>News</a></ul></nav>
<div class="cookie-notice"><p>We use cookies, as everyone does, for many long reasons.</p></div>
<article><h1>A &amp; B</h1><p><b>First   paragraph,
with text.<br>Second line.<p>Another one &lt;here&gt;, with "marks".</p><ul><li>Point one</li><li>Point two</li></ul>
<script>var t = "</p> <p>not text</p>";</script><aside>Related, links, and such.</aside><form><input><button>Send</button></form></article>
<div id="comments"><p>I disagree, strongly, with all of this, and at length.</p></div><footer>&copy; 2020, all, rights.</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE).split("\n\n") == [
        "A & B", "First paragraph, with text. Second line.", 'Another one <here>, with "marks".', "Point one", "Point two",
    ]
    divs = PAGE.replace("<article>", '<div class="story">').replace("</article>", "</div>").replace("<header>", '<div class="masthead">').replace("</header>", "</div>")
    assert main_text(divs) == main_text(PAGE)


@pytest.mark.parametrize("around", ["article", "main", "div"])
def test_headings_outside_the_text_column_belong_to_the_article(around):
    text = "".join(f"<p>Paragraph {i}, which is long enough, has commas, and goes on.</p>" for i in range(4))
    page = f'<body><nav><a>Home</a></nav><{around}><h1>Title</h1><div class="body">{text}</div></{around}><article class="comment"><p>I, for one, disagree.</p></article></body>'
    blocks = main_text(page).split("\n\n")
    assert blocks[0] == "Title" and len(blocks) == 5


@pytest.mark.parametrize(
    "wrapped",
    [
        '<div class="content has-sidebar">{}<div class="sidebar"><p>Beside it, as ever.</p></div></div>',
        '<div class="sidebar-right">{}</div>',
        '<form id="page"><label>Find</label><input><select><option>All</option></select>{}<button>Send</button></form>',
        '<div class="post widget">{}</div><div class="comments">' + "<p>I, for one, disagree with all of this, and at length.</p>" * 30 + "</div>",
    ],
)
def test_marked_elements_around_the_article_are_read(wrapped):
    text = ["Title", *(f"Paragraph {i}, which is long enough, has commas, and goes on." for i in range(5))]
    article = f"<h1>{text[0]}</h1>" + "".join(f"<p>{t}</p>" for t in text[1:])
    page = "<body><nav><a>Home</a></nav>{}<footer>All, rights.</footer></body>"
    assert main_text(page.format(wrapped.format(article))).split("\n\n") == text
    widgets = "".join(f'<div class="elementor-widget elementor-widget-{"text-editor" if i else "heading"}"><p>{t}</p></div>' for i, t in enumerate(text))
    assert main_text(page.format(widgets)).split("\n\n") == text


def test_long_marked_parts_do_not_replace_a_short_article():
    long = "<p>Someone else, who has much to say, says it here, again and again.</p>" * 40
    for mark in "comments", "related", "cookie-notice":
        assert main_text(f'<body><article><h1>A</h1><p>Short, but whole.</p></article><div class="{mark}">{long}</div></body>') == "A\n\nShort, but whole."


def test_paragraphs_around_the_text_column_belong_to_the_article():
    text = [f"Paragraph {i}, which is long enough, has commas, and goes on; it tells the story, piece by piece, to its end." for i in range(12)]
    column = "".join(f"<p>{t}</p>" for t in text)
    menu = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li></ul>'
    page = f'<body><div>{menu}</div><div class="story"><h1>Title</h1><p>A short intro, first.</p><div class="text">{column}</div><p>The end, at last.</p></div><div>Company 2020</div></body>'
    assert main_text(page).split("\n\n") == ["Title", "A short intro, first.", *text, "The end, at last."]
    sections = f'<body><div>{menu}</div><div class="story"><div>{column}</div><div><p>A second section, which is short.</p></div></div><div>Company 2020</div></body>'
    assert main_text(sections).split("\n\n") == [*text, "A second section, which is short."]


def test_odd_pages(spark):
    pages = [(1, "u", None), (2, "u", ""), (3, None, "plain text"), (4, "u", "<p>un<closed"), (5, "u", "<" * 5000), (1, "u", None), (6, "u", "<p>" * 3000 + "x")]
    found = extract_main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert sorted((r.page_id, r.text, r.n_chars) for r in found)[:4] == [(1, "", 0), (1, "", 0), (2, "", 0), (3, "plain text", 10)]
    assert len(found) == 7


def test_forms_are_left_out_unless_they_hold_the_article():
    text = "<p>Some words, and more of them, in a real sentence.</p>" * 3
    form = "<form><p>Enter your email, please, and press the button.</p><input></form>"
    assert "email" not in main_text(f"<article><h1>T</h1>{text}{form}{text}</article>")
    assert main_text(f"<body><form><h1>T</h1>{text}</form></body>").count("real sentence") == 3


def test_an_apostrophe_opens_no_value():
    assert main_text("<article><p title=it's>One, two.</p><p>Three, four.</p><p>Don't stop.</p></article>") == "One, two.\n\nThree, four.\n\nDon't stop."


@pytest.mark.parametrize("piece", ["if a <b then ", "<div>x", "<b>x", "<a x='1 ", "</p><", '<div class="ad-%d">a, b.'])
def test_long_broken_pages_take_seconds(piece):
    page = "".join(piece.replace("%d", str(k)) for k in range(40_000))
    started = time.monotonic()
    main_text(page + "<p>end")
    assert time.monotonic() - started < 20


def test_number_signs_are_no_letters():
    assert not has_letter("\u00bd \u00b2 12 _ -") and not has_letter(None)
    assert has_letter("\u00bd x") and has_letter("\u4f60")


@pytest.mark.parametrize("name", TEMPLATES)
def test_each_licence_notice_has_its_own_label(name):
    found = LicenceScanner().scan(f"// Some code.\n{TEMPLATES[name]}\nint main")
    assert {s[2] for s in found["spans"]} == {name.split(" ")[0]}
