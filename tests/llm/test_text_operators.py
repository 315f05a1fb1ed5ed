"""Text operators against plain Python versions, with NULL, empty, long and repeated texts among the rows."""

import hashlib
import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import contamination, language, language_model, mixing, near_duplicates, neighbours, pages, quotations, repeats, toxicity
from tidemark.llm.graph import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(count: int = 60, seed: int = 1) -> list[str | None]:
    """Invented texts with shared passages, copies and near copies, and odd ones at the end."""
    draw = random.Random(seed)
    words = [f"{a}{b}" for a in "ka lo mi nu te".split() for b in "ra so pi du fen".split()]
    passage = " ".join(draw.choices(words, k=30))
    texts = [" ".join(draw.choices(words, k=draw.randint(5, 120))) for _ in range(count)]
    texts[5] = f"{texts[5]}\n{passage} end"
    texts[9] = f"start {passage}\t{texts[9]}"
    texts[12] = texts[3]
    texts[14] = f"{passage} {passage}"
    near = texts[20] = " ".join(draw.choices(words, k=100))
    for row in range(21, 40):
        own = near.split()
        for _ in range(draw.randint(1, 12)):
            own[draw.randrange(100)] = draw.choice(words)
        texts[row] = " ".join(own)
    return [*texts, None, "", " \t\n", "one", "ONE", "é x", " ".join(draw.choices(words, k=5000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", "a", 0) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(4)


def test_repeats_equal_brute_force(docs):
    seen, want = set(), {}
    for doc_id, text in enumerate(made_up_texts()):
        words = WORD.findall(text or "")
        keep = [True] * len(words)
        for start in range(len(words) - 19):
            phrase = tuple(words[start : start + 20])
            if phrase in seen:
                keep[start : start + 20] = [False] * 20
            seen.add(phrase)
        kept = " ".join(word for word, stays in zip(words, keep) if stays)
        want[doc_id] = (len(words), keep.count(False), hashlib.sha256(kept.encode()).hexdigest())
    cut = repeats.cut_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in cut} == want
    assert sum(r.n_removed for r in cut) > 100
    for row in cut:
        assert row.n_words - row.n_removed == len(WORD.findall(row.text or ""))
    assert [r.text for r in cut if r.doc_id == 60] == [None]


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(docs, size):
    sets, parent = [], {}
    for doc_id, text in enumerate(made_up_texts()):
        words = WORD.findall((text or "").lower())
        runs = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)] or ([tuple(words)] if words else [])
        sets.append(set(runs))
        parent[doc_id] = doc_id

    def root(node):
        return node if parent[node] == node else root(parent[node])

    for a, first in enumerate(sets):
        for b in range(a):
            if first and 100 * len(first & sets[b]) >= 80 * len(first | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = near_duplicates.near_duplicate_groups(docs, shingle_words=size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), root(i)) for i, s in enumerate(sets)}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 130)] + [(7, i) for i in range(8, 40)] + [(None, 3), (5, 5)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 131)}, **{i: 7 for i in range(7, 40)}}


def test_mix_reaches_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 50)), "abc"[i % 3] if i % 10 else None, 1.5) for i in range(600)] + [(600, None, "a", 0.0), (601, "", "empty", 0.0)]
    given = spark.createDataFrame(rows, "doc_id long, text string, source string, size double")
    taken = mixing.mix_sources(given).collect()
    assert sorted(map(str, taken)) == sorted(map(str, mixing.mix_sources(given.repartition(7)).collect()))
    by_source: dict = {}
    for row in taken:
        assert 0 <= row.taken <= 3 * row.size
        by_source.setdefault(row.source, []).append(row)
    total = sum(r.size for r in taken)
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(total)
    for own in by_source.values():
        assert own[0].source_size == sum(r.size for r in own)
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=1)
        assert own[0].target <= 3 * own[0].source_size


def test_toxic_stems_are_learnt(spark):
    draw = random.Random(4)
    plain = ["house", "river", "garden", "walking", "green", "paper"]
    # "grumbo" is an insult made up for the test; its endings differ between texts
    rows = [(i, " ".join(draw.choices(plain, k=40) + ([f"grumbo{draw.choice('aeiou')}{draw.choice('xyz')}"] if i % 4 == 0 else []))) for i in range(400)]
    given = spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(400, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(given, labels)
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(given, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert scores[400] == scores[401] < 0.5
    none = toxicity.fit_toxicity(given, labels.limit(0))
    assert all(r.toxicity < 0.01 for r in toxicity.score_toxicity(given, none).collect())


def test_languages_are_told_apart(spark):
    draw = random.Random(2)
    words = {"xa": "kala moro tiki sanu".split(), "xb": "strend gloft birsk drump".split()}
    rows = [(i, " ".join(draw.choices(words[lang], k=8)), lang) for i in range(200) for lang in words]
    odd = [(900, None, "xa"), (901, "123 %", None)]
    given = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = language.predict_language(given, language.fit_language(given.where("doc_id % 2 = 0"))).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.lang_score <= 1 for r in found if r.doc_id < 900)
    assert [(r.lang_pred, r.lang_score) for r in found if r.doc_id >= 900] == [("und", 0.0)] * 2


def test_copies_count_once_in_the_language_sample(spark, monkeypatch):
    fitted, fit = [], language._follow_the_leader
    monkeypatch.setattr(language, "_follow_the_leader", lambda vectors, labels, classes: fitted.extend(labels) or fit(vectors, labels, classes))
    rows = [("kala moro", "xa")] * 300 + [(f"tiki {i}", "xa") for i in range(4)] + [(f"gloft {i}", "xb") for i in range(30)]
    language.fit_language(spark.createDataFrame(rows, "text string, lang string"), sample_per_language=10)
    # four in five of the 5 and 10 texts drawn
    assert len(fitted) == 12


def test_edited_benchmark_passages_are_found(spark):
    draw = random.Random(8)
    words = [f"w{i}" for i in range(500)]
    items = [" ".join(draw.choices(words, k=40)) for _ in range(5)]
    edited = items[1].split()
    del edited[10]
    edited[25] = "Changed"
    edited.insert(30, "added,")
    noise = " ".join(draw.choices(words, k=300))
    texts = [f"{noise} {items[0].upper()}! {noise}", f"{noise} {' '.join(edited)}", noise, None, "", items[2] + " " + items[3]]
    given = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    test = spark.createDataFrame([*enumerate(items), (8, None), (9, "too short"), (0, items[0])], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in contamination.find_contamination(given, test).collect()}
    assert set(found) == {(0, 0), (1, 1), (5, 2), (5, 3)}
    assert found[0, 0] == 1 and 0.8 < found[1, 1] < 1
    assert contamination.find_contamination(given, test.limit(0)).count() == 0


@pytest.mark.parametrize("every", [6, 7, 8, 9])
def test_benchmark_passages_with_regular_changes_are_found(spark, every):
    draw = random.Random(every)
    words = [f"w{i}" for i in range(500)]
    items = [draw.choices(words, k=40) for _ in range(20)]
    texts = [" ".join(f"new{i}" if i % every == row % every else word for i, word in enumerate(item)) for row, item in enumerate(items)]
    # words added in the middle of an item leave both halves far apart
    texts.append(" ".join([*items[0][:20], *(f"more{i}" for i in range(30)), *items[0][20:]]))
    given = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    test = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in contamination.find_contamination(given, test).collect()}
    assert set(found) == {*((i, i) for i in range(20)), (20, 0)}
    assert found.pop((20, 0)) == (80 - 30) / 80 and min(found.values()) > 0.7


def test_main_text_without_templates(spark):
    def page(number: int, article: bool) -> str:
        body = f"<h1>Title {number}</h1><p>Text &amp; more\n of {number}<br>line<p>Same words everywhere"
        return (
            "<html><head><title>t</title><script>var a='</p>';</script></head><body><div><b>Our shop</b> of things</div>"
            + (f"<article>{body}<div class='comments'>nice</div></article>" if article else f"<div>{body}</div><form>search</form>")
            + "<div>All rights reserved</div>"
        )

    rows = [(i, f"http://site.test/{i}", page(i, i % 2 == 0)) for i in range(12)]
    given = spark.createDataFrame([*rows, (50, None, None), (51, "x", ""), (None, None, "<p>alone")], "page_id long, url string, html string")
    texts = {r.page_id: (r.text, r.n_chars) for r in pages.extract_main_text(given).collect()}
    assert texts[2][0] == "Title 2\nText & more of 2 line\nSame words everywhere"
    # without an article mark, what recurs on the host is taken for its template
    assert texts[3][0] == "Title 3\nText & more of 3 line"
    assert texts[50] == texts[51] == ("", 0) and texts[None] == ("alone", 5)


@pytest.mark.parametrize(
    "html",
    [
        "<body><main><p>{}</p></main><section class='comments'><article>Nice</article></section><aside><article>Next</article></aside></body>",
        "<body><main><p>{}</p><section class='comments'><article>Nice</article></section></main><div><article>Next</article></div></body>",
        "<body><div><p>{}</p></div><section class='comments'><article>Nice</article></section></body>",
        "<html class='cookie'><body class='right-sidebar'><article><p>{}</p></article></body></html>",
        "<body><div class='right-sidebar'><article><p>{}</p></article><div class='sidebar'>Links</div></div></body>",
        "<body><div class='has-banner'><main><p>{}</p></main></div></body>",
        "<body><form id='page'><article class='post related'><p>{}</p></article></form></body>",
        "<body><article><main><p>{}</p></main></article></body>",
    ],
)
def test_main_text_among_asides(html):
    text = "The text of the page, which is longer than what stands around it."
    assert pages.Page(html.format(text)).main_text(set()) == text


def test_neighbours_against_all_products(spark):
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(40, 16))
    vectors = np.repeat(centres, 25, axis=0) + 0.2 * draw.normal(size=(1000, 16))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [1.0]), (2080, [None] * 16)]
    given = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3)
    found: dict = {}
    for r in neighbours.nearest_neighbours(given, given.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 1000, 20))
    hits = 0
    for query, near in found.items():
        products = vectors @ vectors[query]
        products[query] = -np.inf
        hits += len({v for v, _ in near} & set(np.argsort(-products)[:20]))
        assert len(near) == 20 and [s for _, s in near] == sorted((s for _, s in near), reverse=True)
        assert all(score == pytest.approx(products[v]) for v, score in near)
    assert hits >= 0.9 * 20 * len(found)


def test_ordered_words_are_likelier_than_shuffled_ones(spark):
    draw = random.Random(3)
    # made-up sentences in which each word says which one comes next
    cycle = [f"w{i}" for i in range(12)]
    texts = [" ".join(cycle[(start + i) % 12] for i in range(60)) for start in draw.choices(range(12), k=300)]
    given = spark.createDataFrame([*enumerate(texts), (998, None), (999, " ")], "doc_id long, text string").repartition(2)
    model = language_model.fit_window_model(given)
    shuffled = spark.createDataFrame([(i, " ".join(draw.sample(t.split(), 60))) for i, t in enumerate(texts[:50])], "doc_id long, text string")
    mean = F.avg("mean_log_likelihood")
    scored = language_model.score_likelihood(given, model)
    assert scored.agg(mean).first()[0] > language_model.score_likelihood(shuffled, model).agg(mean).first()[0] + 1
    assert [tuple(r)[1:] for r in scored.where("doc_id > 900").collect()] == [(0, 0.0, None)] * 2


def test_every_word_is_a_training_example():
    texts = pa.array([" ".join(f"w{i % 7}" for i in range(size)) for size in (3, 50, 1)])
    model = language_model.WindowModel.fresh(np.ones(1 << language_model.WORD_BITS))
    seen = 0
    for turn in range(language_model.ROUNDS):
        trained = language_model._trained_weights(SimpleNamespace(value=model), turn)
        (found,) = trained(iter([pa.RecordBatch.from_arrays([texts], ["text"])]))
        seen += found.column("value")[-1].as_py()
    assert seen == 54


def test_replies_are_linked_by_quotations(spark):
    # made-up mails; the last one answers a message that is not in the table but quotes the first
    mails = [
        (1, "Shall we meet on Monday?\nAt noon?"),
        (2, "> Shall we meet on monday\n> At  noon?\nYes, gladly."),
        (3, "> > Shall we meet on Monday?\n> > At noon?\n> Yes, gladly.\nGood.\n> Yes, gladly.\nSee you."),
        (4, "Something else"), (5, None), (6, ""), (7, ">> Shall we meet on Monday?\n>> At noon?\n> Lost words\nMe too"),
    ]
    found = {r.message_id: tuple(r) for r in quotations.link_quotations(spark.createDataFrame(mails, "message_id long, text string")).collect()}
    assert found[2] == (1, 1, 2, 1, "Yes, gladly.")
    assert found[3] == (1, 2, 3, 2, "Good.\nSee you.")
    assert found[7] == (1, 1, 7, 1, "Me too")
    assert [found[i][:4] for i in (1, 4, 5, 6)] == [(i, 0, i, None) for i in (1, 4, 5, 6)]


def test_equal_short_replies_stay_in_their_conversations(spark):
    # made-up mails: three conversations with the same short answers
    mails = []
    for start, topic in ((10, "The roof leaks"), (20, "Lunch is at one"), (30, "The printer is broken")):
        mails += [
            (start, topic),
            (start + 1, f"> {topic}\nThanks"),
            (start + 2, f">> {topic}\n> Thanks\nYes"),
            (start + 3, f">>> {topic}\n>> Thanks\n> Yes\nThanks"),
            (start + 4, f">>>> {topic}\n>>> Thanks\n>> Yes\n> Thanks\nBye {start}"),
        ]
    mails.append((40, ">> Lunch is at one\n> Lost words\n\nMe too"))
    found = {r.message_id: r for r in quotations.link_quotations(spark.createDataFrame(mails, "message_id long, text string")).collect()}
    for start in (10, 20, 30):
        assert [(found[start + i].conversation_id, found[start + i].depth) for i in range(5)] == [(start, i) for i in range(5)]
    assert found[40].parent_id == 20


def test_replies_to_parts_of_a_message_are_linked(spark):
    # made-up mails: a trimmed reply, one between the paragraphs, and one to a single long line
    line = "The third floor will be closed for painting until Friday"
    mails = [
        (1, f"Hello all,\n\nthe lift is out of order.\n\nPlease use the stairs.\n{line}\nBest wishes"),
        (2, "Hello all,\n\nthere is cake.\n\nBest wishes"),
        (3, "> the lift is out of order.\n\nSince when?"),
        (4, "> Hello all,\n>\n> there is cake.\n\nWhere?\n\n> Best wishes\n\nSame to you"),
        (5, f"> {line}\nWhich colour?"),
        (6, ">> the lift is out of order.\n>\n> Since when?\n\nSince Monday"),
    ]
    found = quotations.link_quotations(spark.createDataFrame(mails, "message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in found} == {1: None, 2: None, 3: 1, 4: 2, 5: 1, 6: 3}
