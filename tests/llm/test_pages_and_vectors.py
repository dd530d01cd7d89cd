"""Page text, web archives and vectors, against expected results and brute force. All pages are made up for the tests."""

from hashlib import sha256

import numpy as np

from parcelgrid.llm import html_extraction, vector_dedup, vector_graph, warc
from parcelgrid.session import shared_work_dir

PAGES = "page_id long, url string, html string, extra int"


def test_main_text_of_untidy_markup():
    page = """<html><head><title>t</title></head><body><div class="cookie-notice">We use</div><header><h1>Site</h1></header>
    <article class="post"><h1>Hi &amp; you</h1><p>One <b>two\nthree</b> x&nbsp;y<br>new<p>Next<ul><li>a<li>b</ul><div class=share>share</div>
    <script>if(a<b)"</p>"</script><form><input>q</form></article><section id="comments"><article>c1</article></section><footer>f</footer>"""
    assert html_extraction.main_text(html_extraction.parse(page)) == "Hi & you\n\nOne two three x y new\n\nNext\n\na\n\nb"


def test_wrappers_and_odd_quotes_lose_no_text():
    def text(page):
        return html_extraction.main_text(html_extraction.parse(page))
    for wrapper in ("layout with-sidebar", "no-sidebar", "page sidebar", "content has-nav"):
        assert text(f'<header>Site</header><div class="{wrapper}"><article><p>One</p><p>Two</p></article><aside>Links</aside></div>') == "One\n\nTwo"
    assert text("<p title=it's>One</p><p>it's <b data-x='a>b' y=\"c'>d\">two</b></p>") == "One\n\nit's two"
    assert text('<p title="a" b">One</p>1 < 2 > 1') == "One\n\n1 < 2 > 1"
    assert text("One<!-- two > three") == "One" and text("<a " * 200_000) != "" and text("<div>" * 50_000 + "deep") == "deep"


def test_site_template_goes_and_repeated_sentences_stay(spark):
    body = "<div><b>Join our club</b> today</div><article><div>Read our magazine</div><p>Same start.</p><p>Text {}</p></article>"
    rows = [(i, f"https://site.example/{i}", body.format(i), 1) for i in range(12)]
    rows += [(20, "https://other.example/", body.format(20), 1), (21, None, None, None), (22, "", "", None), (23, "x", "plain < text", None)]
    found = {r.page_id: r.text for r in html_extraction.extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found[3] == "Same start.\n\nText 3"
    assert found[20] == "Read our magazine\n\nSame start.\n\nText 20"
    assert found[21] == found[22] == "" and found[23] == "plain < text"


def test_notice_in_every_article_goes_and_shared_passages_stay(spark):
    body = "<nav>Menu</nav><article><p>All rights with us.</p>{}<p>Text {}</p></article><div><article>Read next</article></div>"
    rows = [(i, f"https://site.example/{i}", body.format("<p>Shared passage.</p>" * (i % 3 > 0), i), 1) for i in range(30)]
    found = {r.page_id: r.text for r in html_extraction.extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {i: "Shared passage.\n\n" * (i % 3 > 0) + f"Text {i}" for i in range(30)}


def test_template_of_a_small_section_goes_on_a_large_host(spark):
    body = "<article>{}<p>Text {}</p></article>"
    rows = [(i, f"https://site.example/{'sport' if i < 8 else 'news'}/{i}", body.format("<div>All scores</div>" * (i < 9), i), 1) for i in range(100)]
    found = {r.page_id: r.text for r in html_extraction.extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {i: "All scores\n\n" * (i == 8) + f"Text {i}" for i in range(100)}


def test_archives_return_every_record_in_chunks(spark):
    long = "é\r\n\r\nWARC/1.1\r\n" * 200
    rows = [(5, "http://a/ b", long, 1), (3, "http://a/c", long, 1), (4, None, "short", 1), (6, "u", "short", 1), (7, "u", None, 1), (None, "u", "", 1)]
    folder = shared_work_dir(spark, "test-warc")
    files = warc.write_archives(warc.payload_chunks(spark.createDataFrame(rows, PAGES), chunk_bytes=700), folder)
    chunks = warc.read_archives(files, folder, chunk_bytes=512).collect()
    for page_id, _, html, _ in rows:
        own = sorted((c for c in chunks if c.record_id == (None if page_id is None else str(page_id))), key=lambda c: c.chunk)
        payload = (html or "").encode()
        assert own[-1].last and own[-1].payload_bytes == len(payload) and own[-1].digest == sha256(payload).hexdigest()
        assert (own[0].record_type, own[0].refers_to) == (("revisit", "3") if page_id == 5 else ("response", None))
        if page_id != 5:
            assert b"".join(c.data for c in own) == payload


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 16))
    vectors = [(centres[i % 12] + draw.normal(size=16) * 0.1).tolist() for i in range(400)]
    vectors[7] = vectors[3]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    frame = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in vector_dedup.similar_vectors(frame).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    assert [found[i].n_links for i in range(400)] == (near.sum(axis=1) - 1).tolist()
    reach = np.linalg.matrix_power(near.astype(float), 8) > 0
    assert [found[i].component_id for i in range(400)] == reach.argmax(axis=1).tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in range(400, 406))


def test_large_group_is_walked_in_small_steps(monkeypatch):
    monkeypatch.setattr(vector_graph, "WALK", 2000)
    draw = np.random.default_rng(5)
    vectors = np.vstack([draw.normal(size=16) + draw.normal(size=(1500, 16)) * 0.05, draw.normal(size=(500, 16))])
    vectors = draw.permutation(vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    steps = list(vector_graph.VectorGraph(vectors).within(vectors[:300], 0.95))
    assert max(len(q) for q, _ in steps) <= 2000
    found = np.zeros((300, 2000), int)
    for q, at in steps:
        np.add.at(found, (q, at), 1)
    sims = vectors[:300] @ vectors.T
    assert found.max() == 1 and (found[sims >= 0.95 + 1e-5] == 1).all() and not found[sims < 0.95 - 1e-5].any()


def test_beam_widens_when_only_small_groups_or_other_vectors_are_missed():
    draw = np.random.default_rng(6)
    large = draw.normal(size=16) + draw.normal(size=(600, 16)) * 0.02
    pairs = np.repeat(draw.normal(size=(150, 16)), 2, axis=0) + draw.normal(size=(300, 16)) * 0.02
    vectors = np.vstack([large, pairs])
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    own = {v.tobytes() for v in vectors}

    class Narrow(vector_graph.VectorGraph):
        """Misses some matches until its beam is wide."""

        def within(self, queries, floor, slack=0.05):
            for q, at in super().within(queries, floor, slack):
                kept = (self.beam > vector_graph.BEAM) | ~self.missed(queries[q], at)
                yield q[kept], at[kept]

    for missed in (lambda queries, at: (at >= 600) & (similarities(queries, vectors[at]) < 1 - 1e-6),
                   lambda queries, at: np.array([v.tobytes() not in own for v in queries], bool)):
        graph = Narrow(vectors)
        graph.missed = missed
        assert graph.widen(0.95, 0.995) >= 0.995
        assert graph.beam > vector_graph.BEAM


def similarities(a, b):
    return np.einsum("ij,ij->i", a, b)
