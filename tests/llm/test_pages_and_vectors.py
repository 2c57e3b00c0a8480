"""Main-text extraction and neighbour search on small made-up inputs."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from lampkit.llm import main_text, neighbours


@pytest.mark.parametrize("html, expected", [
    ("", []),
    ("<nav>menu</nav><article><h1>A &amp; B</h1><p>one<br>two\n three<p><b>four</article><footer>f</footer>", ["A & B", "one two three", "four"]),
    ("<body><div class='site-notice'>n</div><p>text</p><form>f</form><script>var t='</p>'</script>", ["text"]),
    ("<article><p>x</p><section id=comments><p>first!</p></section></article>", ["x"]),
    ("<div id='page' class='has-sidebar'><p>x</p></div>", ["x"]), ("<article class='post comments-open'><p>x</p></article>", ["x"]),
    ("<article><h2 id='cookies'>Baking</h2><p class='notice-of-award'>x</p></article>", ["Baking", "x"]),
    ("<div class=banner><p>ad</p><article><p>x</p><div class=comments><article>first!</article></div></article></div>", ["x"]),
    ("<article><p>cut &am", ["cut &am"]), ("<article><p>cut</p></arti", ["cut"]),
])
def test_blocks_of_a_page(html, expected):
    assert main_text.PageReader().read(html)[0] == expected


def test_unclosed_tags_take_linear_time():
    start = time.process_time()
    assert main_text.PageReader().read("<b>a " * 100_000 + "</i>" * 100_000)[0] == [" ".join("a" * 100_000)]
    main_text.PageReader().read("<div><b>" * 50_000)
    assert time.process_time() - start < 20


def test_recurring_subtrees_are_template(spark):
    pages = [(i, f"https://www.site.example/{i}", f"<body><div><p>Read also our offers</p></div><div><p>Story {i}</p></div></body>") for i in range(8)]
    pages += [(9, None, None), (10, "https://other.example/", pages[0][2])]
    found = {r.page_id: r.main_text for r in main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story 3" and found[9] == "" and found[10] == "Read also our offers\n\nStory 0"


def brute(rows, k):
    rows = {(i, tuple(v)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    return {q: sorted(((-float(np.dot(a, b)), i) for i, b in rows if i != q))[:k] for q, a in rows if q % 10 == 0}


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=6)]) for i in range(700)]
    rows += [(i, [2.0, 0.0, 0.0, 1.0, 0.0, 0.0]) for i in range(700, 760)]  # one vector many times
    rows += [(800, None), (810, [0.0] * 6), (820, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (830, [float("nan")] * 6), (None, [1.0] * 6), rows[0]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 10 == 0, k=5).collect()
    expected, hits = brute(rows, 5), 0
    assert {r.query_id for r in found} == set(expected) and len(found) == 5 * len(expected)
    for r in found:
        hits += r.vec_id == expected[r.query_id][r.rank - 1][1]
    assert hits >= 0.9 * len(found)
    few = neighbours.nearest_neighbours(df.filter("vec_id in (1, 2, 10)"), F.col("vec_id") % 10 == 0, k=5).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert neighbours.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_ties_go_to_the_smaller_ids(spark):
    rng = np.random.default_rng(3)
    rows = [(0, [1.0, 0.0, 0.0, 0.0])] + [(i, [0.5, *map(float, rng.integers(-50, 50, 3) / 64)]) for i in range(1, 3000)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found = neighbours.nearest_neighbours(df, F.col("vec_id") == 0).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"])] == list(range(1, 21))
