import random

from taxotrend.llm import line_dedup, queries, web
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    generate_text,
    add_colliding_columns,
    write_corpus,
)
from tests.support import assert_same_rows, make_df

PAGES_SCHEMA = "doc_id long, site string, text string"


def test_drops_only_lines_above_per_host_ratio(spark):
    pages = [(n, "a", f"menu\n\nhalf\nown {n}\n menu\r") for n in range(3)]
    pages += [
        (3, "a", "menu"),
        (4, "a", None),
        (5, "a", ""),
        (6, "b", "menu\nmenu\nmenu"),
    ]
    pages_df = add_colliding_columns(make_df(spark, pages, PAGES_SCHEMA))
    result = line_dedup.drop_boilerplate(pages_df, "site", ratio=0.5).toArrow()
    expected = [(n, f"\nhalf\nown {n}", 5, 2) for n in range(3)]
    expected += [
        (3, "", 1, 1),
        (4, None, 0, 0),
        (5, "", 1, 0),
        (6, "menu\nmenu\nmenu", 3, 0),
    ]
    assert_same_rows(
        result.select(["doc_id", "text", "n_lines", "n_dropped"]), expected
    )
    assert_colliding_columns_preserved(result)


def test_edge_case_pages_match_brute_force(spark):
    rng = random.Random(0)
    lines = ["", " ", *(generate_text(seed, 3) for seed in range(40))]
    pages = [
        (
            rng.choice([None, 1, n]),
            rng.choice([None, "", "hot", "hot"]),
            "\n".join(rng.choices(lines, k=rng.randrange(9))),
        )
        for n in range(300)
    ]
    pages += pages[:20] + [
        (n, "long", "\n".join(map(str, range(n, 50_000)))) for n in range(4)
    ]
    expected_texts = brute_force.remove_boilerplate(
        [page[1:] for page in pages], 0.1, 3
    )
    result = line_dedup.drop_boilerplate(
        make_df(spark, pages, PAGES_SCHEMA).repartition(3), "site"
    )
    assert_same_rows(
        result.drop("n_lines", "n_dropped"),
        [(*page[:2], text) for page, text in zip(pages, expected_texts)],
    )


def test_hosts_are_normalised(spark):
    expected_hosts = {
        "HTTPS://user@WWW.A.Example.:80/x?y=//z": "a.example",
        "b.example/path": "b.example",
        "http://[::1]:8/": "[::1]",
        "/relative": None,
        None: None,
    }
    urls = make_df(spark, [(url,) for url in expected_hosts], "url string")
    assert dict(urls.select("url", web.extract_host("url")).collect()) == expected_hosts


def test_query_strips_site_navigation_from_visible_text(spark, tmp_path):
    html = '<script>t="</p>"</script><nav><a href="/">Home</a></nav><!-- <p>x --><p>1 < <b>{}</b>'
    pages = [
        (n, f"http://{'ab'[n // 3]}.example/{n}", html.format(n)) for n in range(4)
    ]
    result = queries.site_boilerplate(
        spark, write_corpus(tmp_path, pages=[*pages, (4, None, None)])
    )
    expected_texts = ["1 < 0", "1 < 1", "1 < 2", "Home\n1 < 3", None]
    assert_same_rows(result.select("page_id", "text"), enumerate(expected_texts))
