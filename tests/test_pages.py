"""Tests for description and search result pages. Inline HTML is synthetic and deliberately messy."""

import html
import re
from itertools import groupby, pairwise

import pyarrow as pa
import pytest

from cubeyard import Store, describe_cubes
from cubeyard.jobs.descriptions import publish_descriptions, refresh_catalog
from cubeyard.model import STANDARD_LEVELS
from cubeyard.queries import descriptions, streams
from cubeyard.sources.published import PublishedTable
from tests.support import (
    cube,
    data_dir,
    make_timestamp,
    collect_sorted,
    make_store,
    table,
)

SHARED_DATA_DIR = data_dir("sf0.01")
LEVEL_NAMES = {level.code: level.name for level in STANDARD_LEVELS}

WELL_FORMED_PAGE = """<html><body><!-- <table><span id="lblNumeroTabela">1</span></table> -->
<script>var s = '<span id="lblNumeroTabela">2</span>';</script>
<table><tr><td><span id="lblNumeroTabela"> 0900 </span>
  <span id="lblNomeTabela">Pedidos &amp; <span><b>pre&ccedil;os</b></span> </span><br>
  <span id="lblPeriodoDisponibilidade">2002,, 2001 ,2002</span>
  <span id="lblNomeTabela">Outro</span></td></tr></table>
<table><tbody><tr><th>Variáveis</th></tr>
  <tr><td>1 Máscaras N95 tipo C12</td></tr>
  <tr><td>02 Valor em 12 meses - casas decimais:  padrão = 1, máximo = 2</td></tr>
  <tr><td>1 Repetida</td></tr></tbody></table>
<table><tr><td><span>/</span><span>C1</span><span>/</span><span>Situação</span>
  <span id="lstClassificacoes_lblQuantidadeCategorias_0">(2):</span>
  <table id="tabPrincipal">
  <tr><td><span>00</span><span>[2001]</span><span>Total [a] b</span></td></tr>
  <tr><td><span>1</span></td></tr></table></td></tr></table>
<p>Níveis</p><table id="tabPrincipal">
  <tr><td><span>/</span><span>N3</span><span>/</span><span>Estado</span><span>(25)</span></td></tr>
  <tr><td><span>/</span><span>N999</span><span>/</span><span>Outro</span><span>(1)</span></td></tr>
  <tr><td><span>/</span><span>N10</span><span>/</span><span>Dist.</span><span>(9)</span></td></tr>
</table></body></html>"""

MARKUP_VARIANTS = [
    WELL_FORMED_PAGE,
    re.sub(r"</(td|th|tr|tbody|p|body|html)>", "", WELL_FORMED_PAGE),
    re.sub(r"</?[a-z]+", lambda tag: tag[0].upper(), WELL_FORMED_PAGE).replace('"', ""),
    WELL_FORMED_PAGE.replace("</td>", "</i></td>")
    .replace("</b>", "")
    .replace("</span></td>", "</td>"),
]


def make_pages_df(spark, *pages):
    return table(
        spark,
        "description_pages",
        [(n, make_timestamp(), page) for n, page in enumerate(pages)],
    )


def test_markup_variants_parse_to_same_description(spark, tmp_path):
    edge_cases = [
        None,
        "<h1>Server Error</h1>",
        "<i id=lblNumeroTabela>9x",
        "<b id=lblNumeroTabela>7",
    ]
    descriptions_df = publish_descriptions(
        make_pages_df(spark, *MARKUP_VARIANTS, *edge_cases),
        make_store(spark),
        str(tmp_path),
    )
    expected_full = (
        900,
        "Tabela  0900 : Pedidos & preços ",
        "2002,, 2001 ,2002",
        [
            ("1", "Máscaras N95 tipo C12"),
            ("02", "Valor em 12 meses"),
            ("1", "Repetida"),
        ],
        [("c1 = Situação (2):", [("00", "Total [a] b"), ("1", None)])],
        [("District", "Dist. (9)"), ("State", "Estado (25)")],
    )
    expected_minimal = (7, 7, "Tabela 7: ", None, [], None, [])
    assert collect_sorted(descriptions_df) == [
        *((n, *expected_full) for n in range(4)),
        expected_minimal,
    ]
    rejected_df = PublishedTable(spark, f"{tmp_path}/rejected_pages").read()
    assert collect_sorted(rejected_df, "page_id", "html", "reason") == [
        (4, None, "no_table_number"),
        (5, edge_cases[1], "no_table_number"),
        (6, edge_cases[2], "bad_table_number"),
    ]


FRAGMENTS = re.findall(r"<[^>]*>|[^<]+", WELL_FORMED_PAGE) + [
    *(
        "<",
        "</",
        "<!",
        "<![x",
        "<![CDATA[",
        "]]>",
        "<?",
        "<page>",
        "</page>",
        "<td/>",
        "<a id>",
    ),
    *("&#", "&#xD800;", "&#0;", "&#" + "9" * 5000, "\0", '"', "<b>" * 1500),
]


def test_refresh_preserves_fields_absent_from_pages_and_is_idempotent(spark, tmp_path):
    store = make_store(
        spark,
        cube_catalog=[
            (900, "Old", "Trade", ["n1"], [("c2", "Gone", "0"), ("c1", "Old", "00")]),
            cube(5),
        ],
        cube_periods=[
            (900, "2000", "Gone"),
            (900, "2001", "Ano 2001"),
            (5, "2000", "Stays"),
        ],
        cube_variables=[
            (900, "1", "Old", 0, 0, True, False),
            (900, "3", "Gone", 0, 0, True, True),
        ],
        cube_categories=[(900, "c2", "0", "Gone"), (5, "c1", "0", "Stays")],
    )
    pages_df = make_pages_df(
        spark,
        "<b id=lblNumeroTabela>900</b><b id=lblNomeTabela>Earlier",
        WELL_FORMED_PAGE,
        "",
    )
    changes_df = refresh_catalog(pages_df, store, str(tmp_path))
    assert collect_sorted(changes_df) == [
        (900, "02", "Valor em 12 meses", 1, 2, None, None, "inserted"),
        (900, "1", "Máscaras N95 tipo C12", None, None, True, False, "updated"),
        (900, "3", "Gone", 0, 0, True, True, "deleted"),
    ]
    for _ in range(2):
        refreshed_store = Store.open(spark, str(tmp_path))
        assert collect_sorted(refreshed_store.catalog) == [
            cube(5),
            (
                900,
                "Pedidos & preços",
                "Trade",
                ["n3", "n999", "n10"],
                [("c1", "Situação", "00")],
            ),
        ]
        assert collect_sorted(
            refreshed_store.periods, "period_code", "period_name"
        ) == [
            ("2000", "Stays"),
            ("2001", "Ano 2001"),
            ("2002", None),
        ]
        assert collect_sorted(refreshed_store.categories, "category_name") == [
            (None,),
            ("Stays",),
            ("Total [a] b",),
        ]
        rerun_df = refresh_catalog(pages_df, refreshed_store, str(tmp_path))
        assert collect_sorted(rerun_df, "variable_code", "merge_action") == [
            ("02", "kept"),
            ("1", "kept"),
        ]
    assert collect_sorted(describe_cubes(refreshed_store, 900), "period_text") == [
        ("2001, 2002",)
    ]
    assert collect_sorted(describe_cubes(refreshed_store, [5, 900, 6]), "table_id") == [
        (5,),
        (900,),
    ]


def strip_comments_and_scripts(page: str | None) -> str:
    return re.sub(r"(?is)<!--.*?-->|<script.*?</script>", "", page or "")


def extract_text(markup: str) -> str:
    return html.unescape(re.sub(r"<[^>]*>", "", markup))


def pieces(markup: str, tag: str) -> list[str]:
    return re.split(rf"(?i)<{tag}\b[^>]*>", markup)[1:]


def texts(markup: str, tag: str) -> list[str]:
    return [extract_text(fragment).strip(" \t\r\n") for fragment in pieces(markup, tag)]


def scrape(row) -> dict | None:
    """Parse a page from the shared dataset by splitting on known tags, without building a DOM."""
    page = strip_comments_and_scripts(row.html)
    spans = re.findall(r"(?is)id=.?(lbl\w+).?>(.*?)</span>", page)
    text_by_id = {name: extract_text(markup) for name, markup in reversed(spans)}
    if not text_by_id.get("lblNumeroTabela", "").strip().isdigit():
        return None
    main_section, *level_sections = re.split(r"(?i)<p>", page)
    variables = []
    for line in texts(pieces(main_section, "table")[1], "tr"):
        match = re.search(
            r"(?s)(\d+)(.*?)(?: - casas decimais:  padrão = (\d), máximo = (\d))?$",
            line,
        )
        if match:
            variables.append(
                (
                    match[1],
                    match[2].strip(),
                    *(d and int(d) for d in match.groups()[2:]),
                )
            )
    classifications = []
    for header, rows in re.findall(
        r"(?is)(<span>C\d+</span>.*?)<table(.*?)</table>", main_section
    ):
        categories = [
            [t for t in texts(r, "span") if not t.startswith("[")]
            for r in pieces(rows, "tr")
        ]
        code, _, name, count = texts(header, "span")
        classifications.append(
            (code.lower(), name, int(count.strip("():")), categories)
        )
    levels = [texts(level, "span") for level in pieces("".join(level_sections), "tr")]
    periods = text_by_id.get("lblPeriodoDisponibilidade", "").replace(",", " ").split()
    return {
        "order": (int(text_by_id["lblNumeroTabela"]), row.fetched_at, row.page_id),
        "heading": f"Tabela {text_by_id['lblNumeroTabela']}: {text_by_id.get('lblNomeTabela', '')}",
        "title": text_by_id.get("lblNomeTabela", "").strip(),
        "period_text": text_by_id.get("lblPeriodoDisponibilidade"),
        "periods": list(dict.fromkeys(periods)),
        "variables": variables,
        "blocks": classifications,
        "levels": [(level[1].lower(), f"{level[3]} {level[4]}") for level in levels],
    }


@pytest.fixture(scope="module")
def scraped(shared_store) -> list[dict]:
    parsed_pages = filter(
        None, map(scrape, shared_store.table("description_pages").collect())
    )
    return sorted(parsed_pages, key=lambda page: page["order"])


def expected_rows_by_query(page: dict) -> dict[str, list[tuple]]:
    table_id, _, page_id = page["order"]
    periods, variables, blocks, levels = (
        list(enumerate(page[field], 1))
        for field in ("periods", "variables", "blocks", "levels")
    )
    known_levels = [
        (code, k, LEVEL_NAMES[code], text)
        for k, (code, text) in levels
        if code in LEVEL_NAMES
    ]
    description = (
        page["heading"],
        page["period_text"],
        [variable[:2] for _, variable in variables],
        [(f"{b[0]} = {b[1]} ({b[2]}):", list(map(tuple, b[3]))) for _, b in blocks]
        or None,
        [level[2:] for level in sorted(known_levels)],
    )
    return {
        "describe_pages": [(page_id, table_id, *description)],
        "meta_title": [(page_id, table_id, page["heading"])],
        "meta_periods": [(page_id, code, table_id, k) for k, code in periods],
        "meta_variables": [
            (page_id, k, table_id, *variable) for k, variable in variables
        ],
        "meta_classifications": [
            (page_id, k, table_id, *block[:3], len(block[3])) for k, block in blocks
        ],
        "meta_categories": [
            (page_id, k, j, table_id, block[0], *category)
            for k, block in blocks
            for j, category in enumerate(block[3], 1)
        ],
        "meta_geo_levels": [
            (page_id, k, table_id, code, name, text)
            for code, k, name, text in known_levels
        ],
    }


@pytest.mark.parametrize(
    "query",
    [
        descriptions.describe_pages,
        descriptions.meta_title,
        descriptions.meta_periods,
        descriptions.meta_variables,
        descriptions.meta_classifications,
        descriptions.meta_categories,
        descriptions.meta_geo_levels,
    ],
)
def test_metadata_extraction_matches_reference_parser(spark, scraped, query):
    expected = [
        row for page in scraped for row in expected_rows_by_query(page)[query.__name__]
    ]
    assert collect_sorted(query(spark, SHARED_DATA_DIR)) == sorted(expected)


def test_search_hits_match_reference_parser(spark, shared_store):
    hit_pattern = r"""(?is)<(a|span) [^>]*class=(?:["'](?:\w+ )?)?busca-link-tabela(?![\w-])[^>]*>"""
    expected = [
        (search.search_id, hit_no, extract_text(markup))
        for search in shared_store.table("saved_searches").collect()
        for hit_no, (_, markup) in enumerate(
            re.findall(
                rf"{hit_pattern}(.*?)</\1>", strip_comments_and_scripts(search.html)
            ),
            1,
        )
    ]
    assert collect_sorted(
        descriptions.search_page_titles(spark, SHARED_DATA_DIR)
    ) == sorted(expected)


def test_catalog_refresh_matches_reference_merge(spark, shared_store, scraped):
    stored = {row[:2]: row[2:] for row in shared_store.variables.collect()}
    latest = {page["order"][0]: page["variables"] for page in scraped}
    expected = {
        key: (*old, "deleted" if key[0] in latest else "kept")
        for key, old in stored.items()
    }
    for table_id, variables in latest.items():
        for code, *new in reversed(variables):
            old = stored.get((table_id, code))
            action = (
                "inserted" if not old else "kept" if list(old[:3]) == new else "updated"
            )
            expected[table_id, code] = (
                *new,
                *(old[3:] if old else (None, None)),
                action,
            )
    actual = collect_sorted(descriptions.catalog_refresh(spark, SHARED_DATA_DIR))
    assert actual == sorted((*key, *values) for key, values in expected.items())


def test_description_changes_match_diff_of_consecutive_pages(spark, scraped):
    expected = []
    for table_id, history in groupby(scraped, lambda page: page["order"][0]):
        for old, new in pairwise(history):
            diffs = []
            for get_codes in (
                lambda p: set(p["periods"]),
                lambda p: {v[0] for v in p["variables"]},
            ):
                diffs += [
                    sorted(get_codes(new) - get_codes(old)),
                    sorted(get_codes(old) - get_codes(new)),
                ]
            title_changed = old["title"] != new["title"]
            if title_changed or any(diffs):
                expected.append(
                    (new["order"][2], table_id, old["order"][2], title_changed, *diffs)
                )
    assert collect_sorted(
        descriptions.description_changes(spark, SHARED_DATA_DIR)
    ) == sorted(expected)


def test_new_periods_stream_matches_reference_implementation(
    spark, shared_store, scraped
):
    catalog_table_ids = {
        table_id for (table_id,) in collect_sorted(shared_store.catalog, "table_id")
    }
    known_periods = set(collect_sorted(shared_store.periods, "table_id", "period_code"))
    fetches_by_period = {}
    for page in scraped:
        table_id, *fetch = page["order"]
        for period in page["periods"]:
            if (
                table_id in catalog_table_ids
                and (table_id, period) not in known_periods
            ):
                fetches_by_period.setdefault((table_id, period), []).append(fetch)
    expected = [
        (*key, *fetches[0], len(fetches)) for key, fetches in fetches_by_period.items()
    ]
    assert collect_sorted(streams.stream_new_periods(spark, SHARED_DATA_DIR)) == sorted(
        expected
    )
