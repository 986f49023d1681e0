"""Test boilerplate removal against an exact count of distinct sites per line."""

from collections import defaultdict

import pytest

from martloom.llm.boilerplate import remove_boilerplate
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    expand_spans,
    with_conflicting_columns,
)

WHITESPACE = " \t\x0b\x0c\r"


def make_site_rows():
    """Build rows where line `n` appears on the first `n` of 300 sites, with varying whitespace padding."""
    rows = [(text, "site0") for text in EDGE_CASE_TEXTS]
    for site in range(300):
        shared_lines = [
            f"{' ' * (site % 2)}line {n}{chr(13) * (site % 3)}"
            for n in range(site + 1, 301)
        ]
        rows.append(("\n".join([f"own {site}", "", *shared_lines, " "]), f"site{site}"))
    rows += [("repeated by one site\nrepeated by one site", "site1")] * 50
    rows += [
        ("line 4\nline 39\nline 300", None),
        ("line 300", "site0"),
        ("line 300\nlong\n" * 20_000, "site0"),
    ]
    return [(doc_id, text, None, site) for doc_id, (text, site) in enumerate(rows)]


@pytest.mark.parametrize(("min_sites", "sketch_bits"), [(5, 12), (40, 6), (200, 8)])
def test_removes_lines_meeting_min_sites_regardless_of_sketch_size(
    spark, min_sites, sketch_bits
):
    rows = make_site_rows()
    sites_by_line = defaultdict(set)
    for _, text, _, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(WHITESPACE)] |= {site} - {None}
    sites_by_line[""].clear()

    docs = with_conflicting_columns(
        corpus(spark, [*rows, rows[20], (None, "line 4", None, "elsewhere")])
    )
    actual = collect_by_id(remove_boilerplate(docs, "source", min_sites, sketch_bits))
    assert len(actual) == len(rows)
    for doc_id, text, _, _ in rows:
        lines = [] if text is None else text.split("\n")
        drop_mask = [
            len(sites_by_line[line.strip(WHITESPACE)]) >= min_sites for line in lines
        ]
        row = actual[doc_id]
        assert row["text"] == (
            text
            and "\n".join(
                line for line, dropped in zip(lines, drop_mask) if not dropped
            )
        )
        assert (row["n_lines"], row["n_removed"], row["line"]) == (
            len(lines),
            sum(drop_mask),
            "theirs",
        )
        assert expand_spans(row["removed_lines"]) == [
            i for i, dropped in enumerate(drop_mask) if dropped
        ]


def test_empty_corpus_returns_no_rows(spark):
    assert remove_boilerplate(corpus(spark, []), "source").count() == 0
