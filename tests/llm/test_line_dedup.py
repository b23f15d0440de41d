"""Tests for line-level deduplication across documents."""

from reelmill.llm import queries
from reelmill.llm.line_dedup import drop_shared_lines
from reelmill.llm.sql import get_statement
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.made_up import make_documents_df


def test_query_matches_reference_sql(spark, corpus_with):
    many_lines = "\n".join(f"line number {number}" for number in range(20_000))
    boundary_lines = (
        "123456789\n1234567890\néééééééééé\n😀😀😀😀😀😀😀😀😀\n   123456789   "
    )
    data_dir = corpus_with(
        many_lines, f"{many_lines}\nthe end", boundary_lines, boundary_lines.upper()
    )
    assert_matches_sql(
        queries.shared_lines(spark, data_dir), get_statement("shared_lines"), data_dir
    )


def test_null_ids_and_duplicates_do_not_count_toward_document_frequency(spark):
    rows = [(1, "own\nown\nmenu")] * 2 + [(2, " MENU"), (None, "menu\nown"), (3, None)]
    assert collect_sorted_rows(
        drop_shared_lines(make_documents_df(spark, rows), min_length=3)
    ) == [
        (None, "own", 2, 1),
        (1, "own\nown\nmenu", 3, 0),
        (1, "own\nown\nmenu", 3, 0),
        (2, "", 1, 1),
        (3, "", 1, 0),
    ]


def test_keeps_lines_below_min_documents_threshold(spark):
    docs = make_documents_df(spark, ["twice\nthrice", "twice\nthrice", "thrice\nonce"])
    cleaned = drop_shared_lines(docs, min_documents=3, min_length=1).select(
        "doc_id", "text"
    )
    assert collect_sorted_rows(cleaned) == [
        (0, "twice\nthrice"),
        (1, "twice"),
        (2, "once"),
    ]
