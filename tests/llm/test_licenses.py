"""Tests for license notice detection."""

import re

import pytest

from reelmill.llm import queries
from reelmill.llm.licenses import NOTICES, SHORT_PHRASES, Template, scan, scan_licenses
from reelmill.llm.licenses.templates import LICENSE_WORD
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import ascii_lower, make_documents_df, prose, read_texts

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
GPL = (
    "under the terms of the GNU General Public License as published by the Free Software "
    "Foundation, either version 3 of the License"
)


def match_with_sliding_window(text):
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(tokens))
        if tokens[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = {label for _, label in matches}
    start_bounds = min(starts, default=None), max(starts, default=None)
    return len(tokens), len(matches), *start_bounds, ",".join(sorted(labels))


def test_query_matches_sliding_window_reference(spark, corpus_with):
    data_dir = corpus_with(
        "CC_BY_NC cc by cc by nc, UNDER\nTHE (MIT) License; Apache License Version 2.0",
        "under the mit licenses, éunder the mit license, apache license version 20, cc by x nc",
        "mit license under the mit",
        "cc by nc " * 30_000,
    )
    result = queries.license_labels(spark, data_dir)
    expected = [
        (doc_id, *match_with_sliding_window(text))
        for doc_id, text in read_texts(data_dir).items()
    ]
    actual = collect_sorted_rows(result)
    assert [row[:6] for row in actual] == expected
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0 <= score <= 1 and (score > 0) == bool(labels)


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    cases = {
        **{
            f"{prose(1)} {notice.wording} {prose(2)}": [notice.label]
            for notice in NOTICES
        },
        GPL.replace("published", "issued").replace("Foundation", "Foundation Inc"): [
            "gpl-3"
        ],
        GPL.replace("under the terms of the ", ""): ["gpl-3"],
        GPL.replace("version 3", "version 4"): [],
        GPL.replace("General Public", "General Purpose"): [],
        GPL.replace("either", "either this or that or some other"): [],
        "GNU General Public License a b c d e f g h version 3": [],
        None: [],
    }
    scanned = scan_licenses(
        make_documents_df(spark, [*cases, *cases]), carry=["text"]
    ).collect()
    assert len(scanned) == 2 * len(cases)
    for row in scanned:
        assert len(set(row.licenses)) == len(row.licenses)
        assert sorted({entry.label for entry in row.licenses}) == cases[row.text]


def test_word_pattern_splits_only_on_ascii_separators_and_has_no_ranges(spark):
    # Synthetic texts that use each character as the separator within a phrase.
    separators = [*map(chr, range(0x180)), "\u212a", "\u2028", "\U0001f600"]
    texts = [
        None,
        "",
        *(separator.join(["CC", "by", "nc"]) for separator in separators),
    ]
    scanned = scan_licenses(make_documents_df(spark, texts), carry=["text"]).collect()
    actual = {row.text: (row.n_words, len(row.licenses)) for row in scanned}
    assert actual == {text: match_with_sliding_window(text or "")[:2] for text in texts}
    assert "-" not in LICENSE_WORD


def test_frequencies_include_all_documents_but_only_candidates_get_postings(spark):
    texts = [
        (1, None),
        (2, ""),
        (3, "under the license"),
        (3, "the the"),
        (None, "a CC BY NC"),
    ]
    docs = make_documents_df(spark, texts)
    indexed_docs = scan._build_postings(docs, SHORT_PHRASES, ["text"])
    assert [row.carried.text for row in indexed_docs.collect() if row.postings] == [
        "a CC BY NC"
    ]
    singleton_frequencies = dict.fromkeys(["under", "license", "cc", "by", "nc"], 1)
    assert scan._document_frequencies(indexed_docs) == {
        "the": 2,
        **singleton_frequencies,
    }
    result = scan_licenses(docs).selectExpr("doc_id", "n_words", "licenses.start")
    assert collect_sorted_rows(result) == [
        (None, 4, [1]),
        (1, 0, []),
        (2, 0, []),
        (3, 2, []),
        (3, 3, []),
    ]


def test_template_supports_non_ascii_words(spark):
    template = Template("fr", "[Tous droits réservés] ici")
    docs = make_documents_df(spark, ["TOUS droits réservés", "tous droits rÉservés"])
    result = scan_licenses(docs, [template]).select("doc_id", "licenses.coverage")
    assert collect_sorted_rows(result) == [(0, [0.75]), (1, [])]


def test_template_requires_key_phrase():
    with pytest.raises(ValueError, match="key phrase"):
        Template("vague", "some rights reserved")
