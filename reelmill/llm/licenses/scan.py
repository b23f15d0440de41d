"""Match documents against license templates.

A single pass reduces each text to its terms (the distinct words that appear in any template) and
their postings (the terms with their positions). Postings are built only for texts that contain all
key words of a template. Document frequencies determine the anchors: the highest-IDF word in each
key phrase. Each anchor occurrence gives a candidate start position for a template. The text's
postings, relative to that start, are intersected with the template's, and the key phrases are
verified.

Every match contains its key phrases and therefore an anchor, so IDF affects only performance, never
results. All matching happens within a row, against an index that is as small as the templates.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.frames import select_with_carried_columns, carried, materialize
from reelmill.llm.licenses.templates import (
    LICENSE_WORD,
    NOTICES,
    SHORT_PHRASES,
    Template,
)
from reelmill.llm.text import ascii_lower, indices, let, extract_matches, text_or_empty

_ANCHORS_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"
_TEMPLATES_SCHEMA = """array<struct<
    label: string, min_coverage: double, slack: int,
    postings: array<string>, key_phrases: array<array<string>>
>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = SHORT_PHRASES + NOTICES,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``carry`` columns, ``n_words`` and a ``licenses`` array for each row.

    Each entry has ``start`` (zero-based word offset), ``template`` (index into ``templates``),
    ``label`` and ``coverage`` (fraction of the template's words found). Entries are sorted by those
    fields. A notice that matches several templates, or one template at several alignments, has an
    entry for each. Null and empty texts have no words and no entries. Ids are ignored, and
    duplicate rows get the same result.
    """
    indexed_docs = materialize(
        _build_postings(docs, templates, carry), "license_postings"
    )
    anchors = _select_anchors(templates, _document_frequencies(indexed_docs))
    candidates = _find_candidates(F.col("postings"), anchors)
    index = _typed_literal(
        [_build_index_entry(template) for template in templates], _TEMPLATES_SCHEMA
    )
    verified = F.transform(
        candidates,
        lambda candidate: _verify_candidate(candidate, F.col("postings"), index),
    )
    matches = let(F.sort_array(F.array_compact(verified)), _deduplicate_sorted)
    return select_with_carried_columns(
        indexed_docs.withColumn("licenses", matches), ["n_words", "licenses"]
    )


def _build_postings(
    docs: DataFrame, templates: Sequence[Template], carry: Sequence[str]
) -> DataFrame:
    vocabulary = sorted({word for template in templates for word in template.words})
    words = F.col("words")
    positions = F.filter(indices(F.size(words)), lambda i: words[i].isin(vocabulary))
    postings = F.transform(
        positions, lambda i: F.struct(i.alias("position"), words[i].alias("word"))
    )
    may_match = _has_key_words(F.col("terms"), templates)
    return (
        docs.select(
            carried(carry),
            extract_matches(ascii_lower(text_or_empty()), LICENSE_WORD).alias("words"),
        )
        .withColumn(
            "terms",
            F.array_intersect(words, _typed_literal(vocabulary, "array<string>")),
        )
        .select(
            "carried",
            F.size(words).cast("bigint").alias("n_words"),
            "terms",
            F.when(may_match, postings).otherwise(F.array()).alias("postings"),
        )
    )


def _has_key_words(terms: Column, templates: Sequence[Template]) -> Column:
    """Check whether the terms include every key phrase word of at least one template."""
    return F.exists(
        _typed_literal(
            [template.key_words for template in templates], "array<array<string>>"
        ),
        lambda key_words: F.forall(
            key_words, lambda word: F.array_contains(terms, word)
        ),
    )


def _document_frequencies(indexed_docs: DataFrame) -> dict[str, int]:
    """Count the documents containing each term. Collects at most one row per template word."""
    words = indexed_docs.select(F.explode("terms").alias("word"))
    return dict(words.groupBy("word").count().collect())


def _select_anchors(
    templates: Sequence[Template], frequencies: Mapping[str, int]
) -> dict[str, list[dict]]:
    """Map the rarest word of each key phrase to the templates and offsets it anchors."""
    anchors: dict[str, list[dict]] = {}
    for template_id, template in enumerate(templates):
        words = template.words
        for phrase in template.key_phrases:
            _, offset = min(
                (frequencies.get(words[position], 0), position) for position in phrase
            )
            anchors.setdefault(words[offset], []).append(
                {"template": template_id, "offset": offset}
            )
    return anchors


def _build_index_entry(template: Template) -> dict:
    """Index a template, encoding postings as ``offset:word`` so Spark intersects them by hash."""
    postings = [f"{offset}:{word}" for offset, word in enumerate(template.words)]
    return {
        "label": template.label,
        "min_coverage": template.min_coverage,
        "slack": template.slack,
        "postings": postings,
        "key_phrases": [
            postings[phrase.start : phrase.stop] for phrase in template.key_phrases
        ],
    }


def _typed_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _find_candidates(postings: Column, anchors: Mapping[str, list[dict]]) -> Column:
    """Return candidate matches, each with its template, start and anchor posting index."""

    def get_anchor_candidates(i: Column) -> Column:
        return F.transform(
            _typed_literal(anchors, _ANCHORS_SCHEMA)[postings[i]["word"]],
            lambda anchor: F.struct(
                anchor["template"].alias("template"),
                (postings[i]["position"] - anchor["offset"]).alias("start"),
                i.alias("posting"),
            ),
        )

    anchor_indices = F.filter(
        indices(F.size(postings)), lambda i: postings[i]["word"].isin(*anchors)
    )
    return F.flatten(F.transform(anchor_indices, get_anchor_candidates))


def _verify_candidate(candidate: Column, postings: Column, index: Column) -> Column:
    """Return the candidate's entry, or null if a key phrase is missing or coverage is too low."""
    template = index[candidate["template"]]
    length = F.size(template["postings"])
    slack = template["slack"]
    radius = length + slack
    nearby_postings = F.slice(
        postings, F.greatest(candidate["posting"] - radius, F.lit(0)) + 1, 2 * radius
    )

    def align_postings(start: Column) -> Column:
        return F.transform(
            nearby_postings,
            lambda p: F.concat_ws(":", p["position"] - start, p["word"]),
        )

    def build_entry(alignments: Column) -> Column:
        def is_present(phrase: Column) -> Column:
            return F.exists(
                alignments,
                lambda alignment: F.size(F.array_except(phrase, alignment)) == 0,
            )

        coverage = (
            F.size(F.array_intersect(template["postings"], F.flatten(alignments)))
            / length
        )
        return F.when(
            F.forall(template["key_phrases"], is_present)
            & (coverage >= template["min_coverage"]),
            F.struct(
                F.greatest(candidate["start"], F.lit(0)).cast("bigint").alias("start"),
                candidate["template"].alias("template"),
                template["label"].alias("label"),
                coverage.alias("coverage"),
            ),
        )

    starts = F.sequence(candidate["start"] - slack, candidate["start"] + slack)
    return let(F.transform(starts, align_postings), build_entry)


def _deduplicate_sorted(ordered: Column) -> Column:
    """Deduplicate a sorted array of structs, where ``array_distinct`` would take quadratic time."""
    return F.filter(ordered, lambda entry, i: ~entry.eqNullSafe(F.get(ordered, i - 1)))
