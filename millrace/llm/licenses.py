"""Detect license texts and notices in documents using template matching."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import make_text_udf
from millrace.llm.frames import carry, column, restore_columns
from millrace.llm.license_wordings import KEY_PHRASES, LICENSE_TEMPLATES
from millrace.llm.templates import Template, TemplateAutomaton

_MATCH_TYPE = pa.struct(
    [
        ("label", pa.string()),
        ("is_phrase", pa.bool_()),
        ("start", pa.int64()),
        ("end", pa.int64()),
    ]
)
_SCAN_RESULT_SCHEMA = (
    "struct<n_words: bigint, matched_words: bigint, "
    "matches: array<struct<label: string, is_phrase: boolean, start: bigint, end: bigint>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = LICENSE_TEMPLATES,
    phrases: Sequence[Template] = KEY_PHRASES,
    *,
    text: str = "text",
) -> DataFrame:
    """Scan each document's full text and add `n_words`, `matches` and `matched_share`, without a shuffle.

    A template matches only if all of its required text is present, so a license with a modified clause is not
    mistaken for the original. `phrases` are weaker signals, matched in the same pass. `matches` lists every
    match in order, with its `label`, an `is_phrase` flag and its zero-based word span [`start`, `end`).
    `matched_share` is the fraction of words covered by any match: near 1 for a license file, near 0 for prose
    that contains a notice. Null or empty text yields no words, no matches and a share of 0.

    All input rows are preserved, and empty input gives empty output. Added columns overwrite any of the same name.
    """
    all_templates = [*phrases, *templates]
    automaton = TemplateAutomaton(all_templates)
    template_metadata = [
        (template.label, index < len(phrases))
        for index, template in enumerate(all_templates)
    ]

    def scan_batch(texts: pa.Array) -> pa.Array:
        n_words, spans_by_doc = automaton.search(texts)
        matches = [
            [(*template_metadata[index], start, end) for index, start, end in spans]
            for spans in spans_by_doc
        ]
        columns = [
            n_words,
            pa.array(map(_count_matched_words, spans_by_doc), pa.int64()),
            pa.array(matches, pa.list_(_MATCH_TYPE)),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_words", "matched_words", "matches"]
        )

    return restore_columns(
        carry(docs, found=make_text_udf(scan_batch, _SCAN_RESULT_SCHEMA)(column(text))),
        docs,
        n_words=F.col("found.n_words"),
        matches=F.col("found.matches"),
        matched_share=F.col("found.matched_words")
        / F.greatest("found.n_words", F.lit(1)),
    )


def distinct_labels(matches: Column) -> Column:
    """Return the sorted, distinct labels from an array of matches."""
    return F.sort_array(F.array_distinct(matches["label"]))


def _count_matched_words(matches: list[tuple[int, int, int]]) -> int:
    n_matched = max_end = 0
    for _, start, end in matches:
        n_matched += max(0, end - max(start, max_end))
        max_end = max(max_end, end)
    return n_matched
