"""Tests for license detection and for template matching against a regex reference. Holders and products are fictional."""

import pickle
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.license_wordings import LICENSE_TEMPLATES
from millrace.llm.licenses import scan_licenses
from millrace.llm.spdx import parse_spdx_template, read_spdx_templates
from millrace.llm.templates import Template, TemplateAutomaton, tokenize_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    load_sample_texts,
    write_corpus,
)
from tests.support import collect_sorted_rows

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

BSD = """
 * Redistribution and use in source and binary forms, with or without modification, are permitted
 * provided that the following conditions are met:
 * - Redistributions of source code must retain the above copyright notice, this list of conditions
 *   and the following disclaimer.
 * - Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
 *   following disclaimer in the documentation and/or other materials provided with the distribution.
 {more}
 * THIS SOFTWARE IS PROVIDED BY EXAMPLE WIDGETS LTD. ``AS IS''
"""
ENDORSEMENT_CLAUSE = """Neither the name of Example Widgets nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND EXAMPLE WIDGETS DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL EXAMPLE WIDGETS BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

# A fictional license, used only for testing.
SPDX_MARKUP = """<<beginOptional>>The Widget Licence<<endOptional>>
<<var;name="copyright";original="Copyright (c) <year> <owner>";match=".{0,5000}">>
You may copy this <<var;name="work";original="software";match="software|printed work">> [in any form] if:
<<var;name="bullet";original="1.";match=".{0,20}">> you thank <<var;name="owner";original="<owner>";match=".+">>
in writing<<beginOptional>> and <<beginOptional>>also <<endOptional>>in person<<endOptional>>.
<<var;name="signature";original="The owner";match=".+">>"""

# (markup, equivalent regex) pairs. The regexes match single-letter words concatenated without spaces.
TEMPLATE_PARTS = [
    ("a", "a"),
    ("b", "b"),
    ("c", "c"),
    ("<many:16>", ".{1,16}"),
    ("<few:2>", "..?"),
]
WILDCARD_PARTS = [("<any>", ".+"), ("<short:5 characters>", ".{1,3}")]


def combined(inner: st.SearchStrategy) -> st.SearchStrategy:
    return st.one_of(
        inner.map(lambda part: (f"[{part[0]}]", f"(?:{part[1]})?")),
        st.tuples(inner, inner).map(
            lambda pair: (f"{pair[0][0]} {pair[1][0]}", pair[0][1] + pair[1][1])
        ),
        st.tuples(inner, inner).map(
            lambda pair: (
                f"{{{pair[0][0]} | {pair[1][0]}}}",
                f"(?:{pair[0][1]}|{pair[1][1]})",
            )
        ),
    )


TEMPLATES = st.recursive(st.sampled_from(TEMPLATE_PARTS), combined, max_leaves=6)
WILDCARD_TEMPLATES = st.recursive(
    st.sampled_from(WILDCARD_PARTS + TEMPLATE_PARTS), combined, max_leaves=6
)


@given(TEMPLATES, st.lists(st.text("abcd", max_size=22), min_size=1, max_size=4))
@settings(max_examples=400, deadline=None)
def test_automaton_matches_equivalent_regex(markup_and_regex, texts):
    def find_regex_matches(text: str) -> list[tuple]:
        matches_by_end = {}
        for start in range(len(text)):
            if ends := [
                end
                for end in range(start, len(text) + 1)
                if re.fullmatch(f"a{markup_and_regex[1]}", text[start:end])
            ]:
                matches_by_end.setdefault(max(ends), (0, start, max(ends)))
        return list(matches_by_end.values())

    automaton = TemplateAutomaton([Template("test", f"a {markup_and_regex[0]}")])
    assert automaton.search(pa.array([" ".join(text) for text in texts]))[1] == list(
        map(find_regex_matches, texts)
    )


@given(
    WILDCARD_TEMPLATES, st.lists(st.text("abcd", max_size=30), min_size=1, max_size=4)
)
@settings(max_examples=400, deadline=None)
def test_wildcards_have_no_false_negatives_or_false_positives(markup_and_regex, texts):
    pattern = re.compile(f"a{markup_and_regex[1]}b")
    automaton = TemplateAutomaton([Template("test", f"a {markup_and_regex[0]} b")])
    for text, matches in zip(
        texts,
        automaton.search(pa.array([" ".join(text) for text in texts]))[1],
        strict=True,
    ):
        assert bool(matches) == bool(pattern.search(text))
        assert all(pattern.fullmatch(text[start:end]) for _, start, end in matches)


def spans(text: str, templates=LICENSE_TEMPLATES) -> list[tuple]:
    _, [matches] = TemplateAutomaton(templates).search(pa.array([text]))
    return [
        (templates[template_index].label, start, end)
        for template_index, start, end in matches
    ]


@pytest.mark.parametrize("length", [17, 20_000])
def test_matches_long_copyright_holder_list(length):
    text = re.sub(
        "(?i)Example Widgets",
        generate_text(1, length),
        BSD.format(more=ENDORSEMENT_CLAUSE),
    )
    assert spans(text) == [("bsd-3-clause", 0, len(tokenize_words(text)))]


def test_wildcard_does_not_extend_into_next_license():
    full_text = BSD.format(more=ENDORSEMENT_CLAUSE)
    filler = generate_text(1, 100)
    truncated_text = full_text.partition(" nor the names")[0]
    num_words = len(tokenize_words(full_text))
    offset = len(tokenize_words(truncated_text)) + 100
    assert [span[1:] for span in spans(f"{full_text} {filler} {full_text}")] == [
        (0, num_words),
        (num_words + 100, 2 * num_words + 100),
    ]
    assert spans(f"{truncated_text} {filler} {full_text}") == [
        ("bsd-3-clause", offset, offset + num_words)
    ]


def test_many_partial_matches_do_not_cause_quadratic_scan():
    template = Template("test", "made by <holder> for you")
    assert spans("made by us " * 30_000 + "for you", [template]) == [
        ("test", 89_997, 90_002)
    ]


@pytest.mark.parametrize(
    "pattern, holders, matches",
    [
        (".+", "x " * 6000, True),
        (".*", "", True),
        (".{0,5000}", "é " * 2499 + "xx", True),
        (".{0,5000}", "é " * 2499 + "xxx", False),
        (
            r"(the\s+makers?\s+of.+alike)|(us)",
            "the maker of " + "x " * 50 + "alike",
            True,
        ),
        (r"(the\s+makers?\s+of.+alike)|(us)", "no maker of x alike", False),
        ("[A-Z].+", "X " * 50, True),
    ],
    ids=[
        "unbounded",
        "empty",
        "at the bound",
        "beyond it",
        "within wording",
        "other wording",
        "character class",
    ],
)
def test_spdx_variable_respects_its_pattern_and_length_limit(pattern, holders, matches):
    markup = f'You must thank <<var;name="owner";original="us";match="{pattern}">> in writing.'
    assert (
        bool(
            spans(
                f"You must thank {holders} in writing.",
                [parse_spdx_template("widget", markup)],
            )
        )
        == matches
    )


@pytest.mark.parametrize(
    "markup",
    ["", "[only optional]", "<anything> first", "open [bracket", "stray } brace"],
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton([Template("test", markup)])


@pytest.mark.parametrize(
    "text, labels",
    [
        (BSD.format(more=""), ["bsd-2-clause"]),
        (BSD.format(more=ENDORSEMENT_CLAUSE), ["bsd-3-clause"]),
        (BSD.format(more="No use on Sundays."), []),
        (BSD.format(more="").replace("are permitted", "are not permitted"), []),
        ("Released under the MIT License.", ["mit"]),
        ("She studied at MIT. License plates bored her.", []),
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["gpl-3.0"],
        ),
        (
            "distributed under the terms of the GNU Lesser General Public License v2.1",
            ["lgpl-2.1"],
        ),
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc-4.0"]),
        ("// SPDX-License-Identifier: MPL-2.0", ["mpl-2.0"]),
    ],
)
def test_required_text_must_match_exactly(text, labels):
    _, [matches] = TemplateAutomaton(LICENSE_TEMPLATES).search(pa.array([text]))
    assert [
        LICENSE_TEMPLATES[template_index].label for template_index, _, _ in matches
    ] == labels


@pytest.mark.parametrize(
    "text, span",
    [
        (
            "Copyright 2001 Example. You may copy this software (in any form) if you thank us in writing. Hi!",
            (3, 17),
        ),
        (
            "The Widget Licence: you may copy this printed work in any form if a) you thank us all in writing",
            (0, 20),
        ),
        (
            "You may copy this software in any form if you thank us in writing and in person",
            (0, 17),
        ),
        ("You may copy this recipe in any form if you thank us in writing", None),
        ("You may not copy this software in any form if you thank us in writing", None),
        ("You may copy this software in any form if you thank in writing", None),
        (
            "You may copy this software in any form if you pay a large fee and you thank us in writing",
            None,
        ),
    ],
)
def test_spdx_template_matches_expected_span(text, span):
    _, [matches] = TemplateAutomaton(
        [parse_spdx_template("widget", SPDX_MARKUP)]
    ).search(pa.array([text]))
    assert matches == ([(0, *span)] if span else [])


def test_combines_spdx_template_folder_with_built_in_templates(spark, tmp_path):
    (tmp_path / "Widget-1.0.template.txt").write_text(SPDX_MARKUP)
    docs = make_documents_df(
        spark,
        [ISC, "You may copy this software in any form if you thank us in writing."],
    )
    result_df = scan_licenses(
        docs, [*LICENSE_TEMPLATES, *read_spdx_templates(str(tmp_path))]
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "matches.label", "matched_share"
    ) == [(0, ["isc"], 1), (1, ["widget-1.0"], 1)]


def test_automaton_size_is_linear_in_template_word_count():
    template_texts = [generate_text(seed, 500) for seed in range(100)]
    automaton = TemplateAutomaton(
        [Template("test", markup) for markup in template_texts]
    )
    assert len(pickle.dumps(automaton)) < 40 * 500 * len(template_texts)
    assert automaton.search(pa.array([f"See below. {template_texts[77]}"]))[1] == [
        [(77, 2, 502)]
    ]


def test_license_findings_match_python_reference(spark, tmp_path):
    notices = ["CC_BY cc\nby cc byé", "cc", "by all rights", "reserved"]
    texts = [
        *EDGE_CASE_TEXTS,
        *load_sample_texts(),
        *notices,
        f"{generate_text(1, 200_000)} Licensed under CC BY 4.0",
    ]
    rows = collect_sorted_rows(
        queries.license_findings(spark, write_corpus(tmp_path, texts))
    )
    for text, (_, *phrase_stats, labels, score) in zip(texts, rows, strict=True):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        labels_by_start = {
            start: label
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        phrase_labels = ",".join(sorted(set(labels_by_start.values())))
        assert phrase_stats == [
            len(words),
            len(labels_by_start),
            min(labels_by_start, default=None),
            max(labels_by_start, default=None),
            phrase_labels,
        ]
        assert (
            set(labels_by_start.values()) <= set(labels.split(","))
            and 0 <= score <= 1
            and (score > 0) == bool(labels)
        )
    assert rows[-1][-2:] == ("cc-by,cc-by-4.0", 6 / 200_006)
