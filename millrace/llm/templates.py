"""Text templates, compiled into a single word-level automaton.

In a template, `[...]` is optional, `{... | ...}` lists alternatives, and `<name>` is a wildcard that matches one or
more words. `<name:3>` limits the word count, and `<name:20 characters>` limits the length of the words joined by
single spaces. These constructs may be nested. All other words are mandatory and must match exactly. A word is a run
of ASCII letters, digits and non-ASCII characters. ASCII case, punctuation and line breaks are ignored, so a notice
also matches inside a comment block.
"""

import math
import re
import string
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.batches import (
    Words,
    build_byte_mask,
    get_bytes_and_offsets,
    counts_to_offsets,
)

_WORD_BYTE_MASK = build_byte_mask(
    (string.digits + string.ascii_lowercase).encode() + bytes(range(0x80, 0x100))
)
_WORD_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")
_MARKUP_PATTERN = re.compile(rb"<[^<>]*>|[][{|}<>]|" + _WORD_PATTERN.pattern)
_WILDCARD_LIMIT_PATTERN = re.compile(rb":([1-9][0-9]*)( characters)?>")
_CLOSING_BRACKETS = {b"[": b"]", b"{": b"}"}
_TRANSITION_CACHE_SIZE = 100_000

_Positions = frozenset[int]
_START_STATE: _Positions = frozenset([0])
_ANY_WORD = -1


class Template(NamedTuple):
    label: str
    markup: str


def tokenize_words(text: str) -> list[str]:
    """Split plain `text` into normalized template words, dropping any characters that could be parsed as markup."""
    return [word.decode() for word in _WORD_PATTERN.findall(text.encode().lower())]


class _Fragment(NamedTuple):
    """A compiled subexpression of a template: its first and last position sets, and whether it can be skipped."""

    first: _Positions = frozenset()
    last: _Positions = frozenset()
    optional: bool = True


class TemplateAutomaton:
    """The position automaton (Glushkov, 1961) of all templates. A state is the set of positions just matched.

    Position 0 is the start and each template word adds one position, so memory use scales with total template length.
    An open wildcard (one with no word limit) is a single position that consumes words repeatedly.
    All out-of-vocabulary words share one id, equal to the vocabulary size.
    """

    def __init__(self, templates: Sequence[Template]):
        self._vocabulary: dict[bytes, int] = {}
        self._follows: list[tuple[int, ...]] = [()]
        self._reads = [_ANY_WORD]
        self._template_ending_at: dict[int, int] = {}
        self._room: dict[int, float] = {}
        self._regions_of: list[list[int]] = []
        for template_id, template in enumerate(templates):
            first_position = len(self._reads)
            tokens = iter(
                [*_MARKUP_PATTERN.findall(template.markup.encode().lower()), None]
            )
            fragment = self._compile(tokens, until=None)
            if fragment.optional or any(
                self._reads[position] == _ANY_WORD for position in fragment.first
            ):
                raise ValueError(
                    f"the template for {template.label} needs mandatory words, and fixed ones to open it"
                )
            self._follows[0] += tuple(fragment.first)
            self._template_ending_at |= dict.fromkeys(fragment.last, template_id)
            self._regions_of.append(
                [
                    position
                    for position in range(first_position, len(self._reads))
                    if position in self._room
                ]
            )
        self._steps: dict[tuple[_Positions, int], tuple[_Positions, set[int]]] = {}

    def search(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, list[list[tuple[int, int, int]]]]:
        """Return each text's word count and its matches as (template index, start word, exclusive end word).

        A template takes the longest match from each start; of its matches with the same end, the earliest is kept.
        An open wildcard stops once its template has matched, and is taken over by any later match that reaches it.
        This prevents two notices and the text between them from merging into one match.
        """
        data, offsets = get_bytes_and_offsets(texts)
        words = Words.split(
            np.frombuffer(data.tobytes().lower(), np.uint8), offsets, _WORD_BYTE_MASK
        )
        vocab_indices = pc.index_in(
            words.values, pa.array(list(self._vocabulary), pa.large_binary())
        )
        word_ids = (
            vocab_indices.fill_null(len(self._vocabulary)).to_numpy().astype(np.int64)
        )
        starts = self._openings(word_ids)

        word_lengths = pc.utf8_length(
            words.values.cast(pa.large_string(), safe=False)
        ).to_numpy()
        word_id_view = memoryview(word_ids)
        char_offsets = memoryview(counts_to_offsets(word_lengths + 1))
        text_offsets = words.offsets.tolist()
        text_indices = np.searchsorted(text_offsets[1:], starts, "right").tolist()

        matches_by_text: list[dict[tuple[int, int], tuple[int, int, int]]] = [
            {} for _ in range(len(texts))
        ]
        for text_index, group in groupby(
            zip(text_indices, starts.tolist()), itemgetter(0)
        ):
            match_ends = self._ends(
                [start for _, start in group],
                text_offsets[text_index + 1],
                word_id_view,
                char_offsets,
            )
            for (start, template_id), end in sorted(match_ends.items()):
                matches_by_text[text_index].setdefault(
                    (template_id, end),
                    (
                        template_id,
                        start - text_offsets[text_index],
                        end - text_offsets[text_index],
                    ),
                )
        return np.diff(words.offsets), [
            list(matches.values()) for matches in matches_by_text
        ]

    def _ends(
        self,
        starts: list[int],
        stop: int,
        word_ids: memoryview,
        char_offsets: memoryview,
    ) -> dict[tuple[int, int], int]:
        """Return the end offset of each match in one text, keyed by (start, template index).

        All candidate matches advance in lockstep and each open wildcard belongs to one candidate at a time, so the
        text is scanned once. The last candidate to enter a wildcard owns it, because it has the most characters left
        and can continue wherever an earlier one could.
        """
        pending_starts, cursor, match_ends = starts[::-1], 0, {}
        states: dict[int, _Positions] = {}
        active_wildcards: dict[int, tuple[int, int]] = {}

        def is_within_limit(wildcard: int, entered_at: int) -> bool:
            return (
                char_offsets[cursor + 1] - char_offsets[entered_at] - 1
                <= self._room[wildcard]
            )

        while cursor < stop and (states or pending_starts):
            if not states or (pending_starts and pending_starts[-1] == cursor):
                cursor = pending_starts.pop()
                states[cursor] = _START_STATE
            prev_states, states, matched_templates = states, {}, set()
            # Process the earliest start last, so it wins when several candidates enter a wildcard at the same word.
            for start in sorted(prev_states, reverse=True):
                state, accepted = self._step(prev_states[start], word_ids[cursor])
                for wildcard in [
                    position for position in state if position in self._room
                ]:
                    active_wildcards[wildcard] = start, cursor
                    if not is_within_limit(wildcard, cursor):
                        state -= {wildcard}
                if state:
                    states[start] = state
                match_ends |= {
                    (start, template_id): cursor + 1 for template_id in accepted
                }
                matched_templates |= accepted
            for wildcard, (start, entered_at) in list(active_wildcards.items()):
                if is_within_limit(wildcard, entered_at) and not any(
                    wildcard in self._regions_of[template_id]
                    for template_id in matched_templates
                ):
                    states[start] = states.get(start, frozenset()) | {wildcard}
                else:
                    del active_wildcards[wildcard]
            cursor += 1
        return match_ends

    def _openings(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the offsets whose bigram can start a template, so that nearly all words skip the Python loop."""
        vocab_size = len(self._vocabulary) + 1
        is_start_word = np.isin(
            np.arange(vocab_size),
            [self._reads[position] for position in self._follows[0]],
        )
        candidates = np.flatnonzero(is_start_word[word_ids])
        bigrams, bigram_indices = np.unique(
            word_ids[candidates] * vocab_size
            + word_ids.take(candidates + 1, mode="clip"),
            return_inverse=True,
        )

        def can_start_match(first_id: int, second_id: int) -> bool:
            state, accepted = self._step(_START_STATE, first_id)
            return bool(accepted or self._step(state, second_id)[0])

        return candidates[
            np.array(
                [
                    can_start_match(*divmod(bigram, vocab_size))
                    for bigram in bigrams.tolist()
                ],
                bool,
            )[bigram_indices]
        ]

    def _step(self, state: _Positions, word_id: int) -> tuple[_Positions, set[int]]:
        """Consume one word and return the next state and the templates it accepts."""
        if (transition := self._steps.get((state, word_id))) is None:
            successors = (
                successor for position in state for successor in self._follows[position]
            )
            next_state = frozenset(
                position
                for position in successors
                if self._reads[position] in (word_id, _ANY_WORD)
            )
            transition = next_state, {
                self._template_ending_at.get(position) for position in next_state
            } - {None}
            if len(self._steps) < _TRANSITION_CACHE_SIZE:
                self._steps[state, word_id] = transition
        return transition

    def _compile(
        self, tokens: Iterator[bytes | None], until: bytes | None
    ) -> _Fragment:
        """Compile the tokens up to the closing token `until` into a fragment, adding their positions."""
        sequence = _Fragment()
        while (token := next(tokens)) != until:
            if token == b"|":
                alternative = self._compile(tokens, until)
                return _Fragment(
                    *(left | right for left, right in zip(sequence, alternative))
                )
            if token in (None, b"]", b"}", b"<", b">"):
                raise ValueError("a template's brackets do not pair up")
            if token in _CLOSING_BRACKETS:
                fragment = self._compile(tokens, _CLOSING_BRACKETS[token])
                fragment = fragment._replace(
                    optional=fragment.optional or token == b"["
                )
            elif token.startswith(b"<"):
                fragment = self._replaceable(token)
            else:
                fragment = self._new_position(
                    self._vocabulary.setdefault(token, len(self._vocabulary))
                )
            sequence = self._join(sequence, fragment)
        return sequence

    def _replaceable(self, token: bytes) -> _Fragment:
        limit_match = _WILDCARD_LIMIT_PATTERN.search(token)
        if limit_match and not limit_match[2]:
            return self._any_words(int(limit_match[1]))
        self._room[len(self._reads)] = int(limit_match[1]) if limit_match else math.inf
        return self._new_position(_ANY_WORD)

    def _any_words(self, max_words: int) -> _Fragment:
        fragment = chain = self._new_position(_ANY_WORD)
        for _ in range(max_words - 1):
            chain = self._join(chain, self._new_position(_ANY_WORD))
            fragment = fragment._replace(last=fragment.last | chain.last)
        return fragment

    def _new_position(self, word_id: int) -> _Fragment:
        positions = frozenset([len(self._follows)])
        self._follows.append(())
        self._reads.append(word_id)
        return _Fragment(positions, positions, optional=False)

    def _join(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for position in left.last:
            self._follows[position] += tuple(right.first)
        return _Fragment(
            left.first | right.first if left.optional else left.first,
            left.last | right.last if right.optional else right.last,
            left.optional and right.optional,
        )
