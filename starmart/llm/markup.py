"""Compile license templates into word-level automata.

A template is plain text with two kinds of group, which may be nested:

- `[text]` is optional.
- `{one text|another}` matches any of its alternatives, and `{8}` matches any one to eight words.

Everything else is mandatory and must match word for word. Case, punctuation and line breaks are ignored.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_MARKUP_TOKEN_PATTERN = re.compile(r"(\{\d+\}|[][{|}])")
_START_STATE = 0
_ANY_WORD = None


def tokenize_license_text(text: bytes) -> list[bytes]:
    """Split UTF-8 text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_WORD_BYTES).split()


class TemplateAutomaton:
    """A position automaton for a template: one state per word, with transitions to the words that may follow it.

    Raises `ValueError` if the markup is unbalanced or the template accepts empty input.
    """

    def __init__(self, markup: str):
        self.mandatory: set[bytes] = set()
        self._next: list[dict] = [defaultdict(list)]
        self._accepting, delimiter = self._read(
            iter(_MARKUP_TOKEN_PATTERN.split(markup)), {_START_STATE}, outermost=True
        )
        if delimiter or _START_STATE in self._accepting:
            raise ValueError(f"Not a valid template: {markup!r}")

    def matches(self, words: Sequence[bytes]) -> list[tuple[int, int, int]]:
        """Return each template match as (start index, exclusive end index, number of exactly matched words).

        Matches extend as far as possible in both directions. Runtime is linear in the number of words.
        """
        longest_by_start, threads = {}, {}
        start_transitions = self._next[_START_STATE]
        for position, word in enumerate(words):
            if threads or word in start_transitions or _ANY_WORD in start_transitions:
                threads = self._step(threads | {_START_STATE: (0, -position)}, word)
                if accepted := [
                    threads[state] for state in self._accepting if state in threads
                ]:
                    exact_count, negated_start = max(accepted)
                    longest_by_start[-negated_start] = (
                        -negated_start,
                        position + 1,
                        exact_count,
                    )
        return list(longest_by_start.values())

    def _step(
        self, threads: dict[int, tuple[int, int]], word: bytes
    ) -> dict[int, tuple[int, int]]:
        """Advance all NFA threads, keeping one per state: most exact matches first, then earliest start."""
        next_threads = {}
        for state, (exact_count, negated_start) in threads.items():
            for label, increment in ((word, 1), (_ANY_WORD, 0)):
                for target in self._next[state].get(label, ()):
                    thread = (exact_count + increment, negated_start)
                    next_threads[target] = max(thread, next_threads.get(target, thread))
        return next_threads

    def _read(
        self, tokens: Iterator[str], end_states: set[int], outermost: bool = False
    ) -> tuple[set[int], str]:
        """Parse up to a closing delimiter, extending `end_states`; return the new end states and the delimiter."""
        for token in tokens:
            if token in ("]", "|", "}"):
                return end_states, token
            if token == "[":
                end_states = end_states | self._read_choices(tokens, end_states, "]")
            elif token == "{":
                end_states = self._read_choices(tokens, end_states, "}")
            elif token.startswith("{"):
                end_states = self._append_gap(end_states, int(token[1:-1]))
            else:
                for word in tokenize_license_text(token.encode()):
                    end_states = self._append(end_states, word)
                    if outermost:
                        self.mandatory.add(word)
        return end_states, ""

    def _read_choices(
        self, tokens: Iterator[str], start_states: set[int], closing: str
    ) -> set[int]:
        end_states, delimiter = self._read(tokens, start_states)
        if delimiter == "|":
            return end_states | self._read_choices(tokens, start_states, closing)
        if delimiter != closing:
            raise ValueError(f"A region lacks its closing {closing}")
        return end_states

    def _append_gap(self, end_states: set[int], max_words: int) -> set[int]:
        gap_states = set()
        for _ in range(max_words):
            end_states = self._append(end_states, _ANY_WORD)
            gap_states |= end_states
        return gap_states

    def _append(self, end_states: set[int], word: bytes | None) -> set[int]:
        state = len(self._next)
        self._next.append(defaultdict(list))
        for end_state in end_states:
            self._next[end_state][word].append(state)
        return {state}
