"""A generalized suffix automaton over word sequences (Blumer et al., 1987).

It consists of plain lists and dictionaries, so executors can unpickle it without this package installed.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

ROOT_STATE = 0


class SuffixAutomaton(NamedTuple):
    """Per-state tables of transitions (`moves`), longest sequence lengths, suffix links and output links (`nearest`).

    A window is `window` consecutive words of an item, or the entire item if it is shorter. Each state represents at
    most one window. `items` maps each window's state to the names of the items that contain it, and `nearest` is the
    first such state on the suffix link path.
    """

    moves: list[dict[bytes, int]]
    lengths: list[int]
    links: list[int]
    nearest: list[int]
    items: dict[int, set]
    window: int


def build_automaton(
    items: Sequence[tuple[object, Sequence[bytes]]], window_size: int
) -> SuffixAutomaton:
    """Build an automaton that accepts every word n-gram of the (name, words) items, in linear time and space."""
    transitions = [{}]
    lengths = [0]
    suffix_links = [-1]

    def add_state(state_transitions: dict, length: int, suffix_link: int) -> int:
        transitions.append(state_transitions)
        lengths.append(length)
        suffix_links.append(suffix_link)
        return len(transitions) - 1

    def get_or_clone_target(state: int, word: bytes) -> int:
        """Return the state reached on `word`, cloning it first if it also represents longer sequences."""
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = suffix_links[target] = add_state(
            dict(transitions[target]), lengths[state] + 1, suffix_links[target]
        )
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = suffix_links[state]
        return clone

    def extend(state: int, word: bytes) -> int:
        if word in transitions[state]:
            return get_or_clone_target(state, word)
        new_state = add_state({}, lengths[state] + 1, ROOT_STATE)
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = suffix_links[state]
        if state >= 0:
            suffix_links[new_state] = get_or_clone_target(state, word)
        return new_state

    for _, words in items:
        state = ROOT_STATE
        for word in words:
            state = extend(state, word)

    items_by_state = defaultdict(set)
    for name, words in items:
        state, size = ROOT_STATE, min(window_size, len(words))
        for n_read, word in enumerate(words, 1):
            state = transitions[state][word]
            while lengths[suffix_links[state]] >= size:
                state = suffix_links[state]
            if n_read >= size:
                items_by_state[state].add(name)
    output_links = [ROOT_STATE] * len(transitions)
    for state in sorted(range(1, len(transitions)), key=lengths.__getitem__):
        output_links[state] = (
            state if state in items_by_state else output_links[suffix_links[state]]
        )
    return SuffixAutomaton(
        transitions,
        lengths,
        suffix_links,
        output_links,
        dict(items_by_state),
        window_size,
    )


def find_matching_windows(
    automaton: SuffixAutomaton, words: Iterable[bytes]
) -> Iterator[tuple[int, int, int, int]]:
    """Stream words through the automaton, tracking the longest suffix of the input so far that occurs in an item.

    Yields (start index, exclusive end index, window state, longest match length) for each occurrence of a window.
    """
    transitions, lengths, suffix_links, output_links, _, window_size = automaton
    vocabulary = transitions[ROOT_STATE]
    state = match_length = ROOT_STATE
    for end, word in enumerate(words, 1):
        if word not in vocabulary:
            state = match_length = ROOT_STATE
            continue
        while word not in transitions[state]:
            state = suffix_links[state]
            match_length = lengths[state]
        state = transitions[state][word]
        match_length += 1
        window_state = output_links[state]
        while window_state:
            if (size := min(lengths[window_state], window_size)) <= match_length:
                yield end - size, end, window_state, match_length
            window_state = output_links[suffix_links[window_state]]
