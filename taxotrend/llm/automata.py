"""Probabilistic automata inferred from example strings by ALERGIA (Carrasco and Oncina, 1994)."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

# The end-of-string symbol, and the alphabet size: printable ASCII plus that symbol.
_END_SYMBOL = ""
_ALPHABET_SIZE = 96


@dataclass(frozen=True)
class Automaton:
    """A probabilistic finite automaton.

    For each state, ``moves`` maps observed symbols to their log probability and next state, and
    ``unseen`` holds the log probability of any other symbol.
    """

    moves: list[dict[str, tuple[float, int]]]
    unseen: list[float]

    def log_likelihood(self, string: str) -> float:
        """Return the exact string's log probability. Unseen symbols leave the state unchanged."""
        total, state = 0.0, 0
        for symbol in (*string, _END_SYMBOL):
            log_prob, state = self.moves[state].get(symbol) or (
                self.unseen[state],
                state,
            )
            total += log_prob
        return total


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    following: dict[str, "_State"] = field(default_factory=dict)

    def log_probability(self, symbol: str | None) -> float:
        """Return the symbol's log probability with Witten-Bell smoothing.

        States with more distinct symbols assign more probability to unseen ones.
        """
        types = max(len(self.counts), 1)
        return math.log(
            (self.counts[symbol] + types / _ALPHABET_SIZE)
            / (self.counts.total() + types)
        )

    def subtree(self) -> Iterator["_State"]:
        pending = [self]
        while pending:
            yield (state := pending.pop())
            pending.extend(state.following.values())


def infer_automaton(examples: Iterable[str], significance: float = 0.01) -> Automaton:
    """Infer an automaton by red-blue state merging on the examples' prefix tree.

    Candidate (blue) states are processed by descending frequency. Each is merged into the accepted
    (red) state that best predicts its suffixes, among those compatible under a Hoeffding test at
    ``significance``. If none is compatible, the candidate is promoted to red. With no examples,
    all symbols are equally likely.
    """
    red_ids = {_build_prefix_tree(sorted(examples)): 0}
    tolerance = math.sqrt(math.log(2 / significance) / 2)
    while frontier := [
        (parent, symbol, child)
        for parent in red_ids
        for symbol, child in parent.following.items()
        if child not in red_ids
    ]:
        parent, symbol, state = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        if matches := [
            other for other in red_ids if _are_compatible(other, state, tolerance)
        ]:
            parent.following[symbol] = _best_predictor(matches, state)
            _merge_states(parent.following[symbol], state)
        else:
            red_ids[state] = len(red_ids)

    def get_edges(state: _State) -> dict[str, tuple[float, int]]:
        targets = {
            symbol: red_ids[state.following.get(symbol, state)]
            for symbol in state.counts
        }
        return {
            symbol: (state.log_probability(symbol), dst)
            for symbol, dst in targets.items()
        }

    return Automaton(
        list(map(get_edges, red_ids)),
        [state.log_probability(None) for state in red_ids],
    )


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            state = state.following.setdefault(symbol, _State())
        state.counts[_END_SYMBOL] += 1
    return root


def _are_compatible(red_state: _State, blue_state: _State, tolerance: float) -> bool:
    """Check that two states and their corresponding successors pass the Hoeffding test."""
    pending = [(red_state, blue_state)]
    while pending:
        left, right = pending.pop()
        left_total = left.counts.total()
        right_total = right.counts.total()
        bound = tolerance * (left_total**-0.5 + right_total**-0.5)
        if tolerance * right_total**-0.5 >= 1:
            continue
        for symbol in left.counts.keys() | right.counts.keys():
            if (
                abs(
                    left.counts[symbol] / left_total
                    - right.counts[symbol] / right_total
                )
                > bound
            ):
                return False
        shared = left.following.keys() & right.following.keys()
        pending.extend(
            (left.following[symbol], right.following[symbol]) for symbol in shared
        )
    return True


def _best_predictor(matches: list[_State], blue_state: _State) -> _State:
    if len(matches) == 1:
        return matches[0]
    counts = Counter()
    for state in blue_state.subtree():
        counts.update(state.counts)
    return max(
        matches,
        key=lambda match: sum(n * match.log_probability(s) for s, n in counts.items()),
    )


def _merge_states(red_state: _State, blue_state: _State) -> None:
    pending = [(red_state, blue_state)]
    while pending:
        target, source = pending.pop()
        target.counts.update(source.counts)
        for symbol, child in source.following.items():
            if target.following.setdefault(symbol, child) is not child:
                pending.append((target.following[symbol], child))
