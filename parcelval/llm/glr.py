"""Minimum-cost repair of turn sequences against a role grammar, using generalised LR (GLR) parsing.

All candidate parses are tracked at once on a graph-structured stack that shares lower nodes. Each
stack top stores the repair that produced it. Parses that reach the same top accept the same
continuations, so only the cheapest is kept, with ties broken lexicographically by edit script.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

ROOT, END = 0, -1
# Per-turn defect flags: no defect, blank, duplicate of an earlier turn, or truncated.
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"

# (cost, edit script with one code per edit, initial of the resulting role for each edit)
Repair = tuple[int, str, str]
_StackTops = dict[int, Repair]
_State = frozenset[tuple[str, str, int]]


@dataclass(frozen=True)
class RepairRules:
    """A grammar over role initials, the edit costs, and the roles that edits may assign.

    Uppercase letters are nonterminals, and the head of the first rule is the start symbol. The
    default accepts an empty conversation, or an optional system turn followed by user/assistant
    pairs. Repetition must use left recursion, which keeps the stack depth bounded.
    """

    grammar: tuple[str, ...] = ("C:", "C:P", "P:Oua", "P:Pua", "O:", "O:s")
    given_roles: tuple[str, ...] = ("user", "assistant")
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    # Penalty added for each truncated turn that is retained.
    truncated: int = 5

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError("Every edit must cost something")


class GraphStructuredStack:
    """All stacks of a grammar's LR(0) parser. Each node holds a state and links to its parent."""

    def __init__(self, rules: RepairRules):
        self._rules = rules
        self._given = [role[0] for role in rules.given_roles]
        self._productions = [tuple(rule.split(":")) for rule in rules.grammar]
        start_symbol = self._productions[0][0]
        self._states = [self._closure({("", start_symbol, 0)})]
        self._below = [END]
        self._pushes: list[dict[str, int]] = []
        for node, state in enumerate(self._states):
            symbols = sorted({body[dot] for _, body, dot in state if dot < len(body)})
            self._pushes.append(
                {symbol: self._pushed(node, symbol) for symbol in symbols}
            )
        self._accepting = self._pushes[ROOT][start_symbol]
        self._shifts = [
            {symbol: top for symbol, top in transitions.items() if not symbol.isupper()}
            for transitions in self._pushes
        ]
        self._reductions = [[*self._reduced(node)] for node in range(len(self._states))]
        # All other nodes are only intermediate steps before a reduction.
        shift_nodes = {node for node, shifts in enumerate(self._shifts) if shifts}
        self.tops = sorted({*shift_nodes, self._accepting})

    def _closure(self, kernel: set) -> _State:
        items = list(kernel)
        for _, body, dot in items:
            next_symbol = body[dot : dot + 1]
            predicted = (
                (head, rule_body, 0)
                for head, rule_body in self._productions
                if head == next_symbol
            )
            items += [item for item in predicted if item not in items]
        return frozenset(items)

    def _stack(self, node: int) -> list[int]:
        return [] if node == END else [node, *self._stack(self._below[node])]

    def _pushed(self, node: int, symbol: str) -> int:
        matching_items = (
            item for item in self._states[node] if item[1].startswith(symbol, item[2])
        )
        state = self._closure(
            {(head, body, dot + 1) for head, body, dot in matching_items}
        )
        if any(self._states[ancestor] == state for ancestor in self._stack(node)):
            raise ValueError("A role grammar may recurse only on the left")
        self._states.append(state)
        self._below.append(node)
        return len(self._states) - 1

    def _reduced(self, node: int) -> Iterator[int]:
        for head, body, dot in sorted(self._states[node]):
            if head and dot == len(body):
                yield self._pushes[self._stack(node)[dot]][head]

    def neighbours(self) -> list[str]:
        """Return the valid role transitions as pairs of role initials."""
        pairs = set()
        for role, top in (shift for shifts in self._shifts for shift in shifts.items()):
            reachable: _StackTops = {}
            self._merge(reachable, top, (0, "", ""))
            pairs |= {
                role + next_role
                for node in reachable
                for next_role in self._shifts[node]
            }
        return sorted(pairs)

    def repairs(
        self, entry: int, initials: Sequence[str], defects: Sequence[str]
    ) -> _StackTops:
        """Return the best repair from ``entry`` to each reachable top and to acceptance (``END``).

        Insertions are attributed to the following turn. As a result, no edit script that reaches a
        top is a prefix of another, so scripts can be compared segment by segment.
        """
        tops: _StackTops = {}
        self._merge(tops, entry, (0, "", ""))
        for initial, defect in zip(initials, defects, strict=True):
            tops = self._after_turn(self._with_insertions(tops), initial, defect)
        best_repairs = {top: tops[top] for top in self.tops if top in tops}
        if accepted := self._with_insertions(tops).get(self._accepting):
            best_repairs[END] = accepted
        return best_repairs

    def _merge(self, tops: _StackTops, top: int, repair: Repair) -> None:
        """Keep the better repair for ``top`` and propagate it through every reduction."""
        if top not in tops or repair < tops[top]:
            tops[top] = repair
            for reduced in self._reductions[top]:
                self._merge(tops, reduced, repair)

    def _with_insertions(self, tops: _StackTops) -> _StackTops:
        expanded = dict(tops)
        for top, (cost, script, roles) in tops.items():
            for role, shifted in self._shifts[top].items():
                if role in self._given:
                    inserted = cost + self._rules.insert, script + "I", roles + role
                    self._merge(expanded, shifted, inserted)
        return tops if expanded == tops else self._with_insertions(expanded)

    def _after_turn(self, tops: _StackTops, initial: str, defect: str) -> _StackTops:
        next_tops: _StackTops = {}
        for top, (cost, script, roles) in tops.items():
            self._merge(
                next_tops, top, (cost + self._rules.delete, script + "D", roles + " ")
            )
            if defect in (BLANK, DUPLICATE):
                continue
            cost += self._rules.truncated * (defect == TRUNCATED)
            for role, shifted in self._shifts[top].items():
                if role == initial:
                    self._merge(next_tops, shifted, (cost, script + "K", roles + role))
                elif role in self._given:
                    reassigned = cost + self._rules.rerole, script + "R", roles + role
                    self._merge(next_tops, shifted, reassigned)
        return next_tops
