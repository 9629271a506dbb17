"""Score the restrictiveness of individual licenses and compound SPDX license expressions."""

import re
from typing import NamedTuple

# Restriction score per license family, from 0 (unrestricted reuse) to 1 (no permission granted).
RESTRICTION_SCORES = {
    **dict.fromkeys(["cc0", "unlicense", "public-domain", "0bsd"], 0.0),
    **dict.fromkeys(["mit", "bsd", "isc", "zlib", "apache", "cc-by"], 0.2),
    **dict.fromkeys(["lgpl", "mpl", "epl"], 0.4),
    **dict.fromkeys(["gpl", "gfdl", "cc-by-sa"], 0.6),
    "agpl": 0.7,
    **dict.fromkeys(["cc-by-nc", "cc-by-nc-sa", "cc-by-nd"], 0.8),
    "cc-by-nc-nd": 0.9,
    **dict.fromkeys(["reserved", "unknown"], 1.0),
}
# A `WITH` exception permits linking, which reduces a copyleft license to at most weak copyleft.
COPYLEFT = RESTRICTION_SCORES["agpl"]
WEAK_COPYLEFT = RESTRICTION_SCORES["lgpl"]

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9][a-z0-9.+:-]*)")


class LicenseTerms(NamedTuple):
    """The license families in an expression and the restriction score of its most permissive option."""

    labels: set[str]
    restriction: float


def get_license_family(identifier: str) -> str:
    """Return the family of a lowercase identifier such as `gpl-3.0-or-later`, or `unknown` if unrecognized."""
    family = re.split(r"-v?[0-9]|[.+]|(?<=gpl)v?[0-9]", identifier, maxsplit=1)[0]
    return family if family in RESTRICTION_SCORES else "unknown"


def evaluate(text: str) -> LicenseTerms:
    """Evaluate the SPDX expression at the start of `text`, ignoring case. Malformed expressions are `unknown`.

    Operator precedence is `WITH`, then `AND`, then `OR`. `AND` takes the more restrictive operand and `OR` the
    more permissive one. Trailing text that does not continue the expression, such as a comment terminator, is ignored.
    """
    postfix = _to_postfix(text.lower())
    if postfix is None:
        return LicenseTerms({"unknown"}, RESTRICTION_SCORES["unknown"])
    labels, scores = set(), []
    for token, next_token in zip(postfix, [*postfix[1:], None]):
        if token == "with":
            scores[-1] = (
                min(scores[-1], WEAK_COPYLEFT) if scores[-1] <= COPYLEFT else scores[-1]
            )
        elif token in PRECEDENCE:
            scores.append((max if token == "and" else min)(scores.pop(), scores.pop()))
        elif next_token != "with":
            labels.add(get_license_family(token))
            scores.append(RESTRICTION_SCORES[get_license_family(token)])
    return LicenseTerms(labels, scores[0])


def _to_postfix(text: str) -> list[str] | None:
    """Convert to postfix with the shunting-yard algorithm, which handles any nesting depth without recursion."""
    output = []
    operator_stack = []
    expects_operand = True
    position = 0
    while match := TOKEN_PATTERN.match(text, position):
        token, position = match[1], match.end()
        if expects_operand:
            if (
                token in PRECEDENCE
                or token == ")"
                or (token == "(" and operator_stack[-1:] == ["with"])
            ):
                return None
            expects_operand = token == "("
            (operator_stack if expects_operand else output).append(token)
        elif token in PRECEDENCE:
            while (
                operator_stack
                and PRECEDENCE.get(operator_stack[-1], 0) >= PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        else:
            while operator_stack and operator_stack[-1] != "(":
                output.append(operator_stack.pop())
            if token != ")" or not operator_stack:
                break
            operator_stack.pop()
    return (
        None
        if expects_operand or "(" in operator_stack
        else output + operator_stack[::-1]
    )
