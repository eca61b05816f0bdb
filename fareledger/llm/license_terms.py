"""Licence expressions such as ``(MIT OR GPL-2.0 WITH Classpath-exception-2.0) AND Zlib``."""

import re
from collections.abc import Iterator
from typing import NamedTuple

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "unknown",
)

# License families, named by their SPDX identifier prefix.
_FAMILIES_BY_CATEGORY = {
    "public_domain": ("cc0", "unlicense", "0bsd"),
    "permissive": ("mit", "apache", "bsd", "isc", "zlib", "cc-by"),
    "weak_copyleft": ("lgpl", "mpl", "epl"),
    "copyleft": ("gpl", "agpl", "gfdl", "cc-by-sa"),
    "restricted": ("cc-by-nc", "cc-by-nd", "busl"),
    "unknown": ("other",),
}
_STRICTNESS_BY_FAMILY = {
    family: LICENSE_CATEGORIES.index(category)
    for category, families in _FAMILIES_BY_CATEGORY.items()
    for family in families
}

# Exceptions that let other works use a copyleft work without inheriting its license.
_LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "font-exception",
    "llvm-exception",
)

_OPERATOR_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[a-z0-9][a-z0-9.+:-]*|\S")


class LicenseGrant(NamedTuple):
    """License families and their combined strictness, as an index into ``LICENSE_CATEGORIES``."""

    labels: frozenset[str]
    strictness: int


def lookup_grant(identifier: str) -> LicenseGrant:
    """Return the grant for a lowercase identifier, falling back to the ``other`` family."""
    matching_families = [
        family
        for family in _STRICTNESS_BY_FAMILY
        if re.match(f"{family}(?![a-z])", identifier)
    ]
    family = max(matching_families, key=len, default="other")
    return LicenseGrant(frozenset([family]), _STRICTNESS_BY_FAMILY[family])


def evaluate_spdx_expression(expression: str) -> LicenseGrant | None:
    """Evaluate the SPDX expression at the start of a string, returning None if it is malformed.

    ``OR`` takes the less restrictive operand, ``AND`` takes the more restrictive, and ``WITH`` a
    linking exception downgrades copyleft to weak copyleft. Parsing is case-insensitive.
    """
    stack: list[LicenseGrant | str] = []
    try:
        for token in _to_postfix(expression.lower()):
            if token in _OPERATOR_PRECEDENCE:
                right = stack.pop()
                stack.append(_apply_operator(token, stack.pop(), right))
            else:
                stack.append(token)
    except ValueError:
        return None
    return _as_grant(stack[0])


def _to_postfix(expression: str) -> Iterator[str]:
    """Convert to postfix with the shunting-yard algorithm, ignoring text after the expression."""
    operator_stack, expects_operand = [], True
    for match in _TOKEN_PATTERN.finditer(expression):
        token = match[0]
        if expects_operand and token == "(":
            operator_stack.append(token)
        elif (
            expects_operand and token[0].isalnum() and token not in _OPERATOR_PRECEDENCE
        ):
            yield token
            expects_operand = False
        elif not expects_operand and token in _OPERATOR_PRECEDENCE:
            while (
                operator_stack
                and _OPERATOR_PRECEDENCE.get(operator_stack[-1], 0)
                >= _OPERATOR_PRECEDENCE[token]
            ):
                yield operator_stack.pop()
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and "(" in operator_stack:
            yield from iter(operator_stack.pop, "(")
        else:
            break
    if expects_operand or "(" in operator_stack:
        raise ValueError("the expression is incomplete")
    yield from reversed(operator_stack)


def _apply_operator(
    operator: str, left: LicenseGrant | str, right: LicenseGrant | str
) -> LicenseGrant:
    if operator == "with":
        if not (isinstance(left, str) and isinstance(right, str)):
            raise ValueError("WITH joins one licence and one exception")
        grant = lookup_grant(left)
        if LICENSE_CATEGORIES[grant.strictness] == "copyleft" and right.startswith(
            _LINKING_EXCEPTIONS
        ):
            return LicenseGrant(grant.labels, LICENSE_CATEGORIES.index("weak_copyleft"))
        return grant
    left, right = _as_grant(left), _as_grant(right)
    combine = min if operator == "or" else max
    return LicenseGrant(
        left.labels | right.labels, combine(left.strictness, right.strictness)
    )


def _as_grant(operand: LicenseGrant | str) -> LicenseGrant:
    return lookup_grant(operand) if isinstance(operand, str) else operand
