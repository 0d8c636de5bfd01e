"""Parse and evaluate SPDX licence expressions such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``."""

from __future__ import annotations

import re

# Ordered from least to most restrictive. Unknown licences rank high because their terms cannot be relied on.
TERMS = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "unknown",
    "proprietary",
)

_LABELS_BY_TERMS = {
    "public-domain": "cc0 unlicense 0bsd mit-0 wtfpl public-domain",
    "permissive": "mit apache-1.1 apache-2 bsd bsd-2-clause bsd-3-clause isc zlib bsl-1 python-2 artistic-2 cc-by",
    "weak-copyleft": "lgpl lgpl-2 lgpl-2.1 lgpl-3 mpl-1.1 mpl-2 epl epl-1 epl-2 cddl-1 cddl-1.1",
    "copyleft": "gpl gpl-1 gpl-2 gpl-3 agpl-3 eupl-1.2 gfdl gfdl-1.3 odbl-1 cc-by-sa",
    "restricted": "cc-by-nc cc-by-nd cc-by-nc-sa cc-by-nc-nd busl-1.1 sspl-1",
    "proprietary": "all-rights-reserved proprietary",
}
_LEVELS = {
    label: TERMS.index(terms)
    for terms, labels in _LABELS_BY_TERMS.items()
    for label in labels.split()
}

# Exceptions that let other code link to a copyleft work.
_LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "llvm-exception",
    "linux-syscall-note",
)
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9]+(?:[.:-][a-z0-9]+)*\+?)")


def get_restriction_level(label: str) -> int:
    """Return a licence's restriction level as an index into ``TERMS``."""
    return _LEVELS.get(label, TERMS.index("unknown"))


def normalize_spdx_id(identifier: str) -> str:
    """Normalize a lower-case SPDX id to a label: ``gpl-3.0-or-later`` to ``gpl-3``, ``cc-by-4.0`` to ``cc-by``."""
    name = identifier.removesuffix("+").removesuffix("-only").removesuffix("-or-later")
    return re.sub(r"-\d\.\d$" if name.startswith("cc") else r"\.0$", "", name)


def parse(text: str) -> list[str]:
    """Parse the expression at the start of lower-case ``text`` into postfix order with the shunting-yard algorithm.

    Parsing stops at the first input that cannot continue the expression, such as the end of a line or comment.
    ``with`` has the highest precedence and ``or`` the lowest. Raises ``ValueError`` if the expression is incomplete
    or unbalanced.
    """
    output, operator_stack = [], []
    position = 0
    depth = 0
    expects_operand = True
    after_license = False
    while match := _TOKEN.match(text, position):
        token, position = match[1], match.end()
        if expects_operand:
            is_exception = operator_stack[-1:] == ["with"]
            if token in _PRECEDENCE or token == ")" or token == "(" and is_exception:
                raise ValueError(f"expected an identifier, not {token!r}")
            if token == "(":
                operator_stack.append(token)
                depth += 1
            else:
                output.append(token)
                expects_operand = False
                after_license = not is_exception
        elif token in _PRECEDENCE:
            if token == "with" and not after_license:
                raise ValueError("an exception applies to a single licence")
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth, after_license = depth - 1, False
        else:
            break
    if expects_operand or depth:
        raise ValueError("the expression is unfinished")
    return output + operator_stack[::-1]


def evaluate(postfix: list[str]) -> tuple[int, list[str]]:
    """Return an expression's restriction level, as an index into ``TERMS``, and its licence labels.

    ``or`` takes the less restrictive operand and ``and`` the more restrictive. A linking exception lowers copyleft
    to weak copyleft.
    """
    levels, labels = [], set()
    for token, next_token in zip(postfix, [*postfix[1:], None]):
        if next_token == "with":
            if (
                token.startswith(_LINKING_EXCEPTIONS)
                and TERMS[levels[-1]] == "copyleft"
            ):
                levels[-1] = TERMS.index("weak-copyleft")
        elif token in ("and", "or"):
            levels.append((max if token == "and" else min)(levels.pop(), levels.pop()))
        elif token != "with":
            labels.add(normalize_spdx_id(token))
            levels.append(get_restriction_level(normalize_spdx_id(token)))
    return levels.pop(), sorted(labels)
