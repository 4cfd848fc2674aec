"""A lexer that extracts constant assignments from source code and configuration files.

It is language-agnostic and recognizes common syntax: ``name = "a" + other``, ``name := ...``,
``name: type = ...``, ``"name": ...``, ``table["name"] => ...``, ``NAME=bare``, ``name: bare``, ``${other}`` and
``<name>text</name>``. Only lines with an assignment operator are parsed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

OPERATOR_PATTERN = r"[=:]|</"

_OPERATOR = re.compile(OPERATOR_PATTERN)
_TOKEN = re.compile(
    r"""
      [bfru]{0,2}(?P<fence>"{3}|'{3})(?P<block>(?s:.*?))(?P=fence)
    | [bfru]{0,2}(?P<quote>["'`])(?P<string>(?:\\.|(?!(?P=quote))[^\\\n])*)(?P=quote)
    | <(?P<tag>[\w.-]+)>(?P<element>[^<>\n]+)</(?P=tag)>
    | (?P<comparison>[=!<>]==?|::)
    | (?P<assign>:=|=>|=|:)
    | (?P<plus>\+(?=[\s"']))
    | (?P<word>(?:\$\{[\w.]+\}|\\.|(?<=\w)'(?=\w)|://|[^\s"'`=:,;(){}\[\]<>])+)
    | (?P<newline>\n)
    | (?P<mark>\S)
    """,
    re.VERBOSE,
)


class Token(NamedTuple):
    """A lexical token. For string literals, the text and span exclude the quotes."""

    kind: str
    text: str
    start: int
    end: int


class Assignment(NamedTuple):
    """A target name and the operands concatenated to form its value. Any other expression has no operands.

    An operand is a ``string``, a ``word`` (always an identifier), or a ``bare`` word (an identifier or a literal).
    """

    name: str
    operands: list[Token]


_BOUNDARY_TOKEN = Token("newline", "\n", 0, 0)


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield the assignments in ``text`` in source order."""
    offset = 0
    while operator := _OPERATOR.search(text, offset):
        tokens, offset = _tokenize_statement(
            text, max(offset, text.rfind("\n", offset, operator.start()) + 1)
        )
        for index, token in enumerate(tokens):
            if token.kind == "assign" and (name := _parse_target(tokens, index)):
                yield Assignment(name, _parse_operands(tokens, index))


def _tokenize_statement(text: str, start: int) -> tuple[list[Token], int]:
    """Tokenize up to the first newline not preceded by ``+``. Return the sentinel-padded tokens and the end offset."""
    tokens, end = [_BOUNDARY_TOKEN] * 3, len(text)
    for match in _TOKEN.finditer(text, start):
        kind = match.lastgroup
        token = Token(
            "string" if kind in ("block", "element") else kind,
            match[kind],
            *match.span(kind),
        )
        if kind == "element":
            tokens += [
                Token("word", match["tag"], *match.span("tag")),
                Token("assign", ">", token.start, token.start),
            ]
        if kind != "newline":
            tokens.append(token)
        elif tokens[-1].kind != "plus":
            end = match.end()
            break
    return tokens + [_BOUNDARY_TOKEN] * 2, end


def _parse_target(tokens: list[Token], op_index: int) -> str | None:
    if _is_annotation(tokens, op_index):
        return None
    if _is_annotation(tokens, op_index - 2):
        op_index -= 2
    target = (
        tokens[op_index - 2]
        if tokens[op_index - 1][:2] == ("mark", "]")
        else tokens[op_index - 1]
    )
    return target.text.lstrip("$-") if target.kind in ("word", "string") else None


def _is_annotation(tokens: list[Token], index: int) -> bool:
    """Return whether ``tokens[index]`` is the colon in ``name: type = value``, as opposed to ``label: NAME=value``."""
    colon, type_name, equals = tokens[index : index + 3]
    matches_pattern = (
        colon[:2] == ("assign", ":")
        and type_name.kind == "word"
        and equals[:2] == ("assign", "=")
    )
    return matches_pattern and type_name.end < equals.start


def _parse_operands(tokens: list[Token], op_index: int) -> list[Token]:
    last_index = op_index + 1
    while (
        tokens[last_index].kind in ("word", "string")
        and tokens[last_index + 1].kind == "plus"
    ):
        last_index += 2
    operands = tokens[op_index + 1 : last_index + 1 : 2]
    next_token = tokens[last_index + 1]
    is_call = (
        operands[-1].kind == "word"
        and next_token.text in ("(", "[")
        and next_token.start == operands[-1].end
    )
    if is_call or any(operand.kind not in ("word", "string") for operand in operands):
        return []
    is_adjacent = tokens[op_index].end == operands[0].start
    ends_line = next_token.kind == "newline" or next_token.text.startswith("#")
    if len(operands) == 1 and operands[0].kind == "word" and (is_adjacent or ends_line):
        return [operands[0]._replace(kind="bare")]
    return operands
