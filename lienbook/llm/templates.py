"""Chat template compiler: parses source into an AST, folds constants, and compiles the result to Python closures.

Supports the subset of Jinja used by chat templates: ``{{ value }}``, ``{% if %}`` with ``elif`` and ``else``,
``{% for %}`` with ``loop``, ``{% set %}``, ``{# comments #}``, ``-`` inside a tag for whitespace control,
and ``{% generation %}`` to mark the text that a model is trained to generate.

Templates are sandboxed by design. Source is never evaluated as Python, dot and index access only work on lists, strings
and dictionaries, operations are limited to the allowlist below, and loops only iterate over finite lists.
"""

import operator
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature that the sandbox does not support."""


def _as_text(value: Any) -> str:
    return "" if value is None else str(value)


def _safe_get_item(container: Any, key: Any) -> Any:
    """Return an item of a dict, list or string, or ``None`` if it is missing. Never accesses Python attributes."""
    if isinstance(container, dict):
        return container.get(key)
    in_bounds = (
        isinstance(container, list | str)
        and isinstance(key, int)
        and -len(container) <= key < len(container)
    )
    return container[key] if in_bounds else None


_FILTERS = {
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
    "capitalize": str.capitalize,
    "length": len,
}
_COMPARISONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
}
_ADDITIVE_OPERATORS = {
    "+": operator.add,
    "-": operator.sub,
    "~": lambda left, right: _as_text(left) + _as_text(right),
}
_OTHER_OPERATORS = {
    "%": lambda left, right: operator.index(left) % right,
    "not": operator.not_,
    "item": _safe_get_item,
}
_OPERATIONS = (
    _FILTERS
    | _COMPARISONS
    | _ADDITIVE_OPERATORS
    | _OTHER_OPERATORS
    | {"list": lambda *items: list(items)}
)

# Operators from lowest to highest precedence.
_PRECEDENCE = (
    ("or",),
    ("and",),
    ("not",),
    tuple(_COMPARISONS),
    tuple(_ADDITIVE_OPERATORS),
    ("%",),
)
_LITERALS = {"true": True, "false": False, "none": None}
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}

_STRING = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG = re.compile(
    rf"""\{{#.*?#\}}|\{{([{{%])(-?)((?:{_STRING}|[^'"])*?)(-?)[%}}]\}}""", re.DOTALL
)
_TOKEN = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S", re.DOTALL)


class Node(NamedTuple):
    """An AST node.

    Expressions are ``constant``, ``name``, ``apply`` (an operation on the children) and ``choose`` (test, then, else).
    Statements are ``block``, ``emit``, ``set``, ``for`` (items, body), ``generation`` and also ``choose``.
    """

    kind: str
    value: Any = None
    children: tuple["Node", ...] = ()

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()


class _TagParser:
    """Recursive-descent expression parser over the tokens of a single tag."""

    def __init__(self, source: str):
        self._source = source.strip()
        self._words = deque(_TOKEN.findall(source))

    def accept(self, *tokens: str) -> str | None:
        return (
            self._words.popleft() if self._words and self._words[0] in tokens else None
        )

    def expect(self, token: str) -> None:
        if not self.accept(token):
            raise TemplateError(f"expected {token!r} in {self._source!r}")

    def name(self) -> str:
        if not self._words or not self._words[0].isidentifier():
            raise TemplateError(f"expected a name or a value in {self._source!r}")
        return self._words.popleft()

    def close(self) -> None:
        if self._words:
            raise TemplateError(f"unexpected {self._words[0]!r} in {self._source!r}")

    def last_expression(self) -> Node:
        node = self._expression()
        self.close()
        return node

    def _expression(self) -> Node:
        node = self._operation(0)
        if not self.accept("if"):
            return node
        test = self._operation(0)
        return Node(
            "choose",
            None,
            (
                test,
                node,
                self._expression() if self.accept("else") else Node("constant"),
            ),
        )

    def _operation(self, level: int) -> Node:
        if level == len(_PRECEDENCE):
            return self._postfix(self._atom())
        if _PRECEDENCE[level] == ("not",):
            return (
                Node("apply", "not", (self._operation(level),))
                if self.accept("not")
                else self._operation(level + 1)
            )
        node = self._operation(level + 1)
        while op := self.accept(*_PRECEDENCE[level]):
            right = self._operation(level + 1)
            branches = {"and": (node, right, node), "or": (node, node, right)}.get(op)
            node = (
                Node("choose", None, branches)
                if branches
                else Node("apply", op, (node, right))
            )
        return node

    def _postfix(self, node: Node) -> Node:
        while op := self.accept(".", "[", "|"):
            if op == ".":
                node = Node("apply", "item", (node, Node("constant", self.name())))
            elif op == "[":
                node = Node("apply", "item", (node, self._expression()))
                self.expect("]")
            elif (name := self.name()) in _FILTERS:
                node = Node("apply", name, (node,))
            else:
                raise TemplateError(f"there is no filter {name!r}")
        return node

    def _atom(self) -> Node:
        if self.accept("-"):
            return Node("apply", "-", (Node("constant", 0), self._atom()))
        if self.accept("("):
            node = self._expression()
            self.expect(")")
            return node
        if self.accept("["):
            items = [self._expression()]
            while self.accept(","):
                items.append(self._expression())
            self.expect("]")
            return Node("apply", "list", tuple(items))
        if self._words and self._words[0].isdecimal():
            return Node("constant", int(self._words.popleft()))
        if self._words and self._words[0][0] in "'\"":
            escaped = self._words.popleft()[1:-1]
            return Node(
                "constant",
                re.sub(
                    r"(?s)\\(.)",
                    lambda match: _ESCAPES.get(match[1], match[1]),
                    escaped,
                ),
            )
        name = self.name()
        return (
            Node("constant", _LITERALS[name.lower()])
            if name.lower() in _LITERALS
            else Node("name", name)
        )


def parse(source: str) -> Node:
    """Parse template source into an AST."""
    return _parse_block(_tokenize(source))[0]


def _tokenize(source: str) -> Iterator[Node | _TagParser]:
    """Yield parsed nodes for literal text and ``{{ values }}``, and tag parsers for ``{% statements %}``."""

    def make_text_node(text: str) -> Node:
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        return Node(
            "emit", None, (Node("constant", text.lstrip() if strip_next else text),)
        )

    position, strip_next = 0, False
    for tag in _TAG.finditer(source):
        delimiter, strip_before, body, strip_after = tag.groups()
        preceding_text = source[position : tag.start()]
        yield make_text_node(
            preceding_text.rstrip() if strip_before else preceding_text
        )
        if delimiter:
            yield (
                _TagParser(body)
                if delimiter == "%"
                else Node("emit", None, (_TagParser(body).last_expression(),))
            )
        position, strip_next = tag.end(), strip_after
    yield make_text_node(source[position:])


def _parse_block(
    segments: Iterator[Node | _TagParser], *end_keywords: str
) -> tuple[Node, str | None, _TagParser | None]:
    """Parse statements up to one of ``end_keywords``. Return the block, the matched keyword and its tag's parser."""
    nodes = []
    for segment in segments:
        if isinstance(segment, Node):
            nodes.append(segment)
        elif end_keyword := segment.accept(*end_keywords):
            if end_keyword != "elif":
                segment.close()
            return Node("block", None, tuple(nodes)), end_keyword, segment
        else:
            nodes.append(_parse_statement(segment.name(), segment, segments))
    if end_keywords:
        raise TemplateError(f"{end_keywords[-1]!r} is missing")
    return Node("block", None, tuple(nodes)), None, None


def _parse_statement(
    keyword: str, tag: _TagParser, segments: Iterator[Node | _TagParser]
) -> Node:
    if keyword == "generation":
        tag.close()
        return Node("generation", None, (_parse_block(segments, "endgeneration")[0],))
    if keyword == "set":
        name = tag.name()
        tag.expect("=")
        return Node("set", name, (tag.last_expression(),))
    if keyword == "for":
        name = tag.name()
        tag.expect("in")
        return Node(
            "for", name, (tag.last_expression(), _parse_block(segments, "endfor")[0])
        )
    if keyword == "if":
        test = tag.last_expression()
        body, end_keyword, end_tag = _parse_block(segments, "elif", "else", "endif")
        if end_keyword == "elif":
            return Node(
                "choose", None, (test, body, _parse_statement("if", end_tag, segments))
            )
        else_body = (
            _parse_block(segments, "endif")[0]
            if end_keyword == "else"
            else Node("block")
        )
        return Node("choose", None, (test, body, else_body))
    raise TemplateError(f"unexpected statement {keyword!r}")


def fold_constants(tree: Node, constants: Mapping[str, Any]) -> Node:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent literal text."""
    assigned_names = {"loop"} | {
        node.value for node in tree.walk() if node.kind in ("set", "for")
    }

    def simplify(node: Node) -> Node:
        children = tuple(map(simplify, node.children))
        if (
            node.kind == "name"
            and node.value in constants
            and node.value not in assigned_names
        ):
            return Node("constant", constants[node.value])
        if node.kind == "apply" and all(child.kind == "constant" for child in children):
            try:
                return Node(
                    "constant",
                    _OPERATIONS[node.value](*[child.value for child in children]),
                )
            except (TypeError, ZeroDivisionError):
                # Defer the error to render time, since this branch may never run.
                return node._replace(children=children)
        if node.kind == "choose" and children[0].kind == "constant":
            return children[1] if children[0].value else children[2]
        return node._replace(
            children=_merge_text(children) if node.kind == "block" else children
        )

    return simplify(tree)


def _merge_text(statements: Iterable[Node]) -> tuple[Node, ...]:
    """Flatten nested blocks and merge consecutive constant text nodes."""

    def is_text(node: Node) -> bool:
        return node.kind == "emit" and node.children[0].kind == "constant"

    merged = []
    for node in (
        inner
        for outer in statements
        for inner in (outer.children if outer.kind == "block" else [outer])
    ):
        if not is_text(node):
            merged.append(node)
            continue
        previous_text = (
            merged.pop().children[0].value if merged and is_text(merged[-1]) else ""
        )
        if text := previous_text + _as_text(node.children[0].value):
            merged.append(Node("emit", None, (Node("constant", text),)))
    return tuple(merged)


@dataclass
class RenderOutput:
    """Buffer of rendered text, with the start and end character offsets of each ``generation`` span."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)


class _ListSlice(list):
    """A list slice that tracks its offset and the total length, so ``loop`` variables refer to the full list."""

    def __init__(self, items: Sequence, offset: int, total: int):
        super().__init__(items)
        self.offset, self.total = offset, total


def _compile_node(node: Node) -> Callable[[dict, RenderOutput], Any]:
    """Compile a node to a closure that takes the variable scope and the output buffer."""
    value = node.value
    child_fns = [_compile_node(child) for child in node.children]

    def run_block(scope: dict, out: RenderOutput) -> None:
        for child_fn in child_fns:
            child_fn(scope, out)

    def run_emit(scope: dict, out: RenderOutput) -> None:
        out.pieces.append(_as_text(child_fns[0](scope, out)))
        out.length += len(out.pieces[-1])

    def run_set(scope: dict, out: RenderOutput) -> None:
        scope[value] = child_fns[0](scope, out)

    def run_generation(scope: dict, out: RenderOutput) -> None:
        start = out.length
        n_prior_spans = len(out.generated)
        child_fns[0](scope, out)
        out.generated[n_prior_spans:] = [(start, out.length)]

    def run_for(scope: dict, out: RenderOutput) -> None:
        items = child_fns[0](scope, out) or []
        offset, total = (
            (items.offset, items.total)
            if isinstance(items, _ListSlice)
            else (0, len(items))
        )
        for index, item in enumerate(items, offset):
            loop_vars = {
                "index0": index,
                "index": index + 1,
                "first": index == 0,
                "last": index == total - 1,
            }
            child_fns[1](
                scope | {value: item, "loop": loop_vars | {"length": total}}, out
            )

    match node.kind:
        case "constant":
            return lambda scope, out: value
        case "name":
            return lambda scope, out: scope.get(value)
        case "apply":
            operation = _OPERATIONS[value]
            return lambda scope, out: operation(
                *[child_fn(scope, out) for child_fn in child_fns]
            )
        case "choose":
            test_fn, then_fn, else_fn = child_fns
            return lambda scope, out: (
                then_fn(scope, out) if test_fn(scope, out) else else_fn(scope, out)
            )
    return {
        "block": run_block,
        "emit": run_emit,
        "set": run_set,
        "generation": run_generation,
        "for": run_for,
    }[node.kind]


class Template:
    """A compiled template whose context contains ``messages`` and the given constants."""

    def __init__(self, source: str, **constants: Any):
        self.tree = fold_constants(parse(source), constants)
        self._constants = constants
        self._statements = [
            _compile_node(statement) for statement in self.tree.children
        ]
        messages_node = Node("name", "messages")
        top_level = enumerate(self.tree.children)
        loop_indices = [
            index
            for index, node in top_level
            if node.kind == "for" and node.children[0] == messages_node
        ]
        self._only_loop = (
            loop_indices[0]
            if loop_indices and list(self.tree.walk()).count(messages_node) == 1
            else None
        )

    def render(
        self, messages: Sequence[dict], offset: int = 0, total: int | None = None
    ) -> RenderOutput:
        """Render a full conversation, or the chunk starting at ``offset`` of a conversation with ``total`` messages.

        Concatenating the rendered chunks reproduces the full output exactly. Chunked rendering requires a template
        whose only reference to ``messages`` is as the iterable of a top-level loop.
        """
        total = len(messages) if total is None else total
        is_first = offset == 0
        is_last = offset + len(messages) == total
        if self._only_loop is None and not (is_first and is_last):
            raise TemplateError(
                f"this template cannot render {total} turns in parts; allow more turns per part"
            )
        out = RenderOutput()
        scope = self._constants | {"messages": _ListSlice(messages, offset, total)}
        try:
            for index, statement in enumerate(self._statements):
                should_emit = (is_first or index >= self._only_loop) and (
                    is_last or index <= self._only_loop
                )
                statement(scope, out if should_emit else RenderOutput())
        except (TypeError, ZeroDivisionError) as error:
            raise TemplateError(f"the template cannot be rendered: {error}") from error
        return out
