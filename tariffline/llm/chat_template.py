"""A small sandboxed template language for chat formats.

A template is text with ``{{ value }}``, ``{% for x in list %}``, ``{% if %}``,
``{% elif %}``, ``{% else %}`` and ``{% generation %}`` blocks, each closed by
``{% end... %}``.  Values are strings, names, ``name.field``, comparisons, ``and``,
``or``, ``not``, ``~`` to join strings, and named filters after ``|``.  Nothing else
can be reached: fields are looked up in plain mappings only, and there are no
calls.  A template is parsed into a tree, its constant parts are folded, and the
rest becomes Python closures that yield the text piece by piece, each piece
marked if it lies in a generation block.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

Piece = tuple[str, bool]
Names = Mapping[str, object]

_TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_TOKENS = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|([A-Za-z_]\w*)|(==|!=|[~|.()]))""")
_ESCAPES = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """A template that is not well formed."""


@dataclass(frozen=True)
class Const:
    value: object


@dataclass(frozen=True)
class Apply:
    """A function of other values: a name's value if there are none."""

    function: Callable
    parts: tuple
    pure: bool = True


@dataclass(frozen=True)
class Text:
    value: Const | Apply


@dataclass(frozen=True)
class Choice:
    test: Const | Apply
    then: tuple
    other: tuple


@dataclass(frozen=True)
class Loop:
    name: str
    items: Const | Apply
    body: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


def _field(owner: object, name: str) -> object:
    if not isinstance(owner, Mapping):
        raise TemplateError(f"{name!r} is asked of something that has no fields")
    return owner.get(name)


def _as_text(value: object) -> str:
    return "" if value is None else str(value)


class _Expression:
    """Parses one expression; binds loosest to tightest: or, and, not, ==, ~, |, dot."""

    def __init__(self, source: str, filters: Mapping[str, Callable[[str], str]]):
        self.tokens, self.filters, at = [], filters, 0
        while source[at:].strip():
            found = _TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:].strip()!r}")
            self.tokens.append(found)
            at = found.end()
        self.at = 0

    def parse(self) -> Const | Apply:
        value = self.either()
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][0].strip()!r}")
        return value

    def take(self, *words: str) -> str | None:
        if self.at < len(self.tokens):
            word = self.tokens[self.at][2] or self.tokens[self.at][3]
            if word in words:
                self.at += 1
                return word
        return None

    def chain(self, tighter: Callable, **functions: Callable) -> Const | Apply:
        left = tighter()
        while word := self.take(*functions):
            left = Apply(functions[word], (left, tighter()))
        return left

    def either(self) -> Const | Apply:
        return self.chain(self.both, **{"or": lambda a, b: a or b})

    def both(self) -> Const | Apply:
        return self.chain(self.negated, **{"and": lambda a, b: a and b})

    def negated(self) -> Const | Apply:
        if self.take("not"):
            return Apply(lambda a: not a, (self.negated(),))
        return self.chain(self.joined, **{"==": lambda a, b: a == b, "!=": lambda a, b: a != b})

    def joined(self) -> Const | Apply:
        return self.chain(self.filtered, **{"~": lambda a, b: _as_text(a) + _as_text(b)})

    def filtered(self) -> Const | Apply:
        value = self.atom()
        while self.take("|"):
            name = self.word()
            if name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            value = Apply(lambda a, f=self.filters[name]: f(_as_text(a)), (value,))
        return value

    def atom(self) -> Const | Apply:
        if self.take("("):
            value = self.either()
            if not self.take(")"):
                raise TemplateError("open parenthesis")
        elif self.at < len(self.tokens) and (quoted := self.tokens[self.at][1]):
            self.at += 1
            value = Const(re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), quoted[1:-1], flags=re.DOTALL))
        else:
            value = Apply(lambda names, name=self.word(): names.get(name), (), pure=False)
        while self.take("."):
            value = Apply(lambda a, name=self.word(): _field(a, name), (value,))
        return value

    def word(self) -> str:
        if self.at < len(self.tokens) and (name := self.tokens[self.at][2]):
            self.at += 1
            return name
        raise TemplateError("a name is missing")


class Template:
    """A compiled template; ``render(names)`` yields its output."""

    def __init__(self, source: str, filters: Mapping[str, Callable[[str], str]] | None = None):
        self._parts = [x for x in _TAGS.split(source) if x]
        self._filters = filters or {}
        self._at = 0
        self.tree = _folded(self._body(()))
        if self._at < len(self._parts):
            raise TemplateError(f"unexpected {self._parts[self._at]}")
        self._run = _compiled(self.tree, False)

    def render(self, names: Names) -> Iterator[Piece]:
        return self._run(names)

    def _expression(self, source: str) -> Const | Apply:
        return _Expression(source, self._filters).parse()

    def _body(self, ends: tuple[str, ...]) -> tuple:
        """Nodes up to a tag that begins with one of ``ends``."""
        nodes: list = []
        while self._at < len(self._parts):
            part = self._parts[self._at]
            if part.startswith("{{"):
                nodes.append(Text(self._expression(part[2:-2])))
            elif part.startswith("{%"):
                word, _, rest = part[2:-2].strip().partition(" ")
                if word in ends:
                    return tuple(nodes)
                self._at += 1
                nodes.append(self._block(word, rest))
            else:
                nodes.append(Text(Const(part)))
            self._at += 1
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return tuple(nodes)

    def _block(self, word: str, rest: str) -> Choice | Loop | Generation:
        if word == "generation":
            return Generation(self._body(("endgeneration",)))
        if word == "for" and (loop := re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.DOTALL)):
            return Loop(loop[1], self._expression(loop[2]), self._body(("endfor",)))
        if word != "if":
            raise TemplateError(f"unexpected {word!r}")
        test = self._expression(rest)
        then = self._body(("elif", "else", "endif"))
        word, _, rest = self._parts[self._at][2:-2].strip().partition(" ")
        if word == "endif":
            return Choice(test, then, ())
        self._at += 1
        return Choice(test, then, (self._block("if", rest),) if word == "elif" else self._body(("endif",)))


def _folded_value(value: Const | Apply) -> Const | Apply:
    if isinstance(value, Const):
        return value
    parts = tuple(_folded_value(p) for p in value.parts)
    if value.pure and all(isinstance(p, Const) for p in parts):
        return Const(value.function(*(p.value for p in parts)))
    return Apply(value.function, parts, value.pure)


def _folded(nodes: Iterable) -> tuple:
    """The same output with constant values computed, choices that are already
    decided replaced by their branch, and neighbouring constant texts joined."""
    done: list = []
    for node in nodes:
        if isinstance(node, Text):
            new = (Text(_folded_value(node.value)),)
        elif isinstance(node, Choice):
            test, then, other = _folded_value(node.test), _folded(node.then), _folded(node.other)
            new = (then if test.value else other) if isinstance(test, Const) else (Choice(test, then, other),)
        elif isinstance(node, Loop):
            new = (Loop(node.name, _folded_value(node.items), _folded(node.body)),)
        else:
            new = (Generation(_folded(node.body)),)
        for x in new:
            if (done and isinstance(x, Text) and isinstance(x.value, Const)
                    and isinstance(done[-1], Text) and isinstance(done[-1].value, Const)):
                done[-1] = Text(Const(_as_text(done[-1].value.value) + _as_text(x.value.value)))
            else:
                done.append(x)
    return tuple(done)


def _value(value: Const | Apply) -> Callable[[Names], object]:
    if isinstance(value, Const):
        return lambda names, x=value.value: x
    function, parts = value.function, [_value(p) for p in value.parts]
    if not value.pure:
        return function
    if len(parts) == 1:
        return lambda names, part=parts[0]: function(part(names))
    return lambda names: function(*[p(names) for p in parts])


def _compiled(nodes: tuple, marked: bool) -> Callable[[Names], Iterator[Piece]]:
    """One closure for a list of nodes; ``marked`` inside a generation block."""
    steps = [_step(node, marked) for node in nodes]

    def run(names: Names) -> Iterator[Piece]:
        for step in steps:
            yield from step(names)

    return run


def _step(node: Text | Choice | Loop | Generation, marked: bool) -> Callable[[Names], Iterable[Piece]]:
    if isinstance(node, Text):
        value = _value(node.value)
        return lambda names: ((_as_text(value(names)), marked),)
    if isinstance(node, Generation):
        return _compiled(node.body, True)
    if isinstance(node, Choice):
        test, then, other = _value(node.test), _compiled(node.then, marked), _compiled(node.other, marked)
        return lambda names: then(names) if test(names) else other(names)
    items, body = _value(node.items), _compiled(node.body, marked)

    def loop(names: Names) -> Iterator[Piece]:
        for item in items(names) or ():
            yield from body({**names, node.name: item})

    return loop
