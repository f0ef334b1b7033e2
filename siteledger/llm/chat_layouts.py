"""Normalize chat records of different layouts into canonical turns using schema fingerprints.

A record's fingerprint is a hash of its set of nested field paths, such as ``messages[].role``. It
does not depend on values, key order or list lengths, so a corpus has few distinct fingerprints.
Each is resolved once to a `Layout`, a declarative mapping from paths to turns.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from siteledger.llm.tasks import sanitize_text, with_computed_columns

#: Maximum fingerprints cached per task. Only maps with data-dependent keys reach this limit.
_CACHE_SIZE = 100_000

_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_PATHS_TYPE = pa.list_(pa.string())
_PARSED_RECORD_TYPE = pa.struct(
    {
        "fingerprint": pa.string(),
        "layout": pa.string(),
        "turns": _TURNS_TYPE,
        "unread_paths": _PATHS_TYPE,
    }
)

#: Fields treated as record or turn metadata rather than content, including their nested fields.
METADATA_FIELDS = frozenset(
    "id uuid idx index source dataset split category lang language license url model timestamp"
    " created_at meta metadata type weight".split()
)


@dataclass(frozen=True)
class TurnRule:
    """Rule that extracts one turn from the record, or from each element of the list at ``each``.

    The turn's role is ``role``, falling back to the value at ``role_at``. Its text is the values
    at the ``text`` paths, separated by blank lines. No turn is produced if none of the paths exist.
    """

    text: tuple[str, ...]
    role: str | None = None
    role_at: str | None = None
    each: str = ""

    @property
    def paths(self) -> set[str]:
        return self._from_root(*self.text, self.role_at)

    def is_complete(self, paths: set[str]) -> bool:
        """Return whether a record with these paths has both a text and a role for this rule."""
        return (
            bool(self._from_root(*self.text) & paths)
            and self._from_root(self.role_at) <= paths
        )

    def _from_root(self, *relative_paths: str | None) -> set[str]:
        return {f"{self.each}.{path}".lstrip(".") for path in relative_paths if path}


@dataclass(frozen=True)
class Layout:
    """A record layout: its extraction rules in turn order and its mapping to canonical roles."""

    name: str
    rules: tuple[TurnRule, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> set[str]:
        return set().union(*(rule.paths for rule in self.rules))

    def fit(self, paths: set[str]) -> tuple[bool, int] | None:
        """Score how well the layout matches a record's paths; turn lists outrank scalar fields.

        Return None if no rule other than the system prompt matches, or if a matching rule is
        missing its text or role.
        """
        matched_rules = [
            rule for rule in self.rules if rule.paths & paths and rule.role != "system"
        ]
        if not matched_rules or not all(
            rule.is_complete(paths) for rule in matched_rules
        ):
            return None
        return any(rule.each for rule in matched_rules), len(self.paths & paths)

    def turns(self, record: object) -> Iterator[tuple[str, str]]:
        for rule in self.rules:
            for node in _values(record, rule.each):
                texts = [
                    value
                    for path in rule.text
                    for value in _get_texts_at_path(node, path)
                ]
                roles = _get_texts_at_path(node, rule.role_at) if rule.role_at else []
                if texts or roles:
                    role = rule.role or "".join(roles)
                    yield self.roles.get(role, role), "\n\n".join(filter(None, texts))


_SYSTEM_RULE = TurnRule(("system", "system_prompt"), role="system")
_MESSAGE_TEXT_PATHS = ("content", "content[].text", "text")

#: Common layouts of public instruction and chat datasets.
LAYOUTS = (
    Layout(
        "messages",
        (
            _SYSTEM_RULE,
            TurnRule(_MESSAGE_TEXT_PATHS, role_at="role", each="messages[]"),
        ),
    ),
    Layout(
        "speakers",
        (_SYSTEM_RULE, TurnRule(("value",), role_at="from", each="conversations[]")),
        roles={"human": "user", "gpt": "assistant"},
    ),
    Layout(
        "parts",
        (TurnRule(("parts[].text",), role_at="role", each="contents[]"),),
        roles={"model": "assistant"},
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_RULE,
            TurnRule(("instruction", "input", "context"), role="user"),
            TurnRule(("output", "response"), role="assistant"),
        ),
    ),
    Layout(
        "prompt",
        (
            _SYSTEM_RULE,
            TurnRule(("prompt", "question"), role="user"),
            TurnRule(("completion", "response", "answer", "chosen"), role="assistant"),
        ),
    ),
    Layout("turn", (TurnRule(_MESSAGE_TEXT_PATHS, role_at="role"),)),
)


def with_turns(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    record_col: str = "record",
    metadata_fields: frozenset[str] = METADATA_FIELDS,
) -> DataFrame:
    """Add ``fingerprint``, ``layout``, ``turns`` and ``unread_paths`` from a JSON or struct column.

    Each fingerprint resolves to the best-matching layout, with ties going to the first. To avoid
    silent data loss, ``unread_paths`` lists every populated path that the layout did not read,
    except those under ``metadata_fields``.

    A null role or text becomes an empty string. A record that matches no layout has a null layout
    and no turns; if it is null or invalid JSON, its fingerprint is also null. All rows are
    preserved, empty input gives empty output, and other columns pass through unless overwritten.
    """
    layout_cache: dict[str, tuple[Layout | None, list[str]]] = {}

    def resolve_layout(paths: set[str]) -> tuple[Layout | None, list[str]]:
        candidates = [layout for layout in layouts if layout.fit(paths)]
        best_layout = max(
            candidates, key=lambda layout: layout.fit(paths), default=None
        )
        unmapped_paths = sorted(paths - best_layout.paths if best_layout else paths)
        return best_layout, [
            p
            for p in unmapped_paths
            if metadata_fields.isdisjoint(p.replace("[]", "").split("."))
        ]

    def parse_record(raw_json: str) -> tuple:
        try:
            parsed = json.loads(
                raw_json, parse_int=str, parse_float=str, parse_constant=str
            )
            leaves = list(iter_leaves(parsed))
        except (ValueError, RecursionError):
            return None, None, [], []
        paths = {path for path, _ in leaves}
        fingerprint = xxhash.xxh64_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in layout_cache:
            if len(layout_cache) >= _CACHE_SIZE:
                layout_cache.clear()
            layout_cache[fingerprint] = resolve_layout(paths)
        layout, unmapped_paths = layout_cache[fingerprint]
        populated_paths = (
            {path for path, value in leaves if value not in (None, "")}
            if unmapped_paths
            else ()
        )
        unread_paths = [
            _replace_lone_surrogates(path)
            for path in unmapped_paths
            if path in populated_paths
        ]
        if not layout:
            return fingerprint, None, [], unread_paths
        return fingerprint, layout.name, list(layout.turns(parsed)), unread_paths

    def parse_batch(json_values: pa.Array) -> pa.Array:
        return pa.array(
            [parse_record(value.as_py()) for value in json_values], _PARSED_RECORD_TYPE
        )

    json_col = F.col(record_col)
    if not isinstance(records.select(json_col).schema[0].dataType, StringType):
        json_col = F.to_json(json_col)
    output_schema = (
        "fingerprint string, layout string, turns array<struct<role string, text string>>,"
        " unread_paths array<string>"
    )
    return with_computed_columns(
        records, parse_batch, output_schema, sanitize_text(json_col)
    )


def iter_leaves(node: object, path: str = "") -> Iterator[tuple[str, object]]:
    """Yield ``(path, value)`` for each scalar in a parsed record, using ``[]`` for list indices."""
    if isinstance(node, dict):
        for name, child in node.items():
            yield from iter_leaves(child, f"{path}.{name}" if path else name)
    elif isinstance(node, list):
        for child in node:
            yield from iter_leaves(child, f"{path}[]")
    else:
        yield path, node


def _values(record: object, path: str) -> list:
    nodes = [record]
    for segment in filter(None, path.split(".")):
        name = segment.removesuffix("[]")
        nodes = [
            node[name] for node in nodes if isinstance(node, dict) and name in node
        ]
        if name != segment:
            nodes = [
                element for node in nodes if isinstance(node, list) for element in node
            ]
    return nodes


def _get_texts_at_path(node: object, path: str) -> list[str]:
    """Return the scalar values at ``path`` as strings."""
    scalars = (
        value for value in _values(node, path) if not isinstance(value, (dict, list))
    )
    return [
        "" if value is None else _replace_lone_surrogates(str(value))
        for value in scalars
    ]


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes can produce, with question marks."""
    return text.encode(errors="replace").decode()
