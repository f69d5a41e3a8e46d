"""Normalise JSON chat records with different schemas into a common list of turns.

A record's nested field paths are hashed into a schema fingerprint, which selects a declarative
mapping. Supporting a new source only requires adding a `ChatLayout`, with no new parsing logic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    floor,
    inline,
    lit,
    map_entries,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from shelfwash.llm.corpus import text_or_empty
from shelfwash.llm.expressions import constant, let, unwrap_row, wrap_row
from shelfwash.operators.running import running_count, with_running_aggregates

MAX_NESTING_DEPTH = 5
TURNS_PER_PART = 256


@dataclass(frozen=True)
class TurnMapping:
    """Maps fields to a single turn with a fixed role, joining their values with blank lines."""

    role: str
    paths: Sequence[str]

    def turns(self, record: Column) -> Column:
        """Return an array containing the turn, or an empty array if all of its fields are null."""

        def build_turn_array(texts: Column) -> Column:
            turn = _build_turn(
                lit(self.role), array_join(array_remove(texts, ""), "\n\n")
            )
            return F.slice(F.array(turn), 1, size(texts))

        texts = F.array(*(_get_string_field(record, path) for path in self.paths))
        return let(array_compact(texts), build_turn_array)


@dataclass(frozen=True)
class MessagesMapping:
    """Maps each element of a message array to a turn, translating the source's role names."""

    array: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> list[str]:
        """The field paths read by this mapping."""
        return [f"{self.array}[].{self.role}", f"{self.array}[].{self.text}"]

    def turns(self, record: Column) -> Column:
        """Return the array of turns, replacing null roles and texts with empty strings."""
        role_map = constant(dict(self.role_names), "map<string, string>")

        def to_turn(message: Column) -> Column:
            role = text_or_empty(_get_string_field(message, self.role))
            return _build_turn(
                coalesce(role_map[role], role), _get_string_field(message, self.text)
            )

        return transform(
            try_variant_get(record, f"$.{self.array}", "array<variant>"), to_turn
        )


@dataclass(frozen=True)
class ChatLayout:
    """A schema mapping for records that contain every path in `parts` not listed in `optional`."""

    name: str
    parts: Sequence[TurnMapping | MessagesMapping]
    optional: Sequence[str] = ()

    def path_sets(self) -> list[list[str]]:
        """Return every combination of paths that matches this layout, each as a sorted list."""
        required = {path for part in self.parts for path in part.paths} - set(
            self.optional
        )
        sizes = range(len(self.optional) + 1)
        return [
            sorted({*required, *subset})
            for n in sizes
            for subset in combinations(self.optional, n)
        ]


def _build_single_turn_layout(
    name: str, system: str, user: Sequence[str], assistant: str
) -> ChatLayout:
    parts = [
        TurnMapping("system", [system]),
        TurnMapping("user", user),
        TurnMapping("assistant", [assistant]),
    ]
    return ChatLayout(name, parts, optional=[system, *user[1:]])


# Common layouts of published instruction and chat datasets.
LAYOUTS = (
    ChatLayout(
        "messages",
        [
            TurnMapping("system", ["system"]),
            MessagesMapping("messages", "role", "content"),
        ],
        optional=["system", "prompt"],
    ),
    ChatLayout(
        "speakers",
        [
            TurnMapping("system", ["system"]),
            MessagesMapping(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ],
        optional=["system"],
    ),
    ChatLayout("thread", [MessagesMapping("thread.posts", "author.role", "body.text")]),
    _build_single_turn_layout("completion", "system", ["prompt"], "completion"),
    _build_single_turn_layout("response", "system", ["prompt"], "response"),
    _build_single_turn_layout(
        "instruction", "system", ["instruction", "input"], "output"
    ),
    _build_single_turn_layout(
        "grounded_instruction", "system", ["instruction", "context"], "response"
    ),
    _build_single_turn_layout("question", "system_prompt", ["question"], "response"),
)


def extract_field_paths(record: Column) -> Column:
    """The sorted, distinct paths to a variant's values, such as `messages[].role`."""

    def build_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        fields = try_variant_get(parent["value"], "$", "map<string, variant>")
        elements = try_variant_get(parent["value"], "$", "array<variant>")
        return coalesce(
            transform(
                map_entries(fields),
                lambda entry: build_node(
                    concat_ws(".", parent["path"], entry["key"]), entry["value"]
                ),
            ),
            transform(
                elements,
                lambda element: build_node(concat(parent["path"], lit("[]")), element),
            ),
            F.array(build_node(parent["path"], lit(None))),
        )

    leaves = aggregate(
        sequence(lit(1), lit(MAX_NESTING_DEPTH)),
        F.array(build_node(lit(None).cast("string"), record)),
        lambda nodes, _: flatten(transform(nodes, expand_node)),
    )
    return sort_array(array_distinct(array_compact(leaves["path"])))


def with_turns(
    records: DataFrame, column: str = "record", layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Add or replace the `schema_fingerprint`, `layout` and `turns` columns for each JSON record.

    Paths that appear in no layout, such as ids and ratings, are excluded from the fingerprint.
    Null, malformed and unmatched records are kept with null `layout` and `turns`. Rows are
    converted independently, so duplicates are preserved and no shuffle is needed.
    """
    known_paths = sorted(
        {path for layout in layouts for paths in layout.path_sets() for path in paths}
    )

    def apply_layouts(record: Column, fingerprint: Column) -> Column:
        def map_if_matched(layout: ChatLayout) -> Column:
            fingerprints = (
                xxhash64(constant(path_set, "array<string>"))
                for path_set in layout.path_sets()
            )
            turns = concat(*(part.turns(record) for part in layout.parts)).alias(
                "turns"
            )
            mapped = struct(lit(layout.name).alias("layout"), turns)
            return when(fingerprint.isin(*fingerprints), mapped)

        mapped = coalesce(*map(map_if_matched, layouts))
        return struct(fingerprint.alias("schema_fingerprint"), mapped.alias("mapped"))

    def convert_record(record: Column) -> Column:
        paths = array_intersect(
            extract_field_paths(record), constant(known_paths, "array<string>")
        )
        return let(
            xxhash64(paths), lambda fingerprint: apply_layouts(record, fingerprint)
        )

    converted = transform(F.array(try_parse_json(column)), convert_record)
    wrapped_df = records.select(wrap_row(), inline(converted))
    return unwrap_row(wrapped_df, "schema_fingerprint", "mapped.layout", "mapped.turns")


def summarize_unknown_schemas(
    converted_df: DataFrame, column: str = "record"
) -> DataFrame:
    """Count the records that `with_turns` could not match to a layout, grouped by `paths`."""
    paths = extract_field_paths(try_parse_json(column)).alias("paths")
    return (
        converted_df.filter("layout IS NULL")
        .groupBy(paths)
        .agg(count("*").alias("records"))
    )


def collect_turns(df: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Aggregate one-row-per-turn data into `conv_id`, `part` and `turns`, ordered by `turn`.

    Long conversations are split into parts, numbered from 0, to avoid oversized rows. Null turn
    numbers sort last, and ties are broken by role and text. Duplicate rows are kept, null roles
    and texts become empty strings, and rows with a null `conv_id` form a single conversation.
    """
    turns_df = df.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    order_by = [asc_nulls_last("turn"), "role", "text"]
    sorted_turns = sort_array(collect_list(struct("number", "role", "text")))
    return (
        with_running_aggregates(turns_df, "conv_id", order_by, number=running_count())
        .groupBy("conv_id", floor((col("number") - 1) / turns_per_part).alias("part"))
        .agg(
            transform(sorted_turns, lambda turn: turn.dropFields("number")).alias(
                "turns"
            )
        )
    )


def _get_string_field(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


def _build_turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text_or_empty(text).alias("text"))
