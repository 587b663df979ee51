"""Chat records of different layouts, brought into one form and written in a chat template.

A table's nested field paths are hashed, and the hash selects a declarative mapping
that turns the table's records into turns of a role and a text.  The template marks
every turn, escapes control strings inside texts so that they can't pass for
markers, and can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote_plus, unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, END = "<|im_start|>", "<|im_end|>"
# A conversation beyond this length goes on in a further row.
PART_CHARS = 1_000_000


@dataclass(frozen=True)
class Layout:
    """Where a kind of record keeps its turns.

    ``turns`` lists (role, fields of its text) for records with a field for each
    turn; several fields are joined by an empty line, without those that are empty.
    ``each`` names (array or "", role field, text field) for records with a list of
    turns, or with one turn in each row.
    """

    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    each: tuple[str, str, str] | None = None

    def paths(self) -> list[str]:
        if self.each:
            array, *fields = self.each
            return [f"{array}[].{field}" if array else field for field in fields]
        return [field for _, fields in self.turns for field in fields]


# The layouts in common use; of two that fit a table, the earlier one is taken.
LAYOUTS = (
    Layout(each=("messages", "role", "content")),
    Layout(each=("conversations", "from", "value")),
    Layout(turns=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(turns=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(turns=(("user", ("instruction",)), ("assistant", ("response",)))),
    Layout(turns=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(turns=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(each=("", "role", "text")),
    Layout(each=("", "role", "content")),
)
# Other names of the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(kind: DataType, prefix: str = "") -> list[str]:
    """The path of every innermost field; ``[]`` stands for the elements of an array."""
    if isinstance(kind, StructType):
        return [path for field in kind for path in field_paths(field.dataType, f"{prefix}.{field.name}" if prefix else field.name)]
    return field_paths(kind.elementType, f"{prefix}[]") if isinstance(kind, ArrayType) else [prefix]


def fingerprint(paths: Iterable[str]) -> str:
    """A hash of field paths that doesn't depend on their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def layout_of(schema: StructType, layouts: tuple[Layout, ...] = LAYOUTS) -> Layout:
    """The layout whose fields ``schema`` holds, found by their fingerprint; columns that belong to no turn don't matter."""
    known = {fingerprint(layout.paths()): layout for layout in reversed(layouts)}
    held = set(field_paths(schema))
    for layout in layouts:
        found = known.get(fingerprint(held.intersection(layout.paths())))
        if found:
            return found
    raise ValueError(f"no layout is known for the fields {sorted(held)}")


def to_turns(records: DataFrame, id_col: str, order_col: str | None = None, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``(conv_id, turn, nth, role, text)``: the turns of all records of one table.

    ``order_col`` places the records of a conversation (null: first), ``nth`` the
    turns of a record.  A null text is an empty one, and so is a null role.  A
    record whose list of turns is null or empty has none.  Repeated records are kept.
    """
    layout = layout_of(records.schema, layouts)
    order = F.col(order_col) if order_col else F.lit(0)
    keys = [F.col(id_col).alias("conv_id"), order.cast("long").alias("turn")]
    if layout.each:
        array, role, text = layout.each
        if array:
            rows = records.select(*keys, F.posexplode(array).alias("nth", "own"))
            role, text = F.col("own")[role], F.col("own")[text]
        else:
            rows = records.select(*keys, F.lit(0).alias("nth"), F.col(role).alias("role"), F.col(text).alias("text"))
            role, text = F.col("role"), F.col("text")
        return rows.select("conv_id", "turn", "nth", _standard_role(role).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    turns = [F.struct(F.lit(role).alias("role"), _joined(fields).alias("text")) for role, fields in layout.turns]
    return records.select(*keys, F.posexplode(F.array(*turns)).alias("nth", "own")).select("conv_id", "turn", "nth", "own.role", "own.text")


def _standard_role(role: Column) -> Column:
    named = F.coalesce(role, F.lit(""))
    for other, standard in ROLES.items():
        named = F.when(role == other, standard).otherwise(named)
    return named


def _joined(fields: tuple[str, ...]) -> Column:
    return F.array_join(F.array_compact(F.array(*[F.when(F.col(f) != "", F.col(f)) for f in fields])), "\n\n")


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn in the template, and where its text starts and ends in it.

    One backslash is put between ``<`` and ``|`` wherever only backslashes stand
    between them, so no text holds a marker and taking one away restores it.  Roles are
    percent-encoded, which leaves plain names as they are.
    """
    head, body = f"{START}{quote_plus(role)}\n", re.sub(r"<(\\*)\|", r"<\\\1|", text)
    return f"{head}{body}{END}\n", len(head), len(head) + len(body)


def unescape(body: str) -> str:
    """The text that ``format_turn`` escaped."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", body)


def parse(formatted: str) -> Iterator[tuple[str, str]]:
    """The (role, text) of every turn in a formatted text."""
    at = 0
    while at < len(formatted):
        line, end = formatted.index("\n", at), formatted.index(END, at)
        yield unquote_plus(formatted[at + len(START) : line]), unescape(formatted[line + 1 : end])
        at = end + len(END) + 1


def format_conversations(turns: DataFrame, learn_from: str = "assistant", part_chars: int = PART_CHARS) -> DataFrame:
    """``(conv_id, part, formatted, loss)``: every conversation in the template, and the spans that a model is to learn.

    ``loss`` lists (start, end) of the texts of the role ``learn_from`` in code points
    of ``formatted``.  Turns are in the order of ``turn`` and ``nth``, equal ones in that of role and text.
    The parts of a conversation follow each other in one partition.  A conversation
    that reaches ``part_chars`` characters goes on in the next part, between two
    turns, so a task holds no more than a part however long a conversation is.
    Turns without a conversation's id form one.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, part int, formatted string, loss array<struct<start:int,end:int>>"

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([own], id_arrow), pa.array([part], pa.int32()), pa.array(["".join(pieces)]), pa.array([loss], spans)],
                                              ["conv_id", "part", "formatted", "loss"])

        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        own, part, pieces, loss, length = None, 0, [], [], 0
        for batch in batches:
            id_arrow = batch.column(0).type
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if pieces and (conv_id != own or length >= part_chars):
                    yield row()
                    part, pieces, loss, length = part + 1 if conv_id == own else 0, [], [], 0
                own = conv_id
                piece, start, end = format_turn(role, text)
                if role == learn_from:
                    loss.append({"start": length + start, "end": length + end})
                pieces.append(piece)
                length += len(piece)
        if pieces:
            yield row()

    in_order = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "nth", "role", "text")
    return in_order.select("conv_id", "role", "text").mapInArrow(written, schema)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn, and
    ``loss_sha256`` the unescaped texts under the loss mask.  ``formatted`` must come
    from ``format_conversations``, as its order of rows is relied on.
    """
    id_type = formatted.schema["conv_id"].dataType.simpleString()

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, own = [], None
        for batch in batches:
            for conv_id, part, text, loss in zip(*(column.to_pylist() for column in batch.columns)):
                if part == 0:
                    if own:
                        done.append(finished(own))
                    own = {"conv_id": conv_id, "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0, "loss_sha256": hashlib.sha256(), "formatted_chars": 0}
                for role, turn in parse(text):
                    own["n_turns"] += 1
                    own["turns_sha256"].update(f"{role}\n{turn}\n".encode("utf-8", "surrogatepass"))
                for span in loss:
                    learned = unescape(text[span["start"] : span["end"]])
                    own["loss_chars"] += len(learned)
                    own["loss_sha256"].update(learned.encode("utf-8", "surrogatepass"))
                own["formatted_chars"] += len(text)
            id_arrow = batch.column(0).type
            if done:
                yield to_batch(done, id_arrow)
                done = []
        if own:
            yield to_batch([finished(own)], id_arrow)

    def finished(own: dict) -> dict:
        return own | {"turns_sha256": own["turns_sha256"].hexdigest(), "loss_sha256": own["loss_sha256"].hexdigest()}

    def to_batch(rows: list[dict], id_arrow: pa.DataType) -> pa.RecordBatch:
        kinds = {"conv_id": id_arrow, "turns_sha256": pa.string(), "loss_sha256": pa.string()}
        return pa.RecordBatch.from_pylist(rows, pa.schema([(name, kinds.get(name, pa.int64())) for name in rows[0]]))

    return formatted.mapInArrow(digested, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
