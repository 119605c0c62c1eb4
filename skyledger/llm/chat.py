"""Formats canonical turns as training text with a loss mask, and reads that text back.

A text can hold the template's own control strings, by accident or to forge a turn. They are broken
up by a backslash after their first character, and backslashes are doubled. So every control string
in the output was put there by the template, and reading back gives the turns exactly. Only built-in
functions are used.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import column, let, cumulative_sums, unique_column_name


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format.

    `start` begins a conversation. `marks` gives the strings before and after a text, by role. Any
    other role is written out, with the three `named` strings before, between and after role and
    text. Each string is in `<>` or `[]` and holds no further bracket, so none can form by chance
    where a text and a control string meet.
    """

    start: str
    marks: Mapping[str, tuple[str, str]]
    named: tuple[str, str, str]

    def __post_init__(self):
        for control in self.controls():
            if control[:1] + control[-1:] not in ("<>", "[]") or set(
                control[1:-1]
            ) & set("<>[]\\"):
                raise ValueError(f"{control!r} cannot be escaped reliably")

    def controls(self) -> list[str]:
        """All distinct control strings."""
        marks = (mark for pair in self.marks.values() for mark in pair)
        return list(dict.fromkeys([self.start, *marks, *self.named]))

    def escape(self, text: Column) -> Column:
        """The text without any control string, in a form that `unescape` undoes."""
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for control in self.controls():
            text = F.replace(
                text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}")
            )
        return text


INSTRUCT_TEMPLATE = ChatTemplate(
    "<s>",
    {
        "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANSWER]", "</s>"),
    },
    ("[ROLE]", "[TEXT]", "[/ROLE]"),
)
HEADER_TEMPLATE = ChatTemplate(
    "<|begin_of_text|>", {}, ("<|start_header_id|>", "<|end_header_id|>", "<|eot_id|>")
)


def format_chats(
    chats: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    *,
    learnt_role: str = "assistant",
    learn_to_stop: bool = False,
    continues: Column | bool = False,
    turns_column: str = "turns",
) -> DataFrame:
    """Add the `formatted` text of each row's turns, and its `loss_mask`.

    The mask lists a `start` and `end`, in characters from 0, for each text of `learnt_role`. With
    `learn_to_stop`, it takes in the control string that ends the turn.

    A row that `continues` a conversation, such as a later part from `gather_turns`, gets no start
    string. The texts of all parts, laid end to end, are then exactly the conversation's text.

    Null turns give nulls, and no turns give the start string alone. A null role or text is empty.
    Existing columns of these two names are replaced; others, and repeated rows, are kept. An empty
    table gives an empty one, and a text of any length is written whole.
    """

    def written(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(""))
        before, between, after = map(F.lit, template.named)
        opening = F.concat(before, template.escape(role), between)
        closing = after
        for name, (begin, end) in template.marks.items():
            opening = F.when(role == name, begin).otherwise(opening)
            closing = F.when(role == name, end).otherwise(closing)
        body = template.escape(F.coalesce(turn["text"], F.lit("")))
        return F.struct(
            F.concat(opening, body, closing).alias("text"),
            F.length(opening).alias("head"),
            (F.lit(0) if learn_to_stop else F.length(closing)).alias("tail"),
            (role == learnt_role).alias("is_learnt"),
        )

    def span(part: Column, end: Column) -> Column:
        start = end - F.length(part["text"]) + part["head"]
        learnt = F.struct(start.alias("start"), (end - part["tail"]).alias("end"))
        return F.when(part["is_learnt"], learnt)

    name = unique_column_name(chats, "written")
    parts = F.col(name)
    begun = _start_token(template, continues)
    ends = cumulative_sums(F.transform(parts, lambda part: F.length(part["text"])))
    spans = F.zip_with(parts, ends, lambda part, end: span(part, end + F.length(begun)))
    formatted = F.concat(begun, F.array_join(parts["text"], ""))
    return (
        chats.withColumn(name, F.transform(column(turns_column), written))
        .withColumns({"formatted": formatted, "loss_mask": F.array_compact(spans)})
        .drop(name)
    )


def parse_chat(
    formatted: Column,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    continues: Column | bool = False,
) -> Column:
    """The turns that `format_chats` made this text from."""
    before, between, after = template.named
    closings = {after, *(end for _, end in template.marks.values())}
    chunks = F.split(
        F.substr(formatted, F.length(_start_token(template, continues)) + 1),
        "|".join(rf"\Q{closing}\E" for closing in sorted(closings)),
    )

    def turn(chunk: Column) -> Column:
        role = unescape(
            F.substr(F.substring_index(chunk, between, 1), F.lit(len(before) + 1))
        )
        text = F.substring_index(chunk, between, -1)
        for name, (begin, _) in template.marks.items():
            is_marked = chunk.startswith(begin)
            role = F.when(is_marked, name).otherwise(role)
            text = F.when(is_marked, F.substr(chunk, F.lit(len(begin) + 1))).otherwise(
                text
            )
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(chunks, ""), turn)


def masked_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the mask, unescaped, with nothing between its stretches."""

    def stretch(wide: Column, span: Column) -> Column:
        piece = F.substring(
            wide, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        # The decoder drops one byte order mark, which must not be one of the text's own.
        return unescape(F.decode(F.concat(F.lit(b"\0\0\xfe\xff"), piece), "UTF-32"))

    # With four bytes to a character, a stretch is found without counting from the beginning.
    return let(
        F.encode(formatted, "UTF-32"),
        lambda wide: F.array_join(
            F.transform(loss_mask, lambda span: stretch(wide, span)), ""
        ),
    )


def unescape(text: Column) -> Column:
    """The text as it was before `Template.escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _start_token(template: ChatTemplate, continues: Column | bool) -> Column:
    return F.when(F.lit(continues), "").otherwise(template.start)
