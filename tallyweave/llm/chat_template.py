"""Lossless serialization of conversations as training text."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tallyweave.llm.spans import let, prefix_scan, with_slices


@dataclass(frozen=True)
class ChatTemplate:
    r"""Renders `begin`, followed by `open_role`, the role, `close_role`, the text and `end_turn` for each turn.

    Roles and texts are escaped by doubling backslashes and inserting one after a delimiter's first character, as in
    `<\/s>`, so content cannot end its turn or inject another. A null role or text is rendered as an empty string.
    """

    begin: str = "<s>"
    open_role: str = "[INST]"
    close_role: str = "[/INST]"
    end_turn: str = "</s>"
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = {delim[:1] for delim in self._marks}
        has_prefix_clash = any(
            other.startswith(delim)
            for delim in self._marks
            for other in self._marks
            if other != delim
        )
        has_unescapable = any(
            len(delim) < 2 or "\\" in delim or first_chars & set(delim[1:])
            for delim in self._marks
        )
        if (
            has_prefix_clash
            or has_unescapable
            or len(set(self._marks)) < len(self._marks)
        ):
            raise ValueError(
                "marks must differ, hold no backslash and begin with a character that none has further on"
            )

    def format(self, turns: Column) -> Column:
        """Return a struct of the rendered `text` and the `loss_spans` (`start`, `end`) of `trained_role` messages."""

        def render_turn(turn: Column) -> Column:
            return struct(
                concat(
                    lit(self.open_role), self.escape(turn["role"]), lit(self.close_role)
                ).alias("head"),
                self.escape(turn["text"]).alias("body"),
                (turn["role"] == self.trained_role).alias("trained"),
            )

        def concat_turns(parts: Column) -> Column:
            def get_loss_span(cumulative_length: Column, turn_idx: Column) -> Column:
                end = cumulative_length + (len(self.begin) - len(self.end_turn))
                span = struct(
                    (end - length(parts[turn_idx]["body"])).alias("start"),
                    end.alias("end"),
                )
                return when(parts[turn_idx]["trained"], span)

            turn_texts = transform(
                parts,
                lambda part: concat(part["head"], part["body"], lit(self.end_turn)),
            )
            spans = transform(
                prefix_scan(transform(turn_texts, lambda text: length(text))),
                get_loss_span,
            )
            text = concat_ws("", lit(self.begin), turn_texts)
            return struct(text.alias("text"), array_compact(spans).alias("loss_spans"))

        return let(transform(turns, render_turn), concat_turns)

    def parse(self, text: Column) -> Column:
        """Parse a formatted conversation into an array of turns (`role`, `text`)."""

        def parse_turn(turn: Column) -> Column:
            role = substring_index(
                substring_index(turn, self.close_role, 1), self.open_role, -1
            )
            body = substring_index(turn, self.close_role, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(body).alias("text")
            )

        turns = F.filter(
            split(text, re.escape(self.end_turn)),
            lambda turn: turn.contains(self.open_role),
        )
        return transform(turns, parse_turn)

    def trained_text(self, text: Column, loss_spans: Column) -> Column:
        """Concatenate the text covered by the loss mask, in order and without separators, and unescape it."""
        parts = with_slices(
            text,
            lambda substr: transform(
                loss_spans, lambda span: substr(span["start"], span["end"])
            ),
        )
        return self.unescape(concat_ws("", parts))

    def escape(self, text: Column) -> Column:
        """Escape backslashes and template delimiters so that no delimiter appears in the text."""
        text = replace(coalesce(text, lit("")), lit("\\"), lit("\\\\"))
        for delim in self._marks:
            text = replace(text, lit(delim), lit(f"{delim[0]}\\{delim[1:]}"))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse the escaping applied by `escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    @property
    def _marks(self) -> tuple[str, ...]:
        return self.begin, self.open_role, self.close_role, self.end_turn
