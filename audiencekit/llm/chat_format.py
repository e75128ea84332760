"""Conversations as one training text each, checked by reading them back.

A turn is written as `<|im_start|>role`, a line break, its text and `<|im_end|>`. A text that
holds such marks itself would be read back as other turns. So every turn is first written as it
is and parsed again, and only where the parser does not give the same role and text back are
they escaped: each `<|` gets a backslash between its two characters (one more, if some stand
there already). Escaping always succeeds, since the parser takes exactly one backslash away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "<|im_start|>"
END = "<|im_end|>"
# Stands for a line break inside a role.
BREAK = "<|break|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put one more backslash into every `<|`, however many are in it."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Take one backslash out of every `<\\|`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text).

    What does not stand between a start mark and the next end mark gives no turn."""
    pieces = F.split(formatted, r"<\|im_start\|>", -1)
    bodies = F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), lambda piece: F.split(piece, r"<\|im_end\|>", 2)[0])
    return F.transform(
        bodies,
        lambda body: F.struct(
            unescape(F.replace(F.substring_index(body, "\n", 1), F.lit(BREAK), F.lit("\n"))).alias("role"),
            unescape(body.substr(F.instr(body, "\n") + 1, F.length(body))).alias("text"),
        ),
    )


def render(turns: Column) -> Column:
    """Write an array of (role, text) as one text; turns that do not read back alike are escaped."""

    def write(turn: Column) -> Column:
        plain = _turn(turn["role"], turn["text"])
        back = parse(plain)
        same = (F.size(back) == 1) & (F.try_element_at(back, F.lit(1)) == F.struct(turn["role"], turn["text"]))
        role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit(BREAK))
        return F.when(F.coalesce(same, F.lit(False)), plain).otherwise(_turn(role, escape(turn["text"])))

    return F.array_join(F.transform(turns, write), "")


def format_conversations(
    turns: DataFrame, id_column: str = "conv_id", order_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """One row per conversation: the id column and `formatted`, its turns in order.

    A null role or text is empty. Turns with the same number are ordered by role and text; a
    null number comes first. Repeated rows are turns of their own. Rows with a null id form
    one conversation.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in (role_column, text_column))
    turn = F.struct(F.col(order_column).alias("turn"), role.alias("role"), text.alias("text"))
    grouped = turns.select(F.col(id_column), turn.alias("one")).groupBy(id_column).agg(F.sort_array(F.collect_list("one")).alias("turns"))
    return grouped.select(id_column, render(F.col("turns")).alias("formatted"))


def read_back(formatted: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """What training will see of each formatted conversation.

    Returns the id column, the number of turns, a digest of all turns, length and digest of
    the learned text (that of the assistant's turns), and the length of the whole.
    """
    parsed = formatted.select(id_column, F.length("formatted").alias("formatted_chars"), parse(F.col("formatted")).alias("turns"))
    learned = F.filter("turns", lambda turn: turn["role"] == LEARNED_ROLE)
    whole = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    texts = parsed.select(
        id_column, "formatted_chars", F.size("turns").cast("long").alias("n_turns"), F.array_join(whole, "").alias("whole"),
        F.array_join(F.transform(learned, lambda turn: turn["text"]), "").alias("learned"),
    )
    return texts.select(
        id_column, "n_turns", F.sha2("whole", 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe what is read back from the result."""
    return read_back(format_conversations(turns))
