"""Convert conversations to training examples, one per assistant reply, using DataFrame functions.

Each turn is formatted as `### role: text</turn>` followed by a newline. Template delimiters and
backslashes in roles and texts are backslash-escaped, so content can never open or close a turn,
and unescaping restores the original content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPEN, _AFTER_ROLE, _CLOSE = "### ", ": ", "</turn>\n"

# Patterns matching the characters to escape with a backslash.
_ESCAPED_IN_TEXT = r"\\|(?<=#)#|(?<=<)/(?=turn>)"
_ESCAPED_IN_ROLE = _ESCAPED_IN_TEXT + r"|(?<=:)\x20"


def expand_conversations(
    turns: DataFrame, assistant_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per reply, with earlier turns as context and loss on the reply only.

    `turns` has `conv_id`, `turn`, `role` and `text`. Returns `conv_id`, `n_turns`, the formatted
    `text`, and the loss mask span `[loss_start, loss_end)` as zero-based code point offsets.
    With `keep_unanswered`, a conversation that doesn't end in a reply also yields its full text
    with an empty mask, so that no turn is lost.

    Turns are ordered by `turn` (nulls last), then by role and text. Duplicate rows are kept as
    separate turns, and a null role or text is treated as empty. Rows with a null `conv_id` are
    dropped, other columns are ignored, and empty input produces empty output. Each conversation
    must fit in a single row, as its last example does.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    turn = F.struct(
        F.col("turn").isNull(), "turn", role.alias("role"), text.alias("text")
    )
    conversations = (
        turns.filter(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .withColumn("written", F.transform("turns", _format_turn))
    )
    n_turns = F.col("before") + 1
    is_reply = F.col("last.role") == assistant_role
    examples = (
        conversations.select(
            "conv_id", "written", F.posexplode("turns").alias("before", "last")
        )
        .filter(is_reply | (F.lit(keep_unanswered) & (n_turns == F.size("written"))))
        .withColumn("text", F.array_join(F.slice("written", 1, n_turns), ""))
    )
    loss_end = F.length("text").cast("long") - len(_CLOSE)
    loss_length = F.when(is_reply, F.length(escape(F.col("last.text")))).otherwise(0)
    return examples.select(
        "conv_id",
        n_turns.cast("long").alias("n_turns"),
        "text",
        (loss_end - loss_length).alias("loss_start"),
        loss_end.alias("loss_end"),
    )


def recover_conversations(examples: DataFrame) -> DataFrame:
    """Reconstruct conversations from their training examples, to audit a formatted dataset.

    For each `conv_id`, returns the `turns` (`role` and `text`) of its longest example, `trained`
    (all loss spans, unescaped and joined in order), `n_examples`, and the total `formatted_chars`.
    """
    text, start = F.col("text"), F.col("loss_start")
    target = unescape(F.substring(text, start + 1, F.col("loss_end") - start))
    aggregated = examples.groupBy("conv_id").agg(
        F.max_by(text, "n_turns").alias("longest"),
        F.sort_array(F.collect_list(F.struct("n_turns", target.alias("text")))).alias(
            "masked"
        ),
        F.count("*").alias("n_examples"),
        F.sum(F.length(text)).alias("formatted_chars"),
    )
    return aggregated.select(
        "conv_id",
        parse_turns(F.col("longest")).alias("turns"),
        F.array_join("masked.text", "").alias("trained"),
        "n_examples",
        "formatted_chars",
    )


def escape(text: Column, pattern: str = _ESCAPED_IN_TEXT) -> Column:
    """Escape template delimiters and backslashes in `text`."""
    return F.regexp_replace(text, pattern, r"\\$0")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into an array of (`role`, `text`) structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        sep_pos = F.instr(turn, _AFTER_ROLE)
        role = F.substring(turn, F.lit(len(_OPEN) + 1), sep_pos - len(_OPEN) - 1)
        text = F.substr(turn, sep_pos + len(_AFTER_ROLE))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, _CLOSE), ""), parse_turn)


def _format_turn(turn: Column) -> Column:
    role = escape(turn["role"], _ESCAPED_IN_ROLE)
    text = escape(turn["text"])
    return F.concat(F.lit(_OPEN), role, F.lit(_AFTER_ROLE), text, F.lit(_CLOSE))
