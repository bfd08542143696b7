r"""Chat transcripts as training text, with a mask of what a model learns from.

A turn is written as ``### role: text</turn>`` and a line feed. The parser splits
at these marks and drops the backslash before each escaped character. A turn that
the parser does not return unchanged from its plain form has its backslashes
doubled and its marks broken up by a backslash, as in ``<\/turn>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, ROLE_END, END = "### ", ": ", "</turn>\n"


def _rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit(ROLE_END), text, F.lit(END))


def _escaped(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>"))
    return F.regexp_replace(text, "#(?=##)", r"#\\")


def unescaped(text: Column) -> Column:
    """The source of a text that may hold escapes."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation as ``array<struct<role, text>>``.

    A piece that does not follow the grammar makes a turn of two nulls.
    """
    pieces = F.split(formatted, END)

    def turn(piece: Column) -> Column:
        parts = F.split(F.substring(piece, len(START) + 1, 2**31 - 1), ROLE_END, 2)
        valid = piece.startswith(START) & (F.size(parts) == 2) & ~F.substring(piece, 4, 2**31 - 1).contains("###")
        return F.struct(
            F.when(valid, unescaped(parts[0])).alias("role"), F.when(valid, unescaped(F.get(parts, F.lit(1)))).alias("text")
        )

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def format_chats(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: its id, ``n_turns``, ``formatted`` and ``segments``.

    ``segments`` cuts ``formatted`` into pieces of ``text`` with ``loss`` true
    where a model is trained, which is the text of ``learned_role``. Turns stand
    in the order of ``turn``, those without a number first, equal numbers by role
    and text; repeated rows stay. A null role or text counts as empty. Other
    columns are ignored, and an empty table gives no rows. A conversation becomes
    one value, so it must fit into a row. A turn that does not survive the round
    trip fails the job.
    """
    source_role = F.coalesce(F.col(role).cast("string"), F.lit(""))
    source_text = F.coalesce(F.col(text), F.lit(""))
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), source_role.alias("role"), source_text.alias("text")
    )
    source = F.array(F.struct("role", "text"))
    escaped_role = F.replace(_escaped(F.col("role")), F.lit(ROLE_END), F.lit(":\\ "))
    forms = [
        F.struct(F.col("role").alias("role"), F.col("text").alias("text")),
        F.struct(escaped_role.alias("role"), _escaped(F.col("text")).alias("text")),
    ]
    failed = F.raise_error(F.lit("a turn does not survive the round trip")).cast("struct<role:string,text:string>")
    kept = F.coalesce(*[F.when(parse(_rendered(f["role"], f["text"])) == source, f) for f in forms], failed)
    written = rows.select(
        "conversation", "turn", kept.alias("form"), (F.col("role") == learned_role).alias("loss")
    )
    ordered = F.sort_array(F.collect_list(F.struct("turn", "form.role", "form.text", "loss")))

    def segments(t: Column) -> Column:
        piece = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
        head = F.concat(F.lit(START), t["role"], F.lit(ROLE_END))
        return F.array(piece(head, F.lit(False)), piece(t["text"], t["loss"]), piece(F.lit(END), F.lit(False)))

    return (
        written.groupBy("conversation")
        .agg(F.count("*").alias("n_turns"), F.flatten(F.transform(ordered, segments)).alias("segments"))
        .select(
            F.col("conversation").alias(conversation),
            "n_turns",
            F.array_join(F.col("segments.text"), "").alias("formatted"),
            "segments",
        )
    )


def chat_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Lengths and SHA-256 digests of formatted chats, read back from their text and mask.

    ``turns_sha256`` covers role, line feed, text and line feed of each parsed
    turn; ``loss_chars`` and ``loss_sha256`` cover the source text under the mask.
    """
    told = F.array_join(
        F.transform(parse(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
    )
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    return formatted.select(
        conversation,
        F.size(parse(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.array_join(learned, "").alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    ).select(
        conversation,
        "n_turns",
        "turns_sha256",
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
