"""Chat transcripts as training examples.

Prefix-target expansion: every assistant turn becomes an example of its own,
with all turns before it as context and only its text trainable. Turns after
the last assistant turn (or all, if there is none) form one more example
without a trainable part, so that no turn is lost.

The template marks each turn's role, text and end with control strings.
Wherever a role or text holds one of these, or one that common tokenizers
treat as special, a backslash after its first character makes it ordinary
text; :func:`unescape` takes it out again, also where the text had backslashes
there itself.

Turns are ordered by ``turn``, then role and text, nulls first; repeated rows
are turns of their own. A null role or text is an empty one. Rows without a
conversation id are left out. A conversation is one text and must fit into a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
ASSISTANT = "assistant"
# What follows the first character, and any backslashes, of a control string:
# <|...|>, <s>, </s>, [INST] and [/INST].
_REST = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, rf"([<\[]\\*){_REST}", r"$1\\")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, rf"([<\[]\\*)\\{_REST}", "$1")


def expand_replies(turns: DataFrame, *, id_col: str = "conv_id") -> DataFrame:
    """Examples of ``turns`` (conversation id, turn, role, text): conv_id,
    example (from 0), is_last, text, and loss_start and loss_length in code
    points of it."""
    plain = lambda c: F.coalesce(F.col(c), F.lit(""))
    rendered = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv_id"), "turn", plain("role").alias("role"), plain("text").alias("plain"),
        F.concat(F.lit(START), escape(plain("role")), F.lit(TEXT)).alias("head"), escape(plain("text")).alias("body"))
    whole = rendered.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "plain", "head", "body"))).alias("turns"))
    # Positions of the turns at which an example ends.
    ends = whole.select("conv_id", F.expr(f"transform(turns, t -> concat(t.head, t.body, '{END}'))").alias("parts"),
                        F.expr("transform(turns, t -> char_length(t.body))").alias("sizes"),
                        F.expr(f"filter(sequence(1, size(turns)), i -> turns[i - 1].role = '{ASSISTANT}' OR i = size(turns))").alias("ends"),
                        F.expr(f"transform(turns, t -> t.role = '{ASSISTANT}')").alias("replies"))
    examples = ends.select("conv_id", "parts", "sizes", "replies", F.posexplode("ends").alias("example", "end"))
    return (examples.select("conv_id", "example", (F.col("end") == F.size("parts")).alias("is_last"),
                            F.expr("array_join(slice(parts, 1, end), '')").alias("text"),
                            F.expr("IF(replies[end - 1], sizes[end - 1], 0)").alias("loss_length"))
            .select("conv_id", "example", "is_last", "text",
                    (F.char_length("text") - len(END) - F.col("loss_length")).alias("loss_start"), "loss_length"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    parts = F.filter(F.split(text, END.replace("|", r"\|")), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, len(START) + 1, 1 << 30), TEXT, 1)).alias("role"),
        unescape(F.substring_index(p, TEXT, -1)).alias("text")))


def read_loss(examples: DataFrame) -> Column:
    """The trainable text of each example."""
    return unescape(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_length")))


def digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their texts:
    conv_id, n_turns, turns_sha256 (of role, line break, text, line break for
    each turn), loss_chars and loss_sha256 (of all trainable text in order) and
    formatted_chars."""
    turns = F.when(F.col("is_last"), read_turns(F.col("text")))
    read = examples.select("conv_id", "example", turns.alias("turns"), read_loss(examples).alias("loss"),
                           F.char_length("text").alias("chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (read.select("conv_id", F.size("turns").alias("n"), F.sha2(said, 256).alias("turns_sha256"),
                        F.struct("example", "loss").alias("loss"), "chars")
            .groupBy("conv_id").agg(F.max("n").cast("bigint").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
                                    F.array_join(F.transform(F.sort_array(F.collect_list("loss")), lambda x: x["loss"]), "").alias("loss"),
                                    F.sum("chars").alias("formatted_chars"))
            .select("conv_id", "n_turns", "turns_sha256", F.char_length("loss").cast("bigint").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))
