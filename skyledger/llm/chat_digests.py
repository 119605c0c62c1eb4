"""Digests for verifying that chat formatting preserves conversation content exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import chat, layouts


def formatting_digests(
    parts: DataFrame, template: chat.ChatTemplate = chat.INSTRUCT_TEMPLATE
) -> DataFrame:
    """Normalize and format each `record`, parse the output back, and return its digests.

    `parts` has the `conv_id`, `part` and `is_whole` columns from `layouts.gather_turns`. The result
    has one row per conversation: `n_turns`, a digest of the roles and texts, the length and digest
    of the text covered by the loss mask, `formatted_chars` and `layout`. Empty input gives empty
    output.

    A record that matches no layout fails the job, because a digest that omitted it would still look
    valid. Parts are formatted in parallel, but hashing needs a single value, so each conversation's
    parsed parts are concatenated in one task.
    """
    continues = F.col("part") > 0
    layout_error = F.raise_error(
        F.concat(F.lit("no layout fits conversation "), F.col("conv_id"))
    )
    chats = layouts.normalize_turns(parts).withColumn(
        "turns", F.coalesce("turns", layout_error)
    )
    formatted = chat.format_chats(chats, template, continues=continues)
    turns = chat.parse_chat(F.col("formatted"), template, continues)
    serialize_sql = (
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    parsed = formatted.withColumn("turns", turns).withColumns(
        {
            "n_turns": F.size("turns").cast("bigint"),
            "listed": F.expr(serialize_sql),
            "loss": chat.masked_text(F.col("formatted"), F.col("loss_mask")),
            "formatted_chars": F.length("formatted").cast("bigint"),
        }
    )
    return _reassemble_conversations(parsed).selectExpr(
        "conv_id",
        "n_turns",
        "sha2(listed, 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
        "layout",
    )


def _reassemble_conversations(parts: DataFrame) -> DataFrame:
    text_columns = ("listed", "loss")
    reassembled = (
        parts.where("NOT is_whole")
        .groupBy("conv_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
            F.sort_array(F.collect_list(F.struct("part", *text_columns))).alias(
                "parts"
            ),
            F.min_by("layout", "part").alias("layout"),
        )
        .withColumns({name: F.array_join(f"parts.{name}", "") for name in text_columns})
        .drop("parts")
    )
    return parts.where("is_whole").select(*reassembled.columns).union(reassembled)
