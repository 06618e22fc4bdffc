"""Chat formatting by prefix-target expansion, using only built-in DataFrame functions.

Each assistant turn becomes a separate training example: all earlier turns are its context, and the
loss mask covers only that reply. A conversation is rendered once, and each example is a prefix
of it.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.tasks import sanitize_text
from airshed.operators.partitioning import repartition_by_key

BYTES_PER_TASK = 2**24


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `turn_start`, role, `text_start`, text and `turn_end`.

    Tokenizers read these markers and the `reserved` strings as control tokens, so they are escaped
    in roles and text by inserting a backslash after their first character. Strings that already
    look escaped get an extra backslash, which keeps escaping reversible. Other text is unchanged.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "<unk>",
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
    )

    def __post_init__(self):
        start_chars = {token[:1] for token in self._controls} | {"\\"}
        for token in self._controls:
            if (
                len(token) < 2
                or token[0] == "\\"
                or not start_chars.isdisjoint(token[1:])
            ):
                raise ValueError(
                    f"{token!r} could overlap another control string or an escape"
                )

    def escape(self, text: Column) -> Column:
        """Escape every control token in the text."""
        return F.regexp_replace(text, self._opener_of_control(r"\\*"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape` to restore the original text."""
        return F.regexp_replace(
            text, "(" + self._opener_of_control(r"\\+") + r")\\", "$1"
        )

    def render(self, role: Column, text: Column) -> Column:
        """Render a single turn, escaping its role and text."""
        start, separator, end = map(
            F.lit, (self.turn_start, self.text_start, self.turn_end)
        )
        return F.concat(start, self.escape(role), separator, self.escape(text), end)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with their original `role` and `text`."""

        def parse_turn(rendered: Column) -> Column:
            body = F.substring_index(rendered, self.turn_end, 1)
            role, text = (
                F.substring_index(body, self.text_start, side) for side in (1, -1)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        parts = F.split(formatted, re.escape(self.turn_start))
        return F.transform(F.filter(parts, lambda _, index: index > 0), parse_turn)

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def _opener_of_control(self, backslashes: str) -> str:
        """Build a regex for a control token's first character when `backslashes` follow it."""
        start_chars = "".join(sorted({re.escape(token[0]) for token in self._controls}))
        tails = (
            f"(?<={re.escape(c[0])}){backslashes}{re.escape(c[1:])}"
            for c in self._controls
        )
        return f"[{start_chars}](?={'|'.join(tails)})"


def expand_prefix_targets(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    bytes_per_task: int = BYTES_PER_TASK,
) -> DataFrame:
    """Build one example per `target_role` turn from rows of `conv_id`, `turn`, `role` and `text`.

    Each example has `conv_id`, `n_turns`, the formatted `text`, and `loss_start` (zero-based) and
    `loss_length`, which give the reply's span in code points. `is_whole` flags the example that
    covers the full conversation. With `keep_unanswered`, a conversation ending in another role also
    produces such an example, with an empty loss mask, so that no turn is dropped.

    Turns are ordered by `turn` with nulls last, then by role and text. Duplicate rows are separate
    turns, a null role or text is treated as empty, and rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input gives an empty result.

    A conversation must fit in a single row, as must its last example. Its output grows
    quadratically with its length, so it is split across tasks if it would exceed `bytes_per_task`.
    """
    role = sanitize_text("role")
    text = sanitize_text("text")
    turn = F.struct(
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        role.alias("role"),
        text.alias("text"),
    )
    grouped_df = turns_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    text_bytes = F.aggregate(
        "turns.text", F.lit(0.0), lambda acc, text: acc + F.octet_length(text)
    )
    conversations_df = grouped_df.select(
        "conv_id",
        F.transform("turns", lambda turn: template.render(turn.role, turn.text)).alias(
            "rendered"
        ),
        F.col("turns.role").alias("roles"),
        text_bytes.alias("bytes"),
    )
    sharded_df = _shard_conversations(conversations_df, bytes_per_task)

    exploded_df = sharded_df.select("*", F.posexplode("roles").alias("place", "role"))
    n_turns = F.col("place") + 1
    is_target = F.col("role") == target_role
    is_whole = n_turns == F.size("roles")
    should_emit = (is_target | is_whole) if keep_unanswered else is_target
    template_length = F.length(template.render(F.lit(target_role), F.lit("")))
    reply_length = F.length(F.get("rendered", "place")) - template_length
    is_in_shard = F.pmod(F.hash("place"), "shares") == F.col("share")
    examples_df = exploded_df.filter(should_emit & is_in_shard).select(
        "conv_id",
        n_turns.cast("bigint").alias("n_turns"),
        F.concat_ws("", F.slice("rendered", 1, n_turns)).alias("text"),
        F.when(is_target, reply_length).otherwise(0).alias("loss_length"),
        is_whole.alias("is_whole"),
    )
    loss_start = F.length("text") - len(template.turn_end) - F.col("loss_length")
    return examples_df.select(
        "conv_id",
        "n_turns",
        "text",
        loss_start.alias("loss_start"),
        "loss_length",
        "is_whole",
    )


def audit_examples(
    examples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and checksums from examples to verify lossless formatting.

    `n_turns` and `turns_sha256` (over role, newline, text, newline per turn) come from the
    `is_whole` example. `loss_chars` and `loss_sha256` cover the unescaped text of all loss masks,
    in order. `formatted_chars` and `n_examples` are totals over the examples.
    """
    loss_text = F.substring("text", F.col("loss_start") + 1, F.col("loss_length"))
    parsed_df = examples_df.select(
        "conv_id",
        F.struct("n_turns", template.unescape(loss_text).alias("text")).alias("reply"),
        F.when(F.col("is_whole"), template.parse(F.col("text"))).alias("turns"),
        F.length("text").alias("chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    totals_df = parsed_df.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("bigint").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.concat_ws("", F.sort_array(F.collect_list("reply")).getField("text")).alias(
            "loss"
        ),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return totals_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _shard_conversations(conversations_df: DataFrame, bytes_per_task: int) -> DataFrame:
    """Replicate each conversation per shard (`share`), shuffling only those with several shards."""
    expanded_bytes = F.col("bytes") * F.size("roles") / 4
    sized_df = conversations_df.withColumn(
        "shares", F.floor(expanded_bytes / bytes_per_task) + 1
    )
    sharded_df = sized_df.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    )
    is_long = F.col("shares") > 1
    return sharded_df.filter(~is_long).union(
        repartition_by_key(sharded_df.filter(is_long), "conv_id", "share")
    )
